"""Log probabilities of texts under models of the corpus.

Two models are learned from the training documents:

* word frequencies, with half a count added to each word;
* prediction by partial matching: a trie of byte contexts.  A byte is predicted from the
  longest context seen; if that context never had it, an escape leads to the next shorter
  one, in which the bytes already ruled out do not count.

Counts cover the whole corpus and grow with it; nothing is left out of them.  The trie is
spread over tasks by the last two bytes of context, and gives every byte and context of the
corpus its probability once.  What every task needs to score texts is bounded: the most
frequent words and bytes with their contexts are looked up in a table in each task; all
others are joined with their counts or probabilities, and none of these is frequent enough
to overload a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.toxicity import held_out
from ballotline.llm.units import add_computed, id_and_text, read_table
from ballotline.session import checkpoint_root

ORDER = 4  # bytes of context, at most 6
COMMON_WORDS = 1 << 18
COMMON_GRAMS = 1 << 21
TRIE_GRAMS = 1 << 18  # grams that one task builds its part of the trie from, on average at most
EDGE = 0xFF  # no UTF-8 text has this byte: it stands before and after every text
BLOCK = 4 << 20  # bytes worked on at once


def grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and of their ends with its context, as one number; and their texts' numbers."""
    stream = np.frombuffer(b"".join([bytes([EDGE]) * order + text + bytes([EDGE]) for text in texts]), "uint8")
    sizes = np.array([len(text) + 1 for text in texts])
    own = np.repeat(np.arange(len(texts)), sizes)
    last = np.arange(len(own)) + (own + 1) * order
    keys = np.zeros(len(own), "int64")
    for back in range(order, -1, -1):
        keys = keys << 8 | stream[last - back]
    return keys, own


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_grams(docs: DataFrame, order: int, learned: Column | None = None) -> DataFrame:
    """gram, places, n: every byte with its `order` bytes of context in the texts of `docs`.

    `places` counts it in all texts, `n` in those that `learned` holds for, by default all.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, at = [text.encode().lower() for text in batch.text], 0
            for block in blocks(texts):
                keys, own = grams(block, order)
                codes, found = pd.factorize(keys)
                n = np.bincount(codes, batch.learned.to_numpy("float64")[at:at + len(block)][own])
                yield pd.DataFrame({"gram": found, "places": np.bincount(codes), "n": n.astype("int64")})
                at += len(block)

    texts = docs.select("text", (F.lit(True) if learned is None else learned).alias("learned"))
    counts = texts.mapInPandas(run, "gram long, places long, n long")
    return counts.groupBy("gram").agg(F.sum("places").alias("places"), F.sum("n").alias("n"))


@dataclass
class Level:
    """The trie's nodes for one length of context, as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray  # what a context's bytes and escapes count
    escapes: np.ndarray
    totals_below: np.ndarray  # the totals of the next shorter context, without this one's bytes


def add_levels(levels: list[Level], found: np.ndarray, n: np.ndarray, order: int) -> list[Level]:
    """`levels` and those for longer contexts of up to `order` bytes, from the counts of grams that long."""
    levels = list(levels)
    for length in range(len(levels), order + 1):
        own, inverse = np.unique(found & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        counts = np.bincount(inverse, n, minlength=len(own))
        contexts, inverse = np.unique(own >> 8, return_inverse=True)
        escapes = np.bincount(inverse, minlength=len(contexts))
        totals = np.bincount(inverse, counts, minlength=len(contexts)) + escapes
        if length:
            below, shorter = levels[-1], (1 << 8 * length) - 1
            ruled_out = np.bincount(inverse, below.counts[np.searchsorted(below.grams, own & shorter)], minlength=len(contexts))
            beneath = below.totals[np.searchsorted(below.contexts, contexts & (shorter >> 8))] - ruled_out
        else:
            beneath = np.maximum(257.0 - escapes, 1.0)  # all bytes and the edge, alike
        levels.append(Level(own, counts, contexts, totals, escapes, beneath))
    return levels


def build_trie(counts: DataFrame, order: int) -> list[Level]:
    """The trie for contexts of 0 to `order` bytes, from what `count_grams` gives for as many bytes or more."""
    gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
    nodes = counts.where("n > 0").groupBy(gram.alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    return add_levels([], nodes.gram.to_numpy("int64"), nodes.n.to_numpy("float64"), order)


def positions(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `keys` lie in the sorted `table`, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), "int64"), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def log_probabilities(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 of each byte's probability after its context, for grams of the longest length."""
    keys, inverse = np.unique(keys, return_inverse=True)
    result = np.zeros(len(keys))
    open_at, total = np.arange(len(keys)), np.full(len(keys), np.nan)
    for length in range(len(levels) - 1, -1, -1):
        level = levels[length]
        own = keys[open_at] & ((1 << 8 * (length + 1)) - 1)
        context, known = positions(level.contexts, own >> 8)
        place, seen = positions(level.grams, own)
        if len(level.contexts):
            whole = np.where(np.isnan(total), level.totals[context], total)
            step = np.log10(np.where(seen, level.counts[place], level.escapes[context]) / whole)
            result[open_at] += np.where(known, step, 0.0)
            total = np.where(known, level.totals_below[context], np.nan)
        open_at, total = open_at[~seen], total[~seen]
    result[open_at] -= np.log10(np.where(np.isnan(total), 257, total))
    return result[inverse]


def score_grams(counts: DataFrame, order: int) -> DataFrame:
    """gram, places, log_p: log10 of the last byte's probability after its context, for each gram of `counts`.

    Longer contexts that end in the same two bytes are worked on together; shorter ones have
    at most 65,536 grams, which every task gets.
    """
    short = build_trie(counts, min(order, 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            part = pd.concat(parts, ignore_index=True)
            learned = part[part.n > 0]
            levels = add_levels(short, learned.gram.to_numpy(), learned.n.to_numpy("float64"), order)
            yield part[["gram", "places"]].assign(log_p=log_probabilities(levels, part.gram.to_numpy()))

    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, counts.count() // TRIE_GRAMS + 1)
    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    return counts.repartition(tasks, ending).mapInPandas(run, "gram long, places long, log_p double")


def common_from(scored: DataFrame) -> int:
    """How many places a gram needs so that at most COMMON_GRAMS have as many."""
    kept = 0
    for bits, n in scored.groupBy(F.length(F.bin("places")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        kept += n
        if kept > COMMON_GRAMS:
            return 1 << bits
    return 1


def look_up(texts: list[bytes], order: int, common: np.ndarray, log_p: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each text what its common grams add up to, its other grams, and how often it has these."""
    for block in blocks(texts):
        keys, own = grams(block, order)
        codes, found = pd.factorize(keys)
        at, known = positions(common, found)
        logs = np.where(known, log_p[at], 0.0) if len(common) else np.zeros(len(found))
        sums = np.bincount(own, logs[codes], minlength=len(block))
        other = ~known[codes]
        pairs, times = np.unique(own[other] * len(found) + codes[other], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(1, len(block)) * len(found))
        yield from zip(sums.tolist(), np.split(found[pairs % len(found)], ends), np.split(times, ends))


def count_words(docs: DataFrame) -> DataFrame:
    """word, n (in all texts), c (in training texts)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = {False: Counter(), True: Counter()}
            for text, test in zip(batch.text, batch.held_out):
                counted[test].update(text.encode().lower().split())
            for test, counter in counted.items():
                n = pd.Series(list(counter.values()), dtype="int64")
                yield pd.DataFrame({"word": pd.Series([word.decode() for word in counter], dtype="object"), "n": n, "c": n * (not test)})

    words = docs.select("text", "held_out").mapInPandas(run, "word string, n long, c long")
    return words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score of every row.

    `docs` has doc_id, text and held_out; texts that are not held out are learned from.
    Tokens are a text's words in lower case (A-Z) and its end.  base_score is the log10
    probability of the tokens by frequency, score that of the bytes by partial matching.  An
    empty or null text has only its end.  Repeated rows each give a row.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = count_words(docs).checkpoint()
    ends = docs.where(~F.col("held_out")).count()
    sums = words.agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.count(F.when(F.col("c") > 0, 1)).alias("v")).first()
    train_tokens, distinct = (sums.c or 0) + ends, sums.v + (ends > 0)
    floor = math.log10(train_tokens + 0.5 * (distinct + 1))
    is_common = F.col("n") * COMMON_WORDS >= (sums.n or 0)
    common = {word.encode(): c for word, c in words.where(is_common).select("word", "c").toPandas().itertuples(index=False)}
    gram_scores = score_grams(count_grams(docs, order, ~F.col("held_out")).checkpoint(), order).checkpoint()
    is_common_gram = F.col("places") >= common_from(gram_scores)
    looked_up = gram_scores.where(is_common_gram).select("gram", "log_p").toArrow().sort_by("gram")
    model = spark.sparkContext.broadcast((common, looked_up["gram"].to_numpy(), looked_up["log_p"].to_numpy()))
    end_log = math.log10(ends + 0.5)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, common_grams, log_p = model.value
        logs = {word: math.log10(c + 0.5) for word, c in common.items()}
        for part in parts:
            texts = [text.encode().lower() for text in part.text]
            rows = []
            for text in texts:
                tokens = text.split()
                rare = Counter([token for token in tokens if token not in logs])
                total = sum([logs[token] for token in tokens if token in logs])
                known = sum([1 for token in tokens if common.get(token)])
                rows.append((len(tokens) + 1, known + (ends > 0), total + end_log, [word.decode() for word in rare], list(rare.values())))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "logs", "rare", "times"])
            out["score"], out["grams"], out["gram_times"] = zip(*look_up(texts, order, common_grams, log_p)) if texts else ((), (), ())
            yield out

    columns = (
        "n_tokens long, n_known long, logs double, rare array<string>, times array<long>, "
        "grams array<long>, gram_times array<long>, score double"
    )
    scored = add_computed(docs.select("doc_id", "text", "held_out"), ["text"], run, columns).checkpoint().withColumn("_row", F.monotonically_increasing_id())
    rare = scored.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("_one")).select("_row", F.col("_one.rare").alias("word"), "_one.times")
    in_words = rare.join(words.where(~is_common).select("word", "c"), "word").select(
        "_row", (F.col("times") * F.log10(F.col("c") + 0.5)).alias("logs"), F.when(F.col("c") > 0, F.col("times")).alias("known")
    )
    other = scored.select("_row", F.explode(F.arrays_zip("grams", "gram_times")).alias("_one")).select("_row", F.col("_one.grams").alias("gram"), "_one.gram_times")
    in_grams = other.join(gram_scores.where(~is_common_gram), "gram").select("_row", (F.col("gram_times") * F.col("log_p")).alias("score"))
    found = in_words.unionByName(in_grams, allowMissingColumns=True).groupBy("_row").agg(
        F.sum("logs").alias("_logs"), F.sum("known").alias("_known"), F.sum("score").alias("_score")
    )
    return scored.join(found, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    return score(id_and_text(docs).withColumn("held_out", held_out(F.col("doc_id"), 1)))
