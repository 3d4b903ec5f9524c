"""Ranked lexical search of a whole corpus for a given set of queries.

A document's score adds up what each query term gives it, more for rare terms and for terms
that are frequent in a short document.  Queries are answered term at a time: the rarest term
goes first and opens an accumulator for every document that has it.  Once the terms still to
come cannot lift a new document to the k-th best score reached so far, no more accumulators
are opened; those that exist are still updated to their exact scores.  So common terms cost
lookups for a few candidates instead of a pass over all their occurrences.

Documents stay where they are.  Each task searches its own part of the corpus and returns at
most k documents a query, and these few are ranked together.  Queries are taken in groups
whose terms fit in memory, each with one pass over the texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.llm.units import add_computed, id_and_text, read_table
from ballotline.session import checkpoint_root

GROUP_TERMS = 500_000  # terms of the queries that are answered together, about
SHARES = 64  # groups in which a query's documents are ranked first

# Everything in ASCII but letters and digits parts terms; A to Z become small letters.
TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or "").encode().translate(TERMS).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term: every query's different terms; rows with the same item_id are one query."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"terms": [sorted(set(terms_of(text))) for text in part.text]})

    found = add_computed(queries.select("item_id", "text"), ["text"], run, "terms array<binary>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def find_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, size, terms, counts: each document's number of terms, and those in `numbers` with their occurrences."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part.text:
                words = terms_of(text)
                counts = Counter(words)
                known = [(numbers[word], counts[word]) for word in counts.keys() & numbers.keys()]
                rows.append((len(words), [number for number, _ in known], [count for _, count in known]))
            yield pd.DataFrame(rows, columns=["size", "terms", "counts"])

    return add_computed(id_and_text(docs), ["text"], run, "size long, terms array<int>, counts array<long>")


class Postings:
    """The occurrences of terms in some documents, and what they add to a document's score."""

    def __init__(self, part: pd.DataFrame, weights: np.ndarray, documents: int, words: int):
        self.size = len(part)
        found = part.terms.map(len).to_numpy()
        place = np.repeat(np.arange(self.size), found)
        term = np.concatenate([*part.terms, []]).astype("int64")
        count = np.concatenate([*part.counts, []]).astype("int64")
        length = 50 + 50 * part["size"].to_numpy() * documents // max(words, 1)
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[place]))
        order = np.argsort(term, kind="stable")
        self.place, self.gain = place[order], gain[order]
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        present = np.flatnonzero(np.diff(self.start))
        self.most = np.zeros(len(weights), "int64")  # what each term adds at most
        if len(present):
            self.most[present] = np.maximum.reduceat(self.gain, self.start[present])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.start[term], self.start[term + 1])
        return self.place[part], self.gain[part]


def search(postings: Postings, terms: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of all documents that may be among the k best.

    `terms` begin with the rarest; `reached` is a score that k documents are known to have.
    """
    terms = terms[postings.most[terms] > 0]
    rest = postings.most[terms][::-1].cumsum()[::-1]  # what a document can still get from each term on
    scores = np.zeros(postings.size, "int64")
    for n, term in enumerate(terms):
        if n and rest[n] >= reached:
            partial = scores[scores > 0]
            if len(partial) >= k:
                reached = max(reached, int(np.partition(partial, -k)[-k]))
        if rest[n] < reached:  # an equal score could still win by its id
            break
        place, gain = postings.of(term)
        scores[place] += gain
    else:
        n = len(terms)
    opened = np.flatnonzero(scores)
    scores = scores[opened]
    for term in terms[n:] if len(opened) else ():
        place, gain = postings.of(term)
        at = np.minimum(np.searchsorted(place, opened), len(place) - 1)
        scores += np.where(place[at] == opened, gain[at], 0)
    return opened, scores


def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best documents of each key, numbered from 1; equal scores by doc_id."""
    order = Window.partitionBy(keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_group(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """item_id, doc_id, score: every document that may be among the k best of `queries` (item_id, terms)."""
    vocabulary = {term: number for number, term in enumerate(sorted({term for _, terms in queries for term in terms}))}
    found = find_terms(docs, vocabulary).checkpoint()
    corpus = found.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    holders = np.zeros(len(vocabulary), "int64")
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in holders.tolist()], "int64")
    numbers = [np.array([vocabulary[term] for term in terms], "int64") for _, terms in queries]
    rarest_first = [terms[np.argsort(holders[terms], kind="stable")] for terms in numbers]
    items = [item for item, _ in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = [1] * len(items)  # the k-th best score that each query has in this task so far
        for batch in batches:
            postings = Postings(batch.select(["size", "terms", "counts"]).to_pandas(), weights, corpus.documents, corpus.words)
            ids = batch.column("doc_id")
            order = ids.fill_null(np.iinfo("int64").max).to_numpy()
            for n, terms in enumerate(rarest_first):
                places, scores = search(postings, terms, k, reached[n])
                first = np.lexsort((order[places], -scores))[:k]
                first = first[scores[first] >= reached[n]]
                if len(first) == k:
                    reached[n] = int(scores[first[-1]])
                if len(first):
                    columns = [pa.array([items[n]] * len(first), "int64"), ids.take(pa.array(places[first])), pa.array(scores[first])]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return found.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id, score: the k best documents for each query (item_id, text), from rank 1.

    Documents without any of a query's terms are not returned, so a query may have fewer than
    k, and one without terms (an empty or null text) has none.  Equal scores are ranked by
    doc_id, null last.  Rows that share an item_id are one query with the terms of all;
    repeated documents each take a rank.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    terms = query_terms(queries).checkpoint()
    groups = max(1, -(-terms.count() // GROUP_TERMS))
    number = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    parts = []
    for group in range(groups):
        rows = terms.where(number == group).groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        parts.append(search_group(docs, [(row.item_id, [bytes(term) for term in row.terms]) for row in rows], k))
    found = reduce(DataFrame.unionByName, parts).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    return best(best(found, ["item_id", "share"], k), ["item_id"], k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see how much of it a corpus holds."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
