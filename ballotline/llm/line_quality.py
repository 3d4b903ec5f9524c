"""Line-first cleaning: drop the lines that are no prose, then the documents that lose too much.

Each line is judged by itself: navigation (a row of links or table cells), boilerplate,
symbols, shouting, a word repeated over and over, and long lines without any punctuation.
A document is kept if the lines that stay hold enough of its text.  Everything is built
from column expressions, so it runs inside the scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm.units import ASCII_SPACE, read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words that count as repeated when they come again in the same order

# Phrases of page furniture that no sentence of an article needs.
# Without their first letters, so that they are also found at the start of a sentence.
BOILERPLATE = (
    "ccept all cookies", "e use cookies", "ookie settings", "nable javascript", "nable JavaScript", "ll rights reserved", "ll Rights Reserved",
    "lick here to ", "ubscribe to our newsletter", "ign up for our newsletter", "hare this page", "hare this article",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules."""

    cells: int = 4  # separators "|" or ">" standing alone
    symbols: float = 0.1  # symbols, as a share of the line's characters
    capitals: int = 6  # words in capitals that follow each other
    stutter: int = WINDOW + 1  # times that one word follows itself
    unpunctuated: int = 120  # characters from which a line needs punctuation
    kept_text: float = 0.5  # of a document's characters that must stay


def without(text: Column, characters: str, instead: str = "") -> Column:
    """`text` with each of some characters replaced; plain byte searches, far cheaper than a pattern."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(instead))
    return text


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space, in order."""
    lines_only = F.replace(text, F.lit("\n"), F.lit(" "))
    spaced = F.when(text.rlike(r"[\x09\x0B-\x0D]"), without(text, ASCII_SPACE[1:], " ")).otherwise(lines_only)
    return F.array_remove(F.split(spaced, " "), "")


def count_symbols(text: Column) -> Column:
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(without(text, SYMBOLS))).otherwise(0)


def let(value: Column, use) -> Column:
    """`use(value)` with the value computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of WINDOW words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        # Sorting windows by hash puts repeats side by side; of their positions in text
        # order, each covers its window up to where the next one begins.
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(order, lambda w: let(F.array_sort(repeats(w)), covered_by))

    def repeats(w: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(w, a)["h"] == b["h"], F.lit(False))
        return F.transform(F.filter(w, lambda one, k: same(k + 1, one) | same(k - 1, one)), lambda one: one["i"])

    def covered_by(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def windows(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(t) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(t, i, WINDOW)))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.when(F.size(tokens) >= WINDOW, let(windows(tokens), count)).otherwise(0)


def clean_line(line: Column, repeats: Column, rules: LineRules) -> Column:
    """Whether a line passes every rule; an empty line does.  `repeats`: whether its document repeats words at all."""

    def by_symbols(symbols: Column) -> Column:
        cells = line.rlike(rf"(?:(?:^| )[|>](?= |$)[^|>]*){{{rules.cells}}}")
        return (symbols > 0) & (((symbols >= rules.cells) & cells) | (symbols > rules.symbols * F.length(line)))

    fails = (
        let(count_symbols(line), by_symbols)
        | line.rlike(rf"(?:\p{{Lu}}{{2,}}[^\p{{L}}]+){{{rules.capitals}}}")
        | (repeats & line.rlike(rf"(?:^| )([^ ]+)(?: \1){{{rules.stutter - 1}}}(?: |$)"))
        | ((F.length(line) >= rules.unpunctuated) & ~line.rlike(r"[.,;:!?…。،؟]"))
        | reduce(lambda a, b: a | b, [line.contains(phrase) for phrase in BOILERPLATE])
    )
    return ~fails


def assess(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows of `docs` with their text statistics, verdict and cleaned text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20
    words, or over 30 % of them in repeated windows), kept (false if base_failed or too little
    text stays) and clean_text (the lines that pass).  These replace columns of the same
    names.  A null text has no words and fails; repeated rows each get the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(text), lambda t: F.struct(F.size(t).alias("n"), F.length(F.array_join(t, "")).alias("chars"), repeated_words(t).alias("repeated")))

    def measure(found: Column) -> Column:
        return F.struct(
            found["n"].cast("long").alias("n_words"),
            found["chars"].cast("long").alias("word_chars"),
            count_symbols(text).cast("long").alias("n_symbols"),
            let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            found["repeated"].cast("long").alias("n_repeat_words"),
            F.array_join(F.filter(F.split(text, "\n"), lambda line: clean_line(line, found["repeated"] > 0, rules)), "\n").alias("clean_text"),
        )

    # Rows made by a generator are computed once, whatever later filters and columns use of them.
    replaced = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text"}
    found = docs.select(*[F.col(f"`{name}`") for name in docs.columns if name not in replaced], F.inline(F.transform(F.array(of_words), measure)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    enough = F.length("clean_text") >= rules.kept_text * F.length(text)
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the line rules for every document."""
    return assess(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
