"""Exact duplicates by sorting content.

Sampled splitters deal the texts into ranges, an external sort puts equal texts side by
side, and whole texts are compared with their neighbours.  Texts are ordered by a short
start, then a hash, then in full: splitters stay small however long the texts are, and
texts that begin alike still spread over the ranges.

A text that a large share of all rows repeats would fill one range.  Such texts are few by
definition; they are grouped with partial aggregation instead, which leaves one row per
task, and compared in full there as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.llm.units import id_and_text, read_table

FREQUENT = 1000  # a text is frequent if it fills more than one in this many rows


def identity(text: Column) -> Column:
    return text


def split_frequent(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows with equal texts side by side in ranges, and the rows of frequent texts apart (None if there are none)."""
    texts = texts.withColumn("_hash", F.xxhash64("text"))
    counts = texts.groupBy("_hash").count()
    limit = texts.count() / FREQUENT + 100
    frequent = [r._hash for r in counts.where(F.col("count") > limit).select("_hash").collect()]  # FREQUENT at most
    is_frequent = F.col("_hash").isin(frequent) if frequent else F.lit(False)
    ranges = texts.where(~is_frequent).withColumn("_start", F.substring("text", 1, 16)).repartitionByRange("_start", "_hash")
    return ranges, texts.where(is_frequent) if frequent else None


def group_copies(docs: DataFrame, keep: str = "smallest", normalise=identity) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of `docs`.

    Texts are equal when `normalise` (a column function) makes them identical.  Of each
    group the row with the smallest or `keep="largest"` doc_id stays.  Null texts count as
    empty ones; rows that repeat the doc_id that stays are all marked kept; a null doc_id
    is kept only where its group has no other.  Other columns are ignored.
    """
    pick = F.max if keep == "largest" else F.min
    ranges, frequent = split_frequent(id_and_text(docs).withColumn("text", normalise(F.col("text"))))
    equal = Window.partitionBy("_start", "_hash", "text")
    sorted_groups = ranges.select(
        "doc_id", pick("doc_id").over(equal).alias("keep_id"), F.count(F.lit(1)).over(equal).alias("group_size"), F.sha2("text", 256).alias("text_sha256")
    )
    groups = sorted_groups
    if frequent is not None:
        of_text = frequent.groupBy("text").agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        of_text = of_text.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        large = frequent.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        groups = sorted_groups.unionByName(large.join(F.broadcast(of_text), "text_sha256").select(sorted_groups.columns))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of `docs`: the one with the smallest doc_id.

    Whole rows go through the sort, so texts are moved once.  Null texts count as empty ones;
    a null doc_id stays only where its group has no other, and of rows that repeat the
    doc_id that stays, one does.
    """
    others = F.struct(F.col("text").isNull().alias("null"), *(F.col(name).alias(f"_{i}") for i, name in enumerate(docs.columns) if name != "text"))
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct(F.col("doc_id").isNull(), "doc_id").alias("_order"), others.alias("_row"))
    ranges, frequent = split_frequent(rows)
    place = F.row_number().over(Window.partitionBy("_start", "_hash", "text").orderBy("_order"))
    first = ranges.withColumn("_place", place).where("_place = 1").select("text", "_row")
    if frequent is not None:
        first = first.unionByName(frequent.groupBy("text").agg(F.min_by("_row", "_order").alias("_row")))
    text = F.when(~F.col("_row.null"), F.col("text"))
    return first.select(*(text.alias(name) if name == "text" else F.col(f"_row._{i}").alias(name) for i, name in enumerate(docs.columns)))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest doc_id of each stays."""
    return group_copies(read_table(spark, sf_dir, "documents"), keep="largest")
