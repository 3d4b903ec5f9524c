"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents that are no prose go, then exact
copies, then near copies; secrets are masked; what is left is packed into sequences.  Stages
are written as Parquet to the shared checkpoint folder, so a lost executor or a failed stage
costs that stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm import exact_dedup, line_quality, near_dedup, packing, secret_scan
from ballotline.llm.units import read_table, tokenizer_path
from ballotline.session import new_work_dir

SEQUENCE = 2048  # tokens


def with_text(docs: DataFrame, text) -> DataFrame:
    """`docs` with another text, and its length where the table has one."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail."""
    judged = line_quality.assess(docs.select("text", F.struct("*").alias("_document"))).where("kept")
    return with_text(judged.select("_document.*", F.col("clean_text").alias("_clean")), F.col("_clean")).drop("_clean")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest doc_id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    linked = near_dedup.link_documents(docs, words=3, radius=3)
    stays = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"))
    return docs.join(stays, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return with_text(secret_scan.redact_documents(docs), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in pieces, and each piece's place in a training sequence."""
    return packing.pack(packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE), SEQUENCE)


STAGES = [
    ("quality rules", keep_prose),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns the last one's table."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
