"""Readers and writers of the stored election tables (Parquet, catalog DDL, JDBC).

Voters and votes written by the stream job are partitioned by run and batch id:
rewriting a micro-batch replaces exactly that batch's partition (dynamic partition
overwrite), so a replayed batch leaves each table with its rows once, and a new run
never touches the batches of an earlier one.  Inside each file rows ascend by the table's
key, which keeps Parquet row-group statistics useful for skipping.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ballotline.schemas import (
    BATCH_COLUMN,
    CANDIDATES_KEY,
    CANDIDATES_SCHEMA,
    REQUIRED_PERSON_COLUMNS,
    RUN_COLUMN,
    VOTE_COLUMNS,
    VOTER_COLUMNS,
    VOTERS_KEY,
    VOTERS_SCHEMA,
    VOTES_KEY,
    VOTES_SCHEMA,
)

BATCH_FIELDS = [StructField(RUN_COLUMN, StringType()), StructField(BATCH_COLUMN, LongType())]


class NullKeyError(ValueError):
    """Raised by the opt-in check when rows break the declared non-null columns."""


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty frame of its schema when nothing was written yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path) if not _is_partitioned(spark, path) else spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A partitioned table read with its declared columns; empty if nothing was written yet.

    A table whose batches all had no rows has no file to take columns from.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_voters(spark: SparkSession, path: str) -> DataFrame:
    """The voters table at `path`: its 14 columns, run and batch_id."""
    return read_batches(spark, path, StructType([*VOTERS_SCHEMA.fields, *BATCH_FIELDS]))


def stored_votes(spark: SparkSession, path: str) -> DataFrame:
    """The votes table at `path`: its three columns, run and batch_id."""
    return read_batches(spark, path, StructType([*VOTES_SCHEMA.fields, *BATCH_FIELDS]))


def stored_batch_voters(spark: SparkSession, path: str, run: str, batch_id: int) -> DataFrame:
    """The rows that the voters table at `path` has of one batch, found without listing its other batches."""
    # Special characters are written differently in folder names, so any may stand in their place.
    name = re.sub("[^A-Za-z0-9-]", "*", run)
    folder = os.path.join(path, f"{RUN_COLUMN}={name}", f"{BATCH_COLUMN}={batch_id}")
    schema = StructType([*VOTERS_SCHEMA.fields, *BATCH_FIELDS])
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(hadoop_path):  # a batch without voters has no folder
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(folder).where(F.col(RUN_COLUMN) == run)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    names = [s.getPath().getName() for s in fs.listStatus(hadoop_path)]
    return any("=" in name or not name.startswith(("_", ".")) for name in names)


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(hadoop_path))


def key_ordered(df: DataFrame, key: list[str], files: int | None = None) -> DataFrame:
    """Rows sorted by key inside each output file; `files` sets how many files to write.

    Fewer files come from a range repartition on the key, so each file covers its own
    key range and the sort inside it is what makes the table key-ordered.
    """
    if files is not None:
        df = df.repartitionByRange(files, *[F.col(k).asc_nulls_first() for k in key])
    return df.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in key])


def replace_partitions(df: DataFrame, path: str, parts: list[str], key: list[str]) -> None:
    """Replace the partitions (by the columns `parts`) that `df` has rows for; rows ascend by key in each file."""
    (
        df.hint("rebalance", *parts)
        .sortWithinPartitions(*parts, *key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def write_batches(df: DataFrame, path: str, key: list[str], one_batch: bool = False) -> None:
    """Replace the partitions present in `df` with its rows.

    Each (run, batch_id) is a partition, so a batch that is written again replaces only
    itself.  Rows are rebalanced on the batches, which gives small batches one file each;
    a write of `one_batch` alone is rebalanced on the key instead.
    """
    parts = [RUN_COLUMN, BATCH_COLUMN]
    (
        df.hint("rebalance", *(key if one_batch else parts))
        .sortWithinPartitions(RUN_COLUMN, BATCH_COLUMN, *key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def write_voter_batches(voters: DataFrame, path: str, one_batch: bool = False) -> None:
    """Voters table rows (14 columns) with their run and batch id."""
    write_batches(voters.select(*VOTER_COLUMNS, RUN_COLUMN, BATCH_COLUMN), path, VOTERS_KEY, one_batch)


def write_vote_batches(votes: DataFrame, path: str, one_batch: bool = False) -> None:
    """Votes table rows (voter_id, candidate_id, voting_time) with their run and batch id."""
    write_batches(votes.select(*VOTE_COLUMNS, RUN_COLUMN, BATCH_COLUMN), path, VOTES_KEY, one_batch)


def append_rows(df: DataFrame, path: str, key: list[str], files: int | None = None) -> None:
    """Append rows to an unpartitioned Parquet table, key-ordered inside each file."""
    key_ordered(df, key, files).write.mode("append").parquet(path)


def append_candidates(candidates: DataFrame, path: str) -> None:
    append_rows(candidates.select(*CANDIDATES_SCHEMA.fieldNames()), path, CANDIDATES_KEY)


def rewrite_table(df: DataFrame, path: str, key: list[str], files: int | None = None) -> None:
    """Write a table as key ranges sorted by key, to a path that must not exist yet.

    Without `files`, adaptive execution sizes the ranges by the data.
    """
    if files is None:
        df = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in key])
    key_ordered(df, key, files).write.mode("errorifexists").parquet(path)


def check_required(df: DataFrame, columns: list[str] = REQUIRED_PERSON_COLUMNS) -> None:
    """Opt-in check: refuse rows with NULL in a column the table declares NOT NULL."""
    bad = df.where(F.greatest(*[F.col(c).isNull() for c in columns])).limit(1).count()
    if bad:
        raise NullKeyError(f"rows with NULL in one of {columns}")


# Table definitions, created if missing; `{db}` and `{location}` are filled in.
CREATE_DATABASE = "CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'"
CREATE_CANDIDATES = (
    "CREATE TABLE IF NOT EXISTS {db}.candidates ("
    "id STRING NOT NULL, first_name STRING NOT NULL, last_name STRING NOT NULL, full_name STRING, "
    "date_of_birth STRING, gender STRING, age INT, email STRING, phone_number STRING, street STRING, "
    "city STRING, state STRING, country STRING, national_id STRING, picture_url STRING) "
    "USING parquet LOCATION '{location}'"
)
CREATE_VOTERS = (
    "CREATE TABLE IF NOT EXISTS {db}.voters ("
    "id STRING NOT NULL, first_name STRING NOT NULL, last_name STRING NOT NULL, full_name STRING, "
    "date_of_birth STRING, gender STRING, age INT, email STRING, phone_number STRING, street STRING, "
    "city STRING, state STRING, country STRING, national_id STRING, run STRING, batch_id BIGINT) "
    "USING parquet PARTITIONED BY (run, batch_id) LOCATION '{location}'"
)
CREATE_VOTES = (
    "CREATE TABLE IF NOT EXISTS {db}.votes ("
    "voter_id STRING, candidate_id STRING, voting_time TIMESTAMP, run STRING, batch_id BIGINT) "
    "USING parquet PARTITIONED BY (run, batch_id) LOCATION '{location}'"
)


def table_locations(warehouse: str) -> dict[str, str]:
    return {name: os.path.join(warehouse, name) for name in ("candidates", "voters", "votes")}


def create_voting_tables(spark: SparkSession, database: str, warehouse: str) -> dict[str, str]:
    """Create the database and the candidates, voters and votes tables if missing.

    Running it again changes nothing.  Returns each table's location.
    """
    locations = table_locations(warehouse)
    spark.sql(CREATE_DATABASE.format(db=database, location=os.path.join(warehouse, f"{database}.db")))
    spark.sql(CREATE_CANDIDATES.format(db=database, location=locations["candidates"]))
    spark.sql(CREATE_VOTERS.format(db=database, location=locations["voters"]))
    spark.sql(CREATE_VOTES.format(db=database, location=locations["votes"]))
    return locations


def show_batches(spark: SparkSession, database: str, run: str, batches: list[int]) -> None:
    """Let the catalog's voters and votes tables see these batches of a run, however many others they hold."""
    if not batches:
        return
    name = run.replace("\\", "\\\\").replace("'", "\\'")
    partitions = " ".join(f"PARTITION ({RUN_COLUMN} = '{name}', {BATCH_COLUMN} = {batch})" for batch in batches)
    for table in ("voters", "votes"):
        spark.sql(f"ALTER TABLE {database}.{table} ADD IF NOT EXISTS {partitions}")
        spark.catalog.refreshTable(f"{database}.{table}")


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    require: list[str] | None = None,
) -> None:
    """Append a frame to a relational table over JDBC, columns matched by name.

    Spark's JDBC writer names every column in its INSERT statement, so the frame's
    column order need not match the table's.  `require` names columns that must not be
    NULL; such rows are refused before anything is written.
    """
    if require:
        check_required(df, require)
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()



def jdbc_export(
    spark: SparkSession,
    voters: DataFrame,
    votes: DataFrame,
    url: str,
    voters_table: str = "voters",
    votes_table: str = "votes",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    require_keys: bool = False,
) -> DataFrame:
    """Append a load's voters and votes to a relational database; returns the voters table read back.

    Columns land by name, whatever the frames' column order.  With `require_keys`, rows
    with a NULL id, first name or last name are refused before either table is written.
    """
    if require_keys:
        check_required(voters)
    jdbc_append(voters.select(*VOTER_COLUMNS), url, voters_table, properties, batch_size)
    jdbc_append(votes.select(*VOTE_COLUMNS), url, votes_table, properties, batch_size)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", voters_table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*VOTER_COLUMNS)
