"""Upkeep of the stored voters table: dedup, upsert, address history, households, compaction.

The voters table is append-only, so a person appears once per load that saw them and
again after every replay.  These jobs collapse, merge and audit it.  Every pick of
"one of an id's rows" is a minimum over the whole row, so it is the same on every run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.functions.text import email_key, name_key, phone_key
from ballotline.operators.graph import connected_components
from ballotline.operators.ordering import last_state_at, neighbour_in_order
from ballotline.operators.people import voter_rows
from ballotline.operators.votes import distinct_votes
from ballotline.schemas import REQUIRED_PERSON_COLUMNS, VOTE_COLUMNS, VOTER_COLUMNS, VOTERS_KEY, VOTES_KEY
from ballotline.session import checkpoint_root, new_work_dir, tables
from ballotline.sources.tables import rewrite_table

OTHER_VOTER_COLUMNS = [c for c in VOTER_COLUMNS if c != "id"]
ADDRESS = ["street", "city", "state", "country"]
# Ordered neighbours are looked up within chunks of this many seconds of record time.
HISTORY_CHUNK_SECONDS = 60


def _whole_row(columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def collapse_register(register: DataFrame) -> DataFrame:
    """One row per id: row count, distinct versions (nulls equal) and one whole row's columns."""
    per = register.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(_whole_row(OTHER_VOTER_COLUMNS)).alias("versions"),
        F.min(_whole_row(OTHER_VOTER_COLUMNS)).alias("_row"),
    )
    return per.select("id", "rows", "versions", *[F.col(f"_row.{c}").alias(c) for c in OTHER_VOTER_COLUMNS])


def null_key_rows(register: DataFrame) -> DataFrame:
    """Rows breaking the declared non-null columns, with the names of the null ones."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_PERSON_COLUMNS]))
    bad = register.where(F.greatest(*[F.col(c).isNull() for c in REQUIRED_PERSON_COLUMNS]))
    return bad.select("id", "first_name", "last_name", "full_name", missing.alias("missing"))


def likely_duplicates(register: DataFrame) -> DataFrame:
    """Keys of normalised first name, last name and birth date shared by several ids."""
    keyed = register.select(
        "id",
        name_key(F.col("first_name")).alias("first_name_key"),
        name_key(F.col("last_name")).alias("last_name_key"),
        F.substring("date_of_birth", 1, 10).alias("birth_date"),
    ).where(
        F.col("id").isNotNull()
        & F.col("first_name_key").isNotNull()
        & F.col("last_name_key").isNotNull()
        & F.col("birth_date").isNotNull()
    )
    per_key = keyed.select("first_name_key", "last_name_key", "birth_date", "id").distinct()
    grouped = per_key.groupBy("first_name_key", "last_name_key", "birth_date").agg(
        F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n_ids")
    )
    return grouped.where(F.col("n_ids") > 1)


def households(register: DataFrame) -> DataFrame:
    """Ids linked transitively through a shared email or phone number."""
    emails = register.select("id", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("link"))
    phones = register.select("id", F.concat(F.lit("p:"), phone_key(F.col("phone_number"))).alias("link"))
    links = emails.unionByName(phones).where(F.col("link").isNotNull() & F.col("id").isNotNull())
    return connected_components(register.where(F.col("id").isNotNull()).select("id"), links)


def incoming_voters(messages: DataFrame) -> DataFrame:
    """Voter rows of new records with a non-null id, with their arrival order columns."""
    rows = voter_rows(messages, keep=["timestamp", "partition", "offset", "position"])
    return rows.where(F.col("id").isNotNull())


ARRIVAL = ["timestamp", "partition", "offset", "position"]


def upserted_voters(register: DataFrame, messages: DataFrame) -> DataFrame:
    """One current row per id: its last new row if it has any, else one stored row."""
    new = incoming_voters(messages)
    latest = new.groupBy("id").agg(F.max(F.struct(*[F.col(c) for c in ARRIVAL], _whole_row(OTHER_VOTER_COLUMNS).alias("_row"))).alias("_n"))
    stored = register.groupBy("id").agg(F.min(_whole_row(OTHER_VOTER_COLUMNS)).alias("_row"))
    merged = stored.join(latest, "id", "full_outer")
    return merged.select(
        "id",
        *[F.when(F.col("_n").isNotNull(), F.col(f"_n._row.{c}")).otherwise(F.col(f"_row.{c}")).alias(c) for c in OTHER_VOTER_COLUMNS],
    )


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    table_root: str,
    database: str = "voting",
    table: str = "current_voters",
    files: int | None = None,
) -> str:
    """Write a new version of a table and switch the catalog table to it in one step.

    The merged voters (one current row per id) are their own table, apart from the
    append-only voters table the stream job writes.

    Readers of the catalog table see the old version or the new one, never a mix; the
    old version's files are kept.  Returns the new version's location.
    """
    location = os.path.join(table_root, f"version={uuid.uuid4().hex}")
    rewrite_table(df, location, VOTERS_KEY, files)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(table_root, f'{database}.db')}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {database}.{table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return location


def address_history(messages: DataFrame, chunk_seconds: int = HISTORY_CHUNK_SECONDS) -> DataFrame:
    """Validity intervals of each voter's (street, city, state, country), one row per change."""
    rows = incoming_voters(messages).select("id", *ARRIVAL, F.struct(*[F.col(c) for c in ADDRESS]).alias("_addr"))
    chunk = F.floor(F.unix_seconds("timestamp") / chunk_seconds)
    with_prev = neighbour_in_order(rows, "id", ARRIVAL, chunk, F.col("_addr"), "_prev_addr", direction=-1)
    starts = with_prev.where(F.col("_prev_addr").isNull() | ~F.col("_addr").eqNullSafe(F.col("_prev_addr")))
    versions = starts.select("id", *ARRIVAL, "_addr")
    with_next = neighbour_in_order(versions, "id", ARRIVAL, chunk, F.col("timestamp"), "valid_to", direction=1)
    return with_next.select(
        "id",
        *[F.col(f"_addr.{c}").alias(c) for c in ADDRESS],
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def addresses_at_votes(vote_log: DataFrame, messages: DataFrame, chunk_seconds: int = HISTORY_CHUNK_SECONDS) -> DataFrame:
    """Each distinct vote with the address that its voter's last record before it gave, and that record's time.

    All five columns are NULL for a voter without an earlier record; a city, state or country
    missing from that record stays NULL.
    """
    latest = F.max_by(F.struct(*ADDRESS, F.col("timestamp").alias("record_time")), F.struct("partition", "offset", "position"))
    addresses = incoming_voters(messages).groupBy(F.col("id").alias("voter_id"), F.col("timestamp").alias("voting_time")).agg(latest.alias("_address"))
    chunk = lambda time: F.floor(F.unix_seconds(time) / chunk_seconds)
    found = last_state_at(distinct_votes(vote_log), addresses, "voter_id", "voting_time", "_address", chunk)
    return found.select(*VOTE_COLUMNS, "_address.*")


def numbered_roll(register: DataFrame) -> DataFrame:
    """The electoral roll: each registered id once, numbered per state by last name, first name and id.

    An id's entry comes from its least row by state, city, street, last name and first name.
    Rows are sorted in ranges over all states and written out, so that positions hold; each
    range then only needs to know how many entries of its first state lie in earlier ones.  A
    state with very many voters is spread over ranges.
    """
    checkpoint_root(register.sparkSession)
    fields = ["state", "city", "street", "last_name", "first_name"]
    least = F.min(F.struct(*[part for c in fields for part in (F.col(c).isNull().alias(f"_{c}"), F.col(c))]))
    entries = register.groupBy("id").agg(least.alias("_e")).select("id", *[F.col(f"_e.{c}").alias(c) for c in fields])
    order = [F.asc_nulls_last(c) for c in ("state", "last_name", "first_name", "id")]
    ranges = entries.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    ranges = ranges.withColumn("_range", F.shiftright("_place", 33))  # the upper bits number the ranges
    sizes = ranges.groupBy("state", "_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("state").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("state").alias("_state"), F.col("_range").alias("_r"), "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    placed = ranges.join(starts, (F.col("_range") == F.col("_r")) & F.col("state").eqNullSafe(F.col("_state")))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return placed.select("state", number.alias("number"), "id", "last_name", "first_name", "street", "city")


# Jobs of (spark, folder).


def vote_address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Votes with the address that their voter had when voting."""
    t = tables(spark, folder)
    return addresses_at_votes(t.vote_log, t.voter_messages)


def electoral_roll(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's roll of registered voters, written in the order of its numbers and read back."""
    path = os.path.join(new_work_dir(spark, "electoral_roll"), "roll")
    rewrite_table(numbered_roll(tables(spark, folder).voter_register), path, ["state", "number"])
    return spark.read.parquet(path)


def voter_register_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored voters collapsed to one row per id, with how many rows and versions it had."""
    return collapse_register(tables(spark, folder).voter_register)


def voter_not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored voter rows with a null id, first name or last name."""
    return null_key_rows(tables(spark, folder).voter_register)


def duplicate_person_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Likely duplicate people under different ids, for review."""
    return likely_duplicates(tables(spark, folder).voter_register)


def household_components(spark: SparkSession, folder: str) -> DataFrame:
    """Voter ids grouped into linked identities by shared email or phone."""
    return households(tables(spark, folder).voter_register)


def voter_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new voter rows into the stored voters, one current row per id, replacing the table."""
    t = tables(spark, folder)
    location = replace_table(spark, upserted_voters(t.voter_register, t.voter_messages), os.path.join(new_work_dir(spark, "voter_upsert"), "voters"))
    return spark.read.parquet(location)


def voter_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each voter's address history as validity intervals."""
    return address_history(tables(spark, folder).voter_messages)


def compact_tables(register: DataFrame, vote_log: DataFrame, voters_path: str, votes_path: str, files: int | None = None) -> None:
    """Rewrite voters and votes as few files, rows sorted by key inside every file.

    `files` fixes how many; without it adaptive execution sizes them by the data.

    The targets must be new paths; the stored tables are read, never overwritten.  The range split is on the key plus a row hash, so an id holding a large share of
    rows is spread over several files instead of making one huge file.
    """
    salt = "_salt"
    voters = register.select(*VOTER_COLUMNS).withColumn(salt, F.xxhash64(*VOTER_COLUMNS))
    votes = vote_log.select(*VOTE_COLUMNS).withColumn(salt, F.xxhash64(*VOTE_COLUMNS))
    rewrite_salted(voters, voters_path, VOTERS_KEY, files, salt)
    rewrite_salted(votes, votes_path, VOTES_KEY, files, salt)


def rewrite_salted(df: DataFrame, path: str, key: list[str], files: int | None, salt: str) -> None:
    order = [F.col(k).asc_nulls_first() for k in key]
    (
        df.repartitionByRange(*([files] if files else []), *order, F.col(salt))
        .sortWithinPartitions(*order)
        .drop(salt)
        .write.mode("errorifexists")
        .parquet(path)
    )


def key_ordered_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored voters and votes as fewer key-sorted files; returns the voters table."""
    t = tables(spark, folder)
    work = new_work_dir(spark, "key_ordered_compaction")
    voters_path, votes_path = os.path.join(work, "voters"), os.path.join(work, "votes")
    compact_tables(t.voter_register, t.vote_log, voters_path, votes_path)
    return spark.read.parquet(voters_path)
