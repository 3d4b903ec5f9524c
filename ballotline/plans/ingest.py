"""Batch jobs of the voting service: hourly-batch ingest, candidate seeding, bootstrap.

The batch ingest is the stream job run over a table, with one-hour batches and a
seeded candidate choice so its votes are reproducible.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.functions.fields import hour_batch, hour_batch_end
from ballotline.operators.candidates import TARGET_CANDIDATES, added_candidates
from ballotline.operators.people import voter_rows
from ballotline.operators.votes import DEFAULT_SEED, assign_candidate, candidate_count, derive_votes, NoCandidatesError
from ballotline.schemas import BATCH_COLUMN, CANDIDATE_COLUMNS, CANDIDATES_SCHEMA, RUN_COLUMN, VOTER_COLUMNS
from ballotline.session import new_work_dir, tables
from ballotline.sources.tables import (
    append_candidates,
    create_voting_tables,
    read_or_empty,
    show_batches,
    stored_votes,
    write_vote_batches,
    write_voter_batches,
)


def hourly_voter_rows(messages: DataFrame, run: str) -> DataFrame:
    """Voter rows with their hour batch: run, batch_id and the batch's vote time."""
    rows = voter_rows(messages, keep=["timestamp"])
    return rows.select(
        *VOTER_COLUMNS,
        F.lit(run).alias(RUN_COLUMN),
        hour_batch(F.col("timestamp")).alias(BATCH_COLUMN),
    ).withColumn("voting_time", hour_batch_end(F.col(BATCH_COLUMN)))


def hourly_votes(rows: DataFrame, candidates: DataFrame, seed: int = DEFAULT_SEED, n: int | None = None) -> DataFrame:
    """One vote per voter row; every row of an hour batch gets the same seeded candidate."""
    assigned = assign_candidate(rows, candidates, F.col(BATCH_COLUMN), seed, n)
    return derive_votes(assigned, extra=[RUN_COLUMN, BATCH_COLUMN])


def write_hourly_voters(rows: DataFrame, voters_path: str) -> None:
    """First write of a load: the voters table (replaces the batches that it holds)."""
    write_voter_batches(rows, voters_path)


def write_hourly_votes(rows: DataFrame, candidates: DataFrame, votes_path: str, seed: int = DEFAULT_SEED, n: int | None = None) -> None:
    """Second write of a load: the votes table (replaces the batches that it holds)."""
    write_vote_batches(hourly_votes(rows, candidates, seed, n), votes_path)


def run_batch_ingest(
    messages: DataFrame,
    candidates: DataFrame,
    voters_path: str,
    votes_path: str,
    run: str,
    seed: int = DEFAULT_SEED,
    database: str | None = None,
) -> None:
    """Ingest a table of records in hour batches into the voters and votes tables.

    `run` names the load; each needs its own.  Every hour batch is a partition below it
    in both tables, so a load written again, also after a failure between the two writes,
    leaves each batch's rows there once, and other loads keep theirs.  Fails before writing
    anything when there is no candidate.  `database` names the catalog tables over the
    paths, if there are any; they then show the new batches.
    """
    n = candidate_count(candidates)
    if n == 0:
        raise NoCandidatesError("the candidates table holds no candidate")
    rows = hourly_voter_rows(messages, run).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_hourly_voters(rows, voters_path)
        write_hourly_votes(rows, candidates, votes_path, seed, n)
        if database:
            hours = [r[0] for r in rows.select(BATCH_COLUMN).distinct().collect()]
            show_batches(messages.sparkSession, database, run, hours)
    finally:
        rows.unpersist()


def voting_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly-batch ingest of the topic table; returns the votes table with batch ids."""
    t = tables(spark, folder)
    work = new_work_dir(spark, "voting_batch_ingest")
    voters_path, votes_path = os.path.join(work, "voters"), os.path.join(work, "votes")
    run_batch_ingest(t.voter_messages, t.candidate_roster, voters_path, votes_path, run=os.path.basename(work))
    return stored_votes(spark, votes_path).select("voter_id", "candidate_id", "voting_time", BATCH_COLUMN)


def seed_candidates(spark: SparkSession, candidates_path: str, feed: DataFrame, target: int = TARGET_CANDIDATES) -> DataFrame:
    """Top the candidates table at `candidates_path` up to `target` rows from the feed.

    The added people are appended; a full table is never trimmed, and running again
    with the same feed adds nothing.  Returns the table after seeding.
    """
    existing = read_or_empty(spark, candidates_path, CANDIDATES_SCHEMA)
    added = added_candidates(feed, existing, target)
    append_candidates(added, candidates_path)
    return read_or_empty(spark, candidates_path, CANDIDATES_SCHEMA)


def candidate_seeding(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates table after topping it up to three from the candidate feed.

    The roster is the current candidates table; it is written as the starting table in
    a fresh location, and the seeding appends to it.
    """
    t = tables(spark, folder)
    path = os.path.join(new_work_dir(spark, "candidate_seeding"), "candidates")
    append_candidates(t.candidate_roster.select(*CANDIDATE_COLUMNS), path)
    return seed_candidates(spark, path, t.candidate_feed)


def bootstrap(
    spark: SparkSession,
    warehouse: str,
    feed: DataFrame,
    database: str = "voting",
    target: int = TARGET_CANDIDATES,
) -> DataFrame:
    """Create the database and tables if missing, then seed candidates up to `target`.

    Safe to run again: the DDL is create-if-missing and seeding adds only what is short.
    The added candidates are computed in full before the one append, so a failed
    seeding leaves no partial candidate rows behind.
    """
    locations = create_voting_tables(spark, database, warehouse)
    return seed_candidates(spark, locations["candidates"], feed, target)
