"""Stream jobs: stream equals batch, restarts and replays leave each row once."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotline.operators.people import voter_rows
from ballotline.session import new_work_dir, tables
from ballotline.sources.messages import file_stream
from ballotline.streaming import publish
from paths import data_dir

FOLDER = "sf0.01"


def batch_voters(spark, folder):
    return Counter(voter_rows(tables(spark, folder).voter_messages, keep=[]).collect())


def split_into_files(spark, folder, target, pieces):
    """Write the topic table as `pieces` files, one per offset range (input staging for the test)."""
    msgs = tables(spark, folder).voter_messages.withColumn("_piece", F.pmod(F.col("offset"), F.lit(pieces)))
    paths = []
    for i in range(pieces):
        path = os.path.join(target, f"piece-{i}")
        msgs.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_archive_once_across_restart(spark):
    folder = data_dir(FOLDER)
    work = new_work_dir(spark, "test-archive")
    path, cp = os.path.join(work, "archive"), os.path.join(work, "cp")
    for _ in range(2):
        publish.start_archive(file_stream(spark, folder, glob="voter_messages.parquet"), path, cp).awaitTermination()
    got = spark.read.parquet(path)
    assert got.count() == tables(spark, folder).voter_messages.count()
    assert got.select("partition", "offset").distinct().count() == got.count()


def _staged_votes_and_messages(spark, work, pieces=2):
    """Split vote_log and voter_messages into piece folders (input staging for the test)."""
    folder = data_dir(FOLDER)
    t = tables(spark, folder)
    out = []
    for i in range(pieces):
        piece = os.path.join(work, "staged", f"piece-{i}")
        t.vote_log.where(F.pmod(F.hash("voter_id", "voting_time"), F.lit(pieces)) == i).coalesce(1).write.parquet(
            os.path.join(piece, "votes")
        )
        t.voter_messages.where(F.pmod(F.col("offset"), F.lit(pieces)) == i).coalesce(1).write.parquet(
            os.path.join(piece, "messages")
        )
        out.append(piece)
    return out


def _link(piece, watched, kind):
    os.makedirs(watched, exist_ok=True)
    os.symlink(os.path.join(piece, kind), os.path.join(watched, os.path.basename(piece)))
