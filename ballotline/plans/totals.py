"""The dashboard's stored vote totals, kept up to date by a daily refresh.

Votes reach the service up to days after they were cast, and some more than once.  A
refresh takes in the votes that arrived on one or more days, each at its first arrival,
and adds them to the total of the day on which they were cast.  Three tables lie below one
root:

* `counted_votes`: every vote taken in, by refresh day;
* `changes`: by refresh day, each total that a refresh changed, with its value after it;
* `totals`: by voting day, the current totals.

A refresh starts from what earlier refreshes wrote and replaces its own days, so running it
again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.functions.fields import utc_day
from ballotline.schemas import VOTE_COLUMNS
from ballotline.session import new_work_dir, tables
from ballotline.sources.tables import read_batches, replace_partitions

COUNTED_VOTES = "voter_id string, candidate_id string, voting_time timestamp, voting_day date, refresh_day date"
CHANGES = "voting_day date, candidate_id string, added bigint, votes bigint, refresh_day date"
TOTALS = "candidate_id string, votes bigint, voting_day date"
TOTAL = ["voting_day", "candidate_id"]


class TotalsStore:
    """The three tables below `root`; each reads as empty until it is first written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def counted_votes(self) -> DataFrame:
        return read_batches(self.spark, self.path("counted_votes"), COUNTED_VOTES)

    def changes(self) -> DataFrame:
        return read_batches(self.spark, self.path("changes"), CHANGES)

    def totals(self) -> DataFrame:
        return read_batches(self.spark, self.path("totals"), TOTALS)


def new_votes(arrivals: DataFrame, counted: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Votes that first arrive from `first_day` to `last_day`, with the day of their arrival and of voting."""
    in_days = arrivals.where(utc_day(F.col("arrived_at")).between(F.lit(first_day), F.lit(last_day)))
    votes = in_days.groupBy(*VOTE_COLUMNS).agg(utc_day(F.min("arrived_at")).alias("refresh_day"))
    votes = votes.withColumn("voting_day", utc_day(F.col("voting_time")))
    # Only votes of the same voting days can be repeats, so older ones are skipped in the scan.
    oldest = in_days.agg(utc_day(F.min("voting_time"))).first()[0]
    earlier = counted.where((F.col("refresh_day") < F.lit(first_day)) & (F.col("voting_day") >= F.lit(oldest)))
    return votes.join(earlier.select(*VOTE_COLUMNS), VOTE_COLUMNS, "left_anti")


def refresh_totals(arrivals: DataFrame, store: TotalsStore, first_day: dt.date, last_day: dt.date | None = None) -> None:
    """Take in the votes that arrived on `first_day` (or from then to `last_day`, in one go).

    Days are refreshed in order.  If the arrivals of a past day have changed, refresh it and
    all days after it again.
    """
    last_day = last_day or first_day
    own_days = F.col("refresh_day").between(F.lit(first_day), F.lit(last_day))
    replace_partitions(new_votes(arrivals, store.counted_votes(), first_day, last_day), store.path("counted_votes"), ["refresh_day"], ["voting_day", *VOTE_COLUMNS])

    added = store.counted_votes().where(own_days).groupBy(*TOTAL, "refresh_day").agg(F.count(F.lit(1)).alias("added"))
    before = store.changes().where(F.col("refresh_day") < F.lit(first_day)).groupBy(*TOTAL).agg(F.max("votes").alias("_before"))
    so_far = F.sum("added").over(Window.partitionBy(*TOTAL).orderBy("refresh_day"))  # one row a day
    changes = added.join(before, TOTAL, "left").select(*TOTAL, "added", (F.coalesce("_before", F.lit(0)) + so_far).alias("votes"), "refresh_day")
    replace_partitions(changes, store.path("changes"), ["refresh_day"], TOTAL)

    touched = store.changes().where(own_days).select("voting_day").distinct()
    current = store.changes().join(touched, "voting_day", "left_semi").groupBy(*TOTAL).agg(F.max("votes").alias("votes"))
    replace_partitions(current, store.path("totals"), ["voting_day"], ["candidate_id"])


def dashboard_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals refreshed with every day's arrivals; returns each total that a refresh changed."""
    arrivals = tables(spark, folder).vote_arrivals
    store = TotalsStore(spark, new_work_dir(spark, "dashboard_totals_refresh"))
    days = arrivals.agg(utc_day(F.min("arrived_at")).alias("first"), utc_day(F.max("arrived_at")).alias("last")).first()
    if days.first:
        refresh_totals(arrivals, store, days.first, days.last)
    return store.changes().select("refresh_day", *TOTAL, "added", "votes")
