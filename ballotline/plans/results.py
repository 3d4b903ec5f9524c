"""The official result: which votes count, who led when, and what may be published.

A vote is a distinct (voter_id, candidate_id, voting_time) row of the vote log.  Of a
registered voter's votes for known candidates the earliest counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.operators.ordering import neighbour_in_order, running_in_order
from ballotline.operators.votes import distinct_votes, voter_profiles
from ballotline.session import checkpoint_root, new_work_dir, tables

# The standings are followed within blocks of this many seconds of voting time.
STANDING_BLOCK_SECONDS = 3600
# A published group of votes has at least this many.
SMALLEST_GROUP = 10


def vote_verdicts(vote_log: DataFrame, register: DataFrame, roster: DataFrame) -> DataFrame:
    """Each vote with its verdict: unknown_candidate, unknown_voter, repeat_vote or counted.

    A voter's first vote for a known candidate is a minimum, which combines before the
    shuffle; votes meet it in one join on the voter, which adaptive execution splits
    where a voter has very many.
    """
    known = roster.select(F.col("id").alias("candidate_id")).distinct().withColumn("_known", F.lit(True))
    votes = distinct_votes(vote_log).join(known, "candidate_id", "left")
    moment = F.struct("voting_time", "candidate_id")
    firsts = votes.groupBy("voter_id").agg(F.min(F.when(F.col("_known"), moment)).alias("_first"))
    registered = register.select(F.col("id").alias("voter_id")).distinct().withColumn("_registered", F.lit(True))
    verdict = (
        F.when(F.col("_known").isNull(), "unknown_candidate")
        .when(F.col("_registered").isNull(), "unknown_voter")
        .when(moment != F.col("_first"), "repeat_vote")
        .otherwise("counted")
    )
    voters = firsts.join(registered, "voter_id", "left")
    return votes.join(voters, "voter_id", "left").select("voter_id", "candidate_id", "voting_time", verdict.alias("verdict"))


def official_result(verdicts: DataFrame, roster: DataFrame) -> DataFrame:
    """candidate_id, votes, share: counted votes of every roster candidate, 0 included."""
    counted = verdicts.where(F.col("verdict") == "counted").groupBy("candidate_id").agg(F.count(F.lit(1)).alias("_votes"))
    candidates = roster.select(F.col("id").alias("candidate_id")).distinct()
    result = candidates.join(counted, "candidate_id", "left").select("candidate_id", F.coalesce("_votes", F.lit(0)).alias("votes"))
    return result.withColumn("share", F.try_divide(F.col("votes").cast("double"), F.sum("votes").over(Window.partitionBy())))


def publish_certification(vote_log: DataFrame, register: DataFrame, roster: DataFrame, root: str) -> DataFrame:
    """Certify the votes and write three new tables below `root`; returns the verdicts as written.

    verdicts has every vote, rejected_votes those that don't count with the reason, and
    official_result the counted votes per candidate.
    """
    paths = {name: os.path.join(root, name) for name in ("verdicts", "rejected_votes", "official_result")}
    vote_verdicts(vote_log, register, roster).write.parquet(paths["verdicts"])
    verdicts = vote_log.sparkSession.read.parquet(paths["verdicts"])
    verdicts.where(F.col("verdict") != "counted").write.parquet(paths["rejected_votes"])
    official_result(verdicts, roster).write.parquet(paths["official_result"])
    return verdicts


def passes_of_the_lead(vote_log: DataFrame, block_seconds: int = STANDING_BLOCK_SECONDS) -> DataFrame:
    """Each voting time at which another candidate than the last leader has the most votes alone.

    Totals only grow.  So whoever leads alone at some time set the highest total so far when
    its last votes came in, and only times at which the highest total rises can change the
    lead.  Totals run on from block to block of time, and leaders are compared across the
    borders of blocks; no step orders all votes at once.
    """
    block = F.floor(F.unix_seconds("voting_time") / block_seconds)
    added = distinct_votes(vote_log).groupBy("voting_time", "candidate_id").agg(F.count(F.lit(1)).alias("_added"))
    standing = running_in_order(added, "candidate_id", "voting_time", block, "_added", "_total")
    moments = standing.groupBy("voting_time").agg(
        F.max("_total").alias("leader_votes"),
        F.max(F.struct("_total", "candidate_id"))["candidate_id"].alias("leader"),
        F.min(F.struct(-F.col("_total"), "candidate_id"))["candidate_id"].alias("_tied"),
        F.sum("_added").alias("_added"),
    ).withColumn("_all", F.lit(0))
    moments = running_in_order(moments, "_all", "voting_time", block, "_added", "total_votes")
    moments = running_in_order(moments, "_all", "voting_time", block, "leader_votes", "_highest", F.max, include_row=False)
    leads = moments.where((F.col("leader") == F.col("_tied")) & (F.col("leader_votes") > F.coalesce("_highest", F.lit(0))))
    leads = neighbour_in_order(leads, "_all", ["voting_time"], block, F.col("leader"), "previous_leader")
    changes = leads.where(~F.col("leader").eqNullSafe(F.col("previous_leader")))
    return changes.select(F.col("voting_time").alias("changed_at"), "leader", "leader_votes", "total_votes", "previous_leader")


def safe_release(verdicts: DataFrame, register: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Counted votes per place and candidate, in groups that don't give away anybody's vote.

    A group needs `smallest` votes for more than one candidate.  Cities that are too small
    are combined per state, then per country, then in all; what is still unsafe is left out.
    `level` is the number of columns given up; these are NULL.
    """
    checkpoint_root(verdicts.sparkSession)
    place = ["country", "state", "city"]
    homes = voter_profiles(register).select("voter_id", *[F.col(f"geo_{c}").alias(c) for c in place])
    counted = verdicts.where(F.col("verdict") == "counted").join(homes, "voter_id")
    rest = counted.groupBy(*place, "candidate_id").agg(F.count(F.lit(1)).alias("votes")).checkpoint()
    released = []
    for level in range(len(place) + 1):
        kept = place[:len(place) - level]
        group = Window.partitionBy(*kept)  # one row a candidate
        summed = rest.groupBy(*kept, "candidate_id").agg(F.sum("votes").alias("votes"))
        judged = summed.withColumn("_safe", (F.sum("votes").over(group) >= smallest) & (F.count(F.lit(1)).over(group) > 1))
        given_up = [F.lit(None).cast("string").alias(c) for c in place[len(kept):]]
        released.append(judged.where("_safe").select(F.lit(level).alias("level"), *kept, *given_up, "candidate_id", "votes"))
        rest = judged.where("not _safe").drop("_safe")
    out = released[0]
    for part in released[1:]:
        out = out.unionByName(part)
    return out


def unmatched_loads(register: DataFrame, vote_log: DataFrame) -> DataFrame:
    """Ids with another number of stored votes than of stored voter rows."""
    voters = register.select("id", F.lit(1).alias("_voter"), F.lit(0).alias("_vote"))
    votes = vote_log.select(F.col("voter_id").alias("id"), F.lit(0).alias("_voter"), F.lit(1).alias("_vote"))
    counts = voters.unionByName(votes).groupBy("id").agg(F.sum("_voter").alias("voter_rows"), F.sum("_vote").alias("vote_rows"))
    return counts.withColumn("difference", F.col("vote_rows") - F.col("voter_rows")).where(F.col("difference") != 0)


# Jobs of (spark, folder).


def vote_certification(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded vote with its verdict; publishes the official result and the rejected votes."""
    t = tables(spark, folder)
    return publish_certification(t.vote_log, t.voter_register, t.candidate_roster, new_work_dir(spark, "vote_certification"))


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every moment at which the lead in the overall count passed to another candidate."""
    return passes_of_the_lead(tables(spark, folder).vote_log)


def public_results_release(spark: SparkSession, folder: str) -> DataFrame:
    """The official result by place, with places of few votes combined; written to its own table."""
    t = tables(spark, folder)
    path = os.path.join(new_work_dir(spark, "public_results_release"), "release")
    safe_release(vote_verdicts(t.vote_log, t.voter_register, t.candidate_roster), t.voter_register).write.parquet(path)
    return spark.read.parquet(path)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose stored votes don't match their stored voter rows one to one."""
    t = tables(spark, folder)
    return unmatched_loads(t.voter_register, t.vote_log)
