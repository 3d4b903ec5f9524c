"""Votes: derive them from voter rows, and prepare the stored vote log for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline.functions.fields import age_band, assignment_hash, normalised_gender

DEFAULT_SEED = 42


class NoCandidatesError(RuntimeError):
    """Raised before anything is written when there is no candidate to vote for."""


def numbered_candidates(candidates: DataFrame) -> DataFrame:
    """Distinct non-null candidate ids numbered from 0 in ascending byte order.

    Columns: slot, candidate_id.  The candidates table is a small dimension (kept at a
    handful of rows by seeding), so ranking it in one window is cheap.
    """
    ids = candidates.where(F.col("id").isNotNull()).select(F.col("id").alias("candidate_id")).distinct()
    return ids.select(
        (F.row_number().over(Window.orderBy("candidate_id")) - 1).cast("bigint").alias("slot"),
        "candidate_id",
    )


def candidate_count(candidates: DataFrame) -> int:
    return candidates.where(F.col("id").isNotNull()).select("id").distinct().count()


def assign_candidate(
    rows: DataFrame,
    candidates: DataFrame,
    key: Column,
    seed: int = DEFAULT_SEED,
    n: int | None = None,
) -> DataFrame:
    """Add `candidate_id`: the candidate numbered hash(seed, key) mod n.

    With the batch id as key every row of a batch gets the same candidate; with the
    voter id as key each voter gets its own.  Fails before any work is written when
    there is no candidate.
    """
    n = candidate_count(candidates) if n is None else n
    if n == 0:
        raise NoCandidatesError("the candidates table holds no candidate")
    numbered = numbered_candidates(candidates)
    slotted = rows.withColumn("_slot", F.pmod(assignment_hash(key, seed), F.lit(n)))
    return slotted.join(numbered, slotted["_slot"] == numbered["slot"], "inner").drop("_slot", "slot")


def candidate_for(candidates: DataFrame, key: int, seed: int, n: int) -> str:
    """The candidate that `assign_candidate` gives to every row with this key, out of `n`."""
    slot = F.pmod(assignment_hash(F.lit(key).cast("bigint"), seed), F.lit(n))
    return numbered_candidates(candidates).where(F.col("slot") == slot).first()["candidate_id"]


def derive_votes(voters: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One vote per voter row: voter id, the row's candidate and vote time."""
    extra = extra or []
    return voters.select(F.col("id").alias("voter_id"), "candidate_id", "voting_time", *extra)


def distinct_votes(vote_log: DataFrame) -> DataFrame:
    """A vote is a distinct (voter_id, candidate_id, voting_time); replayed rows count once."""
    return vote_log.select("voter_id", "candidate_id", "voting_time").distinct()


def votes_per_voter_candidate(vote_log: DataFrame) -> DataFrame:
    """Distinct votes pre-aggregated to (voter_id, candidate_id, votes).

    Aggregating before any join keeps a voter with very many votes from becoming one
    hot join key: it is a handful of rows by the time it meets the register.
    """
    return distinct_votes(vote_log).groupBy("voter_id", "candidate_id").agg(F.count(F.lit(1)).alias("votes"))


def voter_profiles(register: DataFrame) -> DataFrame:
    """One row per registered id with the attributes the vote reports use.

    A voter stored several times gets: the least non-null state and city (byte order),
    the least non-null gender after trimming and lower-casing, the largest non-null age,
    and the least (country, state, city) triple with nulls last.
    """
    geo = F.struct(
        F.col("country").isNull().alias("c_null"),
        F.col("country").alias("country"),
        F.col("state").isNull().alias("s_null"),
        F.col("state").alias("state"),
        F.col("city").isNull().alias("t_null"),
        F.col("city").alias("city"),
    )
    return register.groupBy(F.col("id").alias("voter_id")).agg(
        F.min("state").alias("state"),
        F.min("city").alias("city"),
        F.min(normalised_gender(F.col("gender"))).alias("gender"),
        F.max("age").alias("age"),
        F.min(geo).alias("_geo"),
    ).select(
        "voter_id",
        "state",
        "city",
        "gender",
        "age",
        age_band(F.col("age")).alias("band"),
        F.col("_geo.country").alias("geo_country"),
        F.col("_geo.state").alias("geo_state"),
        F.col("_geo.city").alias("geo_city"),
    )


def votes_with_profile(vote_log: DataFrame, register: DataFrame) -> DataFrame:
    """(voter_id, candidate_id, votes) joined with the voter's profile; NULL profile if unregistered."""
    return votes_per_voter_candidate(vote_log).join(voter_profiles(register), "voter_id", "left")
