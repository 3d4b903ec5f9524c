"""Approximate and sampled figures for the live dashboard.

Distinct counts come from HyperLogLog sketches, heavy hitters from a frequent-items
pass, quantiles from a mergeable quantile sketch and shares from a seeded sample;
each combines map-side, so none needs the full group-by an exact answer would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.functions.fields import utc_day, utc_hour
from ballotline.operators.people import explode_people, flatten_voters, eligible_voters
from ballotline.operators.votes import distinct_votes, voter_profiles
from ballotline.schemas import ENVELOPE_USED
from ballotline.session import checkpoint_root, tables

# log2 of the number of buckets of the HLL sketches: 12 gives about 1.6% relative
# standard error.  The sketches keep small sets as exact lists of 26-bit hashes, so
# the many small (day, state) groups are counted almost exactly and stay a few bytes
# each in the shuffle; only large groups grow to the full 2 KB array.
HLL_LG_K = 12
# Cities above this share of voter rows are looked for as heavy hitters.
HEAVY_HITTER_SUPPORT = 0.01
TOP_CITIES = 20
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7
QUANTILE_ACCURACY = 10_000


def _voter_rows(messages: DataFrame) -> DataFrame:
    people = explode_people(messages, ENVELOPE_USED, keep=["timestamp"])
    return eligible_voters(flatten_voters(people))


def distinct_voters_by_state(messages: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct voter ids per (UTC day, state), from one HLL sketch per group."""
    voters = _voter_rows(messages).where(F.col("id").isNotNull())
    per = voters.groupBy(utc_day(F.col("timestamp")).alias("day"), "state").agg(F.hll_sketch_agg("id", lg_k).alias("_sketch"))
    return per.select("day", "state", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_voters"))


def distinct_people_hourly(messages: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct person ids per hour, per day and overall.

    One sketch is built per hour; the daily and overall figures merge those hourly
    sketches rather than reading the people again.
    """
    people = explode_people(messages, ENVELOPE_USED, keep=["timestamp"])
    ids = people.select(utc_hour(F.col("timestamp")).alias("hour"), F.col("person.login.uuid").alias("uuid")).where(
        F.col("uuid").isNotNull()
    )
    checkpoint_root(messages.sparkSession)
    hourly = ids.groupBy("hour").agg(F.hll_sketch_agg("uuid", lg_k).alias("sketch")).checkpoint()
    daily = hourly.groupBy(F.date_trunc("day", "hour").alias("day")).agg(F.hll_union_agg("sketch").alias("sketch"))
    total = hourly.agg(F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_ids")
    return (
        hourly.select(F.lit("hour").alias("grain"), F.col("hour").alias("period_start"), estimate)
        .unionByName(daily.select(F.lit("day").alias("grain"), F.col("day").alias("period_start"), estimate))
        .unionByName(total.select(F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("period_start"), estimate))
    )


def heavy_hitter_cities(messages: DataFrame, support: float = HEAVY_HITTER_SUPPORT, top: int = TOP_CITIES) -> DataFrame:
    """Cities holding at least `support` of voter rows, with their row counts, most first.

    A frequent-items pass (Misra-Gries counters, at most 1/support of them) proposes
    candidates; a second pass counts rows keyed by candidate city or by "other", a
    group-by of at most 1/support + 1 groups that combines map-side.  The candidate list
    is the only thing brought to the driver, and its size is bounded by 1/support.
    """
    voters = _voter_rows(messages).where(F.col("city").isNotNull()).select("city")
    candidates = voters.stat.freqItems(["city"], support).first()[0] or []
    key = F.when(F.col("city").isin(*candidates), F.col("city")) if candidates else F.lit(None).cast("string")
    per = voters.groupBy(key.alias("city")).agg(F.count(F.lit(1)).alias("approx_rows"))
    with_total = per.withColumn("_n", F.sum("approx_rows").over(Window.partitionBy()))
    kept = with_total.where(F.col("city").isNotNull() & (F.col("approx_rows") >= F.lit(support) * F.col("_n")))
    ranked = kept.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("approx_rows"), "city")))
    return ranked.where(F.col("_r") <= top).drop("_r", "_n")


def sampled_shares(vote_log: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Vote share per candidate estimated from a seeded sample of distinct votes.

    A vote is kept when a hash of (seed, vote) falls below `fraction`: the same seed
    gives the same sample however the data is partitioned or ordered.
    """
    votes = distinct_votes(vote_log)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "voter_id", "candidate_id", "voting_time"), F.lit(1_000_000))
    sample = votes.where(bucket < F.lit(int(round(fraction * 1_000_000))))
    per = sample.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("sampled_votes"))
    return per.select(
        "candidate_id",
        "sampled_votes",
        (F.col("sampled_votes") / F.lit(fraction)).alias("est_votes"),
        F.try_divide(F.col("sampled_votes").cast("double"), F.sum("sampled_votes").over(Window.partitionBy())).alias("est_share"),
    )


def age_quartiles(vote_log: DataFrame, register: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate age quartiles and median of each candidate's voters (one age per vote)."""
    ages = distinct_votes(vote_log).join(voter_profiles(register).select("voter_id", "age"), "voter_id").where(
        F.col("age").isNotNull()
    )
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    per = ages.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("votes"), q.alias("_q"))
    return per.select(
        "candidate_id",
        "votes",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


# Jobs of (spark, folder).


def approx_distinct_voters_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct voters per state per day."""
    return distinct_voters_by_state(tables(spark, folder).voter_messages)


def approx_distinct_people_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per hour, merged into days and a total."""
    return distinct_people_hourly(tables(spark, folder).voter_messages)


def approx_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with the most voter rows, without a full group-by."""
    return heavy_hitter_cities(tables(spark, folder).voter_messages)


def sampled_vote_share(spark: SparkSession, folder: str) -> DataFrame:
    """Vote shares estimated from a seeded one-percent sample."""
    return sampled_shares(tables(spark, folder).vote_log)


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartiles of each candidate's voters."""
    t = tables(spark, folder)
    return age_quartiles(t.vote_log, t.voter_register)
