"""Learned and fitted figures: gender from first names, regional clusters, turnout forecast.

All three train with Spark ML or grouped aggregates on the executors; the driver only
holds the fitted model's parameters.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.functions.fields import utc_hour
from ballotline.operators.people import explode_people
from ballotline.operators.votes import distinct_votes
from ballotline.schemas import ENVELOPE_PEOPLE
from ballotline.session import new_work_dir, tables

log = logging.getLogger(__name__)

GENDER_LABELS = ("female", "male")
TRAIN_SHARE = 0.8
SPLIT_SEED = 11
NAME_FEATURES = 1 << 18
CLUSTERS = 8
CLUSTER_SEED = 3
DAY_WEIGHT = 0.8  # of a day in the forecast, against the day after it


def _bucket(seed: int, *cols: str) -> Column:
    """A reproducible value in [0, 1) per row, whatever the partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000)) / F.lit(1_000_000.0)


def name_tokens(name: Column) -> Column:
    """Tokens of a first name: the whole name, its prefixes of 1 to 3 and suffixes of 1 to 4 characters."""
    parts = [F.concat(F.lit("w:"), name)]
    for n in (1, 2, 3):
        parts.append(F.concat(F.lit(f"p{n}:"), F.substring(name, 1, n)))
    for n in (1, 2, 3, 4):
        parts.append(F.concat(F.lit(f"s{n}:"), F.substring(name, -n, n)))
    return F.array(*parts)


def labelled_people(messages: DataFrame) -> DataFrame:
    """Every person with record keys, trimmed first name and a valid gender label or NULL."""
    people = explode_people(messages, ENVELOPE_PEOPLE, keep=["partition", "offset"])
    label = F.lower(F.trim(F.col("person.gender")))
    return people.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.trim(F.col("person.name.first")).alias("first_name"),
        F.when(label.isin(*GENDER_LABELS), label).alias("label"),
    )


def gender_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NAME_FEATURES, binary=True),
            LogisticRegression(featuresCol="features", labelCol="y", regParam=1e-4, maxIter=100),
        ]
    )


def train_gender_model(people: DataFrame, seed: int = SPLIT_SEED) -> tuple[PipelineModel, dict]:
    """Fit on a seeded share of labelled people; report accuracy on the rest."""
    labelled = people.where(F.col("label").isNotNull() & F.col("first_name").isNotNull()).withColumn(
        "tokens", name_tokens(F.col("first_name"))
    )
    split = _bucket(seed, "partition", "offset", "position")
    train = labelled.where(split < TRAIN_SHARE)
    held = labelled.where(split >= TRAIN_SHARE)
    model = gender_pipeline().fit(train)
    scored = model.transform(held)
    summary = scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == "female").cast("double")).alias("female_rate"),
    ).first()
    female_rate = summary["female_rate"] or 0.0
    metrics = {
        "held_out": summary["held_out"],
        "accuracy": summary["accuracy"],
        "majority_rate": max(female_rate, 1 - female_rate),
    }
    log.info("gender model: %s", metrics)
    return model, metrics


def impute_gender(model: PipelineModel, people: DataFrame) -> DataFrame:
    """Predicted gender and probability of 'female' for people without a valid label."""
    unlabelled = people.where(F.col("label").isNull() & F.col("first_name").isNotNull()).withColumn(
        "tokens", name_tokens(F.col("first_name"))
    )
    scored = model.transform(unlabelled)
    # StringIndexer with alphabetical order maps 'female' to 0 and 'male' to 1.
    p_female = vector_to_array("probability")[0]
    return scored.select(
        "partition",
        "offset",
        "position",
        "first_name",
        F.when(p_female >= 0.5, "female").otherwise("male").alias("predicted"),
        p_female.alias("probability"),
    )


def load_gender_model(path: str) -> PipelineModel:
    """A gender model saved by `gender_imputation`, for reuse."""
    return PipelineModel.load(path)


def impute_gender_stream(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Predictions for people without a valid gender label, on a record stream as it arrives.

    The fitted pipeline is stateless, so the same transform that scores a table scores
    each micro-batch of a stream.
    """
    return impute_gender(model, labelled_people(messages))


def coordinate_vectors(messages: DataFrame) -> DataFrame:
    """Voter rows with coordinates, as points on the unit sphere (no wrap at 180 degrees)."""
    people = explode_people(messages, ENVELOPE_PEOPLE, keep=["partition", "offset"])
    rows = people.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.col("person.login.uuid").alias("id"),
        F.col("person.dob.age").alias("age"),
        F.col("person.location.coordinates.latitude").try_cast("double").alias("latitude"),
        F.col("person.location.coordinates.longitude").try_cast("double").alias("longitude"),
    ).where((F.col("age") > 18) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.select(
        "*",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def region_clusters(messages: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Each voter row with coordinates assigned to one of k regional clusters, with its centre."""
    points = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(coordinate_vectors(messages))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    centres = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = messages.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double")
    centre_df = centre_df.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_longitude"),
    )
    assigned = model.transform(points).withColumn("cluster", F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        "partition", "offset", "position", "id", "latitude", "longitude", "cluster", "centre_latitude", "centre_longitude"
    )


def hourly_forecast(vote_log: DataFrame, day_weight: float = DAY_WEIGHT) -> DataFrame:
    """Votes for each of the 24 hours after the history, from the same hour of all its days.

    A day counts `day_weight` times as much as the one after it.  Columns: hour,
    forecast_votes (mean), low and high (mean -/+ 2 sd, low at least 0), days_used.  The
    history runs from its first vote to its last; hours in between without votes count as
    0.  Hours of the day that a shorter history lacks are left out.
    """
    per_hour = distinct_votes(vote_log).groupBy(utc_hour(F.col("voting_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    ends = per_hour.agg(F.min("hour").alias("_first"), F.max("hour").alias("_end"))
    span = ends.select("_end", F.explode(F.sequence("_first", "_end", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    days_ago = F.floor((F.unix_timestamp("_end") - F.unix_timestamp("hour")) / 86400)
    history = span.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("votes", F.lit(0)).alias("votes"), F.pow(F.lit(day_weight), days_ago).alias("_weight")
    )
    mean = F.sum(F.col("_weight") * F.col("votes")) / F.sum("_weight")
    mean_square = F.sum(F.col("_weight") * F.col("votes") * F.col("votes")) / F.sum("_weight")
    profile = history.groupBy(F.hour("hour").alias("hod")).agg(
        mean.alias("forecast_votes"),
        F.sqrt(F.greatest(F.lit(0.0), mean_square - mean * mean)).alias("_sd"),
        F.max("hour").alias("_last"),
        F.count(F.lit(1)).alias("days_used"),
    )
    return profile.select(
        (F.date_trunc("day", "_last") + F.expr("INTERVAL 1 DAY") + F.make_interval(hours=F.col("hod"))).alias("hour"),
        "forecast_votes",
        F.greatest(F.lit(0.0), F.col("forecast_votes") - 2 * F.col("_sd")).alias("low"),
        (F.col("forecast_votes") + 2 * F.col("_sd")).alias("high"),
        "days_used",
    )


def forecast_backtest(vote_log: DataFrame, day_weight: float = DAY_WEIGHT) -> DataFrame:
    """Forecast the last whole day of the history from the days before it and score it.

    One row: mae (mean absolute error over the day's 24 hours), naive_mae (the error of
    repeating the previous day), zero_mae (the error of forecasting no votes), hours.
    """
    per_hour = distinct_votes(vote_log).groupBy(utc_hour(F.col("voting_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    last_day = per_hour.agg(F.date_trunc("day", F.max("hour")).alias("_d")).select(F.col("_d") - F.expr("INTERVAL 1 DAY"))
    cut = last_day.first()[0]
    history = vote_log.where(F.col("voting_time") < F.lit(cut))
    forecast = hourly_forecast(history, day_weight).select("hour", "forecast_votes")
    actual = per_hour.where((F.col("hour") >= F.lit(cut)) & (F.col("hour") < F.lit(cut) + F.expr("INTERVAL 1 DAY")))
    previous = per_hour.select((F.col("hour") + F.expr("INTERVAL 1 DAY")).alias("hour"), F.col("votes").alias("_prev"))
    scored = forecast.join(actual, "hour", "left").join(previous, "hour", "left").select(
        F.coalesce("votes", F.lit(0)).alias("votes"), "forecast_votes", F.coalesce("_prev", F.lit(0)).alias("_prev")
    )
    return scored.agg(
        F.avg(F.abs(F.col("votes") - F.col("forecast_votes"))).alias("mae"),
        F.avg(F.abs(F.col("votes") - F.col("_prev"))).alias("naive_mae"),
        F.avg(F.col("votes").cast("double")).alias("zero_mae"),
        F.count(F.lit(1)).alias("hours"),
    )


# Jobs of (spark, folder).


def gender_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in gender from first names; saves the model and its held-out accuracy."""
    people = labelled_people(tables(spark, folder).voter_messages).cache()
    model, metrics = train_gender_model(people)
    people.unpersist()  # only the training reads it more than once
    work = new_work_dir(spark, "gender_imputation")
    model.save(os.path.join(work, "model"))
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.json(os.path.join(work, "metrics"))
    return impute_gender(model, people)


def voter_region_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Voters grouped into regional clusters by their coordinates."""
    return region_clusters(tables(spark, folder).voter_messages)


def turnout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vote counts forecast for the next day."""
    return hourly_forecast(tables(spark, folder).vote_log)
