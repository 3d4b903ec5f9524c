"""Who the eligible voters arriving on the topic are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.functions.fields import age_band, normalised_gender
from ballotline.operators.people import voter_rows
from ballotline.session import tables


def age_pyramid(messages: DataFrame) -> DataFrame:
    """Voter rows and distinct voter ids per (age band, gender), gender trimmed and lower-cased."""
    voters = voter_rows(messages, keep=[])
    return voters.groupBy(age_band(F.col("age")).alias("band"), normalised_gender(F.col("gender")).alias("gender")).agg(
        F.count(F.lit(1)).alias("voter_rows"), F.countDistinct("id").alias("distinct_ids")
    )


def voter_age_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible voters of the topic by ten-year age band and gender."""
    return age_pyramid(tables(spark, folder).voter_messages)
