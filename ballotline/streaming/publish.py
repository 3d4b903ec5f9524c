"""Streams that move records without reshaping them: poller responses to the topic,
and the topic to a raw archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotline.functions.fields import utc_day
from ballotline.functions.payload import decode_payload
from ballotline.plans.quality import publishable_messages
from ballotline.session import new_work_dir
from ballotline.sources.messages import file_stream, kafka_publish_options
from ballotline.streaming.monitors import POLL_RESPONSES_SCHEMA, start_append, table_stream


def archive_rows(messages: DataFrame) -> DataFrame:
    """Every record as text, with its UTC day: partition, offset, timestamp, day, text."""
    return messages.select(
        "partition", "offset", "timestamp", utc_day(F.col("timestamp")).alias("day"), decode_payload("value").alias("text")
    )


def start_archive(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land records in Parquet partitioned by day; the checkpointed file sink commits each batch once."""
    return start_append(archive_rows(messages), path, checkpoint, available_now, partition_by=["day"])


def publish_to_kafka(responses: DataFrame, servers: str, topic: str) -> None:
    """Publish successful responses of a table to a Kafka topic in one batch write."""
    publishable_messages(responses).write.format("kafka").options(**kafka_publish_options(servers, topic)).save()


def start_publish_to_kafka(responses: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish successful responses to a Kafka topic (at least once: an unfinished batch is resent)."""
    return (
        publishable_messages(responses)
        .writeStream.format("kafka")
        .options(**kafka_publish_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def raw_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record of the topic, decoded, in a day-partitioned archive; read back."""
    work = new_work_dir(spark, "raw_message_archive")
    path = os.path.join(work, "archive")
    start_archive(file_stream(spark, folder, table="voter_messages"), path, os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(path).select("partition", "offset", "timestamp", "day", "text")


def stream_poll_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """New successful poller responses published to a topic folder as they land; read back."""
    work = new_work_dir(spark, "stream_poll_to_topic")
    path = os.path.join(work, "topic")
    responses = table_stream(spark, folder, "poll_responses", POLL_RESPONSES_SCHEMA)
    start_append(publishable_messages(responses), path, os.path.join(work, "checkpoint")).awaitTermination()
    return spark.read.parquet(path).select("key", "value")
