"""The message topic as a stream or a table.

On a cluster the topic is Kafka.  Offline, a folder of Parquet files with the Kafka
source's columns stands in for it; both give the same frame, so one transform serves.
"""

from __future__ import annotations


import os

from pyspark.sql import DataFrame, SparkSession

from ballotline.schemas import MESSAGE_SCHEMA
from ballotline.session import ensure_utc


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for one topic, read from its earliest offset on first start.

    `max_offsets_per_trigger` caps the records of one micro-batch (a backlog is read
    in steps rather than in one huge batch); `min_partitions` splits topic partitions
    over more tasks when the topic has fewer partitions than the cluster has cores.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        options["minPartitions"] = str(min_partitions)
    return options


def kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a topic as a streaming frame (needs the Kafka connector on the classpath)."""
    ensure_utc(spark)
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kwargs)).load()


def kafka_publish_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def table_pattern(folder: str, table: str) -> str:
    """A path that streams read both for a single file and for a folder of part files.

    Streams refuse the plain path of a single file but accept a pattern that only it matches.
    """
    return os.path.join(folder, f"{table}.parque[t]")


def file_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """A folder of Parquet record files read as a stream with the declared record schema.

    Files already processed are remembered in the checkpoint and skipped after a
    restart; new files are picked up as they land.  With `table`, streams that table of
    the folder, whether it is stored as one file or as a folder of part files.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_pattern(folder, table) if table else folder)

