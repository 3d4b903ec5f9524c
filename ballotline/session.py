"""Session helpers: UTC time, the shared work folder, and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Tables the service reads, each stored as `<name>.parquet` in one folder.
INPUT_TABLES = (
    "voter_messages",
    "poll_responses",
    "candidate_feed",
    "candidate_roster",
    "voter_register",
    "vote_log",
    "vote_arrivals",
)


def ensure_utc(spark: SparkSession) -> None:
    """All record times are UTC; day and hour boundaries are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Stream checkpoints and written tables go below it, so a lost executor or a restarted
    application finds them again.  When the setting is missing, a local-mode session
    (a developer machine or a test) gets a fresh private folder; a cluster session
    without the setting is an error, because a machine-local folder would not survive.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="ballotline-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().removeprefix("file:")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, below the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


@dataclass
class Tables:
    """The input tables of one folder, read lazily as DataFrames."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        ensure_utc(self.spark)
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.read(name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
