"""Source options, the opt-in non-null check and the shared work folder."""

import pytest

from ballotline.session import checkpoint_root, new_work_dir
from ballotline.sources.messages import kafka_options
from ballotline.sources.tables import NullKeyError, check_required
from ballotline.schemas import VOTERS_SCHEMA


def test_kafka_options_read_from_earliest_with_caps():
    opts = kafka_options("broker:9092", "people.voters.v1", max_offsets_per_trigger=5000, min_partitions=64)
    assert opts["subscribe"] == "people.voters.v1"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000"
    assert opts["minPartitions"] == "64"
    assert "maxOffsetsPerTrigger" not in kafka_options("b", "t")


def test_required_columns_check(spark):
    good = spark.createDataFrame([("a", "F", "L") + (None,) * 11], VOTERS_SCHEMA)
    check_required(good)
    bad = spark.createDataFrame([("a", None, "L") + (None,) * 11], VOTERS_SCHEMA)
    with pytest.raises(NullKeyError):
        check_required(bad)


def test_work_dirs_sit_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_command_line_writes_a_job_result(spark):
    import os

    from ballotline.__main__ import main
    from paths import data_dir

    out = os.path.join(new_work_dir(spark, "test-cli"), "votes_per_candidate")
    main(["plans.reports:votes_per_candidate", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["candidate_id", "full_name", "votes", "voters", "share", "known"]
    assert written.count() >= 1


def test_with_settings_applies_every_setting():
    from ballotline.settings import SCALE_SETTINGS, with_settings

    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    assert with_settings(Recorder()).seen == SCALE_SETTINGS
    assert SCALE_SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"
