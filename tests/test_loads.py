"""Repeated loads, tables stored in several files, and inputs at the edges of the reports."""

import datetime as dt
import os
import tempfile

import pytest

from ballotline.plans import models, quality, reports, totals
from ballotline.plans.quality import quarantine_reasons
from ballotline.schemas import MESSAGE_SCHEMA, VOTES_SCHEMA
from ballotline.session import tables
from ballotline.sources.messages import kafka_options
from paths import data_dir


@pytest.fixture(scope="module")
def split_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("voter_messages", "vote_log", "candidate_roster"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_text_that_looks_like_an_empty_array_is_no_result(spark):
    values = [b'{"results": []}', b'{"results": "[]"}']
    rows = [(None, value, "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, value in enumerate(values)]
    got = {r.offset: r.reason for r in quarantine_reasons(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert got == {0: "empty_results", 1: "no_results"}


def test_association_of_very_many_votes(spark, monkeypatch):
    cells = [("18-29", "a", 4 * 10**9), ("18-29", "b", 4 * 10**9), ("30-44", "a", 4 * 10**9), ("30-44", "b", 4 * 10**9)]
    frame = spark.createDataFrame(cells, "band string, candidate_id string, votes long")
    monkeypatch.setattr(reports, "count_votes_by_age_band", lambda *_: frame)
    row = reports.age_band_association(None, None).first()
    assert row.chi_square == 0 and row.cramers_v == 0


def test_steady_votes_forecast_the_same(spark):
    # Made-up votes: 50 an hour over two days.
    start = dt.datetime(2026, 3, 2)
    rows = [(f"v{hour}-{i}", "c", start + dt.timedelta(hours=hour)) for hour in range(48) for i in range(50)]
    got = models.hourly_forecast(spark.createDataFrame(rows, VOTES_SCHEMA)).collect()
    assert len(got) == 24 and all(r.forecast_votes == pytest.approx(50) and r.high == pytest.approx(50, abs=1e-3) for r in got)


@pytest.mark.parametrize("report", [quality.hourly_quarantine_rate, quality.daily_voter_growth])
def test_reports_read_the_topic_once(spark, report):
    plan = report(tables(spark, data_dir("sf0.001")).voter_messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_lost_offsets_stop_the_stream():
    assert "failOnDataLoss" not in kafka_options("broker:9092", "topic")


@pytest.fixture(scope="module")
def empty_tables(spark):
    """A topic of which no record yields a voter, and an empty vote log."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("voter_messages", "vote_log", "candidate_roster", "vote_arrivals"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        if name != "candidate_roster":
            table = table.where("value = encode('[]', 'UTF-8')" if name == "voter_messages" else "false")
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
