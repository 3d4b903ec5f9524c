"""Candidate seeding rules and vote derivation."""

import json
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from ballotline.operators.candidates import added_candidates, candidate_shortfall, feed_reasons, seeded_candidates
from ballotline.operators.votes import NoCandidatesError, assign_candidate, candidate_for, numbered_candidates
from ballotline.plans.ingest import bootstrap, run_batch_ingest, seed_candidates
from ballotline.schemas import CANDIDATES_SCHEMA
from ballotline.session import new_work_dir, tables
from ballotline.sources.tables import append_candidates
from paths import data_dir
from test_people import envelope, person


def feed_frame(spark, bodies):
    rows = [(i + 1, None, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, status int, body string")


def roster_frame(spark, ids):
    rows = [(i, "F", "L", "F L", None, None, 40, None, None, None, None, None, None, None, None) for i in ids]
    return spark.createDataFrame(rows, CANDIDATES_SCHEMA)


@pytest.mark.parametrize("existing,added", [(0, 3), (1, 2), (2, 1), (3, 0), (4, 0)])
def test_top_up_to_three(spark, existing, added):
    # Made-up feed people, all eligible.
    feed = feed_frame(spark, [(200, envelope(person(uuid=f"c{i}", age=40))) for i in range(6)])
    roster = roster_frame(spark, [f"r{i}" for i in range(existing)])
    assert candidate_shortfall(roster).first()["shortfall"] == 3 - min(existing, 3)
    got = added_candidates(feed, roster).collect()
    assert [r.id for r in got] == [f"c{i}" for i in range(added)]
    assert seeded_candidates(feed, roster).count() == existing + added


def test_feed_reasons_in_check_order(spark):
    two = envelope(person(uuid="two1", age=40), person(uuid="two2", age=40))
    no_id = person(uuid=None, age=40)
    text_age = person(uuid="t", age=40)
    text_age["dob"]["age"] = "40"
    bodies = [
        (503, "<html>503</html>"),
        (None, None),
        (200, '{"results": [{"gender"'),
        (200, json.dumps({"results": []})),
        (200, json.dumps({"results": [None]})),
        (200, envelope(no_id)),
        (200, envelope(text_age)),
        (200, envelope(person(uuid="young", age=21))),
        (200, envelope(person(uuid="r1", age=50))),
        (200, envelope(person(uuid="ok", age=22))),
        (200, envelope(person(uuid="ok", age=22))),
        (200, two),
        (200, "[" + envelope(person(uuid="arr", age=40)) + "]"),
    ]
    got = [r.reason for r in feed_reasons(feed_frame(spark, bodies), roster_frame(spark, ["r1"])).orderBy("seq").collect()]
    assert got == [
        "http_status",
        "http_status",
        "unparsable",
        "no_person",
        "no_person",
        "missing_id_or_name",
        "bad_age",
        "under_22",
        "already_candidate",
        "eligible",
        "repeat",
        "eligible",
        "unparsable",
    ]


def test_candidate_columns(spark):
    p = person(uuid="c", age=22)
    p["dob"]["date"] = "1990-03-04T23:30:00.1Z"
    feed = feed_frame(spark, [(200, envelope(p))])
    row = added_candidates(feed, roster_frame(spark, [])).first()
    assert row.date_of_birth == "1990-03-04"
    assert row.street == "12 Elm Road"
    assert row.picture_url == "https://example.com/a.jpg"
    assert row.full_name == "Ann Lee"


@pytest.mark.parametrize("text,date", [
    ("1990-03-04T23:30:00.123456Z", "1990-03-04"),
    ("1990-03-04T23:30:00Z", None),
    ("1990-02-30T10:00:00.000Z", None),
    ("junk", None),
])
def test_birth_date_forms(spark, text, date):
    from ballotline.functions.fields import birth_date

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.createDataFrame([(text,)], "t string").select(birth_date(F.col("t")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == date


def test_seeding_twice_equals_once(spark):
    t = tables(spark, data_dir("sf0.01"))
    path = os.path.join(new_work_dir(spark, "test-seed"), "candidates")
    append_candidates(t.candidate_roster, path)
    once = sorted(seed_candidates(spark, path, t.candidate_feed).collect())
    twice = sorted(seed_candidates(spark, path, t.candidate_feed).collect())
    assert once == twice and len(once) == 3


def test_bootstrap_creates_tables_and_is_repeatable(spark):
    t = tables(spark, data_dir("sf0.01"))
    warehouse = os.path.join(new_work_dir(spark, "test-bootstrap"), "warehouse")
    db = f"voting_{uuid.uuid4().hex[:8]}"
    first = sorted(bootstrap(spark, warehouse, t.candidate_feed, db).collect())
    second = sorted(bootstrap(spark, warehouse, t.candidate_feed, db).collect())
    assert first == second and len(first) == 3
    names = {r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()}
    assert names == {"candidates", "voters", "votes"}


def test_assignment_hash_matches_sql_expression(spark):
    con = duckdb.connect()
    keys = list(range(490000, 490050))
    want = {k: con.execute(f"SELECT CAST(concat('0x', substr(md5(concat('42:', {k})), 1, 8)) AS BIGINT)").fetchone()[0] % 3 for k in keys}
    from ballotline.functions.fields import assignment_hash

    df = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", F.pmod(assignment_hash(F.col("k")), F.lit(3)).alias("s"))
    assert {r.k: r.s for r in df.collect()} == want


def test_one_candidate_per_batch_and_ids_in_byte_order(spark):
    roster = roster_frame(spark, ["b", "a", "B", "a"])
    assert [r.candidate_id for r in numbered_candidates(roster).orderBy("slot").collect()] == ["B", "a", "b"]
    rows = spark.range(300).select((F.col("id") % 7).alias("batch_id"), F.col("id").cast("string").alias("id"))
    got = assign_candidate(rows, roster, F.col("batch_id")).groupBy("batch_id").agg(F.countDistinct("candidate_id").alias("n"))
    assert {r.n for r in got.collect()} == {1}
    assert assign_candidate(rows, roster, F.col("batch_id")).count() == 300


def test_no_candidates_fails_before_writing(spark):
    t = tables(spark, data_dir("sf0.001"))
    work = new_work_dir(spark, "test-nocand")
    with pytest.raises(NoCandidatesError):
        run_batch_ingest(t.voter_messages, roster_frame(spark, []), os.path.join(work, "voters"), os.path.join(work, "votes"), run="first")
    assert not os.path.exists(os.path.join(work, "voters"))


def test_batch_ingest_votes_match_sql(spark):
    folder = data_dir("sf0.01")
    t = tables(spark, folder)
    work = new_work_dir(spark, "test-ingest")
    run_batch_ingest(t.voter_messages, t.candidate_roster, os.path.join(work, "voters"), os.path.join(work, "votes"), run="first")
    votes = spark.read.parquet(os.path.join(work, "votes"), run="first")
    voters = spark.read.parquet(os.path.join(work, "voters"))
    assert votes.count() == voters.count()
    per_batch = votes.groupBy("batch_id").agg(F.countDistinct("candidate_id").alias("c"), F.countDistinct("voting_time").alias("t"))
    assert per_batch.where("c != 1 or t != 1").count() == 0
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW candidate_roster AS SELECT * FROM read_parquet('{folder}/candidate_roster.parquet')")
    ids = [r[0] for r in con.execute("SELECT DISTINCT id FROM candidate_roster ORDER BY id").fetchall()]
    for r in votes.select("batch_id", "candidate_id", "voting_time").distinct().collect():
        h = con.execute(f"SELECT CAST(concat('0x', substr(md5(concat('42:', {r.batch_id})), 1, 8)) AS BIGINT)").fetchone()[0]
        assert r.candidate_id == ids[h % len(ids)]
        assert r.voting_time.timestamp() == (r.batch_id + 1) * 3600
    # Rerunning the load rewrites each batch: every table keeps its rows once.
    before = sorted(votes.collect())
    run_batch_ingest(t.voter_messages, t.candidate_roster, os.path.join(work, "voters"), os.path.join(work, "votes"), run="first")
    assert sorted(spark.read.parquet(os.path.join(work, "votes"), run="first").collect()) == before


def test_assignment_plan_broadcasts_candidates(spark):
    t = tables(spark, data_dir("sf0.01"))
    from ballotline.plans.ingest import hourly_votes, hourly_voter_rows

    votes = hourly_votes(hourly_voter_rows(t.voter_messages, "r"), t.candidate_roster)
    plan = votes._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1


def test_top_up_returns_fewer_when_the_feed_runs_out(spark):
    # A made-up feed with one eligible person and one too young.
    feed = feed_frame(spark, [(200, envelope(person(uuid="old", age=40))), (200, envelope(person(uuid="young", age=20)))])
    got = [r.id for r in added_candidates(feed, roster_frame(spark, [])).collect()]
    assert got == ["old"]


def test_voter_key_gives_each_voter_its_own_candidate(spark):
    roster = roster_frame(spark, ["a", "b", "c"])
    rows = spark.range(600).select(F.lit(1).alias("batch_id"), F.col("id").cast("string").alias("id"))
    per_batch = assign_candidate(rows, roster, F.col("batch_id")).select("candidate_id").distinct().count()
    per_voter = assign_candidate(rows, roster, F.col("id")).select("candidate_id").distinct().count()
    assert per_batch == 1 and per_voter == 3


def test_candidate_of_one_key_is_that_of_its_rows(spark):
    roster = roster_frame(spark, ["c3", "c1", "c2", "c1"])
    rows = assign_candidate(spark.range(12), roster, F.col("id")).collect()
    assert {r.id: r.candidate_id for r in rows} == {key: candidate_for(roster, key, 42, 3) for key in range(12)}
