"""The ingest steps run alone over the tables, checked against the plain-Python reading."""

import datetime as dt

import pytest

import plain_people as ref
from ballotline.plans import steps
from ballotline.schemas import MESSAGE_SCHEMA
from paths import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_steps_count_people(spark, folder):
    path = data_dir(folder)
    records = ref.records(path)
    people = sum(len(ref.people(v) or []) for *_, v in records)
    assert steps.exploded_results(spark, path).count() == people
    parsed = steps.parsed_envelopes(spark, path)
    assert parsed.count() == len(records)
    with_results = {(r.partition, r.offset): len(r.results) for r in steps.envelope_results(spark, path).where("results is not null").collect()}
    want = {(p, o): len(ref.people(v)) for p, o, _, v in records if ref.people(v) is not None}
    assert with_results == want


def test_envelopes_in_full(spark, tmp_path):
    # Made-up records: mistyped leaves, a cut inside info, text that is no object.
    values = [
        b'{"results":[],"info":{"seed":"s","results":"1","page":2,"version":1.4}}', b'{"results":[{"nat":"GB"}],"info":{"page":', b'{"info":[1]}', b"{}", b"[1]", b"", None,
    ]
    rows = [(None, value, "t", 0, n, dt.datetime(2026, 3, 2), 0) for n, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "voter_messages.parquet"))
    envelopes = steps.parsed_envelopes(spark, str(tmp_path))
    got = {r.offset: r.envelope and (r.envelope.results, r.envelope.info and tuple(r.envelope.info)) for r in envelopes.collect()}
    assert got == {0: ([], ("s", None, 2, "1.4")), 1: None, 2: (None, None), 3: (None, None), 4: None, 5: None, 6: None}
    for frame in (envelopes, steps.envelope_results(spark, str(tmp_path))):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_steps(spark, folder):
    import duckdb

    path = data_dir(folder)
    feed = duckdb.connect().execute(f"SELECT seq, status, body FROM read_parquet('{path}/candidate_feed.parquet')").fetchall()
    first = {}
    for seq, status, body in feed:
        if status == 200 and body is not None:
            found = ref.people(body.encode("utf-8"))
            if found and found[0] is not None:
                first[seq] = found[0]
    got = {r.seq for r in steps.first_results(spark, path).collect()}
    assert got == set(first)
    eligible = {r.seq for r in steps.eligible_feed_candidates(spark, path).collect()}
    assert eligible == {s for s, p in first.items() if (ref.int_leaf(p, "dob", "age") or 0) >= 22}


def test_batch_timestamps(spark):
    rows = steps.hourly_batches(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.voting_time.replace(tzinfo=dt.timezone.utc).timestamp() == (r.batch_id + 1) * 3600
        assert r.clock.microsecond == 0
