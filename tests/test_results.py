"""Official results, lead changes, addresses at the vote and stored totals on small made-up tables."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotline.plans import registry, results, totals
from ballotline.schemas import MESSAGE_SCHEMA, VOTER_COLUMNS, VOTERS_SCHEMA, VOTES_SCHEMA
from ballotline.session import new_work_dir, tables
from paths import data_dir

START = dt.datetime(2026, 3, 2)
at = lambda seconds: START + dt.timedelta(seconds=seconds)


def voters(spark, rows):
    """Register rows from (id, fields) pairs."""
    return spark.createDataFrame([tuple({"id": i, **fields}.get(c) for c in VOTER_COLUMNS) for i, fields in rows], VOTERS_SCHEMA)


def candidates(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def test_verdicts_and_published_tables(spark, tmp_path):
    votes = [
        ("ann", "x", at(5)), ("ann", "a", at(9)), ("ann", "b", at(9)), ("ann", "b", at(20)), ("ann", "a", at(9)),  # the first has no such candidate
        ("bob", "b", at(1)), ("bob", "b", at(1)), ("Bob", "b", at(1)), ("eve", "x", at(2)), ("cid", "c", at(3)),
    ]
    register = voters(spark, [("ann", {}), ("ann", {}), ("bob", {}), ("cid", {})])
    roster = candidates(spark, "a", "b", "b", "d", "c")
    got = results.publish_certification(spark.createDataFrame(votes, VOTES_SCHEMA), register, roster, str(tmp_path / "out"))
    want = Counter({
        ("ann", "x", at(5), "unknown_candidate"): 1, ("ann", "a", at(9), "counted"): 1, ("ann", "b", at(9), "repeat_vote"): 1,
        ("ann", "b", at(20), "repeat_vote"): 1, ("bob", "b", at(1), "counted"): 1, ("Bob", "b", at(1), "unknown_voter"): 1,
        ("eve", "x", at(2), "unknown_candidate"): 1, ("cid", "c", at(3), "counted"): 1,
    })
    assert Counter(map(tuple, got.collect())) == want
    rejected = spark.read.parquet(str(tmp_path / "out/rejected_votes"))
    assert Counter(map(tuple, rejected.collect())) == Counter(row for row in want if row[3] != "counted")
    result = {r.candidate_id: (r.votes, r.share) for r in spark.read.parquet(str(tmp_path / "out/official_result")).collect()}
    assert result == {c: (n, pytest.approx(n / 3)) for c, n in {"a": 1, "b": 1, "c": 1, "d": 0}.items()}


def plain_lead_changes(votes):
    found, last = [], None
    for moment in sorted({v[2] for v in votes}):
        standing = Counter(v[1] for v in set(votes) if v[2] <= moment).most_common()
        if len(standing) > 1 and standing[0][1] == standing[1][1]:
            continue
        if standing[0][0] != last:
            found.append((moment, *standing[0], sum(n for _, n in standing), last))
            last = standing[0][0]
    return found


@pytest.mark.parametrize("seed", [0, 27, 35])
def test_lead_changes_by_brute_force(spark, seed):
    draw = random.Random(seed)
    votes = [(f"v{draw.randrange(40)}", draw.choice("abc"), at(draw.randrange(120))) for _ in range(90)]
    got = results.passes_of_the_lead(spark.createDataFrame(votes, VOTES_SCHEMA), block_seconds=7).orderBy("changed_at").collect()
    assert len(got) > 4 and list(map(tuple, got)) == plain_lead_changes(votes)


def test_regained_lead_after_a_tie_is_no_change(spark):
    votes = [("1", "a", at(1)), ("2", "b", at(2)), ("3", "a", at(90)), ("4", "b", at(91)), ("5", "b", at(200))]
    got = results.passes_of_the_lead(spark.createDataFrame(votes, VOTES_SCHEMA), block_seconds=60).orderBy("changed_at").collect()
    assert list(map(tuple, got)) == [(at(1), "a", 1, 1, None), (at(200), "b", 3, 5, "a")]


def test_unmatched_loads(spark):
    register = voters(spark, [("both", {}), ("both", {}), ("no vote", {}), ("less", {}), ("less", {})])
    log = spark.createDataFrame([(i, "a", at(0)) for i in ("both", "both", "no voter", "No vote", "less")], VOTES_SCHEMA)
    got = {tuple(r) for r in results.unmatched_loads(register, log).collect()}
    assert got == {("no vote", 1, 0, -1), ("no voter", 0, 1, 1), ("No vote", 0, 1, 1), ("less", 2, 1, -1)}


def test_small_places_are_combined(spark):
    # Ten votes for two candidates are safe; nine votes, or any number for one candidate, are not.
    homes = {"safe": ("A", "s", "big", "ab" * 5), "few": ("A", "s", "small", "ab" * 4 + "a"), "one-sided": ("A", "t", "sure", "a" * 30), "rest": ("B", None, None, "b" * 3)}
    people = [(f"{name}{n}", place, choice) for name, (*place, choices) in homes.items() for n, choice in enumerate(choices)]
    register = voters(spark, [(i, dict(zip(("country", "state", "city"), place))) for i, place, _ in people])
    verdicts = spark.createDataFrame([(i, choice, at(0), "counted") for i, _, choice in people] + [("x", "a", at(0), "repeat_vote")], "voter_id string, candidate_id string, voting_time timestamp, verdict string")
    got = {tuple(r) for r in results.safe_release(verdicts, register).collect()}
    assert got == {(0, "A", "s", "big", "a", 5), (0, "A", "s", "big", "b", 5), (2, "A", None, None, "a", 35), (2, "A", None, None, "b", 4)}


def person(voter, age=30, **address):
    street = address.pop("street", None)
    return {"login": {"uuid": voter}, "dob": {"age": age}, "location": {"street": {"name": street}, **address}}


@pytest.mark.parametrize("chunk_seconds", [5, 60])
def test_addresses_by_brute_force(spark, chunk_seconds):
    draw = random.Random(chunk_seconds)
    records = []
    for offset in range(150):
        people = [person(draw.choice(["hot", "hot", "v1", "v2", "late", None]), draw.choice([18, 30]), street=draw.choice(["s", None]), city=f"c{draw.randrange(5)}") for _ in range(2)]
        records.append((offset % 3, offset, at(draw.randrange(100) + 50), people))
    messages = spark.createDataFrame([(None, json.dumps({"results": p}).encode(), "t", part, offset, time, 0) for part, offset, time, p in records], MESSAGE_SCHEMA)
    votes = [(draw.choice(["hot", "v1", "v2", "Hot", "none"]), draw.choice("ab"), at(draw.randrange(200))) for _ in range(80)]
    rows = [(time, part, offset, n, p) for part, offset, time, people in records for n, p in enumerate(people) if p["dob"]["age"] > 18]
    want = Counter()
    for voter, candidate, time in set(votes):
        last = max((r for r in rows if r[4]["login"]["uuid"] == voter and r[0] <= time), key=lambda r: r[:4], default=None)
        place = last[4]["location"] if last else None
        want[voter, candidate, time, *((place["street"]["name"] or "", place["city"], None, None, last[0]) if last else [None] * 5)] += 1
    got = registry.addresses_at_votes(spark.createDataFrame(votes + votes[:9], VOTES_SCHEMA), messages, chunk_seconds)
    assert Counter(map(tuple, got.collect())) == want


def test_roll_numbers_run_over_ranges(spark):
    draw = random.Random(1)
    rows = [(f"id{n}", {"state": draw.choice(["big", "big", "big", "small", None]), "last_name": draw.choice(["b", "a", None, "Z"]), "first_name": draw.choice("xy")}) for n in range(300)]
    got = registry.numbered_roll(voters(spark, rows + rows[:50])).collect()
    order = lambda value: (value is None, value or "")
    for state in ("big", "small", None):
        roll = sorted((r for r in got if r.state == state), key=lambda r: r.number)
        want = sorted(((order(f["last_name"]), f["first_name"], i) for i, f in rows if f["state"] == state))
        assert [r.number for r in roll] == list(range(1, len(want) + 1)) and [r.id for r in roll] == [i for *_, i in want]


@pytest.fixture
def arrivals(spark):
    return tables(spark, data_dir("sf0.01")).vote_arrivals


def stored(store):
    return [sorted(map(str, table.collect())) for table in (store.counted_votes(), store.changes(), store.totals())]


def test_daily_refreshes_equal_one_over_all_days(spark, arrivals):
    days = sorted(r[0] for r in arrivals.select(F.to_date("arrived_at")).distinct().collect())[:5]
    daily, whole = (totals.TotalsStore(spark, new_work_dir(spark, name)) for name in ("daily", "whole"))
    for day in days:
        totals.refresh_totals(arrivals, daily, day)
    totals.refresh_totals(arrivals, whole, days[0], days[-1])
    assert all(stored(whole)) and stored(daily) == stored(whole)

    # Running a day again, the last or an earlier one, changes nothing.
    for day in (days[-1], days[1]):
        totals.refresh_totals(arrivals, daily, day)
        assert stored(daily) == stored(whole)

    current = {(r.voting_day, r.candidate_id): r.votes for r in whole.totals().collect()}
    added = whole.changes().groupBy("voting_day", "candidate_id").agg(F.sum("added").alias("n")).collect()
    assert current == {(r.voting_day, r.candidate_id): r.n for r in added}


def test_totals_without_arrivals(spark, arrivals):
    store = totals.TotalsStore(spark, new_work_dir(spark, "none"))
    totals.refresh_totals(arrivals.limit(0), store, START.date())
    assert stored(store) == [[], [], []]
