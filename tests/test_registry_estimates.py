"""Register upkeep against brute force, estimates against exact figures, the gender model's accuracy."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import plain_people as ref
from ballotline.functions.text import name_key
from ballotline.plans import estimates, models, registry
from ballotline.schemas import VOTER_COLUMNS
from ballotline.session import tables
from paths import data_dir
from oracle import norm

FOLDERS = ["sf0.01", "odd"]


def register_rows(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{folder}/voter_register.parquet')").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_households_equal_union_find(spark, folder):
    path = data_dir(folder)
    rows = register_rows(path)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(set)
    for r in rows:
        rid = r[0]
        parent.setdefault(rid, rid)
        email, phone = r[7], r[8]
        if email is not None and email.strip(" ").lower():
            by_key["e:" + email.strip(" ").lower()].add(rid)
        if phone is not None:
            digits = "".join(ch for ch in phone if ch.isdigit() and ch.isascii())
            if len(digits) >= 7:
                by_key["p:" + digits].add(rid)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    comp = {rid: find(rid) for rid in parent}
    sizes = Counter(comp.values())
    want = {rid: (c, sizes[c]) for rid, c in comp.items()}
    got = {r.id: (r.component, r.size) for r in registry.household_components(spark, path).collect()}
    assert got == want


def incoming(folder):
    out = []
    for part, off, ts, value in ref.records(folder):
        for pos, p in enumerate(ref.people(value) or []):
            row = ref.voter_row(p)
            if row[0] is not None and row[6] is not None and row[6] > 18:
                out.append(((ts, part, off, pos), row))
    return sorted(out, key=lambda x: x[0])


@pytest.mark.parametrize("folder", FOLDERS)
def test_address_history_equals_brute_force(spark, folder):
    path = data_dir(folder)
    per_id = defaultdict(list)
    for order, row in incoming(path):
        per_id[row[0]].append((order[0], row[9:13]))
    want = []
    for rid, seq in per_id.items():
        versions = []
        for ts, addr in seq:
            if not versions or versions[-1][1] != addr:
                versions.append((ts, addr))
        for i, (ts, addr) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append(norm((rid, *addr, ts, nxt, nxt is None)))
    got = [norm(tuple(r)) for r in registry.voter_address_history(spark, path).collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_equals_brute_force(spark, folder):
    path = data_dir(folder)
    latest = {}
    for _, row in incoming(path):
        latest[row[0]] = row
    got = {r.id: tuple(r) for r in registry.voter_upsert(spark, path).collect()}
    stored = defaultdict(set)
    for r in register_rows(path):
        stored[r[0]].add(tuple(r))
    assert set(got) == set(latest) | set(stored)
    for rid, row in got.items():
        if rid in latest:
            assert norm(row) == norm(latest[rid])
        else:
            assert row in stored[rid]
    again = {r.id: tuple(r) for r in registry.voter_upsert(spark, path).collect()}
    assert again == got


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_dedup_and_compaction(spark, folder):
    path = data_dir(folder)
    rows = register_rows(path)
    per = defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    got = {r.id: r for r in registry.voter_register_dedup(spark, path).collect()}
    assert set(got) == set(per)
    for rid, rs in per.items():
        assert got[rid].rows == len(rs)
        assert got[rid].versions == len(set(rs))
        picked = (rid, *[got[rid][c] for c in VOTER_COLUMNS[1:]])
        assert picked in set(rs)
    compacted = registry.key_ordered_compaction(spark, path)
    assert Counter(map(tuple, compacted.collect())) == Counter(rows)
    files = compacted.select(F.input_file_name().alias("f"), "id").collect()
    by_file = defaultdict(list)
    for r in files:
        by_file[r.f].append(r.id)
    assert len(by_file) <= 4
    for ids in by_file.values():
        keys = [(i is not None, (i or "").encode("utf-8")) for i in ids]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_people_keys(spark, folder):
    path = data_dir(folder)
    keys = defaultdict(set)
    for r in register_rows(path):
        rid, first, last, dob = r[0], r[1], r[2], r[4]
        if None in (rid, first, last, dob):
            continue
        k = (unicodedata.normalize("NFKC", first.strip().lower()), unicodedata.normalize("NFKC", last.strip().lower()), dob[:10])
        keys[k].add(rid)
    want = {k: sorted(v) for k, v in keys.items() if len(v) > 1}
    got = {(r.first_name_key, r.last_name_key, r.birth_date): list(r.ids) for r in registry.duplicate_person_candidates(spark, path).collect()}
    assert got == want


def exact_voters(folder):
    out = []
    for part, off, ts, value in ref.records(folder):
        for p in ref.people(value) or []:
            row = ref.voter_row(p)
            if row[6] is not None and row[6] > 18:
                out.append((ts, row))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_voter_estimates_within_tolerance(spark, folder):
    path = data_dir(folder)
    exact = defaultdict(set)
    for ts, row in exact_voters(path):
        if row[0] is not None:
            exact[(ts.date(), row[11])].add(row[0])
    got = {(r.day, r.state): r.approx_voters for r in estimates.approx_distinct_voters_by_state(spark, path).collect()}
    assert set(got) == set(exact)
    within, total = 0, 0
    for k, ids in exact.items():
        n, a = len(ids), got[k]
        total += 1
        if n < 100:
            assert abs(a - n) <= 3
            within += 1
        else:
            assert abs(a - n) <= 0.25 * n
            within += abs(a - n) <= 0.1 * n
    assert within >= 0.95 * total


def test_distinct_people_hourly_within_tolerance(spark):
    path = data_dir("sf0.1")
    exact = defaultdict(set)
    for part, off, ts, value in ref.records(path):
        for p in ref.people(value) or []:
            uid = ref.text_leaf(p, "login", "uuid")
            if uid is not None:
                hour = ts.replace(minute=0, second=0, microsecond=0)
                exact[("hour", hour)].add(uid)
                exact[("day", hour.replace(hour=0))].add(uid)
                exact[("all", None)].add(uid)
    got = {(r.grain, norm(r.period_start)): r.approx_ids for r in estimates.approx_distinct_people_hourly(spark, path).collect()}
    assert set(got) == {(g, norm(p)) for g, p in exact}
    for (g, p), ids in exact.items():
        n, a = len(ids), got[(g, norm(p))]
        assert abs(a - n) <= (3 if n < 100 else 0.1 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_top_cities(spark, folder):
    path = data_dir(folder)
    counts = Counter(row[10] for _, row in exact_voters(path) if row[10] is not None)
    n = sum(counts.values())
    got = {r.city: r.approx_rows for r in estimates.approx_top_cities(spark, path).collect()}
    assert len(got) <= 20
    for city, c in counts.items():
        if c > 0.02 * n:
            assert city in got
        if c < 0.01 * n:
            assert city not in got
    for city, a in got.items():
        assert abs(a - counts[city]) <= 0.001 * n


def test_sampled_share_is_reproducible_and_close(spark):
    path = data_dir("sf0.1")
    a = sorted(estimates.sampled_vote_share(spark, path).collect())
    b = sorted(estimates.sampled_vote_share(spark, path).collect())
    assert a == b
    votes = tables(spark, path).vote_log.select("voter_id", "candidate_id", "voting_time").distinct()
    n = votes.count()
    shares = {r.candidate_id: r["count"] / n for r in votes.groupBy("candidate_id").count().collect()}
    for r in a:
        s = shares[r.candidate_id]
        assert abs(r.est_share - s) <= 4 * math.sqrt(s * (1 - s) / (0.01 * n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_age_quantiles_rank_tolerance(spark, folder):
    path = data_dir(folder)
    con = duckdb.connect()
    ages = con.execute(
        f"""WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM read_parquet('{path}/vote_log.parquet')),
        p AS (SELECT id AS voter_id, max(age) AS age FROM read_parquet('{path}/voter_register.parquet') GROUP BY 1)
        SELECT candidate_id, list(age ORDER BY age) FROM v JOIN p USING (voter_id) WHERE age IS NOT NULL GROUP BY 1"""
    ).fetchall()
    got = {r.candidate_id: r for r in estimates.approx_age_quantiles(spark, path).collect()}
    assert set(got) == {c for c, _ in ages}
    for cand, values in ages:
        r = got[cand]
        assert r.votes == len(values)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values)


def test_gender_model_held_out_accuracy(spark):
    path = data_dir("sf0.1")
    people = models.labelled_people(tables(spark, path).voter_messages).cache()
    _, metrics = models.train_gender_model(people)
    assert metrics["accuracy"] >= metrics["majority_rate"]
    if metrics["held_out"] >= 1000:
        assert metrics["accuracy"] >= 0.9
    out = models.gender_imputation(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert all(r.predicted in ("female", "male") and 0 <= r.probability <= 1 for r in rows)
    assert (sum(1 for r in rows if (r.probability >= 0.5) == (r.predicted == "female")) == len(rows))


def test_forecast_and_clusters_shapes(spark):
    path = data_dir("sf0.01")
    fc = models.turnout_forecast(spark, path).collect()
    assert len(fc) == 24 and all(r.low <= r.forecast_votes <= r.high for r in fc)
    cl = models.voter_region_clusters(spark, path)
    assert cl.select("cluster").distinct().count() <= models.CLUSTERS
    assert cl.count() == cl.select("partition", "offset", "position").distinct().count()
    rows = cl.toPandas()

    def place(latitude, longitude):
        lat, lon = np.radians(latitude), np.radians(longitude)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    voters, centres = place(rows.latitude, rows.longitude), place(rows.centre_latitude, rows.centre_longitude)
    spread = ((voters - voters.mean(axis=0)) ** 2).sum()
    assert ((voters - centres) ** 2).sum() < spread / 2


def test_name_keys_equal_a_plain_normalisation(spark):
    names = [None, "", " Ann ", "\tÉva\u00a0", "ﬁona", "\x1fBo\x1c\n", "O'Neil  Mc", "ÅSA", "İnci", "a\u200b"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", name_key(F.col("name")).alias("key")).collect()
    assert [r.key for r in rows] == [n if n is None else unicodedata.normalize("NFKC", n.strip().lower()) for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_forecast_backtest_beats_baselines(spark, folder):
    path = data_dir(folder)
    r = models.forecast_backtest(tables(spark, path).vote_log).first()
    assert r.hours == 24
    assert r.mae < r.naive_mae
    # With about one vote an hour, forecasting zero has the lower absolute error (the
    # median of sparse counts is 0); the zero baseline is checked where hours hold many votes.
    if r.zero_mae >= 5:
        assert r.mae < r.zero_mae
