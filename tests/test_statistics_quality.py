"""Chi-square association and integer-leaf type checks against plain-Python versions."""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest

import plain_people as ref
from ballotline.functions.stats import chi_square_sf
from ballotline.plans import quality, reports
from paths import data_dir


def test_chi_square_tail_known_values():
    # Upper-tail probabilities of the chi-square distribution for a few (statistic, dof).
    assert chi_square_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert chi_square_sf(9.487729036781154, 4) == pytest.approx(0.05, rel=1e-6)
    assert chi_square_sf(0.0, 3) == pytest.approx(1.0)
    assert chi_square_sf(100.0, 2) == pytest.approx(math.exp(-50), rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_association_equals_brute_force(spark, folder):
    path = data_dir(folder)
    con = duckdb.connect()
    cells = con.execute(
        f"""WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM read_parquet('{path}/vote_log.parquet')),
        p AS (SELECT id AS voter_id, max(age) AS age FROM read_parquet('{path}/voter_register.parquet') GROUP BY 1)
        SELECT CASE WHEN age <= 18 THEN 'u' WHEN age >= 70 THEN '70' WHEN age <= 29 THEN '19' ELSE CAST(age // 10 AS VARCHAR) END AS band,
               candidate_id, count(*) FROM v JOIN p USING (voter_id) WHERE age IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    bands = sorted({b for b, _, _ in cells})
    cands = sorted({c for _, c, _ in cells})
    obs = defaultdict(int)
    for b, c, n in cells:
        obs[(b, c)] = n
    n = sum(obs.values())
    rows = {b: sum(obs[(b, c)] for c in cands) for b in bands}
    cols = {c: sum(obs[(b, c)] for b in bands) for c in cands}
    chi = sum((obs[(b, c)] - rows[b] * cols[c] / n) ** 2 / (rows[b] * cols[c] / n) for b in bands for c in cands)
    dof = (len(bands) - 1) * (len(cands) - 1)
    got = reports.age_band_candidate_association(spark, path).first()
    assert got.chi_square == pytest.approx(chi, rel=1e-9, abs=1e-9)
    assert got.dof == dof
    assert got.p_value == pytest.approx(chi_square_sf(chi, dof), rel=1e-9)
    k = min(len(bands), len(cands))
    if k > 1:
        assert got.cramers_v == pytest.approx(math.sqrt(chi / (n * (k - 1))), rel=1e-9)


LEAVES = {
    "dob.age": ("dob", "age"),
    "registered.age": ("registered", "age"),
    "location.street.number": ("location", "street", "number"),
    "location.postcode": ("location", "postcode"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaf_types_equal_brute_force(spark, folder):
    path = data_dir(folder)
    present, wrong, examples = defaultdict(int), defaultdict(int), defaultdict(list)
    for *_, value in ref.records(path):
        for p in ref.people(value) or []:
            for leaf, parts in LEAVES.items():
                node = p
                for part in parts:
                    node = node.get(part) if isinstance(node, dict) else None
                if node is None:
                    continue
                present[leaf] += 1
                if isinstance(node, bool) or not isinstance(node, int):
                    wrong[leaf] += 1
                    examples[leaf].append(json.dumps(node, separators=(",", ":"), ensure_ascii=False))
    got = {r.leaf: r for r in quality.leaf_type_violations(spark, path).collect()}
    assert set(got) == set(LEAVES)
    for leaf in LEAVES:
        assert got[leaf].present == present[leaf]
        assert got[leaf].wrong_type == wrong[leaf]
        want = min(examples[leaf], key=lambda s: s.encode("utf-8")) if examples[leaf] else None
        assert got[leaf].example == want


@pytest.mark.parametrize(
    "report",
    ["count_votes_per_candidate", "count_vote_share_by_state", "vote_cube_counts", "cumulative_hourly_votes", "rolling_share"],
)
def test_reports_unchanged_by_repartitioning(spark, report):
    from collections import Counter

    from ballotline.session import tables

    t = tables(spark, data_dir("sf0.01"))
    fn = getattr(reports, report)
    second = t.candidate_roster if report == "count_votes_per_candidate" else t.voter_register

    def run(vote_log, other):
        args = (vote_log,) if report in ("cumulative_hourly_votes", "rolling_share") else (vote_log, other)
        return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in fn(*args).collect())

    assert run(t.vote_log, second) == run(t.vote_log.repartition(13), second.repartition(7))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_gaps_and_late_records_over_many_blocks(spark, block):
    rng = random.Random(block)
    rows = [(p, o, datetime(2026, 3, 2) + timedelta(seconds=o * 10 + rng.choice([0, 0, 0, -300]))) for p in range(3) for o in range(200) if rng.random() < 0.7]
    rows += rng.sample(rows, 40)
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    present = {p: sorted({o for q, o, _ in rows if q == p}) for p in range(3)}
    gaps = {(p, a + 1, b - 1, b - a - 1) for p, offsets in present.items() for a, b in zip(offsets, offsets[1:]) if b > a + 1}
    assert sorted(tuple(r) for r in quality.offset_gaps(messages, block).collect()) == sorted(gaps)
    late = set()
    for p, o, at in rows:
        mark = max((t for q, other, t in rows if q == p and other < o), default=at)
        if at < mark:
            late.add((p, o, at, mark, (mark - at).total_seconds()))
    assert sorted(tuple(r) for r in quality.late_records(messages, block).collect()) == sorted(late)
