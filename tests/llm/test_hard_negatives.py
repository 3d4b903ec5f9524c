"""Hard negatives equal those of plain inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, planes string, rank int"


def brute_force(rows, positives=5, negatives=3):
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, []).append((label, [float(np.float32(x)) for x in vector]))
    usable = {vec_id: min(versions) for vec_id, versions in usable.items()}
    whole = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, (_, vector) in usable.items()}
    found = set()
    for anchor in (i for i in usable if i % 5 == 0):
        scores = {i: sum(a * b for a, b in zip(whole[anchor], whole[i])) for i in usable}
        ranked = sorted(usable, key=lambda i: (-scores[i], i))
        same = [i for i in ranked if usable[i][0] == usable[anchor][0] and i != anchor][:positives]
        for positive in same:
            fitting = [i for i in ranked if usable[i][0] != usable[anchor][0] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found |= {(anchor, positive, n, i, scores[positive], scores[i]) for n, i in enumerate(fitting[:negatives], 1)}
    return found


def mined(spark, rows, **settings):
    frame = spark.createDataFrame([(i, vector, label, "x", 1) for i, vector, label in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % 5 == 0, **settings).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block", [7, 2048])
def test_equals_plain_inner_products(spark, block):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(3, 11))
    rows = [(i, (centres[i % 3] + draw.normal(size=11)).tolist(), int(draw.integers(0, 4))) for i in range(60)]
    rows += [(100 + i, centres[0].tolist(), i % 2) for i in range(12)]  # ties
    rows += [rows[5], (5, [0.5] * 11, 0), (10, centres[1].tolist()[:6], 1)]  # a repeated row, repeated ids, a short vector
    rows += [(200, None, 1), (205, [1.0] * 11, None), (None, [1.0] * 11, 1), (210, [float("nan")] * 11, 1), (215, [None] + [1.0] * 10, 1), (220, [float("inf")] * 11, 1)]
    want = brute_force(rows)
    assert want and mined(spark, rows, block=block) == want


def test_large_components_and_empty_tables(spark):
    rows = [(i, [1000.0 * i, -3.0 * i, 0.25], i % 2) for i in range(20)]
    want = brute_force(rows)
    assert want and mined(spark, rows) == want
    assert mined(spark, []) == set() and mined(spark, [(5, [1.0], 0)]) == set()


def test_packed_digits_give_the_numbers_back():
    numbers = np.random.default_rng(1).integers(-512, 512, (9, 16))
    planes = hard_negatives.pack_planes(numbers, 10)
    assert (hard_negatives.unpack_planes(planes) == numbers).all()
    assert (hard_negatives.look_up_scores(hard_negatives.subset_sums(numbers[:4]), planes) == numbers @ numbers[:4].T).all()
