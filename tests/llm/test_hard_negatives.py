"""Hard negatives against plain sorting of all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, every, least=80):
    rows = {(i, label, tuple(v)) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, a in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -least * p <= -100 * s[0] <= -100 * p][:5]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 3])
def test_equals_sorting_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.2) for _ in range(19)] for _ in range(4)]
    rows = [(i, rng.choice([0, 1, 2]), [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], "x") for i in range(400)]
    rows += rows[:40] + [(500 + i, 1, rows[0][2], "x") for i in range(12)]  # repeated rows and ties
    nan, inf = float("nan"), float("inf")
    rows += [(600, None, [1.0], "x"), (610, 1, None, "x"), (620, 1, [1.0, None], "x"), (630, 1, [nan], "x"), (640, 2, [-inf], "x")]
    rows += [(None, 1, [1.0], "x"), (650, 1, [], "x"), (660, 2, [0.5, -3.0], "x"), (661, 1, [0.5] * 25, "x"), (670, 9, [1.0], "x")]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_large_components_and_no_rows(spark):
    rows = [(i, i % 2, [1e4 * i, -3e4, 7.0], "x") for i in range(6)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 2 == 0, least_percent=10)
    assert sorted(map(tuple, got.collect())) == expected(rows, 2, 10)
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).collect() == []


def test_lookups_equal_matrix_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-300, 300, (7, 24)), rng.integers(-5000, 5000, (11, 24))
    scores = hard_negatives.inner_products(hard_negatives.bit_planes(b), hard_negatives.subset_sums(a))
    assert (scores == b @ a.T).all()
