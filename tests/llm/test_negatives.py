"""Hard negatives against brute force over small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 50), (64, 64, 64), (70, 35, 129), (0, 20, 40), (40, 0, 40)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-10**6, 10**6, shape[:2]), rng.integers(-10**6, 10**6, shape[1:])
    assert np.array_equal(negatives.strassen(a, b), a @ b)


def brute_force(rows, positives, count):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for at, (i, label, v) in enumerate(usable):
        if i % 10:
            continue
        scored = [(-score(v, w), j, other) for k, (j, other, w) in enumerate(usable) if k != at]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            near = sorted(s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)[:count]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [(512, 4096), (3, 7)])
def test_equals_brute_force_over_many_cells(spark, monkeypatch, tile):
    rng = random.Random(2)
    vector = lambda: [rng.choice([0.0, 0.25, 0.5, 1.0, -0.1, 0.3]) for _ in range(rng.choice([5, 5, 5, 3, 0]))]
    rows = [(i, rng.choice([1, 1, 2, 3, None]), vector()) for i in range(150)]
    rows += [(200, 1, None), (210, 1, [None, 1.0]), (220, 2, [math.nan]), (230, 2, [math.inf, 1.0]), (None, 1, [1.0]),
             (10, 1, [1.0, 1.0]), (10, 1, [1.0, 1.0]), (240, 99, [1.0] * 5)]
    monkeypatch.setattr(negatives, "BLOCK", 6)
    monkeypatch.setattr(negatives, "SLICE", 40)
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, label int, embedding array<double>, row int")
    found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4, tile=tile).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 3, 4) != []


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(frame, F.lit(True)).collect() == []
