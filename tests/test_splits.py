"""Splits, folds and global positions: exact sizes, balance, determinism, and agreement with a sort."""

from __future__ import annotations

import random
from collections import Counter

from courtside.models import splits
from courtside.models.positions import global_positions, running_totals


def _games(spark, n=503, seed=7):
    rnd = random.Random(seed)
    rows = [(f"g{i:05d}", int(rnd.random() < 0.58)) for i in range(n)]
    return spark.createDataFrame(rows, "game_id string, home_win int"), rows


def test_global_positions_match_a_sort(spark):
    rnd = random.Random(3)
    # Repeated first keys: the second key makes the order total.
    rows = [(rnd.randint(0, 20), f"k{i:04d}") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = {(r["a"], r["b"]): r["pos"] for r in global_positions(df, ["a", "b"], "pos", partitions=7).collect()}
    want = {k: i for i, k in enumerate(sorted(rows))}
    assert got == want


def test_running_totals_match_cumulative_sums(spark):
    rows = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = {r["t"]: r["cum_v"] for r in running_totals(df, ["t"], {"v": "v"}, partitions=5).collect()}
    acc, want = 0, {}
    for t, v in rows:
        acc += v
        want[t] = acc
    assert got == want


def test_stratified_split_exact_sizes_and_seeded(spark):
    df, rows = _games(spark)
    a = {r["game_id"]: r["split"] for r in splits.stratified_split(df, "home_win", "game_id", 0.2, 42).collect()}
    b = {r["game_id"]: r["split"] for r in splits.stratified_split(df, "home_win", "game_id", 0.2, 42).collect()}
    c = {r["game_id"]: r["split"] for r in splits.stratified_split(df, "home_win", "game_id", 0.2, 43).collect()}
    assert a == b
    assert a != c
    label = dict(rows)
    for cls in (0, 1):
        n = sum(1 for _, y in rows if y == cls)
        tests = sum(1 for g, s in a.items() if label[g] == cls and s == "test")
        assert tests == round(0.2 * n)
    assert len(a) == len(rows)


def test_stratified_folds_balanced(spark):
    df, rows = _games(spark)
    got = splits.stratified_folds(df, "home_win", "game_id", 5, 42).collect()
    assert len(got) == len(rows)
    for cls in (0, 1):
        sizes = Counter(r["fold"] for r in got if r["home_win"] == cls)
        assert set(sizes) == set(range(5))
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_expanding_folds_positions(spark):
    n = 41
    df = spark.createDataFrame([(f"g{i:03d}", i) for i in range(n)], "game_id string, t int")
    got = splits.expanding_folds(df, ["t", "game_id"], 3).collect()
    t = n // 4
    for fold in range(3):
        start = n - (3 - fold) * t
        roles = {r["game_id"]: r["role"] for r in got if r["fold"] == fold}
        assert roles == {f"g{i:03d}": ("train" if i < start else "test") for i in range(start + t)}


def test_time_split_boundaries_inclusive(spark):
    import datetime as dt
    rows = [("a", dt.datetime(2023, 4, 15, 0, 0)), ("b", dt.datetime(2023, 4, 15, 0, 1)),
            ("c", dt.datetime(2024, 4, 15, 0, 0)), ("d", dt.datetime(2024, 4, 15, 0, 1))]
    df = spark.createDataFrame(rows, "game_id string, event_time timestamp_ntz")
    got = {r["game_id"]: r["split"] for r in splits.time_split(df).collect()}
    assert got == {"a": "train", "b": "validation", "c": "validation", "d": "test"}
