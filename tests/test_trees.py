"""Histogram trees against a plain tree that tries every cut, and both ways of growing them against each other.

The tables are made up: the label follows three features, with noise."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from courtside.models import trees
from courtside.models.trees import Setting, Training

FEATURES = ["a", "b", "c"]


def rows(count: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (count, 3)).astype(float)
    y = (x[:, 0] + (x[:, 1] > 5) * x[:, 2] + rng.normal(0, 3, count) > 9).astype(float)
    return [(f"g{i}", *map(float, r), float(l)) for i, (r, l) in enumerate(zip(x, y, strict=True))]


def plain_tree(x, g, h, depth, least, l2):
    """The value of every row, by trying every cut of every feature at each node."""
    worth = lambda m: g[m].sum() ** 2 / max(h[m].sum() + l2, 1e-12)
    out = np.full(len(x), -g.sum() / max(h.sum() + l2, 1e-12))
    if depth == 0:
        return out
    whole = np.ones(len(x), bool)
    best = max(((worth(left) + worth(~left) - worth(whole), -f, -cut) for f in range(x.shape[1]) for cut in np.unique(x[:, f])
                if min(h[left := x[:, f] <= cut].sum(), h[~left].sum()) >= least - 1e-9), default=(0, 0, 0))
    if best[0] > 1e-9:
        left = x[:, -best[1]] <= -best[2]
        for side in (left, ~left):
            out[side] = plain_tree(x[side], g[side], h[side], depth - 1, least, l2)
    return out


@pytest.mark.parametrize("family, l2", [("gradient_boosting", 0.0), ("sampled_boosting", 1.0)])
def test_boosting_equals_trying_every_cut(family, l2):
    table = np.array([r[1:] for r in rows(200)])
    x, y = table[:, :3], table[:, 3]
    setting = Setting.of(family, {"rounds": 6, "rate": 0.3, "depth": 3, "subsample": 1.0})
    found = list(trees.grow_here(np.arange(200, dtype=np.uint64), y, x.astype(np.uint8), setting, range(6)))
    margin = np.full(200, np.log(y.mean() / (1 - y.mean())))
    for tree in found:
        p = 1 / (1 + np.exp(-margin))
        expected = plain_tree(x, p - y, p * (1 - p), 3, 1.0, l2)
        assert np.allclose(tree.values(x)[0], expected)
        margin += 0.3 * expected


def test_forest_limits_hold_and_cut_off_trees_are_shallower_ones():
    table = np.array([r[1:] for r in rows(400)])
    x, y, keys = table[:, :3].astype(np.uint8), table[:, 3], np.arange(400, dtype=np.uint64)
    grow = lambda **p: next(trees.grow_here(keys, y, x, Setting.of("random_forest", {"trees": 1, "depth": None, "min_leaf": 1} | p), range(1)))
    weight = Setting.of("random_forest", {"trees": 1, "depth": None, "min_leaf": 1}).weights(keys, 0)
    whole = grow()
    for depth in (1, 3, 5):
        assert np.array_equal(whole.values(x, (depth, None))[0], grow(depth=depth).values(x)[0])
    assert len(whole.feature) > len(grow(min_leaf=20).feature) > 1 and len(whole.feature) > len(grow(min_split=60).feature) > 1
    for tree, least in ((grow(min_leaf=20), 20), (grow(min_split=60), 1)):
        at = np.zeros(len(x), int)
        while ((below := tree.step(x, at)) != at).any():
            at = below
        leaves, inverse = np.unique(at[weight > 0], return_inverse=True)
        assert np.bincount(inverse, weight[weight > 0]).min() >= least


def test_nodes_of_few_rows_split_alike_and_take_little_memory():
    rng, forest = np.random.default_rng(3), Setting.of("random_forest", {"trees": 1, "depth": None, "min_leaf": 2})
    bins, node = rng.integers(0, 64, (900, 9)).astype(np.uint8), np.arange(900) % 200
    columns, weight = forest.drawn_columns(0, 5, 200, 9), rng.integers(1, 5, 900).astype(float)
    given = bins, node, columns, -weight * rng.integers(0, 2, 900), weight
    whole, few = trees.best_splits(trees.histograms(*given), columns, forest), trees.best_splits_of_few(*given, forest)
    split = whole[2] > 1e-9
    assert split.sum() > 100 and np.array_equal(whole[:, split], few[:, split]) and np.array_equal(split, few[2] > 1e-9)
    x, keys = rng.integers(0, 64, (40_000, 40)).astype(np.uint8), np.arange(40_000, dtype=np.uint64)
    tracemalloc.start()
    tree = next(trees.grow_here(keys, rng.integers(0, 2, 40_000).astype(float), x, forest, range(1)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(tree.feature) > 10_000 and peak < 18e6, peak


def test_columns_are_drawn_once_for_each_boosted_tree():
    setting = Setting.of("sampled_boosting", {"rounds": 1, "rate": 0.1, "depth": 3, "subsample": 0.8, "colsample": 0.5})
    draws = [setting.drawn_columns(place, level, 4, 10) for place in range(20) for level in range(3)]
    assert all(d.shape == (4, 5) and (d == d[0]).all() for d in draws)
    assert all(np.array_equal(draws[3 * i], draws[3 * i + 2]) for i in range(20)) and len({tuple(d[0]) for d in draws}) > 10
    assert 700 < setting.weights(np.arange(1000, dtype=np.uint64), 0).sum() < 900


@pytest.mark.parametrize("family, params", [
    ("random_forest", {"trees": 3, "depth": 4, "min_leaf": 2, "min_split": 5}),
    ("sampled_boosting", {"rounds": 3, "rate": 0.3, "depth": 3, "subsample": 0.8, "colsample": 0.7}),
])
def test_large_tables_give_the_same_trees(spark, monkeypatch, family, params):
    monkeypatch.setattr(trees, "WRITTEN", 2)
    table = spark.createDataFrame(rows(300), "game_id string, a double, b double, c double, label double")
    here, apart = Training(table, FEATURES), Training(table, FEATURES, shared_bytes=0)
    assert here.shared is not None and apart.shared is None
    for one, other in zip(here.fit(family, params).trees, apart.fit(family, params).trees, strict=True):
        assert np.array_equal(one.feature, other.feature) and np.array_equal(one.cut, other.cut)
        assert np.allclose(one.value, other.value)


def test_search_equals_single_fits(spark):
    grid = [{"trees": t, "depth": d, "min_leaf": m} for t in (2, 5) for d in (2, None) for m in (1, 8)]
    table = spark.createDataFrame([(*r, fold, "test" if i % 3 == fold else "train") for i, r in enumerate(rows(240)) for fold in (0, 1)],
                                  "game_id string, a double, b double, c double, label double, fold int, role string")
    whole = Training(table, FEATURES)
    found = {(r.candidate, r.fold): r.accuracy for r in whole.search("random_forest", grid).collect()}
    assert len(found) == 16
    for i, params in enumerate(grid):
        model = Training(table.where("fold = 0 and role = 'train'").drop("fold", "role"), FEATURES).fit("random_forest", params)
        tests = model.score(table.where("fold = 0 and role = 'test'")).collect()
        assert found[i, 0] == pytest.approx(np.mean([(r.p >= 0.5) == bool(r.label) for r in tests]))
    apart = Training(table, FEATURES, shared_bytes=0).search("random_forest", grid[:1]).collect()
    assert {(r.candidate, r.fold): r.accuracy for r in apart} == {(0, f): found[0, f] for f in (0, 1)}


def test_missing_values_count_as_low_and_an_empty_table_is_an_error(spark):
    data = [(f"g{i}", None if i % 2 else 5.0, 1.0, 1.0, float(i % 2)) for i in range(60)]
    table = spark.createDataFrame(data, "game_id string, a double, b double, c double, label double")
    model = Training(table, FEATURES).fit("gradient_boosting", {"rounds": 5, "rate": 0.5, "depth": 2, "subsample": 1.0})
    assert all((r.p > 0.5) == bool(r.label) for r in model.score(table).collect())
    with pytest.raises(ValueError):
        Training(table.limit(0), FEATURES).fit("random_forest", {"trees": 1, "depth": 1, "min_leaf": 1})


def test_trees_of_one_forest_serve_every_least_split():
    table = np.array([r[1:] for r in rows(400)])
    x, y, keys = table[:, :3].astype(np.uint8), table[:, 3], np.arange(400, dtype=np.uint64)
    grow = lambda least: next(trees.grow_here(keys, y, x, Setting.of("random_forest", {"trees": 1, "depth": None, "min_leaf": 1, "min_split": least}), range(1)))
    whole = grow(2)
    for least in (5, 10, 60):
        assert np.array_equal(whole.unsplit(least).values(x)[0], grow(least).values(x)[0])


def test_importances_leave_the_trees_where_they_are(spark):
    table = spark.createDataFrame(rows(200), "game_id string, a double, b double, c double, label double")
    model = Training(table, FEATURES).fit("random_forest", {"trees": 4, "depth": None, "min_leaf": 1})
    assert sum(model.importances()) == pytest.approx(1.0) and model.importances()[0] > 0.2
    assert "trees" not in vars(model) and model.table.count() == 4


def test_parts_of_a_forest_add_up_in_a_search(spark, monkeypatch):
    monkeypatch.setattr(trees, "SEARCHED", 2)
    table = spark.createDataFrame([(*r, i % 2) for i, r in enumerate(rows(240))],
                                  "game_id string, a double, b double, c double, label double, fold int")
    grid = [{"trees": t, "depth": 3, "min_leaf": 1, "min_split": s} for t in (5, 9) for s in (2, 40)]
    found = {(r.candidate, r.fold): r.accuracy for r in Training(table, FEATURES).search("random_forest", grid).collect()}
    assert len(found) == 8
    apart = Training(table, FEATURES, shared_bytes=0).search("random_forest", grid[1:2]).collect()
    assert {r.fold: r.accuracy for r in apart} == {f: found[1, f] for f in (0, 1)}


def test_one_forest_is_grown_by_many_tasks():
    forest = trees.Setting.of("random_forest", {"trees": 100, "depth": None, "min_leaf": 1})
    parts = trees._parts([forest])
    assert [i for part in parts for i in part] == list(range(100)) and max(map(len, parts)) <= 5


def test_columns_summed_together_have_their_own_sums():
    rng = np.random.default_rng(8)
    bins = np.stack([rng.integers(0, n, 40_000) for n in (64, 3, 20, 2, 1, 9)], 1).astype(np.uint8)
    groups, used, columns = trees.joined(bins), np.arange(0, 40_000, 3), np.array([0, 1, 3, 4, 5])
    assert sorted(c for own, _, _ in groups for c in own) == list(range(6)) and len(groups) < 4
    node, g, h = rng.integers(0, 5, len(used)), rng.integers(-9, 9, len(used)) / 8, rng.integers(0, 9, len(used)) / 8
    expected = trees.histograms(bins[used], node, np.broadcast_to(columns, (5, 5)), g, h)
    assert np.array_equal(trees.joined_histograms(groups, used, node, 5, columns, g, h), expected)


def test_nodes_of_one_label_are_not_searched(monkeypatch):
    asked, draw = [], Setting.drawn_columns
    monkeypatch.setattr(Setting, "drawn_columns", lambda self, place, level, nodes, features:
                        asked.append(len(nodes)) or draw(self, place, level, nodes, features))
    x = np.arange(60, dtype=np.uint8)[:, None]
    forest = Setting.of("random_forest", {"trees": 1, "depth": None, "min_leaf": 1})
    tree = next(trees.grow_here(np.arange(60, dtype=np.uint64), (x[:, 0] > 30).astype(float), x, forest, range(1)))
    assert asked == [1] and len(tree.feature) == 3
