"""Model training, persistence, voting and feature preparation.

The hand-built tables here are made up for the tests: the label is a known function of two features
plus noise, so a working classifier must clearly beat chance on held-out rows."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.models import prep
from courtside.models import training as tr
from courtside.plans import modeling

FEATURES = ["x1", "x2", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        x1, x2, z = rnd.gauss(0, 1), rnd.gauss(5, 3), rnd.gauss(0, 1)
        y = 1.0 if 2.0 * x1 - 0.5 * (x2 - 5) + rnd.gauss(0, 0.5) > 0 else 0.0
        rows.append((f"g{i:04d}", x1, x2, z, y, "train" if i < 450 else "test"))
    return spark.createDataFrame(rows, "game_id string, x1 double, x2 double, noise double, label double, split string")


@pytest.mark.parametrize("family,params", [
    ("logistic", {"C": 1.0, "penalty": "l2"}),
    ("logistic", {"C": 10.0, "penalty": "l1"}),
    ("random_forest", {"trees": 20, "depth": 5, "min_leaf": 1}),
    ("gradient_boosting", {"rounds": 15, "rate": 0.1, "depth": 3, "subsample": 1.0}),
    ("sampled_boosting", {"rounds": 15, "rate": 0.1, "depth": 3, "subsample": 0.8, "colsample": 0.8}),
])
def test_families_learn_held_out(spark, table, family, params):
    model = tr.fit_model(table.where("split = 'train'"), FEATURES, family, params)
    ev = tr.evaluate([model], table.where("split = 'test'"))
    assert ev["accuracy"] > 0.8
    assert ev["auc"] > 0.85


def test_save_load_round_trip_and_missing_part(spark, table):
    model = tr.fit_model(table.where("split = 'train'"), FEATURES, "logistic", {"C": 1.0, "penalty": "l2"})
    path = tr.save_model(model, os.path.join(tempfile.mkdtemp(prefix="model-"), "m"))
    again = tr.load_model(path)
    assert again.stages[1].getInputCols() == [c + "__z" for c in FEATURES]
    test = table.where("split = 'test'")
    a = tr.score(model, test, "p").select("game_id", "p")
    b = tr.score(again, test, "q").select("game_id", "q")
    diff = a.join(b, "game_id").agg(F.max(F.abs(F.col("p") - F.col("q"))), F.count(F.lit(1))).first()
    assert diff[0] == 0.0 and diff[1] == 150
    # Remove the classifier stage of the copy this test saved: loading must fail.
    stages = sorted(os.listdir(os.path.join(path, "stages")))
    shutil.rmtree(os.path.join(path, "stages", stages[-1]))
    with pytest.raises(Exception):
        tr.load_model(path)


def test_soft_vote_is_mean_probability(spark, table):
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    m1 = tr.fit_model(train, FEATURES, "logistic", {"C": 1.0, "penalty": "l2"})
    m2 = tr.fit_model(train, FEATURES, "random_forest", {"trees": 10, "depth": 4, "min_leaf": 1})
    v = tr.soft_vote([m1, m2], test).select("game_id", "p")
    s1 = tr.score(m1, test, "p1").select("game_id", "p1")
    s2 = tr.score(m2, test, "p2").select("game_id", "p2")
    worst = v.join(s1, "game_id").join(s2, "game_id").agg(
        F.max(F.abs(F.col("p") - (F.col("p1") + F.col("p2")) / 2))).first()[0]
    assert worst < 1e-12
    with pytest.raises(ValueError):
        tr.soft_vote([m1], test)


def test_saved_voters_give_the_same_probabilities(spark, table):
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    models = [tr.fit_model(train, FEATURES, "logistic", {"C": 1.0, "penalty": "l2"}),
              tr.fit_model(train, FEATURES, "random_forest", {"trees": 5, "depth": 4, "min_leaf": 1})]
    again = tr.load_voters(tr.save_voters(models, os.path.join(tempfile.mkdtemp(prefix="voters-"), "m")))
    probabilities = lambda ms: {r.game_id: r.p for r in tr.vote(ms, test).collect()}
    assert len(again) == 2 and probabilities(again) == probabilities(models)


def _result(model, share, family):
    return {"model": model, "validation_accuracy": share, "family": family, "error": None}


def test_the_vote_is_chosen_only_if_it_beats_the_best_model(spark, table):
    d = table.withColumn("split", F.when(F.col("split") == "test", "validation").otherwise(F.col("split")))
    good = tr.fit_model(table.where("split = 'train'"), FEATURES, "logistic", {"C": 1.0, "penalty": "l2"})
    share = tr.accuracy([good], d.where("split = 'validation'"))
    res = [_result(good, share - 0.1, "a"), _result(good, share, "b"), _result(None, None, "c")]
    best, models, found = modeling._choose(d, res)
    assert best["family"] == "b" and len(models) == 1 and found == {"single": share, "vote": share}
    assert len(modeling._choose(d, [_result(good, share - 0.1, "a"), _result(good, share - 0.2, "b")])[1]) == 2


def test_feature_importance_lists_known_features(spark, table):
    m = tr.fit_model(table.where("split = 'train'"), FEATURES, "random_forest",
                        {"trees": 10, "depth": 4, "min_leaf": 1})
    rows = tr.feature_importance(m, spark, 2).collect()
    assert len(rows) == 2
    assert rows[0]["feature"] == "x1"
    assert {r["kind"] for r in rows} == {"importance"}


def test_select_models_ties_to_first_declared(spark):
    res = spark.createDataFrame([("a", 0, 0.6), ("b", 1, 0.7), ("c", 2, 0.7), ("d", 3, None)],
                                "family string, declared int, accuracy double")
    assert [r["family"] for r in tr.select_models(res, "accuracy", 2).collect()] == ["b", "c"]
    assert [r["family"] for r in tr.select_models(res, "accuracy", 1).collect()] == ["b"]


def test_label_encode_alphabetical_unseen_zero(spark):
    train = spark.createDataFrame([("BOS",), ("ATL",), (None,), ("CHI",)], "t string")
    every = spark.createDataFrame([("ATL",), ("CHI",), ("ZZZ",), (None,), ("BOS",)], "t string")
    got = [(r["t"], r["t_encoded"]) for r in prep.label_encode(train, every, ["t"]).collect()]
    assert sorted(got, key=lambda x: (x[0] is None, x[0] or "")) == [
        ("ATL", 0), ("BOS", 1), ("CHI", 2), ("ZZZ", 0), (None, 0)]


def test_standardize_uses_training_statistics(spark):
    train = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0)], "a double, b double")
    every = spark.createDataFrame([(1.0, 3.0), (5.0, 4.0)], "a double, b double")
    got = sorted((r["a_z"], r["b_z"]) for r in prep.standardize(train, every, ["a", "b"]).collect())
    # a: mean 2, population deviation 1; b: deviation 0 is replaced by 1.
    assert got == [(-1.0, 0.0), (3.0, 1.0)]


def test_persist_model_job(spark, data_root):
    r = modeling.persist_model(spark, os.path.join(data_root, "sf0.001")).first()
    assert r["stages"] == 3
    assert r["features"] == 34
    assert r["rows_compared"] > 0
    assert r["max_probability_difference"] == 0.0


def test_cross_validate_folds_and_summary(spark, table):
    from courtside.models import splits
    train = splits.stratified_folds(table.where("split = 'train'"), "label", "game_id", 3, 42)
    res = tr.cross_validate(train, FEATURES, "logistic", {"C": 1.0, "penalty": "l2"})
    assert [r["fold"] for r in res] == [0, 1, 2]
    assert all(r["accuracy"] > 0.8 for r in res)
    s = tr.fold_summary(res)
    accs = [r["accuracy"] for r in res]
    assert s["mean_accuracy"] == pytest.approx(sum(accs) / 3)
    assert s["std_accuracy"] == pytest.approx((sum((a - s["mean_accuracy"]) ** 2 for a in accs) / 3) ** 0.5)


def test_grid_search_prefers_the_better_candidate_and_reports_failures(spark, table):
    from courtside.models import splits
    train, val = table.where("split = 'train'"), table.where("split = 'test'")
    folds = splits.expanding_folds(train, ["game_id"], 3)
    # An extremely strong penalty flattens the model to a constant guess, so the first candidate loses.
    grid = [{"C": 1e-9, "penalty": "l1"}, {"C": 1.0, "penalty": "l2"}]
    got = tr.grid_search(folds, train, val, FEATURES, "logistic", grid)
    assert got["error"] is None
    assert got["params"] == grid[1]
    assert got["validation_accuracy"] > 0.8
    bad = tr.grid_search(folds, train, val, FEATURES, "random_forest", [{"trees": 0, "depth": 3, "min_leaf": 1}])
    assert bad["model"] is None and bad["error"]
