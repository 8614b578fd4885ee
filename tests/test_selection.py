import datetime as dt

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from payfeat.operators.folds import plan_folds
from payfeat.plans import selection


def test_next_features_breaks_ties_by_candidate_order():
    slots = {"a": 0, "b": 1, "c": 2, "d": 3}
    imp = [("a", 0.5), ("b", 0.0), ("c", 0.0), ("d", 0.5)]
    assert selection.next_features(["a", "b", "c", "d"], imp, slots, 1) == ["a", "c", "d"]
    assert selection.next_features(["a", "b", "c", "d"], imp, slots, 3) == ["d"]


def test_best_size_maximises_with_ties_to_larger():
    scores = {5: -0.30, 4: -0.20, 3: -0.20, 2: -0.45}
    path = [{"n_features": n, "features": [], "mean_score": s} for n, s in scores.items()]
    chosen = [p["n_features"] for p in selection.mark_chosen(path) if p["chosen"]]
    assert chosen == [4]


def _matrix(spark, n=240):
    rows = []
    for i in range(n):
        signal = (i * 37) % 100
        label = int(signal > 50) if i % 17 else 1 - int(signal > 50)
        rows.append(
            (i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(signal), float((i * 7919) % 13),
             None if i % 9 == 0 else float(i % 5), ["x", "y", None][i % 3], label)
        )
    return spark.createDataFrame(
        rows, "row_id long, obs_time timestamp_ntz, sig double, noise double, gappy double, cat string, label int"
    )


def test_encode_fills_below_minimum_and_indexes_nulls(spark):
    enc = selection.encode_features(_matrix(spark), ["sig", "noise", "gappy"], ["cat"])
    rows = enc.collect()
    assert {r.gappy for r in rows if r.row_id % 9 == 0} == {-1.0}
    assert {(r.cat, r.cat_index) for r in rows} == {("x", 0.0), ("y", 1.0), (None, 2.0)}


def test_step_path_clamps_to_minimum(spark):
    enc = selection.prepare(_matrix(spark), ["sig", "noise", "gappy", "cat"], ["cat"], "label", "obs_time", "row_id", 3)
    est = selection.default_estimator(max_iter=3, max_depth=2)
    path = selection.elimination_path(enc, min_features=1, step=2, estimator=est)
    assert [p["n_features"] for p in path] == [4, 2, 1]
    for a, b in zip(path, path[1:]):
        assert set(b["features"]) < set(a["features"])
    assert sum(p["chosen"] for p in path) == 1
    assert "sig" in path[-1]["features"]


def test_one_class_test_block_fails(spark):
    df = _matrix(spark).withColumn("label", F.when(F.col("row_id") >= 120, F.lit(1)).otherwise(F.col("label")))
    enc = selection.prepare(df, ["sig", "noise"], [], "label", "obs_time", "row_id", 3)
    with pytest.raises(selection.UndefinedScore):
        selection.fold_scores(enc, ["sig", "noise"], selection.default_estimator(max_iter=2, max_depth=2))


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_fold_scores_follow_the_fold_laws_and_score_held_out_rows(spark):
    enc = selection.prepare(_matrix(spark), ["sig", "noise", "gappy", "cat"], ["cat"], "label", "obs_time", "row_id", 3)
    est = selection.default_estimator(max_iter=10, max_depth=3)
    scores = selection.fold_scores(enc, enc.candidates, est)
    n, s = 240, 240 // 4
    assert [(r["fold"], r["train_rows"], r["test_rows"]) for r in scores] == [
        (i, (i + 1) * s + (n - 4 * s), s) for i in range(3)
    ]
    # The label follows ``sig`` on 16 of 17 rows, so held-out rows are ranked well.
    assert all(r["score"] > 0.85 for r in scores)
    # Fold 0 again by hand: fit on the first block only, rank its test block by brute force.
    _, train_end, lo, hi = enc.folds.bounds()[0]
    train = enc.frame.where(F.col("_position") < train_end)
    test = enc.frame.where((F.col("_position") >= lo) & (F.col("_position") < hi))
    model = selection.fit(enc, enc.candidates, train, est)
    scored = selection.predict(model, enc, enc.candidates, test).collect()
    assert len(scored) == s
    assert _brute_auc([(r["probability"], int(r["_label"])) for r in scored]) == pytest.approx(scores[0]["score"])


def test_importances_sum_to_one_and_favour_the_signal(spark):
    enc = selection.prepare(_matrix(spark), ["sig", "noise", "gappy", "cat"], ["cat"], "label", "obs_time", "row_id", 3)
    imp = dict(selection.importances(enc, enc.candidates, selection.default_estimator(max_iter=10, max_depth=3)))
    assert list(imp) == ["sig", "noise", "gappy", "cat"]
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == "sig"


def test_fold_plan_with_gap_test_size_and_training_limit():
    f = plan_folds(100, 3, test_size=10, gap=5, max_train_size=70)
    assert f.bounds() == [(0, 65, 70, 80), (1, 75, 80, 90), (2, 85, 90, 100)]
    assert [f.train_start(i) for i in range(3)] == [0, 5, 15]
    with pytest.raises(ValueError):
        plan_folds(100, 3, test_size=32, gap=4)


def test_scores_by_name_and_a_regressor(spark):
    enc = selection.prepare(_matrix(spark), ["sig", "noise"], [], "label", "obs_time", "row_id", 3)
    est = selection.default_estimator(max_iter=3, max_depth=2)
    exact = selection.fold_scores(enc, ["sig"], est, score="accuracy")
    error = selection.fold_scores(enc, ["sig"], est, score="neg_rmse")
    for a, e in zip(exact, error):
        assert a["score"] == pytest.approx(1 - e["score"] ** 2) and a["score"] > 0.8
    path = selection.elimination_path(enc, estimator=GBTRegressor(maxIter=3, maxDepth=2, seed=1), score="neg_rmse")
    assert [p["features"] for p in path] == [["sig", "noise"], ["sig"]]
    assert all(-0.5 < p["mean_score"] < 0 for p in path)
    with pytest.raises(ValueError):
        selection.fold_scores(enc, ["sig"], est, score="unknown")


def test_every_fit_task_holds_one_range_of_rows(spark, monkeypatch):
    monkeypatch.setattr(selection, "ROWS_PER_FIT_TASK", 20)
    enc = selection.prepare(_matrix(spark), ["sig", "noise"], [], "label", "obs_time", "row_id", 3)
    tasks = enc.frame.groupBy(F.spark_partition_id()).agg(F.min("_position"), F.max("_position")).collect()
    assert sorted((lo, hi) for _, lo, hi in tasks) == [(k, k + 19) for k in range(0, 240, 20)]
