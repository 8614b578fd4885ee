"""Feature selection by recursive elimination under time-ordered cross-validation.

Procedure (Guyon et al., Machine Learning 2002, with expanding-window folds): score the
current feature set by the unweighted mean of its fold scores, fit on all rows, drop the
``step`` least important features (on a tie the earlier candidate goes first), repeat down
to ``min_features``; the chosen set has the highest mean score, a tie going to the larger
set. The score is one of ``SCORES``, all of them better when greater. The chosen set is the one that was scored, so nothing is refitted.

Everything runs as Spark jobs over one encoded matrix, checkpointed once to the cluster's
checkpoint folder: categorical columns are indexed with ``StringIndexer`` (code-point order,
null its own level), missing numbers are filled with a constant below the column's
minimum (the boosted trees reject NaN), and a ``VectorAssembler`` builds the features, with
the categorical columns marked nominal. A feature subset is a ``VectorSlicer`` over that
vector, so categorical columns leave when eliminated and keep their nominal metadata.
The boosted trees of all folds grow together, one Spark job per tree level
(``payfeat.operators.boosting``); other models are fitted in concurrent Spark jobs. The folds of a few
rounds are fitted together, while later rounds are found. The driver holds only feature names, models and scores.

Importances come from a fit on all rows, test blocks included;
the scores are therefore somewhat optimistic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeat.functions import nan_to_null
from payfeat.operators import boosting, metrics
from payfeat.operators import folds as folds_op
from payfeat.sources import work_root

INDEX_SUFFIX = "_index"
SCORES = ("roc_auc", "neg_rmse", "accuracy", "neg_log_loss")


class UndefinedScore(ValueError):
    """A fold score is undefined, e.g. ROC AUC of a test block holding one class."""


@dataclass
class Encoded:
    """An encoded, checkpointed matrix: ``features`` vector, ``label``, ``position``, ids."""

    frame: DataFrame
    candidates: list[str]
    slots: dict[str, int]
    categorical: list[str]
    folds: folds_op.Folds
    max_categories: int = 2
    categories: dict[int, int] = field(default_factory=dict)


def encode_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    fill: dict[str, float] | None = None,
) -> DataFrame:
    """Index categoricals (``<name>_index``: position among distinct non-null values by code
    point, null gets the count) and fill missing numerics with a per-column constant below
    every present value (or the given ``fill``). Other columns pass unchanged."""
    fill = dict(fill or {})
    floats = [c for c in numeric if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))]
    need = [c for c in numeric if c not in fill]
    if need:
        lows = df.agg(*[F.min(nan_to_null(F.col(c)) if c in floats else F.col(c)).alias(c) for c in need]).first()
        for c in need:
            low = lows[c]
            # One below the minimum, or further where doubles lie more than one apart.
            fill[c] = -1.0 if low is None else float(low) - max(1.0, abs(float(low)) * 1e-9)
    out = df
    for c in numeric:
        v = nan_to_null(F.col(c)) if c in floats else F.col(c)
        out = out.withColumn(c, F.coalesce(v.cast("double"), F.lit(float(fill[c]))))
    if categorical:
        idx = StringIndexer(
            inputCols=list(categorical),
            outputCols=[f"{c}{INDEX_SUFFIX}" for c in categorical],
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
        out = idx.fit(out).transform(out)
    return out


ROWS_PER_FIT_TASK = 500_000
FIT_TASKS = 16
ROUNDS_AT_ONCE = 4


def prepare(
    df: DataFrame,
    candidates: Sequence[str],
    categorical: Sequence[str],
    label: str,
    order_time: str | None,
    tiebreak: str | None,
    n_splits: int,
    position: str | None = None,
    fill: dict[str, float] | None = None,
    keep: Sequence[str] = (),
    plan_folds: Callable[[int], folds_op.Folds] | None = None,
) -> Encoded:
    """Encode, assemble, number rows by time and checkpoint the matrix once.

    ``plan_folds`` makes the folds from the number of rows, for other splits than ``n_splits``
    equal expanding ones."""
    candidates = list(candidates)
    categorical = [c for c in candidates if c in set(categorical)]
    numeric = [c for c in candidates if c not in categorical]
    enc = encode_features(df, numeric, categorical, fill)
    inputs = [f"{c}{INDEX_SUFFIX}" if c in categorical else c for c in candidates]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(enc)
    if position is None:
        assembled = folds_op.with_position(assembled, order_time, tiebreak, name="_position")
        position = "_position"
    keep_cols = [c for c in keep if c in assembled.columns]
    frame = assembled.select(
        *keep_cols, F.col(position).alias("_position"), F.col(label).cast("double").alias("_label"), "features"
    )
    work_root(frame.sparkSession)
    frame = frame.checkpoint(eager=True)
    n = frame.count()
    # Tree fits run several Spark jobs per tree level, so tasks hold fixed ranges of positions:
    # few for a small matrix, and the same rows in the same order in every run. Each range is a
    # partition of its own; hashing their numbers would put several into one task and leave others idle.
    rows_per_task = min(ROWS_PER_FIT_TASK, max(5_000, -(-n // FIT_TASKS)))
    part = F.floor(F.col("_position") / rows_per_task).cast("int")
    frame = frame.repartitionById(max(1, -(-n // rows_per_task)), part).sortWithinPartitions("_position").checkpoint()
    nominal = frame.schema["features"].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    categories = {m["idx"]: len(m.get("vals", [])) for m in nominal}
    return Encoded(
        frame,
        candidates,
        {c: i for i, c in enumerate(candidates)},
        categorical,
        plan_folds(n) if plan_folds else folds_op.plan_folds(n, n_splits),
        max([*categories.values(), 2]),
        categories,
    )


def default_estimator(max_iter: int = 100, seed: int = 42, max_depth: int = 3) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, seed=seed, maxDepth=max_depth)


def _estimator_for(enc: Encoded, estimator: Estimator | None) -> Estimator:
    est = (estimator or default_estimator()).copy()
    if est.hasParam("maxBins"):
        est = est.setMaxBins(max(est.getOrDefault("maxBins"), enc.max_categories + 1))
    return est.setFeaturesCol("_x").setLabelCol("_label")


def _subset(enc: Encoded, features: Sequence[str], frame: DataFrame | None = None) -> DataFrame:
    frame = enc.frame if frame is None else frame
    idx = [enc.slots[f] for f in features]
    return VectorSlicer(inputCol="features", outputCol="_x", indices=idx).transform(frame)


def fit(enc: Encoded, features: Sequence[str], rows: DataFrame | None = None, estimator: Estimator | None = None):
    return _estimator_for(enc, estimator).fit(_subset(enc, features, rows))


class FitsTogether:
    """Fits the same model on several sets of rows, each given by a condition, for one choice of features after another."""

    def __init__(self, enc: Encoded, sets: Sequence[Column], estimator: Estimator | None = None) -> None:
        self.enc, self.sets, self.estimator = enc, list(sets), _estimator_for(enc, estimator)
        self.rows = boosting.bin_rows(enc.frame, self.sets, enc.categories, self.estimator) if boosting.can_fit(self.estimator) else None

    def fit(self, features: Sequence[str]) -> list:
        return self.fit_each([features])[0]

    def fit_each(self, choices: Sequence[Sequence[str]]) -> list[list]:
        """The models of every choice of features."""
        if self.rows:
            return boosting.fit_trees(self.rows, [[self.enc.slots[f] for f in features] for features in choices], self.estimator)
        with ThreadPoolExecutor(len(self.sets)) as pool:
            one = lambda features, rows: fit(self.enc, features, self.enc.frame.where(rows), self.estimator)
            return [list(pool.map(partial(one, features), self.sets)) for features in choices]


def fit_where(enc: Encoded, features: Sequence[str], condition: Column, estimator: Estimator | None = None):
    """The model fitted on the rows that meet ``condition``."""
    return FitsTogether(enc, [condition], estimator).fit(features)[0]


def predict(model, enc: Encoded, features: Sequence[str], rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of label 1 and the 0/1 ``prediction``; a regressor gives only its ``prediction``."""
    return predict_by([model], enc, features, rows, F.lit(0))


def predict_by(models: Sequence, enc: Encoded, features: Sequence[str], rows: DataFrame, which: Column) -> DataFrame:
    """``predict`` with the model whose number is in ``which``."""
    kept = [c for c in rows.columns if c != "features"]
    if isinstance(models[0], boosting.BoostedTrees):
        scored = _subset(enc, features, rows).withColumn("_score", boosting.raw_scores(models, F.col("_x"), which.cast("int")))
        if not models[0].classify:
            return scored.select(*kept, F.col("_score").alias("prediction"))
        chance = 1 / (1 + F.exp(-2 * F.col("_score")))
        return scored.select(*kept, chance.alias("probability"), (F.col("_score") > 0).cast("int").alias("prediction"))
    parts = [_predict_one(m, enc, features, rows.where(which == k), kept) for k, m in enumerate(models)]
    return reduce(DataFrame.unionByName, parts)


def _predict_one(model, enc: Encoded, features: Sequence[str], rows: DataFrame, kept: Sequence[str]) -> DataFrame:
    scored = model.transform(_subset(enc, features, rows))
    if "probability" not in scored.columns:
        return scored.select(*kept, "prediction")
    return scored.select(
        *kept,
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def fold_values(scored: DataFrame, score: str) -> dict[int, float | None]:
    """One of ``SCORES`` per ``_fold`` of rows from ``predict``; null where it is undefined."""
    if score not in SCORES:
        raise ValueError(f"unknown score {score!r}, expected one of {', '.join(SCORES)}")
    if score == "roc_auc":
        found = metrics.roc_auc(scored, ["_fold"], label="_label").withColumnRenamed("auc", "value")
    elif score == "neg_rmse":
        found = metrics.neg_rmse(scored, ["_fold"], label="_label").withColumnRenamed("neg_rmse", "value")
    else:
        value = F.col("accuracy") if score == "accuracy" else -F.col("log_loss")
        found = metrics.classification_metrics(scored, ["_fold"], label="_label").withColumn("value", value)
    return {r["_fold"]: r["value"] for r in found.select("_fold", "value").collect()}


def _block(enc: Encoded, lo: int, hi: int | None) -> DataFrame:
    cond = F.col("_position") >= lo
    if hi is not None:
        cond = cond & (F.col("_position") < hi)
    return enc.frame.where(cond)


def check_classes(rows: DataFrame, what: str) -> None:
    r = rows.agg(F.count("*").alias("n"), F.sum("_label").alias("p")).first()
    if not r["n"] or r["p"] in (0, r["n"]):
        raise UndefinedScore(f"{what} holds one class only: the score is undefined")


def _training_rows(enc: Encoded) -> list[Column]:
    """The training rows of each fold."""
    position = F.col("_position")
    return [(position >= enc.folds.train_start(i)) & (position < end) for i, end, _, _ in enc.folds.bounds()]


def _score_folds(enc: Encoded, features: Sequence[str], models: Sequence, score: str) -> list[dict]:
    """Score each fold's test block with the model of that fold."""
    fold = folds_op.test_fold(F.col("_position"), enc.folds)
    tested = enc.frame.withColumn("_fold", fold).where(F.col("_fold").isNotNull())
    scored = predict_by(models, enc, features, tested, F.col("_fold")).persist()
    values = fold_values(scored, score)
    scored.unpersist()
    found = []
    for i, train_end, lo, hi in enc.folds.bounds():
        if values.get(i) is None:
            raise UndefinedScore(f"fold {i}: {score} is undefined")
        found.append({"fold": i, "train_rows": train_end - enc.folds.train_start(i), "test_rows": hi - lo, "score": float(values[i])})
    return found


def _importances_of(model, features: Sequence[str]) -> list[tuple[str, float]]:
    own = isinstance(model, boosting.BoostedTrees)
    return [(f, float(v)) for f, v in zip(features, model.importances if own else model.featureImportances.toArray())]


def check_test_blocks(enc: Encoded) -> None:
    """Fail before any fit if a test block holds one class (its ROC AUC would be undefined)."""
    for i, _, lo, hi in enc.folds.bounds():
        check_classes(_block(enc, lo, hi), f"test block of fold {i}")


def fold_scores(
    enc: Encoded, features: Sequence[str], estimator: Estimator | None = None, score: str = "roc_auc"
) -> list[dict]:
    """Per fold: train and test rows and the test block's ``score``; ROC AUC fails on a one-class block."""
    if score == "roc_auc":
        check_test_blocks(enc)
    return _score_folds(enc, features, FitsTogether(enc, _training_rows(enc), estimator).fit(features), score)


def importances(enc: Encoded, features: Sequence[str], estimator: Estimator | None = None) -> list[tuple[str, float]]:
    """Importance of each feature in a fit on all rows (they sum to 1)."""
    return _importances_of(fit_where(enc, features, F.lit(True), estimator), features)


def elimination_path(
    enc: Encoded,
    min_features: int = 1,
    step: int = 1,
    estimator: Estimator | None = None,
    score: str = "roc_auc",
) -> list[dict]:
    """The scored path: one entry per size with ``n_features``, ``features`` (candidate
    order), ``mean_score`` and ``chosen``. A last step that would pass the minimum is cut
    to land on it."""
    if step < 1:
        raise ValueError("step must be at least 1")
    if not 1 <= min_features <= len(enc.candidates):
        raise ValueError("min_features must lie between 1 and the number of candidates")
    if score == "roc_auc":
        check_test_blocks(enc)
    features = list(enc.candidates)
    folds, whole = (FitsTogether(enc, sets, estimator) for sets in (_training_rows(enc), [F.lit(True)]))

    def score_rounds(choices: list[list[str]]) -> list[tuple[list[str], list[float]]]:
        with ThreadPoolExecutor(len(choices)) as each:
            found = each.map(lambda c, models: _score_folds(enc, c, models, score), choices, folds.fit_each(choices))
            return [(c, [s["score"] for s in scores]) for c, scores in zip(choices, found)]

    found, waiting = [], []
    # Only the fit on all rows decides what the next round holds, so the folds are scored beside later rounds.
    with ThreadPoolExecutor(1) as pool:
        while True:
            waiting.append(features)
            last = len(features) <= min_features
            if last or len(waiting) == ROUNDS_AT_ONCE:
                found.append(pool.submit(score_rounds, waiting))
                waiting = []
            if last:
                break
            imp = _importances_of(whole.fit(features)[0], features)
            features = next_features(features, imp, enc.slots, min(step, len(features) - min_features))
        scored = [r for group in found for r in group.result()]
    return mark_chosen([{"n_features": len(names), "features": names, "mean_score": sum(v) / len(v)} for names, v in scored])


def next_features(features: Sequence[str], imp: Sequence[tuple[str, float]], slots: dict[str, int], n: int) -> list[str]:
    """``features`` without the ``n`` least important; on equal importance the earlier candidate goes."""
    order = sorted(imp, key=lambda fi: (fi[1], slots[fi[0]]))
    drop = {f for f, _ in order[:n]}
    return [f for f in features if f not in drop]


def mark_chosen(path: list[dict]) -> list[dict]:
    """Flag the entry with the highest mean score; a tie goes to the larger set."""
    best = max(path, key=lambda p: (p["mean_score"], p["n_features"]))
    for p in path:
        p["chosen"] = p is best
    return path


PATH_SCHEMA = T.StructType(
    [
        T.StructField("n_features", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("mean_score", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def path_frame(spark, path: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(p["n_features"], p["features"], p["mean_score"], p["chosen"]) for p in path], PATH_SCHEMA
    )


def chosen_features(path: list[dict], candidates: Sequence[str]) -> list[str]:
    best = next(p for p in path if p["chosen"])
    return [c for c in candidates if c in set(best["features"])]
