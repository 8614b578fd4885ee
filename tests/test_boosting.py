"""Boosted trees that grow together, against Spark's own, on small made-up matrices."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from payfeat.plans import selection
from tests.test_selection import _matrix

FEATURES = ["sig", "noise", "gappy", "cat"]


@pytest.mark.parametrize("model", [GBTClassifier, GBTRegressor])
def test_trees_equal_those_of_separate_fits(spark, model):
    enc = selection.prepare(_matrix(spark), FEATURES, ["cat"], "label", "obs_time", "row_id", 3)
    sets = [F.col("_position") < 60, F.col("_position") >= 90, F.lit(True)]
    estimator = model(maxIter=12, maxDepth=3, seed=1)
    found = selection.FitsTogether(enc, sets, estimator).fit(FEATURES[1:])
    shown = "probability" if model is GBTClassifier else "prediction"
    for rows, own in zip(sets, found):
        spark_model = selection.fit(enc, FEATURES[1:], enc.frame.where(rows), estimator)
        assert list(own.importances) == pytest.approx(list(spark_model.featureImportances.toArray()))
        a, b = (
            [r[shown] for r in selection.predict(m, enc, FEATURES[1:], enc.frame).orderBy("_position").collect()] for m in (own, spark_model)
        )
        assert a == pytest.approx(b)


def test_all_sets_share_the_jobs_of_one_fit(spark):
    enc = selection.prepare(_matrix(spark), FEATURES, ["cat"], "label", "obs_time", "row_id", 3)
    fits = selection.FitsTogether(enc, selection._training_rows(enc), selection.default_estimator(max_iter=4, max_depth=2))
    spark.sparkContext.setJobGroup("fits", "fits of three folds")
    fits.fit(FEATURES)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fits")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 4 * 2


def test_choices_of_features_share_the_jobs_of_one_fit(spark):
    enc = selection.prepare(_matrix(spark), FEATURES, ["cat"], "label", "obs_time", "row_id", 3)
    fits = selection.FitsTogether(enc, selection._training_rows(enc), selection.default_estimator(max_iter=4, max_depth=2))
    choices = [FEATURES, ["noise", "cat"], ["gappy"]]
    spark.sparkContext.setJobGroup("choices", "three choices of features")
    together = fits.fit_each(choices)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("choices")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 4 * 2
    for features, models in zip(choices, together):
        for a, b in zip(models, fits.fit(features), strict=True):
            assert np.array_equal(a.feature, b.feature) and np.array_equal(a.right, b.right)
            assert np.allclose(a.value, b.value) and np.allclose(a.importances, b.importances)
