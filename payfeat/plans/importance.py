"""Feature importance as the change that a feature's splits make to a boosted model's prediction.

A split with mean amounts ``left`` and ``right`` on its two sides changes the prediction by
left_rows * (left - m)² + right_rows * (right - m)², where m is the mean over both sides. The amounts are
what the tree adds to the raw score, so they are weighted as the model weights the tree.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from payfeat.plans import model_jobs, selection
from payfeat.sources.tables import read_table, work_root

SCHEMA = (
    "feature string, importance double, "
    "splits array<struct<tree:int,left_rows:bigint,right_rows:bigint,left_value:double,right_value:double>>"
)


@dataclass(frozen=True)
class Split:
    feature: int
    tree: int
    left_rows: int
    right_rows: int
    left_value: float
    right_value: float

    @property
    def change(self) -> float:
        rows = self.left_rows + self.right_rows
        mean = (self.left_rows * self.left_value + self.right_rows * self.right_value) / rows
        return self.left_rows * (self.left_value - mean) ** 2 + self.right_rows * (self.right_value - mean) ** 2


def tree_splits(tree: int, weight: float, nodes: Sequence[Row]) -> list[Split]:
    """Splits of one stored tree. Values come from the leaves, so a side's value is the mean over its rows."""
    by_id = {n.id: n for n in nodes}
    found: list[Split] = []

    def side(k: int) -> tuple[int, float]:
        node = by_id[k]
        if node.leftChild < 0:
            return node.rawCount, weight * node.prediction
        (a, x), (b, y) = side(node.leftChild), side(node.rightChild)
        found.append(Split(node.split.featureIndex, tree, a, b, x, y))
        return a + b, (a * x + b * y) / (a + b)

    side(0)
    return found


def stored_trees(spark: SparkSession, model) -> list[Split]:
    """All splits of a fitted boosted model. It is saved to the shared folder, as only the saved form tells
    how many rows a node had; there are at most 2**depth splits a tree."""
    path = f"{work_root(spark)}/model-{uuid.uuid4().hex}"
    model.save(path)
    trees: dict[int, list[Row]] = {}
    for row in read_table(spark, f"{path}/data").collect():
        trees.setdefault(row.treeID, []).append(row.nodeData)
    return [s for k in sorted(trees) for s in tree_splits(k, model.treeWeights[k], trees[k])]


def share_of_changes(features: Sequence[str], splits: Sequence[Split]) -> list[tuple[str, float, list[tuple]]]:
    """Per feature: its share of all changes in percent, and its splits. Without any split all shares are 0."""
    total = sum(s.change for s in splits)
    made = []
    for k, name in enumerate(features):
        own = [s for s in splits if s.feature == k]
        shown = [(s.tree, s.left_rows, s.right_rows, s.left_value, s.right_value) for s in own]
        made.append((name, 100 * sum(s.change for s in own) / total if total else 0.0, shown))
    return made


def prediction_change_importance(fm: DataFrame, estimator=None) -> DataFrame:
    """One row per candidate of the feature matrix, from a boosted classifier fitted on all rows."""
    enc = model_jobs.prepare(fm)
    model = selection.fit(enc, model_jobs.CANDIDATES, estimator=estimator)
    return fm.sparkSession.createDataFrame(share_of_changes(model_jobs.CANDIDATES, stored_trees(fm.sparkSession, model)), SCHEMA)
