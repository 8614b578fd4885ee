"""Date folds, earlier label rates and importance by change in prediction, on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from payfeat.operators.category_rates import add_earlier_label_rate
from payfeat.plans import importance
from payfeat.schemas import FEATURE_MATRIX

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def _matrix(spark, n=600):
    rng = random.Random(6)
    rows = []
    for k in range(n):
        client = rng.randrange(60)
        label = int(client % 2 == 0 if rng.random() < 0.9 else rng.random() < 0.5)
        values = {"row_id": k, "obs_time": START + 2 * (k // 20) * DAY, "client_id": client, "label": label, "segment": rng.choice("xy")}
        values["main_channel"] = rng.choice([None, "APP", "app"])
        rows.append(tuple(values.get(f.name, None if f.name == "noise_2" and k % 5 == 0 else rng.random()) for f in FEATURE_MATRIX.fields))
    return spark.createDataFrame(rows, FEATURE_MATRIX)


def test_rates_see_only_earlier_labels(spark):
    fm = _matrix(spark)
    rows = fm.collect()
    found = {r.row_id: r.rate for r in add_earlier_label_rate(fm, "main_channel", "rate", "label", "obs_time").collect()}
    assert len(found) == len(rows)
    for r in rows:
        past = [o.label for o in rows if o.main_channel == r.main_channel and o.obs_time <= r.obs_time - 5 * DAY]
        assert found[r.row_id] == pytest.approx((sum(past) + 0.5) / (len(past) + 1))


def _node(k, rows, value, left=-1, right=-1, feature=-1):
    return Row(id=k, rawCount=rows, prediction=value, leftChild=left, rightChild=right, split=Row(featureIndex=feature))


def test_importance_of_a_tree_worked_by_hand():
    # 10 rows: 6 go left with value 1; 4 go right, where 1 row has value 5 and 3 have value -3 (mean -1).
    nodes = [_node(0, 10, 0.2, 1, 2, feature=1), _node(1, 6, 1.0), _node(2, 4, -1.0, 3, 4, feature=0), _node(3, 1, 5.0), _node(4, 3, -3.0)]
    splits = importance.tree_splits(7, 0.5, nodes)
    # Half the weight: 6 * 0.4² + 4 * 0.6² = 2.4 for the first split, 1 * 3² + 3 * 1² = 12 for the second.
    assert importance.share_of_changes(["a", "b", "c"], splits) == [
        ("a", pytest.approx(100 * 12 / 14.4), [(7, 1, 3, 2.5, -1.5)]),
        ("b", pytest.approx(100 * 2.4 / 14.4), [(7, 6, 4, 0.5, -0.5)]),
        ("c", 0.0, []),
    ]
