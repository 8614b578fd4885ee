import numpy as np
import pytest
from pyspark.sql import functions as F

from payfeat.llm import embedding_dedup, top_k
from payfeat.llm.elias_fano import EliasFano
from tests.llm.helpers import groups

ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]


def _table(spark, vectors, labels):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], lab, "x") for k, (v, lab) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rep string")


def _vectors(seed):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(40, 8))
    near = base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 8)) * rng.choice([0, 0.05, 0.2], (160, 1))
    return [*ODD, *np.vstack([base, near]).astype(np.float32).tolist()], rng


@pytest.mark.parametrize("block", [2048, 16])
def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    vectors, rng = _vectors(1)
    labels = [None if k % 17 == 0 else int(k % 3 == 0) for k in range(len(vectors))]
    x = {k: np.array(v) / np.linalg.norm(v) for k, v in enumerate(vectors) if k >= len(ODD)}
    pairs = [(i, j) for i in x for j in x if i > j and labels[i] is not None and labels[i] == labels[j] and x[i] @ x[j] >= 0.98]
    found = embedding_dedup.near_duplicate_vectors(_table(spark, vectors, labels), threshold=0.98).collect()
    low = groups(len(vectors), pairs)
    links = np.bincount(np.array(pairs).ravel(), minlength=len(vectors))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {k: (links[k], low[k], low[k] == k) for k in range(len(vectors))}


def test_rows_that_repeat_an_id_are_all_returned(spark):
    rows = [(1, [1.0, 0.0], 1), (1, None, 1), (2, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (3, [0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicate_vectors(table).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "2", "2", "3", "None"]


def test_cells_grow_with_the_rows_where_that_saves_copies():
    rng = np.random.default_rng(5)
    base = embedding_dedup.unit_rows(rng.normal(size=(400, 64)))
    near = embedding_dedup.unit_rows(base[rng.integers(0, 400, 6000)] + rng.normal(size=(6000, 64)) * 0.01)
    few, many = (len(embedding_dedup.fitted_centres(near, n, 0.2)) for n in (1_000, 100_000_000))
    assert few == embedding_dedup.CELLS < many


def test_highest_products_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 50)
    vectors, _ = _vectors(2)
    x = np.array([np.floor(64 * np.array(v)) for v in vectors[len(ODD) :]])
    ids = np.arange(len(ODD), len(vectors))
    found = {}
    for r in top_k.highest_products(_table(spark, vectors, [1] * len(vectors)), F.col("vec_id") % 5 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in ids[ids % 5 == 0]:
        score = x @ x[q - len(ODD)]
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:10]
        assert found.pop(q) == [(ids[k], int(score[k])) for k in order]
    assert not found


def test_empty_vector_tables(spark):
    none = _table(spark, [[1.0]], [1]).where("false")
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert top_k.highest_products(none, F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (500, 600), (3000, 2**64 - 1)])
def test_monotone_sequences_round_trip(n, top):
    values = np.unique(np.random.default_rng(n).integers(0, top, n, dtype=np.uint64, endpoint=True))
    kept = EliasFano(EliasFano.encode(values))
    assert (kept.get(np.arange(len(values))) == values).all()
    assert (kept.find(values) == np.arange(len(values))).all()
    absent = np.setdiff1d(values + np.uint64(1), values)
    assert (kept.find(absent) == -1).all()
