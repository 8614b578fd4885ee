"""Language of whole texts: family first, then one-versus-one linear SVMs within the family.

Features are relative frequencies of byte trigrams over lower-cased letters. The machines are
fitted on a bounded sample (``DOCUMENTS_PER_LANGUAGE`` labelled texts per language). A text's score
under a linear machine is the mean weight of its trigrams, so prediction is one table lookup per
byte and needs no feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.linking import only_ids
from payfeat.llm.textbytes import steps, text_bytes

UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 300
BUCKETS = 4096
_SCALE = 40.0

#: Language families by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tk uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    """``weights``: a column per machine, with the bias as last row; ``families`` has a column each, then ``pairs``."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def trigram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at every byte, and where each text starts; runs of non-letters count as one space each."""
    data, at = text_bytes(column)
    b = _LETTER[np.concatenate([data, np.full(2, 32, np.uint8)])].astype(np.uint32)
    edge = at[1:-1]
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    code[edge[edge > 0] - 1] &= 0xFF0000
    code[(b[:-2] == 32) & (b[1:-1] == 32)] = 0
    return ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64), at


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 40) -> np.ndarray:
    """Weights of a squared-hinge linear SVM by dual coordinate descent (Hsieh et al., 2008); ``y`` is 1 or -1."""
    rng = np.random.default_rng(5)
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    curvature = (x * x).sum(axis=1) + 0.5 / cost
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost) / curvature[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w


def train_language_model(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Model fitted on up to ``per_language`` texts of each non-null label, chosen by a hash of the id."""
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(doc_id).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = rows.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).withColumn("k", F.row_number().over(order))
    picked = picked.where(F.col("k") <= per_language).select("id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                code, at = trigram_buckets(part.column("text"))
                x = [np.bincount(code[a:b], minlength=BUCKETS) / max(1, b - a) for a, b in zip(at[:-1], at[1:])]
                column = pa.array([v.astype(np.float32).tobytes() for v in x], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("lang"), column], ["lang", "x"])

    sample = only_ids(rows.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")), picked, "id")
    sample = sample.select("lang", "text").mapInArrow(features, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    labels = np.array(sample["lang"].to_pylist(), dtype=object)
    x = np.array([np.frombuffer(v, np.float32) for v in sample["x"].to_pylist()], np.float64).reshape(-1, BUCKETS)
    x = np.hstack([x * _SCALE, np.ones((len(x), 1))])
    families: dict[str, list[str]] = {}
    for code in sorted(set(labels)):
        families.setdefault(_FAMILY.get(code, code), []).append(code)
    of = np.array([_FAMILY.get(code, code) for code in labels], dtype=object)
    columns = [linear_svm(x, np.where(of == f, 1.0, -1.0)) for f in families]
    pairs = [p for codes in families.values() for p in combinations(codes, 2)]
    for a, b in pairs:
        own = (labels == a) | (labels == b)
        columns.append(linear_svm(x[own], np.where(labels[own] == a, 1.0, -1.0)))
    return LanguageModel(families, pairs, np.array(columns).T.reshape(BUCKETS + 1, -1))


def _margins(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Score of every text under every machine."""
    code, at = trigram_buckets(column)
    filled = np.flatnonzero(np.diff(at))
    out = np.tile(weights[-1], (len(column), 1))
    for k in range(weights.shape[1] if len(filled) else 0):
        total = np.add.reduceat(weights[:-1, k][code], at[:-1][filled])
        out[filled, k] += _SCALE * total / np.diff(at)[filled]
    return out


def _decide(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    names = list(model.families)
    ranked = np.sort(margins[:, : len(names)], axis=1)
    sure = ranked[:, -1] - ranked[:, -2] if len(names) > 1 else np.full(len(margins), 2.0)
    family = np.argmax(margins[:, : len(names)], axis=1)
    lang = np.empty(len(margins), dtype=object)
    for k, name in enumerate(names):
        own, codes = np.flatnonzero(family == k), model.families[name]
        votes = np.zeros((len(own), len(codes)))
        least = np.full((len(own), len(codes)), np.inf)
        for p, (a, b) in enumerate(model.pairs):
            if a in codes:
                m = margins[own, len(names) + p]
                for c, won in ((codes.index(a), m), (codes.index(b), -m)):
                    votes[:, c] += won > 0
                    least[:, c] = np.minimum(least[:, c], won)
        best = np.argmax(votes + 1e-3 * np.tanh(np.minimum(least, 50)), axis=1)
        lang[own] = np.array(codes, dtype=object)[best]
        sure[own] = np.minimum(sure[own], np.abs(least[np.arange(len(own)), best]))
    return lang, 1 / (1 + np.exp(-2 * np.minimum(sure, 50)))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every text under a model
    without languages. Rows that repeat an id, or have none, are judged one by one; other columns
    are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                lang, score = _decide(_margins(part.column("text"), model.weights), model)
                made = [part.column("doc_id"), part.column("letters"), pa.array(lang, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(made, ["doc_id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), letters.alias("letters"), F.col(text).alias("text"))
    if not model.families:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = rows.mapInArrow(predict, f"doc_id {kind}, letters boolean, lang_pred string, score double")
    return rows.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def documents_in_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the texts that are null or have no letter, and with ``lang`` as predicted."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text):
                found, _ = _decide(_margins(part.column(text), model.weights), model)
                at = part.schema.get_field_index(lang)
                yield part.set_column(at, part.schema.field(at), pa.array(found, part.schema.field(at).type))

    known = docs.where(F.col(text).rlike(r"\p{L}"))
    return known.mapInArrow(label, docs.schema) if model.families else known
