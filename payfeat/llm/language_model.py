"""Log-probabilities of whole texts under a bigram model kept as an Elias-Fano trie.

Training counts every word and word pair of the corpus in one shuffle of packed arrays, pre-added
per task. Words are dealt to shards by hash range. A shard is one file with two levels: its words
as a monotone sequence with exact counts, and for each word a monotone pointer to its successors,
which are short hashes sorted within their context, with probabilities in one byte. Every scoring
process maps the files into memory and reads only the pages it needs.

The files lie under ``spark.checkpoint.dir``, which every executor must see as a mounted folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.llm.elias_fano import EliasFano, map_arrays, pack_bits, save_arrays, search
from payfeat.llm.textbytes import mix, steps, word_hashes
from payfeat.sources.tables import work_root

END = np.uint64(mix(np.array([1], np.uint64))[0])
SUCCESSOR_BITS = 40
DISCOUNT = 0.75
GROUP_TOKENS = 3_000_000
MOST_SHARDS = 256
_LEVELS_PER_DECADE = 32.0


class LanguageModelFiles(NamedTuple):
    """Where the shards lie, how many there are, and the size of the training text."""

    folder: str
    shards: int
    tokens: int
    words: int


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and one end token, and where each text starts."""
    words, first = word_hashes(column)
    at = first + np.arange(len(first))
    out = np.full(at[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[at[1:] - 1] = False
    out[inside] = words
    return out, at


def _short(h: np.ndarray) -> np.ndarray:
    return h >> np.uint64(64 - SUCCESSOR_BITS) ^ (h & np.uint64((1 << 24) - 1))


def _shard(h: np.ndarray, shards: int) -> np.ndarray:
    return (((h >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def to_byte(probability: np.ndarray) -> np.ndarray:
    """Probability on a logarithmic scale of 256 levels over eight decades."""
    return np.clip(np.round(-_LEVELS_PER_DECADE * np.log10(np.maximum(probability, 1e-9))), 0, 255).astype(np.uint8)


def from_byte(level: np.ndarray) -> np.ndarray:
    return 10.0 ** (-level.astype(float) / _LEVELS_PER_DECADE)


def _counted(groups: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Distinct words with counts, number of distinct successors, and those successors with counts.

    Texts follow one another, so a text's first word is the successor of an end token."""
    tokens = np.concatenate(groups)
    words, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
    before = np.concatenate([[np.searchsorted(words, END)], place[:-1]])
    pairs, pair_count = np.unique((before.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | _short(tokens), return_counts=True)
    successors = np.bincount((pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64), minlength=len(words))
    return words, count, successors, pairs & np.uint64((1 << SUCCESSOR_BITS) - 1), pair_count


def _five_bytes(x: np.ndarray) -> bytes:
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_five(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


_BLOBS = "shard int, words binary, counts binary, degrees binary, next binary, next_counts binary"


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModelFiles:
    """Counts all of ``docs`` and writes the trie. A null text is an empty one, a single end token."""
    spark = docs.sparkSession
    root = urlparse(work_root(spark))
    if root.scheme not in ("", "file"):
        raise ValueError("language-model files need a spark.checkpoint.dir that executors see as a mounted folder")
    folder = os.path.join(unquote(root.path), f"ngrams-{uuid.uuid4().hex}")
    shards = min(MOST_SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def blobs(groups: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, count, degree, after, pair_count = _counted(groups)
        cut = np.searchsorted(_shard(words, shards), np.arange(shards + 1))
        pointer = np.concatenate([[0], np.cumsum(degree)])
        for s in range(shards):
            a, b = cut[s], cut[s + 1]
            if a < b:
                p, q = pointer[a], pointer[b]
                made = [words[a:b].tobytes(), count[a:b].astype("<u4").tobytes(), degree[a:b].astype("<u4").tobytes()]
                made += [_five_bytes(after[p:q]), pair_count[p:q].astype("<u4").tobytes()]
                columns = [pa.array([s], pa.int32()), *(pa.array([m], pa.binary()) for m in made)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "words", "counts", "degrees", "next", "next_counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[np.ndarray] = []
        for batch in batches:
            for part in steps(batch, "text"):
                groups.append(token_hashes(part.column(0))[0])
                if sum(map(len, groups)) > GROUP_TOKENS:
                    yield from blobs(groups)
                    groups = []
        if groups and sum(map(len, groups)):
            yield from blobs(groups)

    def write(shard: int, rows: list[dict]) -> tuple[int, int]:
        raw = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
        words, place = np.unique(raw, return_inverse=True)
        add = lambda name: np.concatenate([np.frombuffer(r[name], np.uint32) for r in rows])
        count_ = np.bincount(place, add("counts")).astype(np.int64)
        context = np.repeat(place, add("degrees")).astype(np.uint64)
        after = np.concatenate([_from_five(r["next"]) for r in rows])
        pairs, at = np.unique((context << np.uint64(SUCCESSOR_BITS)) | after, return_inverse=True)
        together = np.bincount(at, add("next_counts"))
        context = (pairs >> np.uint64(SUCCESSOR_BITS)).astype(np.int64)
        degree = np.bincount(context, minlength=len(words))
        arrays = {f"words.{k}": v for k, v in EliasFano.encode(words).items()}
        arrays |= {f"pointers.{k}": v for k, v in EliasFano.encode(np.concatenate([[0], np.cumsum(degree)])).items()}
        arrays["counts"] = count_
        arrays["backoff"] = to_byte(DISCOUNT * degree / count_)
        arrays["successors"] = pack_bits(pairs & np.uint64((1 << SUCCESSOR_BITS) - 1), SUCCESSOR_BITS)
        arrays["probabilities"] = to_byte((together - DISCOUNT) / count_[context])
        os.makedirs(folder, exist_ok=True)
        save_arrays(f"{folder}/{shard}", arrays)
        return int(count_.sum()), len(words)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def done() -> pa.RecordBatch:
            tokens, words = write(held[0]["shard"], held)
            return pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([words])], ["tokens", "words"])

        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if held and held[0]["shard"] != row["shard"]:
                    yield done()
                    held = []
                held.append(row)
        if held:
            yield done()

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, _BLOBS)
    rows = rows.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(build, "tokens bigint, words bigint")
    found = rows.collect()
    return LanguageModelFiles(folder, shards, sum(r[0] for r in found), sum(r[1] for r in found))


class _Shard:
    def __init__(self, path: str):
        arrays = map_arrays(path)
        part = lambda name: {k.split(".")[1]: v for k, v in arrays.items() if k.startswith(name + ".")}
        self.words, self.pointers = EliasFano(part("words")), EliasFano(part("pointers"))
        self.counts, self.backoff = arrays["counts"], arrays["backoff"]
        self.successors, self.probabilities = arrays["successors"], arrays["probabilities"]


_open: dict[str, _Shard | None] = {}


def _shard_at(model: LanguageModelFiles, shard: int) -> _Shard | None:
    path = f"{model.folder}/{shard}"
    if path not in _open:
        if len(_open) >= 2 * MOST_SHARDS:
            _open.clear()
        _open[path] = _Shard(path) if os.path.exists(path) else None
    return _open[path]


def score_tokens(tokens: np.ndarray, model: LanguageModelFiles) -> tuple[np.ndarray, np.ndarray]:
    """Training count and model log10-probability of every token."""
    words, place = np.unique(tokens, return_inverse=True)
    before = np.concatenate([[np.searchsorted(words, END)], place[:-1]])
    pairs, pair = np.unique(before * len(words) + place, return_inverse=True)
    context, after = np.divmod(pairs, len(words))
    count, backoff = np.zeros(len(words), np.int64), np.ones(len(words))
    seen = np.zeros(len(pairs))
    short = _short(words)
    cut = np.searchsorted(_shard(words, model.shards), np.arange(model.shards + 1))
    cut_pairs = np.searchsorted(context, cut)
    for s in np.flatnonzero(np.diff(cut)):
        shard, own = _shard_at(model, int(s)), slice(cut[s], cut[s + 1])
        if shard is None:
            continue
        at = shard.words.find(words[own])
        known = np.flatnonzero(at >= 0)
        count[own][known] = shard.counts[at[known]]
        backoff[own][known] = from_byte(shard.backoff[at[known]])
        begin, end = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        begin[known] = shard.pointers.get(at[known])
        end[known] = shard.pointers.get(at[known] + 1)
        mine = slice(cut_pairs[s], cut_pairs[s + 1])
        local = context[mine] - cut[s]
        hit = search(shard.successors, SUCCESSOR_BITS, begin[local], end[local], short[after[mine]])
        seen[mine] = np.where(hit >= 0, from_byte(shard.probabilities[np.maximum(hit, 0)]), 0.0) if len(hit) else 0
    single = (count + 1) / (model.tokens + model.words + 1)
    score = np.log10(np.minimum(1.0, seen + backoff[context] * single[after]))
    return count[place], score[pair]


def score_texts(docs: DataFrame, model: LanguageModelFiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (add-one single words) and ``score``, both log10.

    A null or empty text is one end token. Rows that repeat an id, or have none, are scored one by
    one; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                tokens, at = token_hashes(part.column("text"))
                count, chance = score_tokens(tokens, model)
                base = np.log10((count + 1) / (model.tokens + model.words + 1))
                made = [np.diff(at), np.add.reduceat((count > 0).astype(np.int64), at[:-1]), np.full(part.num_rows, model.tokens)]
                made += [np.add.reduceat(base, at[:-1]), np.add.reduceat(chance, at[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, made)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
