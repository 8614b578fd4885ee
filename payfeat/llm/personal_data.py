"""Personal data in whole texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers. The field (Sarawagi and
Cohen, 2004) adds spans that people write differently. It looks at stretches of neighbouring words
with a digit or an at sign, scores whole candidate spans of up to ``LONGEST`` words, and a dynamic
program picks boundaries and kinds together. It is trained on distinct stretches, up to
``KIND_STRETCHES`` with each kind of personal data and ``CLEAN_STRETCHES`` without any, with the
spans of the patterns as labels.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.textbytes import steps

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6
KIND_STRETCHES = 150
CLEAN_STRETCHES = 900
DECODED_WORDS = 512
_TRIGGER = re.compile("[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORDS = re.compile(r"[^\s\"'<>,;=#$%&*|]+")
_EDGES = ".:!?/"


def digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _fits_a_byte(part: str) -> bool:
    """Whether ASCII digits, with any number of zeros before them, stand for at most 255."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(int(d) for d in number[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    sign = text.find("@")
    while sign >= 0:
        start = sign
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < sign and (domain := _DOMAIN.match(text, sign + 1)):
            end = domain.end()
            yield start, end
        sign = text.find("@", max(sign + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns as (kind, start, end), by kind and then start."""
    if not _TRIGGER.search(text):
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_fits_a_byte, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


def stretches(text: str) -> Iterator[np.ndarray]:
    """Runs of neighbouring words that each hold a digit or an at sign, one row of start and end per word."""
    run = array("q")
    seen = -1
    for hit in _TRIGGER.finditer(text):
        if hit.start() < seen:
            continue
        start = hit.start()
        while start > max(seen, 0) and not text[start - 1].isspace() and text[start - 1] not in "\"'<>,;=#$%&*|":
            start -= 1
        seen = _WORDS.match(text, start).end()
        word = text[start:seen]
        a, b = start + len(word) - len(word.lstrip(_EDGES)), seen - len(word) + len(word.rstrip(_EDGES))
        if run and start - run[-1] > 1:
            yield np.array(run).reshape(-1, 2)
            run = array("q")
        run.extend((a, b))
    if run:
        yield np.array(run).reshape(-1, 2)


def span_features(s: str) -> list[float]:
    """What a whole candidate span looks like."""
    d = digits(s)
    n, letters, signs = len(d), any(c.isalpha() for c in s), s.count("@")
    parts = s.split(".")
    plain = not letters and not signs
    return [
        1.0,
        float(signs == 1 and "." in s.partition("@")[2].strip(".") and s[0] != "@"),
        float(signs > 0),
        float(letters),
        float(plain and len(parts) == 4 and all(0 < len(p) < 4 and digits(p) == p and int(p) < 256 for p in parts)),
        float(plain and len(parts) == 4),
        float(plain and s[0] in "+(" and 9 <= n <= 15),
        float(plain and 9 <= n <= 12),
        float(plain and 13 <= n <= 19 and passes_luhn(d)),
        float(plain and 13 <= n <= 19),
        float(n < 9),
        float(n > 19),
        float(s[0] == "+"),
        float(" " in s),
    ]


def _candidates(text: str, words: list[tuple[int, int]], done: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges [i, j) of up to ``LONGEST`` words that end after the first ``done`` words, ordered by end,
    and their features."""
    spans = [(i, j) for j in range(done + 1, len(words) + 1) for i in range(max(0, j - LONGEST), j)]
    made = [span_features(text[words[i][0] : max(words[j - 1][1], words[i][0] + 1)] or " ") for i, j in spans]
    return np.array(spans), np.array(made)


def _scores(spans: np.ndarray, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score per span and kind; the last column is no personal data, which covers single words only."""
    score = features @ weights
    score[spans[:, 1] - spans[:, 0] > 1, -1] = -np.inf
    return score


def decode(text: str, words: np.ndarray, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Best segmentation of a stretch, without its words of no kind.

    A candidate reaches back ``LONGEST`` words at most, so they are made and scored ``DECODED_WORDS`` words at
    a time. Of the words before, only the best way to each is kept, as a few numbers."""
    n = len(words)
    best = np.full(n + 1, -np.inf)
    best[0] = 0.0
    back = np.zeros((n + 1, 2), np.int32)
    for first in range(0, n, DECODED_WORDS):
        low = max(0, first - LONGEST + 1)
        spans, features = _candidates(text, words[low : first + DECODED_WORDS].tolist(), first - low)
        score = _scores(spans, features, weights)
        kind = np.argmax(score, axis=1)
        value = score[np.arange(len(score)), kind]
        reached = best[low : first + DECODED_WORDS + 1].tolist()
        for (i, j), k, v in zip(spans.tolist(), kind.tolist(), value.tolist()):
            if reached[i] + v > reached[j]:
                reached[j] = reached[i] + v
                back[low + j] = low + i, k
        best[low : low + len(reached)] = reached
    found, j = [], n
    while j:
        i, k = back[j].tolist()
        if k < len(KINDS):
            found.append((KINDS[k], int(words[i, 0]), int(words[j - 1, 1])))
        j = i
    return found


def _expected(spans: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """Probability of every span and kind over all segmentations of ``n`` words."""
    total = np.logaddexp.reduce(score, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    for (i, j), s in zip(spans, total):
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
    for i, j, s in sorted(zip(*spans.T, total), key=lambda x: -x[0]):
        behind[i] = np.logaddexp(behind[i], behind[j] + s)
    return np.exp(score + (ahead[spans[:, 0]] + behind[spans[:, 1]] - ahead[n])[:, None])


def train_field(examples: list[str], epochs: int = 6) -> np.ndarray:
    """Weights (features by kinds) that maximise the likelihood of the pattern spans in the stretches."""
    weights = np.zeros((len(span_features("0")), len(KINDS) + 1))
    cases = []
    for text in sorted(examples):
        known = pattern_spans(text)
        for words in stretches(text):
            words = words[:40].tolist()
            spans, features = _candidates(text, words)
            at = {(int(i), int(j)): k for k, (i, j) in enumerate(spans)}
            gold, covered = np.zeros((len(spans), len(KINDS) + 1)), set()
            for kind, a, b in known:
                inside = [k for k, w in enumerate(words) if w[0] >= a - 1 and w[1] <= b + 1]
                if inside and (r := (inside[0], inside[-1] + 1)) in at and not covered & set(inside):
                    gold[at[r], KINDS.index(kind)] = 1
                    covered |= set(inside)
            for k in set(range(len(words))) - covered:
                gold[at[k, k + 1], -1] = 1
            cases.append((spans, features, gold, len(words)))
    rng = np.random.default_rng(3)
    for epoch in range(epochs):
        for c in rng.permutation(len(cases)):
            spans, features, gold, n = cases[c]
            slope = features.T @ (gold - _expected(spans, _scores(spans, features, weights), n))
            weights += 0.5 / (1 + epoch) * (slope - 1e-3 * weights)
    return weights


def all_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """Pattern spans (marked true) and the field's spans that touch none of them, by kind and then start."""
    base = pattern_spans(text)
    out = [(*s, True) for s in base]
    taken = sorted((a, b) for _, a, b in base)
    starts = np.array([a for a, _ in taken])
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0, int)
    for words in stretches(text):
        for kind, a, b in decode(text, words, weights):
            k = int(np.searchsorted(starts, b))
            if a < b and not (k and ends[k - 1] > a):
                out.append((kind, a, b, False))
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def fit_field(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights trained on a bounded sample of distinct stretches from ``docs``, the first by hash of
    each kind and of those without personal data, so that copies do not crowd out any of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in steps(batch, "text")):
            made = {t[w[0, 0] : w[-1, 1]] for t in part.column(0).to_pylist() for w in stretches(t)}
            found = [(kind, m) for m in made if 0 < len(m) < 200 for kind in {k for k, _, _ in pattern_spans(m)} or {"none"}]
            columns = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "stretch"])

    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = rows.mapInArrow(cut, "kind string, stretch string").distinct()
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("stretch"), "stretch")))
    # The first condition lets Spark drop all other rows before they are gathered by kind.
    rows = rows.where(F.col("nth") <= CLEAN_STRETCHES).where((F.col("nth") <= KIND_STRETCHES) | (F.col("kind") == "none"))
    return train_field([r[0] for r in rows.select("stretch").distinct().collect()])


def find_personal_data(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of kind, start, end (code points, end
    exclusive) and ``base``, true for the fixed patterns, ordered by kind and start.

    A null or empty text has no spans. Rows that repeat an id, or have none, are searched one by
    one; other columns are ignored."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in steps(batch, "text")):
            rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in all_spans(t, weights)] if t else [] for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, span)], ["doc_id", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"
    searched = F.when(F.col(text).rlike("[0-9@]"), F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), searched.alias("text")).mapInArrow(find, schema)


def redact(text: str, weights: np.ndarray) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b, _ in sorted(all_spans(text, weights), key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redacted_documents(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; rows, columns and null texts stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in steps(batch, text)):
            at = part.schema.get_field_index(text)
            new = [redact(t, weights) if t else t for t in part.column(at).to_pylist()]
            yield part.set_column(at, part.schema.field(at), pa.array(new, part.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
