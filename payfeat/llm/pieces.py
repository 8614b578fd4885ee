"""Whole texts as piece ids of a byte-pair vocabulary, and back again.

The encoder keeps a table with one entry per prefix of the text: the last piece of that prefix's
encoding. An automaton lists the pieces that end at a character; exactly one of them is *compatible*
with the last piece of the prefix before it, which means that merging the two together by the
vocabulary's rules leaves them as they are. The ids are then read backwards from the end of the text.
Every character is thus visited once, however long a text without spaces may be. Texts are cut where
no piece of the vocabulary can reach across, and each distinct part is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.llm.textbytes import steps, text_bytes
from payfeat.llm.tokens import KnownWords

SPACE = "▁"
REMEMBERED = 1_000_000
STEP_BYTES = 1 << 20


def cut_marks(pieces: list[str]) -> np.ndarray:
    """Class of every byte: 1 for ASCII letters, 2 for other ASCII characters, 0 where a text is not cut.

    Texts may be cut between the classes if no piece joins them, directly or through characters that
    appear with both."""
    marks = {chr(c) for c in range(128) if not chr(c).isalpha()}
    bodies = [set(p.lstrip(SPACE)) for p in pieces]
    while more := {c for body in bodies if body & marks for c in body - marks}:
        marks |= more
    return np.array([0 if b > 127 else 1 + (chr(b) in marks) for b in range(256)], np.int8)


class PieceEncoder:
    """Ids under a byte-pair model file without pieces defined by its user."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self._normalize = model.normalize
        self._ends = model.bos_id(), model.eos_id()
        self._unknown = model.unk_id()
        self._ids, self._scores, self._bytes, surface = {}, {}, {}, []
        for k in range(len(model)):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self._bytes[int(piece[1:-1], 16)] = k
                surface.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k):
                surface.append(" ⁇ ".encode() if model.is_unknown(k) else b"")
            else:
                self._ids[piece], self._scores[piece] = k, model.get_score(k)
                surface.append(piece.replace(SPACE, " ").encode())
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._surface_at = np.cumsum([0, *map(len, surface)])
        self._automaton = ahocorasick.Automaton()
        self._follows: list[dict[str, bool]] = []
        for piece in self._ids:
            self._follows.append({})
            self._automaton.add_word(piece, (piece, len(piece), self._follows[-1]))
        self._automaton.make_automaton()
        self._tested = 0
        self._class = cut_marks(list(self._ids))
        self._reach_over_spaces = any(SPACE in p.lstrip(SPACE) for p in self._ids)
        self._known = KnownWords(lambda parts: map(self.part_ids, parts))

    def merged(self, text: str) -> list[str]:
        """``text`` by the definition: the best-scored neighbours are merged first, the leftmost on a tie."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self._scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, before: str, piece: str, follows: dict[str, bool]) -> bool:
        """Whether ``piece`` can follow ``before``, which is empty at the start; ``follows`` keeps the answer."""
        if self._tested >= REMEMBERED:
            for known in self._follows:
                known.clear()
            self._tested = 0
        self._tested += 1
        found = follows[before] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def pieces(self, text: str) -> list[str]:
        """Pieces of a normalised text; a character outside the vocabulary is a piece of its own."""
        last: list[str | None] = ["", *[None] * len(text)]
        for end, (piece, size, follows) in self._automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    before = last[end - size] = text[end - size - 1]
                fits = follows.get(before)
                if fits or (fits is None and self._compatible(before, piece, follows)):
                    last[end] = piece
        found, end = [], len(text)
        while end:
            found.append(last[end] or text[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def part_ids(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(part):
            k = self._ids.get(piece)
            if k is not None:
                ids.append(k)
            elif self._bytes:
                ids += [self._bytes[b] for b in piece.encode()]
            elif not ids or ids[-1] != self._unknown:
                ids.append(self._unknown)
        return ids

    def _parts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the parts of normalised texts start, and the index of each text's first part."""
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True
        if not self._reach_over_spaces:
            mark = SPACE.encode()
            space = np.zeros(len(data) + len(mark), bool)
            space[len(mark) : -2] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
            cut[:-1] |= space[len(mark) :] & ~space[: -len(mark)]
            kind = self._class[data]
            cut[1:-1] |= kind[1:] * kind[:-1] == 2
        start = np.flatnonzero(cut[:-1])
        return start, np.searchsorted(start, at)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts between the begin and end ids."""
        data, at = text_bytes(pa.array(map(self._normalize, texts), pa.large_string()))
        if not len(data):
            return [np.array(self._ends, np.uint32) for _ in texts]
        start, first = self._parts(data, at)
        ids, total = self._known.ids(data, start, np.append(start[1:], len(data)))
        bounds = total[first]
        begin, end = (np.array([e], np.uint32) for e in self._ends)
        return [np.concatenate([begin, ids[a:b], end]) for a, b in zip(bounds[:-1], bounds[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        begin = self._surface_at[ids]
        count = self._surface_at[ids + 1] - begin
        total = np.cumsum(count)
        raw = self._surface[np.repeat(begin - total + count, count) + np.arange(total[-1] if len(ids) else 0)]
        return raw.tobytes().removeprefix(b" ").decode(errors="replace")


def encode_and_decode(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` (little-endian 32-bit ids with the begin and end ids) and
    ``decoded``, the text that these ids stand for.

    ``model`` is a vocabulary file that every executor can read. A null text is empty and has only the
    two outer ids. Rows that repeat an id, or have none, are encoded one by one; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for part in (p for batch in batches for p in steps(batch, "text", STEP_BYTES)):
            ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            columns = [pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "ids", "decoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
