"""Documents packed into training sequences of a fixed length by sum-of-squares online packing.

Each task packs its own documents as they come, so nothing is shuffled. A document longer than a
sequence fills whole sequences first. Its rest goes to the fill level that minimises the sum of
squared counts of open sequences per level (Csirik et al., 2006); an array holds these counts. The
sequences still open at the end are poured together into full ones, and what remains closes at
powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeat.llm.textbytes import steps
from payfeat.llm.tokens import WordTokenizer

END_OF_TEXT = 1
STEP_BYTES = 1 << 20  # larger steps than elsewhere, as distinct words are encoded once a step
_tokenizers: dict[str, WordTokenizer] = {}


class Levels:
    """Open sequences by fill level, and the choice of the next one."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, piece: tuple, size: int) -> list | None:
        """Add ``piece`` to a sequence; returns the sequence if that fills it."""
        gain = np.where(self.count > 0, 1 - 2 * self.count, np.iinfo(np.int32).max)[: self.length - size + 1]
        gain[0] = 0
        after = 2 * self.count[size:] + 1
        after[-1] = 0
        level = int(np.argmin(gain + after))
        sequence = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.open[level + size].append(sequence)
        self.count[level + size] += 1
        return None

    def rest(self) -> Iterator[list]:
        """The open sequences as full ones, then ones whose lengths are powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc, start, ids, total = pieces.pop(0)
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, ids[room:], total))
                    ids = ids[:room]
                room -= len(ids)
                sequence.append((doc, start, ids, total))
            yield sequence


def pack_documents(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every document is followed by the id ``END_OF_TEXT``; a null or empty text is only that id.
    ``vocabulary`` is a tokenizer file, readable on every executor, that drops white space. Rows
    that repeat an id, or have none, are packed one by one; other columns are ignored. The
    pieces of a document lie in the sequences of one task, and sequence ids hold the task's number.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.setdefault(vocabulary, None) or WordTokenizer(vocabulary)
        _tokenizers[vocabulary] = tokenizer
        levels, done = Levels(length), []
        number = TaskContext.get().partitionId() << 32

        def rows() -> pa.RecordBatch:
            nonlocal number
            made = []
            for sequence in done:
                offset = 0
                for doc, start, ids, total in sequence:
                    made.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                    offset += len(ids)
                number += 1
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), kinds)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for part in steps(batch, "text", STEP_BYTES):
                tokens, first = tokenizer.encode(part.column("text"))
                for doc, a, b in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:]):
                    ids = np.append(tokens[a:b], np.uint32(END_OF_TEXT))
                    whole = len(ids) // length * length
                    done += [[(doc, k, ids[k : k + length], len(ids))] for k in range(0, whole, length)]
                    if whole < len(ids) and (full := levels.place((doc, whole, ids[whole:], len(ids)), len(ids) - whole)):
                        done.append(full)
                if done:
                    yield rows()
        done += levels.rest()
        tokenizer.forget()  # the process lives on after this task
        if done:
            yield rows()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pack,
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
