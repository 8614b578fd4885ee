"""Sorted integers in a few bits each, searched in place on memory-mapped files."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Unsigned values below 2**width (width up to 56) side by side, ready for ``read_bits``."""
    out = []
    for part in np.array_split(values.astype("<u8"), -(-len(values) // (1 << 18)) or 1):
        # A multiple of 8 values fills whole bytes, so parts can be joined.
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
        out.append(bits.ravel())
    return np.concatenate([np.packbits(np.concatenate(out), bitorder="little"), np.zeros(8, np.uint8)])


def read_bits(packed: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The values at the given places of ``pack_bits``."""
    if not width:
        return np.zeros(len(at), np.uint64)
    bit = at.astype(np.int64) * width
    words = np.ndarray((len(packed) - 7,), "<u8", packed, strides=(1,))
    return (words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)


class EliasFano:
    """A non-decreasing sequence: low bits packed, high bits as gaps in unary."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.n, self.width = (int(x) for x in arrays["shape"])
        self.low, self.high, self.ones = arrays["low"], arrays["high"], arrays["ones"]
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        n = len(values)
        top = int(values[-1]) if n else 0
        width = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
        high = (values.astype(np.uint64) >> np.uint64(width)).astype(np.int64)
        bits = np.zeros(-(-(n + (top >> width) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        low = values.astype(np.uint64) & np.uint64((1 << width) - 1)
        return {"shape": np.array([n, width]), "low": pack_bits(low, width), "high": np.packbits(bits, bitorder="little"), "ones": ones}

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the k-th (from 0) one or zero among the high bits."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        found = np.empty(len(k), np.int64)
        for a in range(0, len(k), 1 << 16):
            w = word[a : a + (1 << 16)]
            bits = np.unpackbits(self.high.reshape(-1, 8)[w], axis=1, bitorder="little")
            seen = np.cumsum(bits if bit else 1 - bits, axis=1, dtype=np.uint8)
            found[a : a + len(w)] = w * 64 + np.argmax(seen == (k[a : a + len(w)] - before[w] + 1)[:, None], axis=1)
        return found

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        high = (self._select(at, 1) - at).astype(np.uint64)
        return (high << np.uint64(self.width)) | read_bits(self.low, self.width, at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        if not self.n:
            return np.full(len(values), -1)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        known = high < self.zeros[-1] - 1
        high = np.where(known, high, 0)
        end = self._select(high, 0) - high
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        low = values & np.uint64((1 << self.width) - 1)
        at = search(self.low, self.width, begin, end, low)
        return np.where(known, at, -1)


def search(packed: np.ndarray, width: int, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value within its own sorted range [begin, end) of packed values, or -1."""
    a, b = begin.astype(np.int64), end.astype(np.int64)
    todo = np.flatnonzero(a < b)
    while len(todo):
        middle = (a[todo] + b[todo]) // 2
        less = read_bits(packed, width, middle) < values[todo]
        a[todo] = np.where(less, middle + 1, a[todo])
        b[todo] = np.where(less, b[todo], middle)
        todo = todo[a[todo] < b[todo]]
    hit = a < end
    hit[hit] = read_bits(packed, width, a[hit]) == values[hit]
    return np.where(hit, a, -1)


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """All arrays in one file that appears whole or not at all."""
    listed, at = {}, 0
    for name, x in arrays.items():
        listed[name] = (at, x.dtype.str, len(x))
        at += -(-x.nbytes // 8) * 8
    head = json.dumps(listed).encode()
    head += b" " * (-len(head) % 8)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        f.write(np.int64(len(head)).tobytes() + head)
        for x in arrays.values():
            f.write(x.tobytes() + bytes(-x.nbytes % 8))
    os.replace(part, path)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, read only where they are touched."""
    data = np.memmap(path, np.uint8, "r")
    head = int(data[:8].view(np.int64)[0])
    listed = json.loads(data[8 : 8 + head].tobytes())
    return {k: np.frombuffer(data, dtype, n, 8 + head + at) for k, (at, dtype, n) in listed.items()}
