"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from payfeat.llm.textbytes import running_hash, span_hash, text_bytes, word_spans

CACHED_WORDS = 400_000
ENCODED_AT_ONCE = 1024


class KnownWords:
    """Ids of words by their hash. ``encode`` gives the ids of words not seen before; at most about
    ``CACHED_WORDS`` words are remembered."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode = encode
        self.forget()

    def forget(self) -> None:
        self._keys, self._at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._first, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self._keys) > CACHED_WORDS:
            self.forget()
        counts, ids = [], [self._ids]
        for k in range(0, len(words), ENCODED_AT_ONCE):  # an encoding takes far more memory than its ids
            found = list(self._encode(words[k : k + ENCODED_AT_ONCE]))
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for e in found for i in e), np.uint32, int(counts[-1].sum())))
        count = np.concatenate(counts)
        at = np.arange(len(words)) + len(self._first) - 1
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(count)])
        self._ids = np.concatenate(ids)
        where = np.searchsorted(self._keys, keys)
        self._keys, self._at = np.insert(self._keys, where, keys), np.insert(self._at, where, at)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return self._keys[at] == keys if len(self._keys) else np.zeros(len(keys), bool)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words [start, end) of UTF-8 bytes, and where each word's ids start (one more entry than words)."""
        keys, sample, inverse = np.unique(span_hash(running_hash(data), start, end), return_index=True, return_inverse=True)
        if len(self._keys) > CACHED_WORDS:
            self.forget()
        new = np.flatnonzero(~self._known(keys))
        if len(new):
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(start[sample[new]], end[sample[new]])])
        word = self._at[np.searchsorted(self._keys, keys)][inverse]
        begin = self._first[word]
        count = self._first[word + 1] - begin
        total = np.concatenate([[0], np.cumsum(count)])
        return self._ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])], total


_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,;:!?")] = True


class WordTokenizer:
    """Token ids under a vocabulary file that drops white space between words and never joins a letter to
    a punctuation mark after it, so that a text has the ids of these parts one after the other."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        encode = Tokenizer.from_file(path).encode_batch_fast
        self._words = KnownWords(lambda words: [e.ids for e in encode(words, add_special_tokens=False)])
        self.forget = self._words.forget

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts (one more entry than texts)."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        start, end, _ = word_spans(data, at)
        cut = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        cut = cut[~np.isin(cut, at)]
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        ids, total = self._words.ids(data, start, end)
        return ids, total[np.searchsorted(start, at)]
