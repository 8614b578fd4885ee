"""Phrases whose words stand together far more often than their parts do, per language.

Every task counts the phrases of its texts in a trie over word ids in the manner of a HAT-trie
(Askitis and Sinha, 2007): upper levels branch by word, and below them hash containers hold all phrases
of a range of words. A container that grows too large is split between two words, or bursts into a new
level once a single word fills it. When the trie is full, its largest subtrees leave as sorted runs, and
each partition merges the runs of its phrases.

Words and pairs are counted first. A phrase of three words cannot occur often enough unless both of its
pairs do, so the second count passes over all others. It knows the frequent pairs from a Bloom filter of
fixed size: a pair that it takes for frequent by mistake costs a count, never a result.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfeat.llm.linking import stored
from payfeat.llm.textbytes import steps

LONGEST = 3
WORD_BITS = 21
CONTAINER = 1 << 14
HELD_PHRASES = 1_000_000
HELD_WORDS = 500_000
FILTER_BITS = 1 << 27
BITMAP_BITS = 1 << 15
STEP_BYTES = 1 << 20
_WORD = (1 << WORD_BITS) - 1

# Bytes that end a piece of text become 0xFF, which UTF-8 never uses; a tab counts as a space.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_READ_AS = bytes(0xFF if b in _ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def token_slices(texts: list[str]) -> Iterator[list[bytes]]:
    """Lower-cased words of all texts in order, with ``b"\\xff"`` wherever a phrase cannot go on."""
    raw = "\n".join(texts).encode().translate(_READ_AS)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + STEP_BYTES)
        end = len(raw) if end < 0 else end
        yield raw[at:end].replace(b"\xff", b" \xff ").split()
        at = end


class WordIds(dict):
    """Numbers words as they come, and keeps their checksums; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b"\xff": 0})
        self.checksums = array("L", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        self.checksums.append(zlib.crc32(word))
        return found


def _filter_places(first, second, language):
    """Two places of a pair in the filter, from checksums; the same for columns and for arrays."""
    return [(first * a + second * b + language) % FILTER_BITS for a, b in ((1_000_003, 998_244_353), (754_974_721, 12_582_917))]


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bytes of a Bloom filter over ``lang`` and ``words``, put together where the pairs are."""
    places = _filter_places(F.crc32(F.get("words", F.lit(0))), F.crc32(F.get("words", F.lit(1))), F.crc32("lang"))
    place = pairs.select(F.explode(F.array(*places)).alias("place"))
    bitmap = F.bitmap_construct_agg(F.col("place") % BITMAP_BITS)
    found = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for k, bits in place.groupBy(F.expr(f"place div {BITMAP_BITS}").alias("k")).agg(bitmap).collect():
        found[k] = np.frombuffer(bits, np.uint8)
    return found.ravel()


class Level:
    """Children by the word at one depth: each covers the words from its start to the next one's."""

    def __init__(self, depth: int, start: int = 0, container: dict[int, int] | None = None):
        self.shift = WORD_BITS * (LONGEST - 1 - depth)
        self.depth = depth
        self.starts = [start]
        self.children: list[dict[int, int] | Level] = [{} if container is None else container]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count sorted, distinct phrases."""
        edges = [0, *np.searchsorted(phrases, self.starts[1:]).tolist(), len(phrases)]
        for k in reversed(range(len(self.children))):
            a, b = edges[k], edges[k + 1]
            child = self.children[k]
            if a == b:
                continue
            if isinstance(child, Level):
                child.add(phrases[a:b], counts[a:b])
                continue
            for phrase, n in zip(phrases[a:b].tolist(), counts[a:b].tolist()):
                child[phrase] = child.get(phrase, 0) + n
            if len(child) > CONTAINER:
                self._relieve(k)

    def _relieve(self, k: int) -> None:
        """Split a container between the two words nearest its middle, or give its only word a level."""
        container = self.children[k]
        words = np.sort(np.fromiter(container, np.int64, len(container))) >> self.shift
        borders = np.flatnonzero(words[1:] != words[:-1]) + 1
        if not len(borders):
            self.children[k] = lower = Level(self.depth + 1, self.starts[k], container)
            lower._relieve(0)
            return
        border = int(words[borders[np.argmin(np.abs(borders - len(words) // 2))]]) << self.shift
        self.children[k] = {p: n for p, n in container.items() if p < border}
        self.children.insert(k + 1, {p: n for p, n in container.items() if p >= border})
        self.starts.insert(k + 1, border)
        for at in (k + 1, k):
            if len(self.children[at]) > CONTAINER:
                self._relieve(at)

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def containers(self) -> Iterator[dict[int, int]]:
        for child in self.children:
            yield from child.containers() if isinstance(child, Level) else (child,)

    def largest_out(self, phrases: int) -> Iterator[dict[int, int]]:
        """Empty the largest subtrees until ``phrases`` are left, and hand out their containers."""
        size = [len(c) for c in self.children]
        left = sum(size)
        for k in sorted(range(len(size)), key=size.__getitem__, reverse=True):
            if left <= phrases:
                return
            child, self.children[k] = self.children[k], {}
            left -= size[k]
            yield from child.containers() if isinstance(child, Level) else (child,)


class PhraseCounter:
    """One trie per language over a common list of words; full tries give way as record batches.

    Without ``frequent`` it counts words, pairs and, as the empty phrase, the number of words; with this
    filter of pairs it counts phrases of three words."""

    def __init__(self, frequent: np.ndarray | None = None) -> None:
        self.frequent = frequent
        self.tries: dict[str, Level] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        self.ids = WordIds()

    def add(self, language: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        before = [b"\xff"] * (LONGEST - 1)
        for tokens in token_slices(texts):
            if len(self.ids) + len(tokens) > _WORD:
                yield from self.rest()
            tokens = before + tokens
            before = tokens[1 - LONGEST :]
            words = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
            trie = self.tries.setdefault(language, Level(0))
            trie.add(*np.unique(self._phrases(words, language), return_counts=True))
        if len(self.ids) > HELD_WORDS:
            yield from self.rest()
        elif sum(map(len, self.tries.values())) > HELD_PHRASES:
            for name, trie in self.tries.items():
                yield from self._runs(name, trie.largest_out(len(trie) // 4))

    def _phrases(self, words: np.ndarray, language: str) -> np.ndarray:
        """Packed phrases whose last word is not among the first ``LONGEST`` - 1, which were read before."""
        two, one, now = words[:-2], words[1:-1], words[2:]
        if self.frequent is None:
            single, pair = now[now > 0], (one > 0) & (now > 0)
            pairs = (one[pair] << 2 * WORD_BITS) | (now[pair] << WORD_BITS)
            return np.concatenate([np.zeros(len(single), np.int64), single << 2 * WORD_BITS, pairs])
        sums = np.array(self.ids.checksums, np.int64)[words]
        known = (words[:-1] > 0) & (words[1:] > 0)
        for place in _filter_places(sums[:-1], sums[1:], zlib.crc32(language.encode())):
            known &= (self.frequent[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        at = np.flatnonzero(known[:-1] & known[1:])
        return (two[at] << 2 * WORD_BITS) | (one[at] << WORD_BITS) | now[at]

    def rest(self) -> Iterator[pa.RecordBatch]:
        for name, trie in self.tries.items():
            yield from self._runs(name, trie.containers())
        self.tries = {}
        self._forget_words()

    def _runs(self, language: str, containers: Iterator[dict[int, int]]) -> Iterator[pa.RecordBatch]:
        """A sorted run per subtree, by word and not by word id, as ids mean nothing to other tasks."""
        words = pa.array(self.ids, pa.binary())
        order = pc.array_sort_indices(words).to_numpy()
        rank = np.zeros(len(order), np.int64)
        rank[order] = np.arange(len(order))
        rank[0] = -1
        for container in containers:
            phrase = np.fromiter(container, np.int64, len(container))
            count = np.fromiter(container.values(), np.int64, len(container))
            word = [(phrase >> (WORD_BITS * k)) & _WORD for k in reversed(range(LONGEST))]
            sort = np.lexsort([rank[w] for w in reversed(word)])
            word = [w[sort] for w in word]
            text = words.take(pa.array(word[0]))
            for w in word[1:]:
                longer = pc.binary_join_element_wise(text, words.take(pa.array(w)), b" ")
                text = pc.if_else(pa.array(w > 0), longer, text)
            text = pc.if_else(pa.array(word[0] > 0), text, b"")
            columns = [pa.repeat(language, len(phrase)), text.cast(pa.string()), pa.array(count[sort])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int, text: str = "text", language: str = "lang") -> DataFrame:
    """Phrases of up to three words that occur ``least`` times in a language: ``lang``, ``phrase``, its ``words``
    and ``n``. The empty phrase counts all words. A null language is ``und``; null texts have no words."""
    rows = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("text").isNotNull())

    def counted(frequent: np.ndarray | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = PhraseCounter(frequent)
            for part in (p for batch in batches for p in steps(batch, "text", STEP_BYTES)):
                texts: dict[str, list[str]] = {}
                for name, t in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    texts.setdefault(name, []).append(t)
                for name, found in texts.items():
                    yield from counter.add(name, found)
            yield from counter.rest()

        runs = rows.mapInArrow(count, "lang string, phrase string, n long").repartition("lang", "phrase")
        merged = runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
        return stored(merged.withColumn("words", F.split("phrase", " ")))

    short = counted(None)
    return short.unionByName(counted(pair_filter(short.where(F.size("words") == 2))))


def _first_of_each_language(found: DataFrame, top: int) -> DataFrame:
    """``found`` with ``rank``, cut after ``top`` rows per language; parts of a language are cut first."""
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    found = found.withColumn("part", part).withColumn("rank", in_part).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return found.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def _words(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def phrase_collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, top: int = 2000, inside_percent: int = 50
) -> DataFrame:
    """The ``top`` phrases of two or three words per language whose words attract each other most.

    Columns: ``lang`` (``und`` if null), ``rank`` from 1, ``phrase``, its count ``a`` (at least ``least``),
    the counts ``l`` and ``r`` of the parts at its weakest cut, the language's number of words ``n`` and
    ``score``, floor(1000000 * a * a / (l * r)), lowest over the cuts; the earlier cut counts on a tie. A
    phrase is left out if at least ``inside_percent`` of its occurrences may lie in one longer phrase
    that occurs ``least`` times itself. Ties in score go to the larger count, then by the phrase's bytes.

    Phrases do not cross punctuation or line ends; A-Z count as a-z. Null and empty texts add nothing,
    repeated rows count each time, and other columns are ignored.
    """
    counts = phrase_counts(docs, least, text, language)
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase <> ''")
    phrases = counts.where(F.size("words") > 1).select("lang", "phrase", F.col("n").alias("a"), "words")

    sizes = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), sizes - 1)))
    cuts = cuts.withColumn("left", _words(1, F.col("k"))).withColumn("right", _words(F.col("k") + 1, sizes - F.col("k")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("top", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"))
    cuts = cuts.withColumn("score", F.expr("top div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = phrases.where(sizes > 2).withColumn("k", F.explode(F.sequence(F.lit(1), sizes - 1)))
    longer = inner.groupBy("lang", _words(F.col("k"), 2).alias("phrase")).agg(F.max("a").alias("longer"))
    scored = scored.join(longer, ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent))
    found = _first_of_each_language(scored, top).join(total, "lang")
    return found.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
