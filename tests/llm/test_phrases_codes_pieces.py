import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from payfeat.llm import phrases, pieces, vector_codes
from tests.llm.helpers import documents, lower

# Odd texts made up for these tests.
ODD = [None, "", "  \t ", ".,;", "one", "A B", "a b c", "x\x00y z", "é😀 ñ\n\nü", "a a a a a a a a a a a a a a"]


def _phrase_texts():
    rng = random.Random(5)
    words = ["new", "york", "city", "the", "of", "in", "é", "▁", "hot", "dog"]
    texts = [*ODD, " ".join(rng.choice(words) for _ in range(30_000))]
    for _ in range(200):
        made = [rng.choice([*words, "New York City", "hot  dog", "hot\tdog", "w%d" % rng.randrange(50)]) for _ in range(rng.randint(0, 40))]
        texts.append("".join(w + rng.choice([" ", " ", " ", ", ", "\n", "."]) for w in made))
    return texts


def _collocations(texts, least, top):
    seen, n = Counter(), 0
    for t in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n += len(w)
            seen.update(tuple(w[i : i + size]) for size in (1, 2, 3) for i in range(len(w) - size + 1))
    made = []
    for p, a in seen.items():
        if len(p) == 1 or a < least:
            continue
        score, _, left, right = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
        if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and b >= least and 2 * b >= a for q, b in seen.items()):
            continue
        made.append((-score, -a, " ".join(p).encode(), left, right))
    return [(k + 1, p.decode(), -a, left, right, n, -score) for k, (score, a, p, left, right) in enumerate(sorted(made)[:top])]


@pytest.mark.parametrize("container, held", [(1 << 14, 1_000_000), (4, 50)])
def test_phrases_match_plain_counts(monkeypatch, container, held):
    texts = _phrase_texts()
    monkeypatch.setattr(phrases, "STEP_BYTES", 1 << 12)
    monkeypatch.setattr(phrases, "CONTAINER", container)
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    seen = Counter()
    all_pairs = np.full(phrases.FILTER_BITS // 8, 255, np.uint8)
    for counter in (phrases.PhraseCounter(), phrases.PhraseCounter(all_pairs)):
        for batch in [*counter.add("en", [t or "" for t in texts]), *counter.rest()]:
            for phrase, n in zip(batch.column("phrase").to_pylist(), batch.column("n").to_pylist()):
                seen[phrase] += n
    expected = Counter()
    for t in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            w = re.findall(r"[^\x20\x09]+", piece)
            expected[""] += len(w)
            expected.update(" ".join(w[i : i + size]) for size in (1, 2, 3) for i in range(len(w) - size + 1))
    assert seen == expected


def test_collocations_per_language(spark):
    texts = _phrase_texts()
    docs = documents(spark, texts).unionByName(documents(spark, texts[:150], lang=None))
    found = phrases.phrase_collocations(docs, top=60).collect()
    for lang, part in (("en", texts), ("und", texts[:150])):
        rows = sorted(r for r in found if r.lang == lang)
        assert [tuple(r)[1:] for r in rows] == _collocations(part, 10, 60)
    assert phrases.phrase_collocations(docs.limit(0)).count() == 0


def _codes(vectors, entries=64, parts=16):
    """Codes, errors and codebooks of integer vectors in order of their ids."""
    x = np.floor(np.array(vectors) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(3):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code, error = distance.argmin(axis=2), distance.min(axis=2)
        for p in range(parts) if turn < 2 else ():
            for e in set(code[:, p]):
                members = x[code[:, p] == e, p]
                books[p, e] = members.sum(axis=0) // len(members)
    return ["".join(f"{c:02x}" for c in row) for row in code], error.sum(axis=1), hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


@pytest.mark.parametrize("count, owner", [(400, 1_000_000), (400, 50), (20, 1_000_000)])
def test_vector_codes_match_plain_lloyd(spark, monkeypatch, count, owner):
    monkeypatch.setattr(vector_codes, "MEMBERS_PER_OWNER", owner)
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(count, 32)) * rng.choice([0.1, 1, 100], (count, 1))).astype(np.float32).tolist()
    good[5] = good[4]
    bad = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1e30] * 32, [1.0] * 16, [1.0]]
    labels = [None if k % 7 == 0 else k % 3 for k in range(count)]
    rows = [(k + 1, v, lab, "x") for k, (v, lab) in enumerate(zip(good, labels))] + [(10**6 + k, v, 1, "x") for k, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row string")
    found = vector_codes.vector_codes(table).orderBy("vec_id").collect()
    code, error, digest = _codes(good)
    total = Counter()
    for lab, e in zip(labels, error.tolist()):
        total[lab] += e
    assert [tuple(r) for r in found] == [(k + 1, code[k], error[k], total[labels[k]], digest) for k in range(count)]


def test_repeated_and_missing_vector_ids_are_coded_one_by_one(spark):
    rows = [(1, [0.5] * 16, None), (1, [0.25] * 16, None), (None, [0.75] * 16, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vector_codes.vector_codes(table)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found.collect()) == [(0, "02" * 16, 0), (1, "00" * 16, 0), (1, "01" * 16, 0)]
    assert vector_codes.vector_codes(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_tokenizer_library(spark, model_path):
    rng = random.Random(1)
    bits = [" ", "  ", "▁", "a", "b", "the", "ing", " the", "\n", "\t", "é", "🙂", "²", ".", "1", "23", "中", "\x00", "A", "’", "s", "—", "<s>", "<0x0A>", "ａ", "ü"]
    texts = [*ODD, "ab" * 50_000, " " * 1000, *("".join(rng.choice(bits) for _ in range(rng.randint(0, 15))) for _ in range(3000))]
    library = SentencePieceProcessor(model_file=model_path)
    found = pieces.encode_and_decode(documents(spark, texts), model_path).orderBy("doc_id").collect()
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.decoded for r in found] == [library.decode(ids) for ids in expected]


def test_pieces_of_repeated_rows_and_empty_tables(spark, model_path):
    docs = documents(spark, ["same text"]).unionByName(documents(spark, ["same text"]))
    assert len({bytes(r.ids) for r in pieces.encode_and_decode(docs, model_path).collect()}) == 1
    assert pieces.encode_and_decode(docs.limit(0), model_path).count() == 0
