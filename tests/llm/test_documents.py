import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payfeat.llm import language, language_model, licenses, mixing, near_duplicates, packing, personal_data, repeated_text
from tests.llm.helpers import WORD, documents, groups, lower

ODD = [None, "", "   ", "one", "Two words", "### 123 ---", "word " * 3000, "é😀 ñ ü", "same text here twice", "same text here twice"]


def _prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def _near_copies(rng):
    texts = list(ODD)
    for _ in range(12):
        base = _prose(rng, rng.randint(20, 200), 5000).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("width, percent, crowd", [(3, 90, 32), (5, 80, 2)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, width, percent, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD_ROWS", crowd)
    texts = _near_copies(random.Random(4))
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
    found = near_duplicates.similar_documents(documents(spark, texts), width=width, percent=percent).collect()
    expected = {k: (len(s), c) for k, (s, c) in enumerate(zip(sets, groups(len(texts), pairs)))}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["a b c d e f g", "A b c d e f g", "other words", None])
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_repeated_text_matches_every_window(spark):
    rng, length = random.Random(2), 100
    shared = ["".join(rng.choice("abcdefgh é") for _ in range(400)) for _ in range(4)]
    texts = [*ODD, "a" * 300, "ab" * 150]
    for _ in range(60):
        part = rng.choice(shared)[rng.randrange(200) :][: rng.randint(50, 250)]
        texts.append("".join(rng.choice("xyz") for _ in range(rng.randint(0, 80))) + part + rng.choice(["", "q"]))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    expected = {}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        expected[k] = np.frombuffer(b, np.uint8)[~gone].tobytes()
    found = repeated_text.without_repeats(documents(spark, texts).repartition(3), length=length).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    for r in found:
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)


def test_a_passage_in_many_surroundings_is_sorted_in_small_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 4000)
    sort = repeated_text.repeated_starts

    def watched(pieces, left, length):
        (tmp_path / str(random.random())).write_text(str(sum(map(len, pieces))))
        return sort(pieces, left, length)

    monkeypatch.setattr(repeated_text, "repeated_starts", watched)
    rng, length = random.Random(6), 100
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(130)
    texts = [letters(60) + passage[rng.randrange(20) : 130 - rng.randrange(20)] + letters(60) for _ in range(300)]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = {}
    for k, t in enumerate(texts):
        gone = {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
        expected[k] = "".join(c for j, c in enumerate(t) if j not in gone)
    found = repeated_text.without_repeats(documents(spark, texts), length=length).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == expected
    assert max((int(p.read_text()) for p in tmp_path.iterdir()), default=0) <= 3 * 4000


def test_license_phrases_and_rules(spark):
    texts = [
        *ODD,
        "Code under the MIT-License; data: CC BY-NC 4.0",
        "Apache License, Version 2.0. Again: apache license version 2",
        "Licensed under the GNU General Public License v3",
        "underthe mit license",
    ]
    found = {r.doc_id: r for r in licenses.license_statements(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    mixed, twice, gpl, none = (found[len(ODD) + k] for k in range(4))
    assert (mixed.n_base, mixed.first_word, mixed.last_word, mixed.base_labels) == (2, 1, 6, "cc-by-nc,mit")
    assert (twice.n_base, twice.first_word, twice.last_word, twice.n_words) == (2, 0, 6, 10)
    assert (gpl.n_base, gpl.labels, gpl.first_word) == (0, "gpl-3", None)
    assert (none.n_base, none.labels, none.score) == (0, "", 0.0)
    assert [found[k].n_words for k in range(6)] == [0, 0, 0, 1, 2, 1]


def test_license_statements_need_no_particular_word(spark):
    texts = {
        "Released under GPL v3": "gpl-3",
        "distributed under the BSD 3-Clause": "bsd-3-clause",
        "It is available under CC0.": "cc0-1",
        "licensed under the MPL 2.0": "mpl-2",
        "Licensed under Apache 2": "apache-2",
    }
    found = {r.doc_id: r for r in licenses.license_statements(documents(spark, list(texts))).collect()}
    assert [found[k].labels for k in range(len(texts))] == list(texts.values())
    assert all(r.score >= 0.9 for r in found.values())


def test_license_notices_titles_and_own_texts(spark):
    fsf = "as published by the Free Software Foundation, either version"
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    forms = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        f"modify it under the terms of the GNU General Public License {fsf} 3 of the License": "gpl-3",
        f"modify it under the terms of the GNU Lesser General Public License {fsf} 2.1 of the License": "lgpl-2.1",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "MIT License\n\nCopyright (c) 2020 A": "mit",
        f"{grant} of this software and associated documentation files": "mit",
        f"{grant} of the Font Software": "ofl-1.1",
        forms: "bsd",
        f"{forms} ... materials provided with the distribution.\n3. Neither the name of": "bsd,bsd-3-clause",
        f"{use}, provided that": "isc",
        f"{use}. THE SOFTWARE": "0bsd",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "gpl-2",
        "under version 3 of the GNU Affero General Public License": "agpl-3",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "The origin of this software must not be misrepresented": "zlib",
        "subject to MIT approval; do what you want in the public domain": "",
    }
    found = {r.doc_id: r for r in licenses.license_statements(documents(spark, list(texts))).collect()}
    assert {t: found[k].labels for k, t in enumerate(texts)} == texts


def test_personal_data_patterns_and_redaction(spark):
    # Addresses and numbers made up for this test.
    texts = [*ODD, "Mail jo.doe@example.org or +1 (555) 010-9999.", "é 10.0.0.255 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112"]
    docs = documents(spark, texts)
    weights = personal_data.fit_field(docs)
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, weights).collect()}
    base = lambda k: [(s.kind, texts[k][s.start : s.end]) for s in found[k] if s.base]
    n = len(ODD)
    assert base(n) == [("email", "jo.doe@example.org"), ("phone", "+1 (555) 010-9999")]
    assert base(n + 1) == [("ip", "10.0.0.255")]
    assert base(n + 2) == [("card", "4111 1111 1111 1111")]
    assert found[0] == found[1] == []
    clean = {r.doc_id: r.text for r in personal_data.redacted_documents(docs, weights).collect()}
    assert clean[n] == "Mail [EMAIL] or [PHONE]." and clean[0] is None and clean[6] == texts[6]


def test_personal_data_sample_holds_every_kind_despite_copies(spark, monkeypatch):
    # Addresses and numbers made up for this test.
    kinds = ["jo.doe@example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999", "1234"]
    texts = [f"{k} a " * 2000 for k in kinds]
    monkeypatch.setattr(personal_data, "train_field", sorted)
    assert personal_data.fit_field(documents(spark, texts)) == sorted(kinds)


def test_language_is_learned_from_labelled_texts(spark):
    parts = {"en": "the and ing tion with", "de": "der und ung sch mit", "fr": "les et eau oir avec", "es": "los y cion ado con"}
    rng, rows = random.Random(1), []
    for k in range(240):
        lang = list(parts)[k % 4]
        rows.append((k, " ".join(rng.choice(parts[lang].split()) for _ in range(30)), lang))
    train = spark.createDataFrame(rows[:160] + [(900, None, "en"), (901, "the", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(train)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    test = spark.createDataFrame([r[:2] for r in rows[160:]] + [(900, None), (901, "12 --"), (902, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(test, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[160:])
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_model_counts_exactly_and_prefers_seen_text(spark):
    rng = random.Random(3)
    texts = [*ODD, *(_prose(rng, 50, 60) for _ in range(40)), "w1 w2 w3 w4 w5 w6"]
    docs = documents(spark, texts)
    train = [t for k, t in enumerate(texts) if k % 3]
    model = language_model.train_language_model(docs.where("doc_id % 3 <> 0"))
    tokens = lambda t: [*WORD.findall(lower(t)), None]
    count = Counter(w for t in train for w in tokens(t))
    total = sum(count.values())
    for r in language_model.score_texts(docs, model).collect():
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score <= 0 and (r.doc_id % 3 == 0 or len(words) < 20 or r.score > base)


def test_packing_returns_every_id_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "<|endoftext|> in a text", *(_prose(random.Random(k), 10 * k) for k in range(60))]
    found = packing.pack_documents(documents(spark, texts), path, length=256).collect()
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    pieces, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == {k: [*e.ids, 1] for k, e in enumerate(encoded)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size == 256 or size & (size - 1) == 0 and size < 256


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(k, _prose(rng, rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(300)] + [(900, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs)
    found = plan.collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert {r.doc_id: r.taken for r in found} == again
    source = {k: s for k, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in found if source[r.doc_id] == name]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(r.taken <= 3 * r.size and r.taken == sum(c.words for c in r.copies) for r in found)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in found)


def test_mixed_documents_count_rows_without_or_with_repeated_ids(spark):
    rows = [(k % 3 or None, f"text {k} " * (k + 1), "a") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = Counter((r.doc_id, r.text, r.source) for r in mixing.mixed_documents(docs).collect())
    assert found == Counter(rows)


def test_the_last_document_of_a_source_stays_whole_or_keeps_its_white_space(spark):
    schema = "doc_id long, text string, source string"
    short = "one two\nthree  four five six seven eight nine ten\n"
    docs = spark.range(10_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source").withColumn("text", F.lit(short))
    found = Counter((r.source, r.text) for r in mixing.mixed_documents(docs).collect())
    assert found == {("a", short): 3333, ("b", short): 6667}
    long = "\n".join(f"w{k}" for k in range(30))
    found = mixing.mixed_documents(spark.createDataFrame([(1, long, "a"), (2, long, "b")], schema)).collect()
    assert [r.text for r in found if r.source == "a"] == ["\n".join(f"w{k}" for k in range(20))]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.train_language_model(docs)
    for result in (
        near_duplicates.similar_documents(docs),
        repeated_text.without_repeats(docs),
        licenses.license_statements(docs),
        personal_data.find_personal_data(docs, personal_data.fit_field(docs)),
        language.identify_languages(docs, model),
        language_model.score_texts(docs, language_model.train_language_model(docs)),
        packing.pack_documents(docs, path),
        mixing.mix_sources(docs),
    ):
        assert result.count() == 0


def test_null_and_repeated_ids_keep_their_rows(spark):
    rows = [(None, "some text of a row", "en", "s"), (1, "some text of a row", None, None), (1, "another one", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.train_language_model(docs)
    for result in (
        near_duplicates.similar_documents(docs),
        repeated_text.without_repeats(docs),
        licenses.license_statements(docs),
        language.identify_languages(docs, model),
        mixing.mix_sources(docs),
        language_model.score_texts(docs, language_model.train_language_model(docs)),
    ):
        assert sorted((r.doc_id or 0) for r in result.select("doc_id").collect()) == [0, 1, 1]
