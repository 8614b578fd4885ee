"""The patterns for personal data against plain regular expressions; all data here is made up."""

import random
import re

import numpy as np
import pytest

from payfeat.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def _plain_spans(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and not p[:-4].strip("0") for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(number(m)) <= 19 and _luhn(number(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(number(m)) <= 15]


def test_patterns_match_plain_expressions():
    rng = random.Random(7)
    parts = [*"0123456789", *"0123456789", " ", "-", ".", ".", "+", "(", ")", "@", "a", "é", "²", "a.b@c", "10.0.0.255", "4111 1111 1111 1111", "\n", "+49 30 "]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 30)))
        expected = _plain_spans(text)
        assert personal_data.pattern_spans(text) == expected, text
        found += len(expected)
    assert found > 5_000


@pytest.fixture(scope="module")
def weights():
    return personal_data.train_field(["mail a.b@example.org", "call +49 30 1234567", "10.0.0.1", "4111 1111 1111 1111", "12 of 30", "2024", "7.5"])


def test_other_digits_and_long_zeros(weights):
    assert personal_data.all_spans("1.2.3.²", weights) is not None
    address = f"{'0' * 5000}1.2.3.4"
    assert ("ip", 0, len(address), True) in personal_data.all_spans(address, weights)


def test_long_stretches_are_read_in_steps(weights, monkeypatch):
    rng = random.Random(1)
    text = " ".join(rng.choice(["12", "+49 30 1234567", "555 123 4567", "a@b", "x.y@example.org", "10.0.0.1"]) for _ in range(3_000))
    (words,) = personal_data.stretches(text)
    in_steps = personal_data.decode(text, words, weights)
    monkeypatch.setattr(personal_data, "DECODED_WORDS", len(words))
    assert in_steps == personal_data.decode(text, words, weights)
    assert np.all(np.diff(words[:, 0]) > 0)
