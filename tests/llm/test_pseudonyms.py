"""Pseudonyms of long values, of odd tables and of each format.  All personal data here is made up."""

import random
import string
import time

import pytest

from cohortspark.llm.pseudonyms import KINDS, Permutation, pseudonymise, pseudonymise_texts

KEY = Permutation(b"test")


def secret(length, seed=1, letters=string.ascii_letters + string.digits):
    rng = random.Random(seed)
    return "".join(rng.choice(letters) for _ in range(length))


@pytest.mark.parametrize("length", [100, 128, 129, 400, 1000, 5000])
def test_long_secrets_keep_no_more_than_chance(length):
    old = secret(length)
    new, counts = pseudonymise(f"token={old}", KEY)
    same = sum(a == b for a, b in zip(old, new[6:], strict=True))
    assert counts == {"secret": 1}
    assert same < length * 3 / 62 + length**0.5  # by chance one letter in 26 stays, and one digit in 10
    assert pseudonymise(new, KEY, -1)[0] == f"token={old}"


def test_very_long_values_take_time_by_length():
    text = f"password: {secret(100_000)} {'a' * 50_000}.b@example.org"
    began = time.process_time()
    new, counts = pseudonymise(text, KEY)
    assert time.process_time() - began < 5
    assert counts == {"secret": 1, "email": 1} and len(new) == len(text)
    assert pseudonymise(new, KEY, -1)[0] == text


def test_long_values_that_differ_late_stay_different():
    old = secret(600)
    news = {pseudonymise(f"token={old[:at]}{'x' if old[at] != 'x' else 'y'}{old[at + 1:]}", KEY)[0] for at in range(0, 600, 7)}
    assert len(news) == len(range(0, 600, 7))


@pytest.mark.parametrize("value, kind", [
    ("GB82 WEST 1234 5698 7654 32", "iban"), ("DE89370400440532013000", "iban"), ("020 7946 0958", "phone"), ("Bearer abc123def456ghi789", "secret"),
])
def test_formats(value, kind):
    new, counts = pseudonymise(f"see {value}, please", KEY)
    assert counts == {kind: 1} and value not in new and len(new) == len(value) + 12
    assert pseudonymise(new, KEY, -1) == (f"see {value}, please", counts)


@pytest.mark.parametrize("text", ["GB83 WEST 1234 5698 7654 32", "the bearer responsibilities of all", "rows 0123 of 5 and 020 7"])
def test_what_only_looks_alike_stays(text):
    assert pseudonymise(text, KEY) == (text, {})


def test_odd_tables(spark):
    schema = "doc_id long, text string, n_email string"
    rows = [(1, None, "x"), (1, "", "y"), (None, "token=" + secret(30_000), None), (2, "a@b.org", "z"), (2, "a@b.org", "z")]
    got = pseudonymise_texts(spark.createDataFrame(rows, schema), b"k").collect()
    assert [(r.doc_id, r.text is None, r.n_email, r.n_secret) for r in got] == [(1, True, 0, 0), (1, False, 0, 0), (None, False, 0, 1), (2, False, 1, 0), (2, False, 1, 0)]
    assert got[3].text == got[4].text != "a@b.org"
    assert pseudonymise_texts(spark.createDataFrame([], schema), b"k").columns == ["doc_id", "text", *(f"n_{k}" for k in KINDS)]
