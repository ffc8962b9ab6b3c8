"""Suffix arrays and cross-document repeats against plain loops. All texts are made up for the tests."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm.repeated_passages import LENGTH, _repeats_of_part, without_repeats
from cohortspark.llm.suffix_array import common_prefixes, suffix_array, words_at


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh", bytes(range(256))])
def test_suffix_array_orders_all_suffixes(letters):
    rng = random.Random(len(letters))
    for size in (1, 2, 7, 60, 300):
        text = bytes(rng.choice(letters) for _ in range(size))
        data = np.frombuffer(text, np.uint8)
        found = suffix_array(data, size + 8)
        assert found.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = common_prefixes(found, words_at(data, size + 16), size + 8)
        for a, b, n in zip(found, found[1:], shared[1:]):
            x, y = text[a:], text[b:]
            same = next((k for k, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
            assert n == same or text[a + same :] == b"" and n >= same  # zeros follow the end


def expected(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            s = data[i : i + LENGTH]
            first[s] = min(first.get(s, 2**63), 2**63 - 1 if doc is None else doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < (2**63 - 1 if doc is None else doc):
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((doc, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeats_are_cut_from_later_documents(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 51, 120, 400)]
    rows = [(n, " ".join(rng.choice([*passages, "".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 80)))]) for _ in range(rng.randint(0, 6)))) for n in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 500), (63, "a" * 300), (64, passages[4] * 3), (5, rows[7][1]), (5, rows[7][1]), (None, passages[3]), (70, rows[3][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, key string").repartition(5)
    found = without_repeats(docs, with_texts=False).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows)


def test_text_of_a_part_is_settled_within_bounded_memory():
    rng = np.random.default_rng(3)
    n, size = 200_000, 64
    data = rng.integers(97, 123, n * size, np.uint8).reshape(n, size)
    data[1::1000] = data[::1000]  # every thousandth piece comes again in the next document
    part = pa.table({
        "keys": [np.arange(n).tobytes()], "ids": [np.arange(n).tobytes()], "starts": [np.zeros(n, np.int32).tobytes()],
        "sizes": [np.full(n, size, np.uint8).tobytes()], "shelves": [(np.arange(n) // 1000 % 256).astype(np.uint8).tobytes()],
        "bytes": [pa.compress(data.tobytes(), "zstd", asbytes=True)],
    })
    tracemalloc.start()
    found = _repeats_of_part(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["key"].to_pylist()) == list(range(1, n, 1000))
    assert peak < 16 * data.nbytes


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
