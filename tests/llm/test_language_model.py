"""Cross-entropy differences against counts in plain dictionaries. All texts are made up for the tests."""

import random
import tracemalloc
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import language_model
from cohortspark.llm.language_model import OWN, PRIOR, score


def expected(rows, target):
    """Mean losses of each row under the target and background models, which count whole words of all other rows."""
    texts = [(doc in target, (text or "").split()) for doc, text in rows]
    one, two = [Counter(), Counter()], [Counter(), Counter()]
    for aimed, w in texts:
        one[aimed].update(w)
        two[aimed].update(zip(w, w[1:]))
    both, everything = one[0] + one[1], sum(one[0].values()) + sum(one[1].values())
    out = []
    for aimed, w in texts:
        losses = []
        for model in (1, 0):
            own, pairs = (Counter(w), Counter(zip(w, w[1:]))) if aimed == model else (Counter(), Counter())
            size = max(sum(one[model].values()) - sum(own.values()), 1)
            total = 0
            for a, b in zip(w, w[1:]):
                share = OWN * (one[model][b] - own[b]) / size + (1 - OWN) * both[b] / everything
                total -= log((two[model][a, b] - pairs[a, b] + PRIOR * share) / (one[model][a] - own[a] + PRIOR))
            losses.append(total / (len(w) - 1) if len(w) > 1 else None)
        out.append((len(w), *losses))
    return out


@pytest.mark.parametrize("block_words", [1 << 20, 60])
def test_losses_and_separation(spark, monkeypatch, block_words):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(language_model, "PART_WORDS", block_words)
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choice("red green blue".split() if n % 3 else "one two three four".split()) for _ in range(rng.randint(5, 30)))) for n in range(90)]
    rows += [(100, None), (101, ""), (102, "red"), (5, rows[5][1]), (None, "red blue red"), (103, "unseen words only here")]
    docs = spark.createDataFrame([(d, t, True, 1) for d, t in rows], "doc_id long, text string, target boolean, block int").repartition(3)
    target = set(range(0, 60, 3))
    found = score(docs, spark.createDataFrame([(t,) for t in [*target, None, 3]], "doc_id long")).collect()
    assert len(found) == len(rows)
    want = {doc: x for (doc, _), x in zip(rows, expected(rows, target))}
    for r in found:
        tokens, *losses = want[r["doc_id"]]
        assert r["n_tokens"] == tokens
        assert [r["target_loss"], r["background_loss"]] == (pytest.approx(losses) if tokens > 1 else [None, None])
        if tokens > 1 and r["doc_id"] is not None and r["doc_id"] < 90:
            assert (r["difference"] < 0) == (r["doc_id"] % 3 == 0)


def test_pieces_of_a_block_hold_whole_documents_and_little_memory():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randint(0, 10**5)}" for _ in range(rng.choice([0, 1, 2, 300, 900]))) for _ in range(2500)]
    language_model._grams(pa.chunked_array([texts]))  # fills the tables that all blocks share
    tracemalloc.start()
    grams, distinct = language_model._grams(pa.chunked_array([texts]))
    pieces = list(grams.pieces())
    own = [p.in_own_text() for p in pieces]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words = len(grams.word_text)
    assert len(pieces) > 2 and peak < 130 * words
    assert sum(len(p.word_text) for p in pieces) == words == sum(len(t.split()) for t in texts)
    assert not any(set(a.word_text) & set(b.word_text) for a, b in zip(pieces, pieces[1:]))
    assert len(distinct) == len({w for t in texts for w in t.split()} | {p for t in texts for p in zip(t.split(), t.split()[1:])})
    assert np.concatenate([n[: len(p.word_text)] for n, p in zip(own, pieces)]).tolist() == [n for t in texts for c in [Counter(t.split())] for n in map(c.get, t.split())]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score(none, none.select("doc_id")).count() == 0
