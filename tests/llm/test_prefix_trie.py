import hashlib
import random

import pytest

from cohortspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(turns, conversations=()):
    """The trie with every node's members, children and subtree held in memory."""
    talks = {c: [] for c in [*conversations, *(t[0] for t in turns)] if c is not None}
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for t in sorted((t for t in turns if t[0] is not None), key=key):
        talks[t[0]].append((t[2] or "", t[3] or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in own if len(talks[c]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in subtree),
            sum(n not in inner for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, turns, conversations=None):
    ids = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.trie(spark.createDataFrame([(*t, 7) for t in turns], SCHEMA), ids).collect()), key=str)


# Invented turns of a few words.
def talks(count, seed):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é" * 5, ""])) for c in range(count) for t in range(rng.randrange(6))]


@pytest.mark.parametrize("cells", [2**27, 2**10])
def test_equals_a_trie_in_memory(spark, monkeypatch, cells):
    """Also where the sketch is too small to tell anything apart."""
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    turns = talks(300, 3) + [(1000 + c, t, "user", "the same") for c in range(60) for t in range(4)]
    assert found(spark, turns, range(310)) == brute_force(turns, range(310))


def test_long_conversations(spark):
    """Digests of conversations that are put together from several pieces."""
    turns = [(c, t, "user", str(t if t < 2050 + c else -c)) for c in range(3) for t in range(2100)]
    got = found(spark, turns)
    assert len(got) == 1 + 2050 + 50 + 1 + 49 + 49
    root = next(r for r in got if r[1] == 0)
    assert root[3:6] == (3, 1, 3)
    assert root[6] == sum(len(str(t)) for t in range(2050)) + sum(len(str(t)) for t in range(2051))


def test_odd_rows(spark):
    """Missing turns, roles, texts and ids, repeated rows, ties, and a very long text."""
    turns = [
        (1, None, None, None), (1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, "", ""), (2, 5, "user", "b"), (2, 5, "assistant", "b"),
        (None, 0, "user", "lost"), (-3, 0, "user", "x" * 3_000_000), (-4, 0, "user", "x" * 3_000_000), (9, 0, "", ""), (9, 0, None, ""),
    ]
    assert found(spark, turns, [1, 77, None]) == brute_force(turns, [1, 77])


@pytest.mark.parametrize("turns, conversations", [([], None), ([], [5]), ([(4, 0, "user", "alone")], None)])
def test_few_conversations(spark, turns, conversations):
    assert found(spark, turns, conversations) == brute_force(turns, conversations or ())
