"""Repeated line runs against a plain loop. All texts are made up for the tests."""

import random

from cohortspark.llm.repeated_lines import without_repeated_lines


def expected(rows, run):
    rows = list(dict.fromkeys((d, t or "") for d, t in rows))
    first = {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        for i in range(len(lines) - run + 1):
            first.setdefault(tuple(lines[i : i + run]), (doc, i))
    out = {}
    for doc, text in rows:
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines) - run + 1):
            if lines[i].strip() and first[tuple(lines[i : i + run])] != (doc, i):
                gone |= set(range(i, i + run))
        runs = sum(1 for i in gone if i - 1 not in gone)
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone), runs)
    return out


def test_later_runs_go(spark):
    rng = random.Random(9)
    blocks = [[f"line {rng.randint(0, 30)}" for _ in range(n)] for n in (1, 2, 3, 5, 9)] + [["", "", "", ""], [" "]]
    rows = [(n, "\n".join(x for _ in range(rng.randint(0, 5)) for x in rng.choice([*blocks, [f"own {n} {rng.random()}"]]))) for n in range(50)]
    rows += [(50, None), (51, "a\na\na\na\na\na"), (52, rows[3][1]), (4, rows[4][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, pos int").repartition(4)
    for run in (1, 2, 3, 4):
        found = without_repeated_lines(docs, run).collect()
        assert len(found) == len(rows)
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(rows, run)


def test_long_paragraphs_go_however_few_their_lines(spark):
    long, half, short = (" ".join(f"{c}{n}" for n in range(size)) for c, size in (("a", 51), ("b", 26), ("c", 50)))
    texts = [f"one\n{long}\ntwo\n{half}\n{half} x\nthree\n{short}", f"{short}\nfour\n{long}\nfive\n{half}\n{half} x", f"{half}\nsix\n{long}"]
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: texts[0], 1: f"{short}\nfour\nfive", 2: f"{half}\nsix"}


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
