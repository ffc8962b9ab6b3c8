"""Document operators against brute force, round trips and held-out labels. All texts and personal data are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortspark.llm import exact_dedup, near_dedup, packing, pseudonyms, quality, subword

ODD = [None, "", " ", "  a  b ", "\n\n x\n", "▁a ▁", "Ünï 日本 😀​", "aaaa" * 40, "<s> </s>", "\x00\x1c\r\t", "one", "ΑΣ É<|endoftext|>"]


def table(spark, texts, extra="n_words long, kept string, row int, words string"):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(n, t, 1, "x", 2, "y") for n, t in enumerate(texts)], f"doc_id long, text string, {extra}").repartition(3)


def test_subwords_equal_the_library(spark):
    sp = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subword.MODEL_FILE))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab the\n ▁éß1.-é日") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    found = {r["doc_id"]: r for r in subword.encode_texts(table(spark, texts), subword.load_model()).collect()}
    for n, text in enumerate(texts):
        ids = sp.encode(text or "")
        assert found[n]["ids"] == ids and found[n]["n_tokens"] == len(ids) and found[n]["decoded"] == sp.decode(ids)
        assert found[n]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_packing_places_every_token_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["the", "Sea,", "weißt", "x1", "end."]) for _ in range(rng.randint(0, 150))) for _ in range(80)]
    rows = packing.pack(table(spark, texts), packing.load_tokenizer(), sequence=64).collect()
    lengths, sequences = {}, {}
    for r in rows:
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert lengths == {n: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for n, t in enumerate(texts)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(lengths.values()) // 64) + 2


def test_least_squares_finds_an_exact_non_negative_answer():
    rng = np.random.default_rng(3)
    a, x = rng.random((12, 8)), np.array([0, 3, 0, 1, 0, 0, 5, 2.0])
    assert packing.non_negative_least_squares(a, a @ x) == pytest.approx(x, abs=1e-6)


def test_exact_copies(spark):
    texts = ["A b", "a B", "É", "é", None, "", "z"] + ["Hot"] * 50
    rows = exact_dedup.copies(table(spark, texts)).collect()
    fold = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    last = {t: n for n, t in enumerate(fold)}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == {
        n: (last[t], fold.count(t), last[t] == n, hashlib.sha256(t.encode()).hexdigest()) for n, t in enumerate(fold)
    }
    twice = table(spark, texts).union(table(spark, texts))
    kept = exact_dedup.without_copies(twice)
    assert kept.columns == twice.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(last.values())


def test_near_copies(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randint(0, 9999)}" for _ in range(200)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:  # one changed word touches five of 196 shingles
        texts += [" ".join(b[:k] + ["new"] + b[k + 1 :]) for k in (20, 90, 170)]
    texts += [" ".join(base[0][:100] + base[1][:100]), "two words", "two  words", None, " ", texts[0]]
    rows = near_dedup.near_copies(table(spark, texts)).collect()
    found = {r["doc_id"]: r["class_id"] for r in rows}
    expected = {n: n for n in range(len(texts))} | {12 + 3 * g + k: g for g in range(6) for k in range(3)} | {32: 31, 34: 33, 35: 0}
    assert found == expected


def test_near_copies_alike_only_to_their_original(spark):
    rng = random.Random(8)
    original = [f"w{rng.randint(0, 9999)}" for _ in range(200)]
    texts = [" ".join(original)]
    for _ in range(2000):
        copy = list(original)
        for k in rng.sample(range(200), 4):
            copy[k] = f"n{rng.randint(0, 10**6)}"
        texts.append(" ".join(copy))
    sizes = [r["class_size"] for r in near_dedup.near_copies(table(spark, texts)).collect()]
    assert max(sizes) >= 0.99 * len(texts)


def test_links_within_a_class_are_followed_once(spark, monkeypatch):
    rng = random.Random(12)
    original = [f"w{rng.randint(0, 9999)}" for _ in range(200)]
    texts = [" ".join(original)] + [" ".join(original[:k] + ["new"] + original[k + 1 :]) for k in range(5, 195, 6)]
    components, ends = near_dedup.components, []

    def follow(links):
        ends.append({r["b"] for r in links.collect()})
        return components(links)

    monkeypatch.setattr(near_dedup, "components", follow)
    rows = near_dedup.near_copies(table(spark, texts)).collect()
    assert {r["class_id"] for r in rows} == {0}
    least = components(spark.createDataFrame([(a, min(ends[-1])) for a in ends[0]], "a long, b long")).agg({"component": "min"}).first()[0]
    assert ends[0] != {least} and ends[1:] == [{least}] * near_dedup.PASSES + [{least}]


def test_texts_that_are_only_somewhat_alike_make_few_pairs(spark, monkeypatch):
    rng = random.Random(9)
    original = [f"w{rng.randint(0, 9999)}" for _ in range(150)]
    texts = []
    for n in range(400):
        copy = list(original)
        for k in rng.sample(range(150), rng.randint(5, 9)):
            copy[k] = f"n{rng.randint(0, 10**6)}"
        texts += [" ".join(copy)] + [" ".join(copy[:-1])] * (n % 4 == 0)
    written, pairs = near_dedup.written, []

    def count(df, name):
        df = written(df, name)
        pairs.extend([df.count()] * (name == "pairs"))
        return df

    monkeypatch.setattr(near_dedup, "written", count)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_copies(table(spark, texts)).collect()}
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                classes = [classes[a] if c == classes[b] else c for c in classes]
    assert found == {n: classes.index(c) for n, c in enumerate(classes)}
    assert sum(pairs) < 10 * len(texts)


def test_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    rng = np.random.default_rng(10)
    sets = [np.unique(rng.integers(0, 3000, rng.integers(0, 2000))).astype(np.uint32) for _ in range(20)]
    found = near_dedup.sketches(np.repeat(np.arange(20), [len(s) for s in sets]), np.concatenate(sets), 20)
    for a, x in zip(sets, found):
        for b, y in zip(sets, found):
            assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_personal_data_is_replaced_in_its_format(spark):
    text = 'Call +1 (482) 555-7163, pay 4111111111111111, ann.lee7@mail.example.com, 10.20.30.40, 1984-02-29, 123-45-6789, token = "59b79a44c83160ff605d".'
    clean = "Version 2.0 of 1999, item 4111111111111112, 300.1.1.1 and 2023-02-30."
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymise_texts(table(spark, [text, text, clean, None, ""]), b"key").collect()}
    assert rows[0]["text"] == rows[1]["text"] != text
    assert [rows[n]["text"] for n in (2, 3, 4)] == [clean, None, ""]
    shape = [re.sub(r"\d", "9", re.sub("[a-f0-9]{20}", "hex", t)) for t in (text, rows[0]["text"])]
    assert [re.sub(r"[a-z.9]+@|9+\.9+\.9+\.9+", "", s) for s in shape][0] == [re.sub(r"[a-z.9]+@|9+\.9+\.9+\.9+", "", s) for s in shape][1]
    for value in ("(482) 555-7163", "4111111111111111", "ann.lee7", "10.20.30.40", "1984-02-29", "123-45-6789", "59b79a44c83160ff605d"):
        assert value in text and value not in rows[0]["text"]
    assert pseudonyms.pseudonymise(rows[0]["text"], pseudonyms.Permutation(b"key"), -1)[0] == text


@pytest.mark.parametrize("value", ["482-555-7163", "482.555.7163", "482 555 7163", "+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "3782 822463 10005", "3/14/1985", "12/31/1999", "1985-3-4", "5.11.2001"])
def test_other_formats_are_replaced_and_map_back(value):
    for key in range(30):
        p = pseudonyms.Permutation(b"%d" % key)
        new, counts = pseudonyms.pseudonymise(f"It is {value}.", p)
        assert value not in new and sum(counts.values()) == 1
        assert pseudonyms.pseudonymise(new, p, -1)[0] == f"It is {value}."


@pytest.mark.parametrize("text", ["182-555-7163", "482-155-7163", "+44 2079", "3782 822463 10006", "13/31/1999", "2/30/1985"])
def test_invalid_values_stay(text):
    assert pseudonyms.pseudonymise(text, pseudonyms.Permutation(b"key")) == (text, {})


def test_quality_counts_and_held_out_accuracy(spark, mid_dir):
    docs, labels = spark.read.parquet(f"{mid_dir}/documents.parquet"), spark.read.parquet(f"{mid_dir}/labels.parquet")
    model = quality.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.assess(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([(r["low_quality"] < 0.5) == (r["quality"] == 1) for r in rows]) > 0.95
    odd = {r["doc_id"]: r for r in quality.assess(table(spark, [*ODD, "a b c d e f g h\n" * 4]), model).collect()}
    assert odd[len(ODD)]["n_dup_lines"] == 3 and odd[len(ODD)]["n_repeat_words"] == 32 and odd[len(ODD)]["base_failed"]
    for n, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (odd[n]["n_words"], odd[n]["word_chars"]) == (len(words), sum(map(len, words)))
    assert quality.assess(docs, quality.fit(docs, labels.limit(0))).where("not kept and not base_failed").count() == 0


@pytest.mark.parametrize("run", [exact_dedup.copies, exact_dedup.without_copies, near_dedup.near_copies, lambda d: packing.pack(d, packing.load_tokenizer()), lambda d: subword.encode_texts(d, subword.load_model())])
def test_no_documents(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
