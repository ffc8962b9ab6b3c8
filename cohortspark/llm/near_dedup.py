"""Near copies of documents by weighted minimum hashing.

A document is a bag of five-word shingles weighted by TF-IDF.  Improved
consistent weighted sampling draws ``BANDS * ROWS`` shingles such that two
documents agree in a draw with the probability of their weighted Jaccard
similarity.  Documents that agree in a whole band become candidates, and each
candidate pair is checked on the full shingle weights.

Texts with the same words are one node from the start, so groups of exact
copies cost nothing.  A first pass compares each node with one leader only: the
node of its buckets that shares buckets with most others, which in a group of
edited copies is their original.  The next passes compare nodes that are still
apart with a member of the largest class of each of their buckets.  The last one
takes every other candidate pair whose ends are not in one class yet, so no
candidate is left out.  There, a short sketch of each text bounds from below how
many shingles two texts differ in.  Pairs that differ in too many are dropped
inside the join: a large group of texts that are somewhat alike makes few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm import text_arrays as ta
from cohortspark.llm.components import components, written

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Passes that compare nodes with one member of each bucket's largest class, before all other candidates.
PASSES = 2
#: Counters of document frequency; a shingle's counter is the top of its 32-bit hash.
COUNTER_BITS = 20
#: 64-bit words of the sketch that holds the parity of a text's shingles.
SKETCH = 16
#: Bits of the table that marks documents with candidates.
MARK_BITS = 24
#: How much more a shingle of one document weighs than one of all documents.
RARE = 0.1

_U = np.uint64
_SLICES = 64
_SKETCH = [f"sketch{n}" for n in range(SKETCH)]
_rng = np.random.Generator(np.random.PCG64(20))  # fixed draws: signatures must agree in all tasks
_R = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_SEEDS = _rng.integers(0, 2**63, BANDS * ROWS).astype(_U)


def _bags(data: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, 52-bit hash and count of each distinct shingle, and a hash of each text's words."""
    w = ta.words(data, part)
    at, shingle = ta.ngrams(w, SHINGLE, whole_short=True)
    key, count = np.unique(w.text[at].astype(_U) << _U(52) | shingle >> _U(12), return_counts=True)
    n = len(part) - 1
    whole = np.zeros(n, _U)
    if len(w.hash):
        first = np.flatnonzero(np.append(True, w.text[1:] != w.text[:-1]))
        place = np.arange(len(w.hash)) - np.repeat(first, np.diff(np.append(first, len(w.hash))))
        whole[w.text[first]] = np.add.reduceat(ta.mix(w.hash + place.astype(_U) * _U(0x9FB21C651E98DF25)), first)
    return (key >> _U(52)).astype(np.int64), key & _U(2**52 - 1), count, whole.view(np.int64)


def _counter(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> _U(52 - COUNTER_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """IDF weight of each of the 2^20 shingle counters, over all documents.

    The table has one size for any corpus.  Weights lie between 1 (in every
    document) and 1 + ``RARE``: a passage that thousands of near copies share
    must not lose its weight against the few words in which they differ.
    """
    width = (1 << COUNTER_BITS) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << COUNTER_BITS, np.int32), 0
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            texts += batch.num_rows
            for first, last in ta.groups_of_texts(offsets):
                total += np.bincount(_counter(_bags(data, offsets[first : last + 1])[1]), minlength=1 << COUNTER_BITS).astype(np.int32)
        if texts:
            slices = [total[n * width : (n + 1) * width].tobytes() for n in range(_SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(slices), pa.array([texts] * _SLICES, pa.int64())], names=["slice", "counts", "texts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.int32)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()]), "texts": pa.array([sum(table["texts"].to_pylist())], pa.int64())})

    schema = "slice int, counts binary, texts long"
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()  # 64 rows
    found = np.ones(1 << COUNTER_BITS)
    texts = 2
    for row in rows:
        found[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["counts"], np.int64)
        texts = max(texts, row["texts"])
    return (1 + RARE * np.clip(1 - np.log(np.maximum(found, 1)) / np.log(texts), 0, 1)).astype(np.float32)


def _draws(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the samples, the drawn (shingle, level) of every text, as a hash."""
    if not len(text):
        return
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    log_weight = np.log(weight).astype(np.float32)
    base, own = ta.mix(shingle), shingle.astype(np.uint32)
    for seed in _SEEDS:
        x = (base ^ seed) * _U(0x9E3779B97F4A7C15)
        x ^= x >> _U(31)
        x *= _U(0xD6E8FEB86659FD93)
        r = _R[x >> _U(48)]
        beta = ((x >> _U(16)) & _U(0xFFFF)).astype(np.float32) / np.float32(65536)
        level = np.floor(log_weight / r + beta)
        log_a = _LOG_C[(x >> _U(32)) & _U(0xFFFF)] - r * (level - beta + 1)
        bits = log_a.view(np.uint32)
        bits = bits ^ np.where(bits >> 31, np.uint32(0xFFFFFFFF), np.uint32(0x80000000))  # ordered as the numbers are
        drawn = own * np.uint32(0x9E3779B1) ^ level.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B)
        yield np.minimum.reduceat(bits.astype(_U) << _U(32) | drawn, first) & _U(0xFFFFFFFF)


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, words (hash of the text's words in order) and bands (array of ``BANDS`` hashes, empty without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            for first, last in ta.groups_of_texts(offsets):
                text, shingle, count, whole = _bags(data, offsets[first : last + 1])
                own = np.unique(text)
                bands = np.zeros((len(own), BANDS), _U)
                for n, drawn in enumerate(_draws(text, shingle, count * weights[_counter(shingle)])):
                    bands[:, n // ROWS] = ta.mix(bands[:, n // ROWS] + drawn + _U(n + 1))
                ends = np.zeros(last - first + 1, np.int32)
                ends[own + 1] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(whole), pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))],
                    names=["doc_id", "words", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, words long, bands array<long>")


def _mark(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << MARK_BITS))


def marks(ids: DataFrame) -> np.ndarray:
    """A table of 2^24 bits, one of them set for each doc_id in ``ids``.

    It has one size for any corpus, so documents can be picked where they are
    read.  A few others are picked with them.
    """
    place = _mark("doc_id") + 1  # Spark's bitmaps begin at 1
    rows = ids.where("doc_id is not null").groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # 512 rows
    bits = np.zeros((512, (1 << MARK_BITS) // 512 // 8), np.uint8)
    for row in rows:
        bits[row["n"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def sketches(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """Parity of the 32-bit shingle hashes of each of ``n`` texts that fall on each bit.

    Shingles that two texts share cancel out, so their sketches differ in no
    more bits than the texts do in shingles.
    """
    own = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[: len(text)]
    bit = text[own] * (64 * SKETCH) + (shingle[own] % (64 * SKETCH)).astype(np.int64)
    odd = (np.bincount(bit, minlength=n * 64 * SKETCH) & 1).astype(bool)
    return np.packbits(odd).view(np.int64).reshape(n, SKETCH)


def _bag_rows(docs: DataFrame, weights: np.ndarray, marked: np.ndarray) -> DataFrame:
    """Words, bag, weight and sketch of each marked document.

    The bag holds the 32-bit shingle hashes of the text in order, repeated as in the text.
    """

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("mark").to_numpy()
            batch = batch.filter(pa.array(marked[at >> 3] >> (at & 7) & 1 == 1))
            data, offsets = ta.text_buffer(batch.column("text"))
            for first, last in ta.groups_of_texts(offsets):
                text, shingle, count, whole = _bags(data, offsets[first : last + 1])
                short = (shingle >> _U(20)).astype(np.uint32)
                values = np.repeat(short, count)
                ends = np.cumsum(np.bincount(text, count, last - first)).astype(np.int64)
                bags = [values[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
                weight = np.bincount(text, count * weights[_counter(shingle)], last - first)
                columns = [pa.array(whole), pa.array(bags, pa.binary()), pa.array(weight), *map(pa.array, sketches(text, short, last - first).T.copy())]
                yield pa.RecordBatch.from_arrays(columns, names=["words", "bag", "weight", *_SKETCH])

    return docs.where("doc_id is not null").select(_mark("doc_id").alias("mark"), "text").mapInArrow(bag, "words long, bag binary, weight double, " + ", ".join(f"{s} long" for s in _SKETCH))


@lru_cache(maxsize=4096)
def _counted(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.frombuffer(bag, np.uint32), return_counts=True)


def weighted_jaccard(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Similarity of two bags of 32-bit shingle hashes.

    It is that of the weighted bags, or that of the plain shingle sets where
    this is higher, so that no weighting hides a plain near copy.
    """
    (x, m), (y, n) = _counted(a), _counted(b)
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    j = np.minimum(np.searchsorted(y, x), len(y) - 1)
    i = y[j] == x
    both, j = x[i], j[i]
    shift = 32 - COUNTER_BITS
    shared = float((np.minimum(m[i], n[j]) * weights[both >> shift]).sum())
    total = float((m * weights[x >> shift]).sum() + (n * weights[y >> shift]).sum()) - shared
    plain = len(both) / max(len(x) + len(y) - len(both), 1)
    return max(plain, shared / total)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near copies of every row of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, class_id (smallest doc_id of the
    class) and class_size (rows).  A document alike to no other is a class of
    its own.  Texts of fewer than five words have one shingle of all their words;
    texts without words, NULL among them, form one class.  Other columns are
    left out.  At similarity 0.8 a pair shares a band with probability 0.998.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weights = shingle_weights(docs)
    signed = written(signatures(docs, weights), "signatures")
    nodes = signed.groupBy("words").agg(F.min("doc_id").alias("doc_id"), F.max("bands").alias("bands"))
    places = nodes.select(F.col("words").alias("a"), "doc_id", F.posexplode("bands").alias("n", "band")).withColumn("bucket", F.xxhash64("n", "band"))
    sizes = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    near = F.sum("size").over(Window.partitionBy("a"))  # a node has BANDS places at most
    shared = written(places.join(sizes, "bucket").select("a", "doc_id", "bucket", near.alias("near")), "shared")
    rows = _bag_rows(docs, weights, marks(shared.select("doc_id")))
    bags = written(rows.groupBy("words").agg(F.first(F.struct(*rows.columns[1:])).alias("row")).select("words", "row.*"), "bags")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [weighted_jaccard(x.as_py(), y.as_py(), weights) >= similarity for x, y in zip(batch.column("bag_a"), batch.column("bag_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that reach the similarity."""
        second = bags.join(pairs.select(F.col("b").alias("words")), "words", "left_semi")
        both = pairs.join(bags.select(F.col("words").alias("a"), F.col("bag").alias("bag_a")), "a").join(second.select(F.col("words").alias("b"), F.col("bag").alias("bag_b")), "b")
        return written(both.mapInArrow(verify, "a long, b long"), "near-copies")

    def close(members: DataFrame, apart: DataFrame) -> DataFrame:
        """The pairs of a bucket in two classes whose sketches leave the similarity possible."""
        sketch = bags.select(F.col("words").alias("a"), "weight", *_SKETCH)
        x = members.join(apart.select("bucket").distinct(), "bucket", "left_semi").join(sketch, "a").alias("x")
        y = apart.select("bucket", "b", "other").join(sketch.withColumnRenamed("a", "b"), "b").alias("y")
        differ = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCH), F.lit(0))
        # Shingles weigh 1 or more, so bags of similarity s differ in (1 - s) / (1 + s) of their joint weight at most.
        most = (F.col("x.weight") + F.col("y.weight")) * ((1 - similarity) / (1 + similarity)) + 0.01
        return x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("class") != F.col("other")) & (differ <= most)).select("a", "b")

    leaders = shared.groupBy("bucket").agg(F.max(F.struct("near", "a")).alias("leader"))
    led = written(shared.join(leaders, "bucket").groupBy("a").agg(F.max("leader")["a"].alias("b")).where("a <> b"), "led")
    links, done = alike(led), led
    for n in range(PASSES + 1):
        classes = components(links)
        members = written(shared.join(classes, shared["a"] == F.col("node"), "left").select("a", "bucket", F.coalesce("component", "a").alias("class")), "members")
        by_class = members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("a", F.lit(n)), "a"))["a"].alias("leader"))
        largest = by_class.groupBy("bucket").agg(F.max(F.struct("n", "class", "leader")).alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
        # Only nodes outside a bucket's largest class can have a candidate in another class.
        apart = members.join(largest, "bucket").where(F.col("class") != F.col("largest")["class"]).select("bucket", F.col("a").alias("b"), F.col("class").alias("other"), F.col("largest")["leader"].alias("leader"))
        pairs = apart.select(F.col("leader").alias("a"), "b") if n < PASSES else close(members, apart)
        pairs = written(_ordered(pairs).distinct().join(_ordered(done), ["a", "b"], "left_anti"), "pairs")
        # The classes stand for all links that made them, so the next pass has only its own links to follow.
        links, done = classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(alike(pairs)), done.union(pairs)
    classes = components(links)
    named = signed.join(classes, signed["words"] == classes["node"], "left").select("doc_id", F.coalesce("component", "words").alias("class"))
    sizes = named.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(sizes, "class").select("doc_id", "class_id", "class_size")


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each class, all columns unchanged."""
    kept = near_copies(docs, similarity).where("doc_id <=> class_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")), "left_semi")
