"""Cross-entropy difference between a target and a background language model.

Both are bigram models with the same vocabulary, order and smoothing, one
counted on target documents and one on all others.  A document's score is the
mean over its tokens of the loss under the target model less the loss under
the background model; lower means more like the target.

Words and bigrams are counted whole, under 64-bit hashes, and the counts stay
distributed.  Documents fall into blocks of some megabytes.  Each block sends its
distinct words and bigrams to the tasks that count them, and gets the totals
back in the same order.  What moves grows with the corpus, and a bigram that
every document holds is sent once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import text_arrays as ta

#: Weight of the word's own frequency against the bigram's, in counts.
PRIOR = 20.0
#: Weight of the model's own word frequencies against those of the whole corpus.
OWN = 0.5
BLOCK_WORDS = 1 << 20
#: Words of a block that are rated at a time.
PIECE_WORDS = 1 << 17
PART_WORDS = 1 << 20
#: Blocks over which rows with one doc_id can spread.
SPREAD = 16
_U = np.uint64


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: the high bytes of small ones are zeros that compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _counts(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def word_totals(rows: DataFrame, named: DataFrame) -> np.ndarray:
    """Number of words in background documents and in those that ``named`` (doc_id) names."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            words = [np.bincount(ta.words(data, offsets[a : b + 1]).text, minlength=b - a) for a, b in ta.groups_of_texts(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0, np.int64), *words]))], names=["doc_id", "n"])

    found = rows.mapInArrow(count, "doc_id long, n long").join(named.withColumn("named", F.lit(1)), "doc_id", "left")
    row = found.agg(F.sum(F.when(F.col("named").isNull(), F.col("n"))), F.sum(F.when(F.col("named") == 1, F.col("n")))).first()
    return np.array([row[0] or 0, row[1] or 0], np.int64)


def _marked(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and 1 for each that the block's other rows name as a target."""
    texts = table.filter(pc.invert(table["names"]))
    named = table.filter(table["names"])["doc_id"].combine_chunks()
    return texts, pc.is_in(texts["doc_id"], value_set=named).to_numpy().astype(np.int64)


@dataclass
class _Grams:
    """Words and bigrams of some documents; ``at`` is the place of each among the distinct ones of its block."""

    word_text: np.ndarray
    pair_at: np.ndarray  # index of each bigram's first word
    at: np.ndarray  # of the words, then of the bigrams

    @property
    def text(self) -> np.ndarray:
        return np.concatenate([self.word_text, self.word_text[self.pair_at]])

    def in_own_text(self) -> np.ndarray:
        """How often each word and bigram occurs in its own document."""
        _, at, n = np.unique(self.text.astype(_U) << _U(40) | self.at.astype(_U), return_inverse=True, return_counts=True)
        return n[at]

    def pieces(self) -> Iterator[_Grams]:
        """Whole documents in order, about ``PIECE_WORDS`` words at a time."""
        first, words = 0, len(self.word_text)
        while first < words:
            last = int(np.searchsorted(self.word_text, self.word_text[min(first + PIECE_WORDS, words) - 1], "right"))
            a, b = np.searchsorted(self.pair_at, [first, last])
            yield _Grams(self.word_text[first:last], self.pair_at[a:b] - first, np.concatenate([self.at[first:last], self.at[words + a : words + b]]))
            first = last


def _grams(texts: pa.ChunkedArray) -> tuple[_Grams, np.ndarray]:
    """The words and bigrams of a block of documents, and its distinct ones in order of their hash."""
    w = ta.words(*ta.text_buffer(texts))
    text, hashes = w.text.astype(np.int32), w.hash
    del w  # a block is large: hold only what is needed
    pair_at = np.flatnonzero(text[1:] == text[:-1])
    pair = ta.mix(hashes[pair_at] * _U(0x9FB21C651E98DF25) + hashes[pair_at + 1])
    hashes = np.concatenate([hashes, pair])
    del pair
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    at = np.empty(len(hashes), np.int64 if len(hashes) >= 2**31 else np.int32)
    at[order] = np.cumsum(new, dtype=at.dtype) - 1
    return _Grams(text, pair_at, at), hashes[new]


def _losses(grams: _Grams, own: np.ndarray, counts: np.ndarray, target: np.ndarray, totals: np.ndarray, model: int) -> np.ndarray:
    """Loss of the second word of each bigram under one model, which leaves out the document itself."""
    corpus = (counts[0][grams.at] + counts[1][grams.at]) / max(totals.sum(), 1)
    inside = target[grams.text] == model
    n = counts[model][grams.at] - own * inside
    words = len(grams.word_text)
    length = np.bincount(grams.word_text, minlength=len(target)) * (target == model)
    first, second = grams.pair_at, grams.pair_at + 1
    size = np.maximum(totals[model] - length[grams.word_text[first]], 1)
    share = OWN * n[second] / size + (1 - OWN) * corpus[second]
    return -np.log((n[words:] + PRIOR * share) / (n[first] + PRIOR))


def score(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) against the documents named in ``target_ids`` (doc_id).

    Returns doc_id, n_tokens, target_loss, background_loss (mean nats per
    token after the first) and difference (target less background).  A document
    is left out of the model that counts it, so labelled documents get no
    better scores than others like them.  A text of fewer than two words, or
    NULL, has no losses.  Repeated rows are counted and scored one by one.
    """
    named = target_ids.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    totals = word_totals(rows, named)
    blocks = int(totals.sum()) // BLOCK_WORDS + 1
    parts = int(totals.sum()) // PART_WORDS + 8
    # Target ids travel to the blocks of their documents, so that texts move once.
    spread = F.xxhash64("text")
    spread = F.when(F.col("doc_id").isNull(), spread).otherwise(F.pmod(spread, F.lit(SPREAD)))
    names = named.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("names"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("spread"))
    blocked = rows.select("doc_id", "text", F.lit(False).alias("names"), spread.alias("spread")).union(names)
    blocked = blocked.select("doc_id", "text", "names", F.pmod(F.xxhash64("doc_id", "spread"), F.lit(blocks)).alias("block"))

    def send(table: pa.Table) -> pa.Table:
        texts, target = _marked(table)
        grams, distinct = _grams(texts["text"])
        target = target[grams.text]
        counts = [np.bincount(grams.at[target == m], minlength=len(distinct)) for m in (0, 1)]
        # Parts are ranges of the hash, so keys in order are in order of their part.
        part = ((distinct >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        used = [(p, slice(cuts[p], cuts[p + 1])) for p in range(parts) if cuts[p] < cuts[p + 1]]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(used), pa.int64()), "part": pa.array([p for p, _ in used], pa.int64()),
            "keys": pa.array([_planes(np.diff(distinct[i], prepend=_U(0))) for _, i in used], pa.binary()),
            "background": pa.array([_planes(counts[0][i]) for _, i in used], pa.binary()), "target": pa.array([_planes(counts[1][i]) for _, i in used], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_counts(x.as_py()).view(_U), dtype=_U) for x in table["keys"]]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = {"block": table["block"], "part": table["part"]}
        for model in ("background", "target"):
            total = np.bincount(at, np.concatenate([_counts(x.as_py()) for x in table[model]]), len(known)).astype(np.int64)
            out[model] = pa.array([_planes(x) for x in np.split(total[at], ends)], pa.binary())
        return pa.table(out)

    def rate(table: pa.Table, sums: pa.Table) -> pa.Table:
        texts, target = _marked(table)
        grams, n = _grams(texts["text"])[0], texts.num_rows
        sums = sums.sort_by("part")
        counts = np.stack([np.concatenate([np.zeros(0, np.int64), *(_counts(x.as_py()) for x in sums[m])]) for m in ("background", "target")])
        tokens = np.bincount(grams.word_text, minlength=n)
        losses = np.zeros((2, n))
        for piece in grams.pieces():
            own, owner = piece.in_own_text(), piece.word_text[piece.pair_at]
            for model in (0, 1):
                losses[model] += np.bincount(owner, _losses(piece, own, counts, target, totals, model), n)
        means = [pa.array(losses[model] / np.maximum(tokens - 1, 1), mask=tokens < 2) for model in (1, 0)]
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": tokens, "target_loss": means[0], "background_loss": means[1]})

    sent = blocked.groupBy("block").applyInArrow(send, "block long, part long, keys binary, background binary, target binary")
    summed = sent.groupBy("part").applyInArrow(add_up, "block long, part long, background binary, target binary")
    scored = blocked.groupBy("block").cogroup(summed.groupBy("block")).applyInArrow(rate, "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
