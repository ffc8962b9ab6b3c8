"""Quality rules: text counts and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed word n-grams (one and two
words) and hashed character trigrams, each taken as a share of its text.  It
is fitted on a bounded sample of labelled rows, its scores are calibrated on
rows held out of the fit, and every text is scored whole in Arrow batches
against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cohortspark.llm import text_arrays as ta

WORD_BITS = 17
CHAR_BITS = 17
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
REJECT_AT = 0.5
MAX_LABELLED = 3000

_U = np.uint64
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


@dataclass
class QualityModel:
    """Weights over hashed shares, and the calibration of the raw score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def low_quality(self, score: np.ndarray) -> np.ndarray:
        """Calibrated probability that a text of this raw score is of low quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _features(data: np.ndarray, offsets: np.ndarray, w: ta.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, hashed feature) arrays: words, word pairs, character trigrams."""
    yield w.text, (w.hash >> _U(64 - WORD_BITS)).astype(np.int64)
    at, pair = ta.ngrams(w, 2)
    yield w.text[at], (pair >> _U(64 - WORD_BITS)).astype(np.int64)
    block = data[offsets[0] : offsets[-1]].astype(np.uint32)
    if len(block) > 2:
        code = block[:-2] * np.uint32(0x01000193) ^ block[1:-1] * np.uint32(0x9E3779B1) ^ block[2:] * np.uint32(0x85EBCA6B)
        code = (code * np.uint32(0xC2B2AE35)) >> np.uint32(32 - CHAR_BITS)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(code)]
        inside = np.ones(len(code), bool)
        cuts = offsets[1:-1] - offsets[0]
        for back in (1, 2):
            c = cuts - back
            inside[c[(c >= 0) & (c < len(code))]] = False
        yield text[inside], code[inside].astype(np.int64) + (1 << WORD_BITS)


def _shares(data: np.ndarray, offsets: np.ndarray, w: ta.Words, weights: np.ndarray) -> np.ndarray:
    """Raw score of each text: the mean weight of each kind of feature, added up."""
    n = len(offsets) - 1
    score = np.zeros(n)
    for text, code in _features(data, offsets, w):
        score += np.bincount(text, weights[code], n) / np.maximum(np.bincount(text, minlength=n), 1)
    return score


def _repeat_words(w: ta.Words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a window of ``WINDOW`` words found twice or more in it."""
    at, window = ta.ngrams(w, WINDOW)
    if not len(at):
        return np.zeros(n_texts, np.int64)
    key = ta.mix(window + w.text[at].astype(_U) * _U(0x9FB21C651E98DF25))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(w.text) + WINDOW + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + WINDOW, -1)
    covered = np.cumsum(edge)[: len(w.text)] > 0
    return np.bincount(w.text[covered], minlength=n_texts)


def _dup_lines(data: np.ndarray, offsets: np.ndarray, w: ta.Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    n, base = len(offsets) - 1, int(offsets[0])
    block = data[base : int(offsets[-1])]
    breaks = np.flatnonzero(block == 10) + base
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < offsets[-1]]
    if not len(starts) or not len(w.start):
        return np.zeros(n, np.int64)
    ends = np.append(starts[1:], offsets[-1])
    ends = ends - ((data[ends - 1] == 10) & (ends > starts))
    holds = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[holds], ends[holds]
    if not len(starts):
        return np.zeros(n, np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    key = ta.mix(ta.span_hashes(data, starts, ends) + text.astype(_U) * _U(0x9FB21C651E98DF25))
    first = np.unique(key, return_index=True)[1]
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def text_counts(data: np.ndarray, offsets: np.ndarray, w: ta.Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, one value per text."""
    n = len(offsets) - 1
    block = data[offsets[0] : offsets[-1]]

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        at = offsets - offsets[0]
        return total[at[1:]] - total[at[:-1]]

    return {
        "n_words": np.bincount(w.text, minlength=n),
        "word_chars": per_text(((block & 0xC0) != 0x80) & ~ta.SPACE[block]),
        "n_symbols": per_text(_SYMBOL[block]),
        "n_dup_lines": _dup_lines(data, offsets, w),
        "n_repeat_words": _repeat_words(w, n),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(docs: DataFrame, model: QualityModel, reject_at: float = REJECT_AT, with_row: bool = False) -> DataFrame:
    """Counts, low-quality probability and verdict for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  With
    ``with_row`` the result is all columns of ``docs`` and kept instead (in
    place of a column of that name).  Otherwise returns doc_id, the counts of ``COUNTS``, base_failed, low_quality (the
    calibrated probability) and kept.  A text fails the base rules with fewer
    than 20 words, or when over 30 % of its words lie in repeated windows of
    eight words.  A NULL or empty text has no words and so fails.  Repeated
    rows are judged one by one.
    """
    if with_row:
        rows = docs.drop("kept")
        schema = StructType([*rows.schema.fields, StructField("kept", BooleanType())])
    else:
        rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, low_quality double, kept boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            for first, last in ta.groups_of_texts(offsets):
                part = offsets[first : last + 1]
                w = ta.words(data, part)
                out = text_counts(data, part, w)
                failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
                low = model.low_quality(_shares(data, part, w, model.weights) + model.bias)
                if with_row:
                    row = batch.slice(first, last - first)
                    yield pa.RecordBatch.from_arrays([*row.columns, pa.array(~failed & (low < reject_at))], names=[*row.schema.names, "kept"])
                    continue
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], *(pa.array(out[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(low), pa.array(~failed & (low < reject_at))],
                    names=["doc_id", *COUNTS, "base_failed", "low_quality", "kept"],
                )

    return rows.mapInArrow(judge, schema)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit the classifier on at most ``max_labelled`` labelled rows.

    ``labels`` has doc_id and quality (1 good, 0 low).  The rows are those
    of smallest hashed doc_id, so the choice is repeatable and unrelated to
    the text; rows with a NULL label or without a document are left out.  Every
    fifth row is held out to calibrate the score.  Without rows of both
    kinds the model rejects nothing.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            for first in range(batch.num_rows):
                part = offsets[first : first + 2]
                codes, shares = [np.zeros(0, np.uint32)], [np.zeros(0, np.float32)]
                for _, code in _features(data, part, ta.words(data, part)):
                    value, times = np.unique(code, return_counts=True)
                    codes.append(value.astype(np.uint32))
                    shares.append((times / max(len(code), 1)).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + 1], batch.column("quality")[first : first + 1], pa.array([np.concatenate(codes).tobytes()]), pa.array([np.concatenate(shares).tobytes()])],
                    names=["doc_id", "quality", "codes", "shares"],
                )

    table = rows.mapInArrow(encode, "doc_id long, quality int, codes binary, shares binary").toArrow().sort_by("doc_id")
    low = 1.0 - np.array(table["quality"].to_pylist(), float).clip(0, 1)
    code, share = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table[c])]) for c, kind in (("codes", np.uint32), ("shares", np.float32)))
    sizes = np.array([x.as_buffer().size // 4 for x in table["codes"]], int)
    del table  # the driver holds one copy of the features
    return _fit(code, share, sizes, low)


def _sums(values: np.ndarray, starts: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the runs of ``values`` that begin at ``starts``, put in the places ``at``."""
    out = np.zeros(size)
    if len(starts):
        out[at] = np.add.reduceat(values, starts)
    return out


def _fit(code: np.ndarray, share: np.ndarray, sizes: np.ndarray, low: np.ndarray, steps: int = 80, rate: float = 1.0) -> QualityModel:
    """The model of texts given by ``sizes`` features each.

    Features are held twice, by text and by code, in four-byte numbers: both
    directions are then sums over runs, without an array of places.
    """
    size = (1 << WORD_BITS) + (1 << CHAR_BITS)
    held = np.arange(len(low)) % 5 == 4
    if len(low) < 20 or len(set(low[~held])) < 2 or len(set(low[held])) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0, -50.0)
    filled = np.flatnonzero(sizes)
    starts = np.cumsum(sizes)[filled] - sizes[filled]
    order = np.argsort(code, kind="stable").astype(np.uint32)
    row, share_by_code = np.repeat(np.arange(len(low), dtype=np.uint32), sizes)[order], share[order]
    by_code = code[order]
    del order
    runs = np.flatnonzero(np.append(True, by_code[1:] != by_code[:-1])[: len(by_code)])
    codes = by_code[runs]
    del by_code

    def scores(weights: np.ndarray) -> np.ndarray:
        each = weights[code]
        each *= share
        return _sums(each, starts, filled, len(low))

    weights, bias = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    balance = np.where(low == 1, 0.5 / low[~held].mean(), 0.5 / (1 - low[~held].mean())) * ~held / (~held).sum()
    for step in range(1, steps + 1):
        miss = (1 / (1 + np.exp(-np.clip(scores(weights) + bias, -50, 50))) - low) * balance
        each = miss[row]
        each *= share_by_code
        slope = np.append(_sums(each, runs, codes, size) + 1e-7 * weights, miss.sum())
        del each
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - 0.1 * move[-1]
    return QualityModel(weights.astype(np.float32), float(bias), *_calibrate((scores(weights) + bias)[held], low[held]))


def _calibrate(score: np.ndarray, low: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits held-out labels (Newton steps)."""
    scale = max(float(np.abs(score).max()), 1e-9)
    x = np.stack([score / scale, np.ones(len(score))], 1)
    n1 = low.sum()
    aim = np.where(low == 1, (n1 + 1) / (n1 + 2), 1 / (len(low) - n1 + 2))  # never a flat 0 or 1
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        slope = x.T @ (p - aim) + 1e-6 * beta
        beta = beta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), slope)
    return float(beta[0] / scale), float(beta[1])
