"""Training sequences of a fixed length, packed from whole documents.

Documents are tokenized and cut into pieces of at most ``SEQUENCE`` tokens.
Only the histogram of piece lengths, which has at most ``SEQUENCE`` entries
whatever the corpus, is needed to plan the packing: patterns of up to four
lengths that fill a sequence get repeat counts by non-negative least squares,
the counts are rounded down, and the pieces left over go best-fit into the
gaps and then into new sequences.  Each piece then finds its place from its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ranking import ranked
from cohortspark.session import checkpoint_root

SEQUENCE = 4096
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
BINS = 32
REMEMBERED = 600_000
_MARKS = (",", ".")
# Letters whose lower case and composed form are the same in every library, then perhaps one mark.
_PLAIN = re.compile("[a-zß-öø-ÿ]{1,60}[,.]?")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-end BPE one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class _WordMerges:
    """Byte-pair merges of many words at once, for words of lower-case letters.

    Each round joins the best-ranked pair of every word, so the number of
    rounds is that of the longest word's merges, not that of the words.
    """

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        shown = [n for n in range(256) if 33 <= n <= 126 or 161 <= n <= 172 or n >= 174]  # bytes that stand for themselves
        letters = {n: chr(n) for n in shown} | {n: chr(256 + k) for k, n in enumerate(sorted(set(range(256)) - set(shown)))}
        self.inner = np.array([vocab[letters[n]] for n in range(256)], np.int64)
        self.final = np.array([vocab[letters[n] + "</w>"] for n in range(256)], np.int64)
        pairs = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = np.append(pairs[self.rank], np.int64(2**62))
        self.rank = np.append(self.rank, 0)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.none = len(merges)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.rank[at], self.none)

    def encode(self, words: list[str]) -> list[bytes]:
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw])
        text = np.frombuffer(b"".join(raw), np.uint8)
        word = np.repeat(np.arange(len(raw)), size)
        ids = self.inner[text]
        last = np.cumsum(size) - 1
        ids[last] = self.final[text[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(ids), self.none)
        near = np.flatnonzero(word[1:] == word[:-1])
        rank[near] = self._ranks(ids[near], ids[near + 1])
        while len(ids):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, start)
            length = np.diff(np.append(start, len(ids)))
            more = np.repeat(best < self.none, length)
            done.append((word[~more], ids[~more]))
            at = np.flatnonzero((rank == np.repeat(best, length)) & more)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]  # the first such pair of each word
            ids[at] = self.made[rank[at]]
            more[at + 1] = False
            follows = np.zeros(len(ids), bool)
            follows[at] = True
            word, ids, rank, follows = word[more], ids[more], rank[more], follows[more]
            at = np.flatnonzero(follows)
            for left in (at, at[at > 0] - 1):
                inside = (left + 1 < len(ids)) & (word[np.minimum(left + 1, len(ids) - 1)] == word[left])
                rank[left[~inside]] = self.none
                left = left[inside]
                rank[left] = self._ranks(ids[left], ids[left + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        data = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(raw)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


class _Ids(dict):
    """Word -> its token ids as bytes (little-endian, four per id), made on first use.

    The tokenizer drops white space and merges nothing across it, so a text's
    ids are those of its words in a row.  Plain lower-case words are merged
    many at a time; the tokenizers library encodes all others.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        model = json.loads(tokenizer)["model"]
        self.merges = _WordMerges(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.new: set[str] = set()

    def __missing__(self, word: str) -> None:
        self.new.add(word)

    def _learn(self) -> None:
        plain, other = [], []
        for word in self.new:
            small = word.lower()
            (plain if _PLAIN.fullmatch(small) else other).append((word, small))
        for word, made in zip(plain, self.merges.encode([s.rstrip(",.") for _, s in plain]) if plain else []):
            mark = word[1][len(word[1].rstrip(",.")) :]
            self[word[0]] = made + self._library([mark])[0] if mark else made
        for (word, _), made in zip(other, self._library([w for w, _ in other])):
            self[word] = made
        self.new.clear()

    def _library(self, words: list[str]) -> list[bytes]:
        if len(words) == 1 and words[0] in _MARKS:
            if words[0] not in self:
                self[words[0]] = np.array(self.tokenizer.encode(words[0], add_special_tokens=False).ids, "<u4").tobytes()
            return [self[words[0]]]
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)] if words else []

    def of(self, texts: list[str]) -> list[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
        words, ends = [], []
        for text in texts:
            words += text.replace("\n", " ").split(" ")
            ends.append(len(words))
        ids = list(map(self.__getitem__, words))
        if self.new:
            self._learn()
            for n in [n for n, x in enumerate(ids) if x is None]:
                ids[n] = self[words[n]]
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]


_TOKENIZERS: dict[str, _Ids] = {}


def _ids(tokenizer: str) -> _Ids:
    key = hashlib.sha256(tokenizer.encode()).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = _Ids(tokenizer)
    return _TOKENIZERS[key]


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of every whole text of ``docs`` (doc_id, text) with their token ids.

    Each document is its ids followed by ``END_OF_TEXT``; NULL counts as
    empty, so that every row gives at least one piece.  Returns doc_id, piece,
    start, length and ids_crc32; ``with_ids`` adds ids (array of int).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = _ids(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows, ids = [], []
                for doc, made in zip(batch.column("doc_id").to_pylist(), maker.of([t or "" for t in batch.column("text").to_pylist()])):
                    made += end
                    for n, start in enumerate(range(0, len(made) // 4, sequence)):
                        part = made[4 * start : 4 * (start + sequence)]
                        rows.append((doc, n, start, len(part) // 4, zlib.crc32(part)))
                        if with_ids:
                            ids.append(np.frombuffer(part, "<u4").astype(np.int32))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(x, k) for x, k in zip(zip(*rows), kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 that makes ``a @ x`` closest to ``b`` (active sets)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        new = int(slope.argmax())
        if slope[new] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        free[new] = True
        while free.any():
            full = np.zeros_like(x)
            full[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (full <= 1e-12)
            if not below.any():
                x = full
                break
            step = (x[below] / np.maximum(x[below] - full[below], 1e-300)).min()
            x = x + step * (full - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def plan(histogram: np.ndarray, sequence: int = SEQUENCE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of alike sequences: (number of sequences, [(piece length, pieces of it in each)]).

    ``histogram[n]`` is the number of pieces of length n.  Every piece is
    placed exactly once and no sequence holds more than ``sequence`` tokens.
    """
    left = [int(x) for x in histogram]
    groups: list[tuple[int, list[tuple[int, int]]]] = []
    if left[sequence]:
        groups.append((left[sequence], [(sequence, 1)]))
        left[sequence] = 0
    width = -(-sequence // BINS)
    lengths = np.arange(1, sequence)
    counts = np.bincount((lengths + width - 1) // width, np.array(left[1:sequence], float), BINS + 1)[1:]
    patterns = [p for k in (2, 3, 4) for p in combinations_with_replacement(range(1, BINS), k) if sum(p) == BINS]
    open_: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # by free tokens
    if patterns and counts.any():
        matrix = np.zeros((BINS, len(patterns)))
        for n, p in enumerate(patterns):
            np.add.at(matrix[:, n], np.array(p) - 1, 1)
        weight = 1 / np.sqrt(np.maximum(counts, 1))
        repeats = np.floor(non_negative_least_squares(matrix * weight[:, None], counts * weight)).astype(int)
        largest = [min(b * width, sequence - 1) for b in range(BINS + 1)]
        for p, times in zip(patterns, repeats):
            times = int(times)
            while times:
                picked: list[int] = []
                for k, b in enumerate(reversed(p), 1):  # the longest pieces left in each bin; the last fills what is free
                    n = largest[b] if k < len(p) else min(sequence - sum(picked), sequence - 1)
                    while n > (b - 1) * width and left[n] <= picked.count(n):
                        n -= 1
                    if n <= (b - 1) * width:
                        break
                    picked.append(n)
                if len(picked) < len(p):
                    break
                slots = [(n, picked.count(n)) for n in dict.fromkeys(picked)]
                run = min(times, *(left[n] // k for n, k in slots))
                for n, k in slots:
                    left[n] -= run * k
                for b in p:
                    while largest[b] > (b - 1) * width and not left[largest[b]]:
                        largest[b] -= 1
                open_.setdefault(sequence - sum(picked), []).append((run, slots))
                times -= run
    free = sorted(open_)
    for length in range(sequence - 1, 0, -1):
        while left[length]:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                number, slots = open_[room].pop()
                if not open_[room]:
                    del open_[room], free[at]
            else:
                room, slots = sequence, []
                number = -(-left[length] // (sequence // length))
            each = min(room // length, left[length])
            used = min(number, left[length] // each)
            left[length] -= used * each
            for n, s, r in ((used, [*slots, (length, each)], room - each * length), (number - used, slots, room)):
                if n and s:
                    if r not in open_:
                        insort(free, r)
                    open_.setdefault(r, []).append((n, s))
    return groups + [g for room in sorted(open_) for g in open_[room]]


def _places(groups: list[tuple[int, list[tuple[int, int]]]], sequence: int) -> np.ndarray:
    """Rows of (length, first rank, pieces in each sequence, first sequence, offset), in order."""
    rows, first, seen = [], 0, [0] * (sequence + 1)
    for number, slots in groups:
        offset = 0
        for length, each in slots:
            rows.append((length, seen[length], each, first, offset))
            seen[length] += number * each
            offset += length * each
        first += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Pieces lie in a sequence without gaps.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows.
    """
    checkpoint_root(docs.sparkSession)
    made = tokenized_pieces(docs, tokenizer, sequence).checkpoint()  # else ranking would tokenize twice
    pieces = ranked(made, ["length"], ["doc_id", "piece"], rank_col="_rank", size_col="_alike")
    histogram = np.zeros(sequence + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.max("_alike").alias("n")).collect():  # at most ``sequence`` rows
        histogram[row["length"]] = row["n"]
    places = _places(plan(histogram, sequence), sequence)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = places[:, 0] << 42 | places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            length, rank = length.astype(np.int64), rank.astype(np.int64) - 1
            slot = places[np.searchsorted(key, length << 42 | rank, "right") - 1]
            number = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(slot[:, 3] + number // slot[:, 2]), pa.array(slot[:, 4] + number % slot[:, 2] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return pieces.drop("_alike").mapInArrow(place, PIECES + ", sequence_id long, offset long")
