"""Words, n-grams and lines of Arrow text columns as NumPy arrays.

Texts stay in the column's own UTF-8 buffer.  Words are runs of bytes other
than ASCII white space (``[^\\x20\\x09-\\x0D]+``).  Each word gets a 64-bit
polynomial hash, taken from a running sum over a block of bytes, so that no
Python object is made per word.  Blocks end at word boundaries, which bounds
the scratch memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_P = 0x9E3779B97F4A7C15 | 1
_U = np.uint64

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


BYTE_CODE = mix(np.arange(1, 257, dtype=_U) * _U(0xA24BAED4963EE407))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), _U)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(n, _P), _powers(n, pow(_P, -1, 2**64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for ascending, disjoint, non-empty spans."""
    if not len(starts):
        return np.zeros(0, _U)
    base = int(starts[0])
    block = data[base : int(ends[-1])]
    size = BLOCK * 2
    while size < len(block):
        size *= 2
    power, inverse = _tables(size)
    total = np.cumsum(BYTE_CODE[block] * power[: len(block)], dtype=_U)
    s, e = starts - base, ends - base
    before = np.where(s > 0, total[s - 1], _U(0))
    return mix((total[e - 1] - before) * inverse[s])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its n + 1 offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def groups_of_texts(offsets: np.ndarray, most: int = BLOCK * 2) -> Iterator[tuple[int, int]]:
    """Consecutive runs of texts of about ``most`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n, first + 2048)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of some texts in order: text index, byte span and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts whose bytes lie between consecutive ``offsets``."""
    starts, ends, hashes = [], [], []
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        to = min(at + BLOCK, stop)
        step = 4096
        while to < stop and not SPACE[data[to - 1]]:  # not inside a word
            gap = np.flatnonzero(SPACE[data[to : to + step]])
            to = min(to + (int(gap[0]) + 1 if len(gap) else step), stop)
            step *= 2
        block = data[at:to]
        solid = ~SPACE[block]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, to, "left")] - at
        cuts = cuts[(cuts > 0) & (cuts < to - at)]
        first[cuts] = solid[cuts]  # a text begins here
        last[cuts - 1] = solid[cuts - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        starts.append(s + at)
        ends.append(e + at)
        hashes.append(span_hashes(block, s, e))
        at = to
    if not starts:
        return Words(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, _U))
    start = np.concatenate(starts)
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, np.concatenate(ends), np.concatenate(hashes))


def ngrams(w: Words, n: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word's index and hash of every ``n``-word window within one text.

    With ``whole_short``, a text of fewer than ``n`` words gives one window
    that holds all its words.
    """
    k = len(w.hash)
    total = np.zeros(k, _U)
    factor = 1
    for j in range(n):
        factor = factor * 0xC2B2AE3D27D4EB4F % 2**64
        if j < k:
            total[: k - j] += np.where(w.text[j:] == w.text[: k - j], w.hash[j:], _U(0)) * _U(factor)
    full = np.zeros(k, bool)
    if k >= n:
        full[: k - n + 1] = w.text[n - 1 :] == w.text[: k - n + 1]
    if whole_short and k:
        begins = np.ones(k, bool)
        begins[1:] = w.text[1:] != w.text[:-1]
        full |= begins
    at = np.flatnonzero(full)
    return at, mix(total[at])
