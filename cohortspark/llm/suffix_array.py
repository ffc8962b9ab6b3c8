"""Suffix arrays by two-stage sorting, with common prefixes of neighbours.

Only suffixes smaller than their successors are sorted directly.  A suffix
greater than its successor follows from it: going through the buckets of
first bytes in order, each suffix already placed puts its predecessor at the
next free place of the predecessor's own bucket.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def words_at(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; zeros follow the end."""
    n = len(data)
    padded = np.zeros(n + depth + 16, np.uint8)
    padded[:n] = data
    out = np.zeros(n + depth + 8, _U)
    for k in range(8):
        out |= padded[k : k + len(out)].astype(_U) << _U(56 - 8 * k)
    return out


def suffix_array(data: np.ndarray, depth: int, eight: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data`` (bytes) in the order of their suffixes, by at least ``depth`` bytes of each."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    eight = words_at(data, depth) if eight is None else eight
    # A run of one byte is smaller than its successor exactly if a greater byte follows the run.
    last = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    follows = np.append(data[last[:-1] + 1].astype(np.int16), -1)
    smaller = np.repeat(follows > data[last], np.diff(np.append(-1, last)))
    direct = _direct_sort(np.flatnonzero(smaller), eight, depth)
    starts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for c in np.flatnonzero(np.bincount(data, minlength=256)):
        layer = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        placed = [layer]
        while len(layer):  # runs of this byte: each suffix puts the one before it behind the others
            layer = layer[layer > 0] - 1
            layer = layer[data[layer] == c]
            placed.append(layer)
        bucket = np.concatenate([*placed, direct[starts[c] : starts[c + 1]]])
        waiting[c] = []
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        byte = data[before]
        before, byte = before[byte > c], byte[byte > c]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.append(True, byte[1:] != byte[:-1])) if len(byte) else []
        for a, b in zip(cuts, [*cuts[1:], len(byte)]):
            waiting[byte[a]].append(before[a:b])
    return np.concatenate(out)


def _direct_sort(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Sort positions by their next ``depth`` bytes, eight at a time, looking again only at ties."""
    at = at[np.argsort(eight[at], kind="stable")]
    key = eight[at]
    open_ = np.arange(len(at))
    new = np.append(True, key[1:] != key[:-1])[: len(at)]
    for skip in range(8, depth + 8, 8):
        group = np.cumsum(new)
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_, group = open_[tied], group[tied]
        if not len(open_):
            break
        part = at[open_]
        key = eight[part + skip]
        order = np.lexsort((key, group))
        at[open_] = part[order]
        key, group = key[order], group[order]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
    return at


def common_prefixes(suffixes: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix has in common with the one before it in order, up to ``depth``; 0 for the first."""
    out = np.zeros(len(suffixes), np.int64)
    open_ = np.arange(1, len(suffixes))
    for skip in range(0, depth, 8):
        differ = eight[suffixes[open_] + skip] ^ eight[suffixes[open_ - 1] + skip]
        same = differ == 0
        rest = differ[~same]
        lead = np.zeros(len(rest), np.int64)
        for k in range(1, 8):
            lead += rest >> _U(64 - 8 * k) == 0
        out[open_[~same]] = skip + lead
        open_ = open_[same]
    out[open_] = depth
    return np.minimum(out, depth)
