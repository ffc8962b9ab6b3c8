"""Passages that occur in several documents, removed from all but the first.

A byte goes when a string of ``LENGTH`` bytes over it also starts in a
document with a smaller doc_id.  Three steps find these strings:

1. Every string of ``LENGTH`` bytes is known by its anchor, the 16-byte gram
   of smallest hash within it, so equal strings have equal anchors.  Anchors
   found in one document only are done with.
2. The text around each shared anchor goes to the task that holds all text
   around that anchor.  There, a suffix array brings equal strings side by
   side; common prefixes of neighbours show them, and each but those of the
   smallest doc_id is marked.
3. The marked spans of each document are cut from it.

Of equal texts only the first document takes part.  Each batch settles repeats among its own documents first and
sends one entry for each anchor and each piece of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import text_arrays as ta
from cohortspark.llm.suffix_array import common_prefixes, suffix_array, words_at

LENGTH = 50
GRAM = 16
BLOCK = 1 << 19  # bytes of text whose anchors are found at a time
SORTED_BYTES = 1 << 20  # bytes of text around anchors that are put in order at a time
_U = np.uint64
_NO_ID = 2**63 - 1


def _anchors(data: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``LENGTH`` bytes within one text: its start, its anchor's start and hash."""
    base, stop = int(part[0]), int(part[-1])
    n = stop - base
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, _U),)
    eight = words_at(data[base:stop], GRAM)
    gram = ta.mix(ta.mix(eight[: n - GRAM + 1]) + eight[8 : n - GRAM + 9])
    # Smallest hash of a window, position in the low bits: the first of equal ones wins.
    low = gram & ~_U(2**24 - 1) | (np.arange(len(gram)) & (2**24 - 1)).astype(_U)
    width, have = LENGTH - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    start = np.arange(len(low))
    text = np.repeat(np.arange(len(part) - 1), np.diff(part))
    inside = text[start] == text[start + LENGTH - 1]
    start = start[inside]
    at = start + ((low[inside].astype(np.int64) - start) & (2**24 - 1))
    return start + base, at + base, gram[at]


def _names(anchor: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each anchor and its 32-bit name there.

    Two anchors may share a name; their text then meets for nothing, and no
    result depends on it.
    """
    spread = ta.mix(anchor)
    return (spread >> _U(32)).astype(np.int64) % parts, spread.astype(np.uint32)


def _packed(part: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> Iterator[tuple[int, dict[str, bytes]]]:
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[p] : cuts[p + 1]]
        yield int(p), {k: v[own].tobytes() for k, v in columns.items()}


def _rows(rows: list[tuple[int, dict[str, bytes]]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.int32()), *(pa.array([c[n] for _, c in rows], pa.binary()) for n in names)], names=["part", *names])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _shared_anchors(keyed: DataFrame, parts: int) -> DataFrame:
    """key and anchor (its name) of every anchor that at least two documents have."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = ta.text_buffer(batch.column("text"))
            keys, anchors, owners = batch.column("key").to_numpy(), [np.zeros(0, _U)], [np.zeros(0, np.int64)]
            for first, last in ta.groups_of_texts(offsets, BLOCK):
                _, at, anchor = _anchors(data, offsets[first : last + 1])
                new = np.append(True, at[1:] != at[:-1])[: len(at)]
                anchors.append(anchor[new])
                owners.append(np.searchsorted(offsets, at[new], "right") - 1)
            anchor, owner = np.concatenate(anchors), np.concatenate(owners)
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)]
            anchor, owner = anchor[new], owner[new]
            first = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
            known = ~first
            known[:-1] |= ~first[1:]
            place, anchor = _names(anchor, parts)
            order = np.argsort(owner, kind="stable")  # equal keys side by side compress well
            anchor, owner, place, first, known = anchor[order], owner[order], place[order], first[order], known[order]
            one = {"anchors": anchor[first], "keys": keys[owner[first]], "found": known[first].astype(np.uint8)}
            rows = list(_packed(place[first], one, parts))
            more = known & ~first  # settled here: any task may report them
            two = {"anchors": anchor[more], "keys": keys[owner[more]], "found": np.full(int(more.sum()), 2, np.uint8)}
            rows += _packed((ta.mix(keys[owner[more]].view(_U)) >> _U(33)).astype(np.int64) % parts, two, parts)
            if rows:
                yield _rows(rows, ["anchors", "keys", "found"])

    def meet(table: pa.Table) -> pa.Table:
        anchor, key, found = _column(table, "anchors", np.uint32), _column(table, "keys", np.int64), _column(table, "found", np.uint8)
        settled, anchor_, key_ = found == 2, anchor[found < 2], key[found < 2]
        order = np.argsort(anchor_)
        sorted_ = anchor_[order]
        same = np.append(sorted_[1:] == sorted_[:-1], False)[: len(order)]
        same[1:] |= same[:-1].copy()
        shared = found[found < 2] == 1
        shared[order[same]] = True
        return pa.table({"key": np.concatenate([key[settled], key_[shared]]), "anchor": np.concatenate([anchor[settled], anchor_[shared]]).view(np.int32)})

    return keyed.select("key", "text").mapInArrow(send, "part int, anchors binary, keys binary, found binary").groupBy("part").applyInArrow(meet, "key long, anchor int")


def _repeats(candidates: DataFrame, parts: int) -> DataFrame:
    """Spans (key, start, stop) of ``candidates`` (key, id, text, anchors) whose strings occur in a smaller id."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for top in range(0, whole.num_rows, 4096):
                batch = whole.slice(top, 4096)
                data, offsets = ta.text_buffer(batch.column("text"))
                keys, ids, lists = batch.column("key").to_numpy(), batch.column("id").to_numpy(), batch.column("anchors")
                pieces = []
                for first, last in ta.groups_of_texts(offsets, BLOCK):
                    start, at, anchor = _anchors(data, offsets[first : last + 1])
                    if not len(start):
                        continue
                    text = np.searchsorted(offsets, start, "right") - 1
                    own = lists[first:last].flatten().to_numpy().view(np.uint32).astype(_U)
                    owner = np.repeat(np.arange(first, last), lists[first:last].value_lengths().to_numpy())
                    tag = np.unique(ta.mix(own + ta.mix(owner.astype(_U))))
                    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
                    wanted = ta.mix(_names(anchor[new], 1)[1].astype(_U) + ta.mix(text[new].astype(_U)))
                    found = tag[np.minimum(np.searchsorted(tag, wanted), len(tag) - 1)] == wanted if len(tag) else np.zeros(len(new), bool)
                    end = start[np.append(new[1:], len(start)) - 1] + LENGTH
                    pieces.append((start[new][found], end[found], text[new][found], ta.mix(anchor[new][found])))
                if not sum(len(p[0]) for p in pieces):
                    continue
                begin, end, owner, anchor = (np.concatenate(c) for c in zip(*pieces))
                place, shelf = (anchor >> _U(32)).astype(np.int64) % parts, anchor.astype(np.uint8)
                rows, order = [], np.lexsort((shelf, place))
                cuts = np.searchsorted(place[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)):
                    i = order[cuts[p] : cuts[p + 1]]
                    rows.append((int(p), {
                        "keys": keys[owner[i]].tobytes(), "ids": ids[owner[i]].tobytes(), "starts": (begin[i] - offsets[owner[i]]).astype(np.int32).tobytes(),
                        "sizes": (end - begin)[i].astype(np.uint8).tobytes(), "shelves": shelf[i].tobytes(),
                        "bytes": pa.compress(b"".join([data[a:b].tobytes() for a, b in zip(begin[i], end[i])]), "zstd", asbytes=True),
                    }))
                yield _rows(rows, ["keys", "ids", "starts", "sizes", "shelves", "bytes"])

    columns = "part int, keys binary, ids binary, starts binary, sizes binary, shelves binary, bytes binary"
    return candidates.mapInArrow(send, columns).groupBy("part").applyInArrow(_repeats_of_part, "key long, start long, stop long")


def _repeats_of_part(table: pa.Table) -> pa.Table:
    """Repeats among all pieces of one part, a few shelves at a time; all text around one anchor is on one shelf."""
    key, doc = (_column(table, c, np.int64) for c in ("keys", "ids"))
    first, size = _column(table, "starts", np.int32).astype(np.int64), _column(table, "sizes", np.uint8).astype(np.int64)
    shelf = _column(table, "shelves", np.uint8)
    lengths = [int(np.frombuffer(x, np.uint8).sum(dtype=np.int64)) for x in table["sizes"].to_pylist()]
    data = np.frombuffer(b"".join([pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table["bytes"].to_pylist(), lengths)]), np.uint8)
    batch = np.cumsum(np.bincount(shelf, size, 256)).astype(np.int64) // SORTED_BYTES
    spans = []
    for b in np.unique(batch[shelf]):
        here = batch[shelf] == b
        spans.append(_later_copies(key[here], doc[here], first[here], size[here], data[np.repeat(here, size)]))
    return pa.concat_tables(spans)


def _later_copies(key: np.ndarray, doc: np.ndarray, first: np.ndarray, size: np.ndarray, data: np.ndarray) -> pa.Table:
    """Spans of the pieces of text in ``data`` whose strings also occur in a piece of a smaller ``doc``."""
    ends = np.cumsum(size)
    # Pieces equal to one of a smaller id are repeats as a whole; the others go into the suffix array.
    content = ta.span_hashes(data, ends - size, ends)
    order = np.lexsort((doc, content))
    opens = np.append(True, content[order[1:]] != content[order[:-1]])
    least = np.empty_like(doc)
    least[order] = np.repeat(doc[order[opens]], np.diff(np.append(np.flatnonzero(opens), len(order))))
    again = doc > least
    done = {"key": key[again], "start": first[again], "stop": first[again] + size[again]}
    data = data[np.repeat(~again, size)]
    key, doc, first, size = key[~again], doc[~again], first[~again], size[~again]
    ends = np.cumsum(size)
    eight = words_at(data, LENGTH + 8)
    suffixes = suffix_array(data, LENGTH, eight)
    piece = np.repeat(np.arange(len(size)), size)
    suffixes = suffixes[suffixes + LENGTH <= ends[piece[suffixes]]]  # strings within one piece
    group = np.flatnonzero(common_prefixes(suffixes, eight, LENGTH) < LENGTH)
    least = np.repeat(np.minimum.reduceat(doc[piece[suffixes]], group), np.diff(np.append(group, len(suffixes))))
    hit = np.sort(suffixes[doc[piece[suffixes]] > least])
    own = piece[hit]
    opens = np.append(True, (hit[1:] != hit[:-1] + 1) | (own[1:] != own[:-1]))[: len(hit)]
    closes = np.append(opens[1:], True)[: len(hit)]
    at = first[own] + hit - (ends - size)[own]
    found = {"key": key[own[opens]], "start": at[opens], "stop": at[closes] + LENGTH}
    return pa.table({k: np.concatenate([done[k], found[k]]) for k in found})


def without_repeats(docs: DataFrame, with_texts: bool = True) -> DataFrame:
    """Cut passages that occur in a document of smaller doc_id from every row of ``docs`` (doc_id, text).

    Texts count as UTF-8 bytes and NULL as empty; overlapping finds all
    count, and every string is judged on the input.  Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256; ``with_texts``
    adds kept (binary, as a cut may split a character).  Rows of the same doc_id don't
    cut each other; a row without one counts as the largest.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("text"))
    owners = keyed.groupBy("key").agg(F.min("id").alias("owner"))
    dealt = keyed.repartition(count, "key").join(owners, "key")
    # Copies of a whole text follow from its first document.  "Not greater" keeps the id out of the
    # join's keys, so that all uses of the texts read the same exchange.
    distinct = dealt.where("not id > owner")
    anchors = _shared_anchors(distinct, count).groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    candidates = distinct.join(anchors, "key").select("key", "id", "text", "anchors")
    spans = _repeats(candidates, 4 * count).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("stop")))
    spans = dealt.join(spans, "key", "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", F.when((F.col("id") > F.col("owner")) & (F.octet_length("text") >= LENGTH), whole).otherwise(F.col("spans")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch, rows = whole.slice(at, 512), []
                for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                    data, kept, end, runs = text.encode(), [], 0, 0
                    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                        if start > end or not runs:
                            kept.append(data[end:start])
                            runs += 1
                        end = max(end, stop)
                    rest = b"".join([*kept, data[end:]])
                    row = (len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest())
                    rows.append((*row, rest) if with_texts else row)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_texts])

    return spans.mapInArrow(cut, schema)
