"""Approximate nearest neighbours by cosine: NN-descent builds a graph, greedy search walks it.

Each node of the graph is a distinct vector with links to the nearest others
found so far.  In a round, every node's neighbours (those it links to and
those that link to it) meet, and each learns of the ones nearer to it than
its own links: a neighbour of a neighbour is likely a neighbour.  Spark joins
links with vectors and brings those that meet to one block of nodes; no
vector is sent to a block twice.  Graph and search compare vectors of one
byte a component; results are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.llm.components import written
from cohortspark.llm.vectors import block_count, matrix, one_per_id, usable, width

LINKS = 48  # of each node
START_ROWS = 2048  # nodes that are compared with each other for a first graph
STARTS = 3  # random ways to deal nodes for it; a single one would leave the blocks without links between them
BLOCK_NODES = 4096  # whose neighbours meet in one task
GROUP = 256  # the links to a node that more others link to meet in several groups
NEWS = 12  # what a neighbour learns from one group at the most
SETTLED = 0.2  # rounds end once a smaller share of all links is new
BEAM = 96  # nearest nodes of a query that are all followed before its search ends
RESCORED = 24  # found nodes for each query that are scored on the original vectors
_LINKS = "id long, code binary, near array<long>, scores array<float>"
_NEWS = "id long, near array<long>, scores array<float>"


def _block(key: str, blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {blocks})").alias("block")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of a list column, and the row number of each."""
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(lists).to_numpy()


def encoded(vectors: np.ndarray) -> list[bytes]:
    top = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return [x.tobytes() for x in np.rint(vectors / np.where(top > 0, top, 1) * 127).astype(np.int8)]


def decoded(codes: pa.ChunkedArray) -> np.ndarray:
    """Vectors of length one."""
    found = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32) if len(codes) else np.zeros((0, 1), np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def best(rows: np.ndarray, others: np.ndarray, scores: np.ndarray, k: int, old: int = 0) -> np.ndarray:
    """Places of the ``k`` highest-scored different others of each row, in order of row and score (-1 to 1).

    Of links that occur twice one of the first ``old`` counts before the rest.
    """
    if len(rows) == 0:
        return np.zeros(0, int)
    if others.min() < 0 or (int(rows.max()) + 1) * (int(others.max()) + 1) >= 2**62:
        others = np.unique(others, return_inverse=True)[1]
    pairs = rows * (others.max() + 1) + others
    order = np.argsort(2 * pairs + (np.arange(len(pairs)) >= old))
    order = order[np.r_[True, np.diff(pairs[order]) != 0]]
    order = order[np.argsort(4.0 * rows[order] - scores[order])]
    starts = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def _links(ids: np.ndarray, rows: np.ndarray, others: np.ndarray, scores: np.ndarray) -> dict[str, pa.Array]:
    sizes = np.bincount(rows, minlength=len(ids))
    return {"id": pa.array(ids), "near": _lists(others, sizes), "scores": _lists(scores.astype(np.float32), sizes)}


def _first_links(nodes: pa.Table) -> pa.Table:
    """The nearest nodes of each node within a block."""
    ids, vectors = nodes["id"].to_numpy(), decoded(nodes["code"])
    alike = vectors @ vectors.T
    np.fill_diagonal(alike, -np.inf)
    k = min(LINKS // STARTS, len(ids) - 1)
    near = np.argpartition(-alike, max(k - 1, 0), axis=1)[:, :k]
    return pa.table(_links(ids, np.repeat(np.arange(len(ids)), k), ids[near].ravel(), np.take_along_axis(alike, near, 1).ravel()))


def _meet(members: pa.Table) -> pa.Table:
    """What the members of each group learn of each other: nodes nearer than their last link."""
    ids, vectors, last = members["id"].to_numpy(), decoded(members["code"]), members["last"].to_numpy()
    rows, groups = _flat(members["groups"])
    order = np.argsort(groups, kind="stable")
    rows, groups = rows[order], groups[order]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))]
    for own in np.split(rows, np.flatnonzero(np.diff(groups)) + 1):
        if len(own) > 1:
            alike = vectors[own] @ vectors[own].T
            np.fill_diagonal(alike, -np.inf)
            k = min(NEWS, len(own) - 1)
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            scores = np.take_along_axis(alike, near, 1)
            a, b = np.nonzero(scores > last[own, None])
            found.append((own[a], own[near[a, b]], scores[a, b]))
    rows, others, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    kept = best(rows, others, scores, LINKS)
    return pa.table(_links(ids, rows[kept], ids[others[kept]], scores[kept]))


def _merge(nodes: pa.Table, news: pa.Table) -> pa.Table:
    """The nodes with the best of their old and new links, and how many are new."""
    ids = nodes["id"].to_numpy()
    order = np.argsort(ids)
    rows, others = _flat(nodes["near"])
    new_rows, new_others = _flat(news["near"])
    new_rows = order[np.searchsorted(ids, news["id"].to_numpy(), sorter=order)][new_rows]
    old, rows, others = len(rows), np.r_[rows, new_rows], np.r_[others, new_others]
    scores = np.r_[_flat(nodes["scores"])[1], _flat(news["scores"])[1]]
    kept = best(rows, others, scores, LINKS, old)
    found = _links(ids, rows[kept], others[kept], scores[kept])
    fresh = np.bincount(rows[kept][kept >= old], minlength=len(ids))
    return pa.table({"id": found["id"], "code": nodes["code"], "near": found["near"], "scores": found["scores"], "fresh": fresh})


def _brought(pairs: DataFrame, nodes: DataFrame, blocks: int) -> DataFrame:
    """The nodes of ``pairs`` (member, group) in the blocks of their groups: once a block, with the list of its groups."""
    dealt = pairs.repartition("member").groupBy("member", _block("group", blocks)).agg(F.collect_set("group").alias("groups"))
    return dealt.join(nodes, dealt["member"] == nodes["id"]).drop("member")


def graph(vectors: DataFrame) -> DataFrame:
    """The neighbour graph of distinct ``vectors`` (id, embedding): id, code, near (ids, nearest first), scores."""
    spark, count = vectors.sparkSession, vectors.count()
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "code": encoded(matrix(pa.chunked_array([batch["embedding"]]), dims))})

    codes = vectors.select("id", "embedding").mapInArrow(encode, "id long, code binary")
    codes = written(codes, "codes")
    dealt = codes.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS))))
    first = dealt.groupBy("start", _block("id, start", -(-max(count, 1) // START_ROWS))).applyInArrow(_first_links, _NEWS)
    first = first.groupBy("id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("near", "scores")))
    nodes = written(codes.join(first, "id"), "graph")
    blocks = block_count(spark, count, BLOCK_NODES)
    fresh = count * LINKS
    while fresh > SETTLED * count * LINKS:
        links = nodes.select("id", F.explode("near").alias("other"))
        popular = links.groupBy("other").count().where(F.col("count") > GROUP)
        part = F.xxhash64("other", F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / GROUP)))
        towards = links.join(popular, "other", "left").select(F.col("id").alias("member"), F.when(F.col("count").isNull(), F.col("other")).otherwise(part).alias("group"))
        pairs = towards.union(links.select("other", "id"))
        last = F.when(F.size("scores") < LINKS, F.lit(-2.0)).otherwise(F.array_min("scores")).cast("float")
        news = _brought(pairs, nodes.select("id", "code", last.alias("last")), blocks).groupBy("block").applyInArrow(_meet, _NEWS)
        merged = nodes.groupBy(_block("id", blocks)).cogroup(news.where(F.size("near") > 0).groupBy(_block("id", blocks))).applyInArrow(_merge, f"{_LINKS}, fresh long")
        nodes = written(merged, "graph")
        fresh = nodes.agg(F.sum("fresh")).first()[0] or 0
    return nodes


def _follow(queries: pa.Table, nodes: pa.Table) -> pa.Table:
    """The nearest nodes of each query among those it had, all followed by now, and ``nodes``."""
    ids = queries["id"].to_numpy()
    order = np.argsort(ids)
    rows, others = _flat(queries["near"])
    new, groups = _flat(nodes["groups"])
    to = order[np.searchsorted(ids, groups, sorter=order)]
    alike = np.einsum("ij,ij->i", decoded(queries["code"])[to], decoded(nodes["code"])[new]) if len(to) else np.zeros(0, np.float32)
    old, rows, others = len(rows), np.r_[rows, to], np.r_[others, nodes["id"].to_numpy()[new]]
    scores = np.r_[_flat(queries["scores"])[1], alike]
    kept = best(rows, others, scores, BEAM, old)
    found = _links(ids, rows[kept], others[kept], scores[kept])
    return pa.table({"id": found["id"], "code": queries["code"], "near": found["near"], "scores": found["scores"], "open": _lists(kept >= old, np.bincount(rows[kept], minlength=len(ids)))})


def search(nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEAM`` nearest nodes found for each of the graph's nodes in ``queries`` (id).

    A search starts at the node's own links.  It follows all links of the
    nearest nodes it knows, until none of these is left to follow.
    """
    spark = nodes.sparkSession
    kind = f"{_LINKS}, open array<boolean>"
    beams = nodes.select("id", "code", "near", "scores").join(queries, "id", "left_semi")
    beams = written(beams.withColumn("open", F.transform("near", lambda _: F.lit(True))), "beams")
    blocks = block_count(spark, beams.count(), BLOCK_NODES)
    links, codes = nodes.select(F.col("id").alias("node"), F.col("near").alias("next")), nodes.select("id", "code")
    while not (ahead := beams.where(F.exists("open", lambda x: x))).isEmpty():
        asked = ahead.select("id", F.explode(F.arrays_zip("near", "open")).alias("at")).where("at.open").select("id", F.col("at.near").alias("node"))
        pairs = asked.join(links, "node").select(F.explode("next").alias("member"), F.col("id").alias("group")).where("member <> group")
        brought = _brought(pairs, codes, blocks)
        beams = written(beams.groupBy(_block("id", blocks)).cogroup(brought.groupBy("block")).applyInArrow(_follow, kind), "beams")
    return beams.select("id", "near")


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch)
        dims = width(table["embedding"], table["other_embedding"])
        # Divided by their largest component first, so that squares neither vanish nor overflow.
        a, b = (x / np.abs(x).max(axis=1, keepdims=True, initial=1e-323) for x in (matrix(table[c], dims) for c in ("embedding", "other_embedding")))
        alike = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "other": batch["other"], "score": alike})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows found for the rows of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id, score: the cosine in double
    precision, higher first, ties by vec_id.  Equal vectors are one node of
    the graph, whatever their number.  Vectors take no part if they are NULL,
    empty, zero or have a component that is NULL or not finite, nor do rows
    without a vec_id; of rows with one vec_id the one with the smallest
    embedding counts.  Shorter vectors count as ending in zeros.
    """
    filled = vectors.where(usable("embedding")).where(F.exists("embedding", lambda x: x != 0))
    rows = written(one_per_id(filled, "embedding"), "vectors")
    alike = Window.partitionBy("embedding")
    copies = rows.withColumn("place", F.row_number().over(alike.orderBy("vec_id"))).where(F.col("place") <= k + 1)
    copies = written(copies.withColumn("id", F.min("vec_id").over(alike)), "copies")
    distinct = copies.where("place = 1").select("id", "embedding")
    queries = written(rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").join(distinct, "embedding").select("query_id", "id"), "queries")

    found = search(graph(distinct), queries.select("id").distinct())
    pairs = found.select("id", F.explode(F.concat(F.array("id"), F.slice("near", 1, max(RESCORED, 4 * k)))).alias("other"))
    others = distinct.select(F.col("id").alias("other"), F.col("embedding").alias("other_embedding"))
    scored = pairs.join(distinct, "id").join(others, "other").select("id", "other", "embedding", "other_embedding").mapInArrow(_cosines, "id long, other long, score double")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    answers = scored.join(copies.select(F.col("id").alias("other"), "vec_id"), "other").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    answers = answers.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("answers"))
    others = F.slice(F.filter("answers", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(answers, "id").select("query_id", F.posexplode(others).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score",
    )
