"""The trie of conversation openings: which turns do conversations share from their start?

Every prefix of a conversation has a 128-bit digest, the exclusive or of the
digests of its turns with their positions, so digests of long conversations
can be put together from pieces.  A count-min sketch counts all digests.  Its
estimates are never too low: where it says one, no other conversation has the
prefix, and the node is complete as it stands.  Only prefixes that may be
shared are shuffled and grouped exactly.

Sums over subtrees need no walk through the levels.  A node belongs to its
smallest member; from the first node that belongs to a conversation, all
deeper ones of it do.  So what a conversation adds to the totals of each node
on its path follows from its own row and the depth at which its nodes begin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.llm.components import written
from cohortspark.operators.ranking import ranked

SKETCH_ROWS = 3
CELLS_PER_PREFIX = 8
MOST_CELLS = 2**27  # in a row of the sketch: 16 MB as bits; beyond it more prefixes are grouped exactly
_PAGE = 2**15  # cells in one bitmap
_PIECE = 1024  # turns of a conversation whose digests one task combines
_NODE = ("a", "b")
_NO_ENDS = hashlib.sha256().hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 0: the digests of the prefix and of its parent, and its code points."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    rows = ranked(rows, ["conv_id"], ["turn", "role", "text"], "depth", "size").select(
        "conv_id", "depth", "size", F.expr(f"(depth - 1) div {_PIECE}").alias("piece"), F.char_length("text").cast("long").alias("chars"),
        *(F.xxhash64(F.lit(lane), "depth", "role", "text").alias(f"turn_{x}") for lane, x in enumerate(_NODE)),
    )
    pieces = rows.where(F.col("size") > _PIECE).groupBy("conv_id", "piece").agg(F.sum("chars").alias("upto"), *(F.bit_xor(f"turn_{x}").alias(x) for x in _NODE))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", F.sum("upto").over(before).alias("upto_0"), *(F.bit_xor(x).over(before).alias(f"{x}_0") for x in _NODE))
    so_far = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({"upto": F.sum("chars").over(so_far)} | {x: F.bit_xor(f"turn_{x}").over(so_far) for x in _NODE})
    start = lambda c: F.coalesce(F.col(f"{c}_0"), F.lit(0).cast("long"))
    deeper = within.join(pieces, ["conv_id", "piece"], "left").withColumns({"upto": F.col("upto") + start("upto")} | {x: F.col(x).bitwiseXOR(start(x)) for x in _NODE})
    columns = ["conv_id", "depth", "size", "chars", "upto", *_NODE]
    deeper = deeper.select(*columns, *(F.col(x).bitwiseXOR(F.col(f"turn_{x}")).alias(f"parent_{x}") for x in _NODE))
    sizes = rows.where("depth = 1").select("conv_id", "size").union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long")))
    none = F.lit(0).cast("long")
    roots = sizes.groupBy("conv_id").agg(F.max("size").alias("size")).select("conv_id", none.alias("depth"), "size", *[none.alias(c) for c in columns[3:]], *[F.lit(None).cast("long")] * 2)
    return deeper.union(roots)


def _cell(a: Column | np.ndarray, b: Column | np.ndarray, row: int, cells: int) -> Column | np.ndarray:
    """The cell of a digest in one row of a sketch; ``cells`` is a power of two of at most 2**27."""
    if isinstance(a, Column):
        mask = F.lit(cells - 1)
        return (a.bitwiseAND(mask) + b.bitwiseAND(mask) * row).bitwiseAND(mask)
    return ((a & (cells - 1)) + (b & (cells - 1)) * row) & (cells - 1)


def repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all prefixes, as one bit a cell: whether it counts more than one.

    Spark adds up the cells; the driver gets at most ``SKETCH_ROWS * cells`` bits.
    """
    at = F.posexplode(F.array(*(_cell(F.col("a"), F.col("b"), r, cells) for r in range(SKETCH_ROWS)))).alias("row", "cell")
    counted = prefixes.select(at).groupBy("row", "cell").count().where("count > 1")
    pages = counted.groupBy("row", F.expr(f"cell div {_PAGE}").alias("page")).agg(F.bitmap_construct_agg(F.col("cell") % _PAGE).alias("bits"))
    sketch = np.zeros((SKETCH_ROWS, max(cells, _PAGE) // 8), np.uint8)
    for row, page, bits in pages.toLocalIterator():
        sketch[row, page * _PAGE // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)[: sketch.shape[1]]
    return sketch


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conv_ids of each node, joined by commas; rows come in order of node and conv_id."""
    node, digest = None, None
    for batch in batches:
        a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(a)], strict=True):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if node == (a[start], b[start]):
                digest.update(b"," + text)
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a[start], b[start]), hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), x, strict=True)) for x in done])
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations given by their ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn (NULL first), then role and text; a NULL role or
    text is empty.  Rows without a conv_id take no part.  ``conversations``
    (conv_id) may name conversations that have no turns.  A node is a distinct
    sequence of first turns, from the empty one at depth 0.  Returns for each
    node: conv_id (its smallest conversation), depth, parent_conv_id (of its
    parent, NULL for the root), n_convs, n_children, n_leaves (nodes without
    children in its subtree, itself included), saved_tokens (code points that
    its subtree would spare if every node were stored once) and ends_sha256
    (of the conversations that end in it).  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    prefixes = written(_prefixes(turns, turns.select("conv_id") if conversations is None else conversations), "prefixes")
    cells = min(MOST_CELLS, 2 ** max(10, (CELLS_PER_PREFIX * prefixes.count() - 1).bit_length()))
    sketch = spark.sparkContext.broadcast(repeated_cells(prefixes, cells))

    @F.pandas_udf("boolean")
    def may_be_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        found, a, b = np.ones(len(a), bool), a.to_numpy(np.int64), b.to_numpy(np.int64)
        for r in range(SKETCH_ROWS):
            cell = _cell(a, b, r, cells)
            found &= (sketch.value[r][cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    parent = [F.coalesce(F.col(f"parent_{x}"), F.lit(0).cast("long")) for x in _NODE]
    marked = written(prefixes.withColumns({"shared": may_be_shared("a", "b"), "parent_shared": may_be_shared(*parent)}), "marked")
    shared = marked.where("shared")
    is_end = F.col("depth") == F.col("size")

    # Nodes of one conversation: all but the parent of the uppermost is known on the spot.
    single = marked.where("NOT shared").select(
        "conv_id", "depth", F.when(~F.col("parent_shared") & (F.col("depth") > 0), F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"), F.when(is_end, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(is_end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_ENDS).alias("ends_sha256"), "parent_a", "parent_b", "parent_shared",
    )

    nodes = written(
        shared.groupBy(*_NODE).agg(
            F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("deepest"),
            *(F.first(c).alias(c) for c in ("depth", "parent_a", "parent_b")),
        ), "nodes",
    )
    foreign = F.col("owner") != F.col("conv_id")
    paths = shared.join(nodes.select(*_NODE, "owner", "deepest"), list(_NODE)).groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(foreign, F.col("depth"))), F.lit(-1)).alias("foreign_depth"),
        F.max(F.when(foreign, F.col("upto"))).alias("foreign_upto"),
        F.max(is_end & (foreign | (F.col("deepest") > F.col("size")))).alias("no_leaf"),
    )
    totals = shared.join(paths, "conv_id").groupBy(*_NODE).agg(
        F.count_if((F.col("depth") < F.col("size")) & (F.col("depth") >= F.col("foreign_depth"))).alias("n_children"),
        F.count_if(~F.col("no_leaf")).alias("n_leaves"),
        F.sum(F.when(F.col("depth") <= F.col("foreign_depth"), F.col("foreign_upto") - F.col("upto") + F.col("chars")).otherwise(0)).alias("saved_tokens"),
    )
    ends = shared.where(is_end).select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    ends = ends.mapInArrow(_digests, "a long, b long, ends_sha256 string")
    grouped = nodes.join(totals, list(_NODE)).join(ends, list(_NODE), "left").select(
        F.col("owner").alias("conv_id"), "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"), "parent_a", "parent_b", F.lit(True),
    )

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = grouped.union(single.where("parent_shared"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner").alias("_parent"))
    # A parent that is not among the grouped nodes has one conversation, the same as its child.
    parent_id = F.when(F.col("depth") > 0, F.coalesce("_parent", "conv_id"))
    linked = below.join(parents, ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", parent_id)
    out = linked.select(*columns).union(single.where("NOT parent_shared").select(*columns))
    return out.select(*[F.col(c) if c == "ends_sha256" else F.col(c).cast("long").alias(c) for c in columns])
