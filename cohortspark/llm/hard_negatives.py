"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are integer inner products.  Rows are dealt into blocks, and anchors
search each block with the threshold algorithm: every dimension has a list of
the block's rows by value, read from the top where the anchor's component is
positive and from the bottom where it is negative.  A row met in any list is
scored in full.  No row still unmet can score higher than the threshold, the
anchor's product with the values reached in the lists; so an anchor is done
as soon as the threshold lies below the last place of each of its windows.
Blocks return their best rows only, which then compete across blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.llm.components import written
from cohortspark.llm.vectors import block_count, matrix, one_per_id, usable, width

SCALE = 256  # components become floor(SCALE * x)
BLOCK_ROWS = 65536  # rows, and anchors, that one task compares at the most
BATCH = 256  # anchors that read the lists together
FIRST_DEPTH = 64
_EXACT = 2.0**53


def quantised(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors), -(2.0**62), 2.0**62)


def top_in_windows(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
    """For each window low..high the places of its ``k`` highest scores; of equal scores the first come first."""
    places = np.flatnonzero(scores >= low.min()) if len(low) else np.zeros(0, int)
    places = places[np.argsort(-scores[places], kind="stable")]
    falling = -scores[places]
    starts, ends = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
    return [places[a : min(a + k, b)] for a, b in zip(starts, ends, strict=True)]


def threshold_search(
    rows: np.ndarray, lists: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, low: list[np.ndarray], high: list[np.ndarray], k: int,
) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """The best ``k`` allowed rows in every window of every anchor, as (row numbers, scores).

    ``lists`` has the row numbers by falling value, one column for each
    dimension.  The anchors of a call share their accesses: a row that one of
    them meets is scored for all, which can only end a search earlier.
    """
    n, dims = rows.shape
    exact = float if dims * max(1.0, np.abs(rows).max(initial=0)) * max(1.0, np.abs(anchors).max(initial=0)) < _EXACT else np.int64
    rows, anchors = rows.astype(exact), anchors.astype(exact)
    rising, falling = np.maximum(anchors, 0), np.minimum(anchors, 0)
    met, order, scores = np.zeros(n, bool), np.zeros(0, int), np.zeros((len(anchors), 0), exact)
    best: list = [None] * len(anchors)
    searching, depth = np.arange(len(anchors)), 0
    while len(searching):
        reached = min(n, max(FIRST_DEPTH, 2 * depth))
        hit = np.zeros(n, bool)
        hit[lists[depth:reached, rising.any(axis=0)]] = True
        hit[lists[n - reached : n - depth, falling.any(axis=0)]] = True
        if reached == n:
            hit[:] = True
        new = np.flatnonzero(hit & ~met)
        met[new], depth = True, reached
        order = np.concatenate([order, new])
        scores = np.concatenate([scores, anchors @ rows[new].T], axis=1)
        by_row = np.argsort(order)
        if met.all():
            threshold = None
        else:
            each = np.arange(dims)
            threshold = rising @ rows[lists[depth - 1], each] + falling @ rows[lists[n - depth], each]
        left = []
        for a in searching:
            places = by_row[allowed[a, order[by_row]]]
            found = top_in_windows(scores[a, places], low[a], high[a], k)
            best[a] = [(order[places[x]], scores[a, places[x]]) for x in found]
            last = [s[-1] if len(s) == k else lowest for (_, s), lowest in zip(best[a], low[a], strict=True)]
            if threshold is not None and any(threshold[a] >= x for x in last):
                left.append(a)
        searching = np.array(left, int)
    return best


def _searcher(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The search of one block of rows for one block of anchors (anchor_id, embedding, label, window, low, high)."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], []]
        if rows.num_rows and anchors.num_rows:
            rows = rows.sort_by("vec_id")
            dims = width(rows["embedding"], anchors["embedding"])
            values, points = (quantised(matrix(t["embedding"], dims)) for t in (rows, anchors))
            lists = np.argsort(-values, axis=0, kind="stable").astype(np.int32)
            ids, own = rows["vec_id"].to_numpy(), anchors["anchor_id"].to_numpy()
            codes = pa.chunked_array([*rows["label"].chunks, *anchors["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            labels, wanted = codes[: len(ids)], codes[len(ids) :]
            low, high = ([np.array(x) for x in anchors[c].to_pylist()] for c in ("low", "high"))
            for start in range(0, len(own), BATCH):
                part = slice(start, start + BATCH)
                allowed = ((labels == wanted[part, None]) == same_label) & (ids != own[part, None])
                for a, windows in enumerate(threshold_search(values, lists, points[part], allowed, low[part], high[part], k), start):
                    for w, (found, scores) in enumerate(windows):
                        for column, x in zip(out, (np.full(len(found), own[a]), np.full(len(found), w), ids[found], scores), strict=True):
                            column.append(x)
        columns = [np.concatenate([np.zeros(0, np.int64), *(x.astype(np.int64) for x in c)]) for c in out]
        return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)))

    return search


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in every window of every anchor, with their rank: blocks of rows meet blocks of anchors."""
    def dealt(df: DataFrame, key: str, own: str, count: int, other: str, copies: int) -> DataFrame:
        # Equal numbers meet in one task only if both sides hold them in the same type.
        return df.withColumn(own, F.expr(f"CAST(pmod(xxhash64({key}), {count}) AS INT)")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(rows, "vec_id", "block", blocks, "part", parts).groupBy("block", "part")
    right = dealt(anchors, "anchor_id", "part", parts, "block", blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(_searcher(same_label, k), "anchor_id long, window long, vec_id long, score long")
    place = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label that
    score highest with it.  For each of them the result has the ``negatives``
    highest rows of other labels that score ``low`` to ``high`` per cent of
    it: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Equal scores go by vec_id.  An anchor without positives,
    or a positive without a row in its window (as when its score is negative),
    has no rows.

    Rows take no part if vec_id, label or vector is NULL or a component is
    NULL or not finite.  Of rows with one vec_id the one with the smallest
    (label, embedding) counts.  Shorter vectors count as ending in zeros.
    Scores have to fit a long.
    """
    spark = vectors.sparkSession
    rows = written(one_per_id(vectors.where(usable("embedding") & F.col("label").isNotNull()), "label", "embedding"), "vectors")
    anchors = written(rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id"), "anchors")
    blocks, parts = block_count(spark, rows.count(), BLOCK_ROWS), -(-max(1, anchors.count()) // BLOCK_ROWS)

    whole = F.array(F.lit(2**62))
    everything = anchors.withColumns({"low": F.transform(whole, lambda x: -x), "high": whole})
    near = _search(rows, everything, blocks, parts, same_label=True, k=positives)
    near = written(
        near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")), "positives",
    )
    # Whole numbers s with low * p <= 100 * s <= high * p.
    bound = lambda to_whole, share: F.expr(f"transform(positives, p -> CAST({to_whole}(CAST(p.score AS DECIMAL(20, 0)) * {share} / 100) AS BIGINT))")
    windows = anchors.join(near.withColumns({"low": bound("ceil", low), "high": bound("floor", high)}), "anchor_id").drop("positives")
    far = _search(rows, windows, blocks, parts, same_label=False, k=negatives)
    positive = F.element_at("positives", (F.col("window") + 1).cast("int"))
    return far.join(near, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
