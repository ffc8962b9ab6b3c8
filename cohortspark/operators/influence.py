"""Repeated-measures models refitted without each project in turn, from sums.

The exchangeable model of ``gee`` has one indicator per project.  A subject
belongs to one project, so the normal equations hold a diagonal block for the
indicators, and eliminating it leaves one small matrix per project to add up:
leaving a project out means leaving its matrix out.  Two aggregations serve
all fits: one reads the cohort rows into sums per subject, for all outcomes
at once; the other reads those sums for the robust errors.  The driver keeps
a few small matrices per project and cluster size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import two_sided_p

MAX_ROUNDS = 200
_RANK_TOLERANCE = 1e-9
_ROWS_AT_ONCE = 512


@dataclass
class _Fit:
    left_out: int
    beta: np.ndarray
    rho: float
    inverse: np.ndarray
    estimable: np.ndarray
    level_effect: np.ndarray  # of each project
    level_mean: np.ndarray  # weighted mean of the terms in each project


def _square(upper: list[float], q: int) -> np.ndarray:
    out = np.zeros((q, q))
    out[np.triu_indices(q)] = upper
    return out + np.triu(out, 1).T


class _Sums:
    """Sums over the clusters of each (level, cluster size): ``z`` are the terms and one outcome."""

    def __init__(self, rows: list, levels: dict[str, int], terms: int, outcome: int):
        self.sizes = np.array(sorted({r["n"] for r in rows}), float)
        place = {n: k for k, n in enumerate(self.sizes)}
        keep, q = [*range(terms), terms + outcome], terms + 1
        self.clusters = np.zeros((len(levels), len(self.sizes)))
        self.total = np.zeros((len(levels), len(self.sizes), q))
        self.within, self.between = (np.zeros((len(levels), len(self.sizes), q, q)) for _ in range(2))
        for r in rows:
            at = levels[r["level"]], place[r["n"]]
            self.clusters[at] += r["clusters"]
            self.total[at] += np.array(r["total"])[keep]
            for target, name in ((self.within, "within"), (self.between, "between")):
                target[at] += _square(r[name], len(r["total"]))[np.ix_(keep, keep)]


def fit_without(sums: _Sums, left_out: int) -> _Fit | None:
    """The exchangeable fit on all levels but ``left_out`` (-1: on all); None if too few rows remain."""
    kept = (np.arange(len(sums.clusters)) != left_out) & (sums.clusters.sum(axis=1) > 0)
    count, total, within, between, n = sums.clusters[kept], sums.total[kept], sums.within[kept], sums.between[kept], sums.sizes
    rows, pairs = (count * n).sum(), (count * n * (n - 1) / 2).sum()
    if rows == 0:
        return None
    largest = n[count.any(axis=0)].max()
    whole, flat = within.sum(axis=1), total.sum(axis=1)
    rho = 0.0
    for _ in range(MAX_ROUNDS):
        c = rho / (1 + (n - 1) * rho)
        level = ((1 - c * n) * n * count).sum(axis=1)
        cross = np.einsum("s,lsa->la", 1 - c * n, total)
        dense = whole - np.einsum("s,lsab->lab", c, between)
        matrix = (dense - cross[:, :, None] * cross[:, None, :] / level[:, None, None]).sum(axis=0) / (1 - rho)
        scale = np.sqrt(np.maximum(np.diagonal(dense.sum(axis=0))[:-1], 1e-300))
        values, vectors = np.linalg.eigh(matrix[:-1, :-1] * (1 - rho) / np.outer(scale, scale))
        real = values > _RANK_TOLERANCE
        used = len(level) + real.sum()
        if rows <= used:
            return None
        inverse = (vectors[:, real] / values[real]) @ vectors[:, real].T / np.outer(scale, scale) * (1 - rho)
        beta = inverse @ matrix[:-1, -1]
        v = np.r_[-beta, 1.0]
        effect = cross @ v / level
        squares = np.einsum("lab,a,b->", whole, v, v) - 2 * effect @ (flat @ v) + effect**2 @ (count @ n)
        sums_squared = np.einsum("lsab,a,b->", between, v, v) - 2 * np.einsum("l,s,lsa,a->", effect, n, total, v) + np.einsum("l,s,ls->", effect**2, n**2, count)
        spread = squares / (rows - used)
        new = (sums_squared - squares) / 2 / (spread * (pairs - used)) if pairs > used and spread > 0 else 0.0
        new = min(max(new, -1 / (largest - 1) + 1e-9 if largest > 1 else -1 + 1e-9), 1 - 1e-9)
        if abs(new - rho) < 1e-13:
            break
        rho = new
    estimable = (np.abs(vectors[:, ~real]) < 1e-6).all(axis=1)
    effects, means = np.zeros(len(kept)), np.zeros((len(kept), len(beta)))
    effects[kept], means[kept] = effect, cross[:, :-1] / level[:, None]
    return _Fit(left_out, beta, rho, inverse, estimable, effects, means)


def _score_sums(fits: dict[int, list[_Fit]], levels: dict[str, int], terms: int):
    """For every fit the sum of its clusters' squared scores, added up over a whole partition."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((len(own), terms, terms)) for k, own in fits.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                level = np.array([levels[x] for x in part["level"].to_pylist()])
                n, total = part["n"].to_numpy().astype(float)[:, None], np.array(part["total"].to_pylist())
                within = np.array([_square(x, total.shape[1]) for x in part["within"].to_pylist()])
                for k, own in fits.items():
                    keep = [*range(terms), terms + k]
                    v = np.array([np.r_[-f.beta, 1.0] for f in own]).T
                    rho = np.array([f.rho for f in own])
                    effect = np.array([f.level_effect for f in own]).T[level]
                    mean = np.array([f.level_mean for f in own]).transpose(1, 0, 2)[level]
                    c = rho / (1 + (n - 1) * rho)
                    rest = total[:, keep] @ v - effect * n
                    x = total[:, None, :terms]
                    score = np.einsum("bxz,zf->bfx", within[:, :terms][:, :, keep], v) - (effect + c * rest)[:, :, None] * x - (rest * (1 - c * n))[:, :, None] * mean
                    score *= ((level[:, None] != np.array([f.left_out for f in own])) / (1 - rho))[:, :, None]
                    sums[k] += np.einsum("bfx,bfy->fxy", score, score)
        rows = [{"outcome": k, "fit": i, "at": j, "value": x} for k, m in sums.items() for i, one in enumerate(m) for j, x in enumerate(one.ravel().tolist())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("outcome", pa.int32()), ("fit", pa.int32()), ("at", pa.int32()), ("value", pa.float64())]))

    return add_up


def without_each_level(rows: DataFrame, terms: dict[str, Column], outcomes: dict[str, Column], cluster: str, level: str) -> DataFrame:
    """Exchangeable models of every outcome, refitted without each level of ``level`` in turn.

    ``rows`` must be complete: a row with a NULL term or outcome is an error.
    Terms hold no intercept, as the indicators of all levels contain it; the
    choice of a reference level therefore changes nothing.  Returns level,
    outcome, term, left_out_clusters, coef, robust_se, p_value for every
    term, and the fit on all rows with a NULL level.  Terms that the
    remaining rows can't tell apart from others are NULL.
    """
    q = len(terms) + len(outcomes)
    values = rows.select(F.col(cluster).alias("cluster"), F.col(level).alias("level"), *(c.cast("double").alias(f"v{i}") for i, c in enumerate([*terms.values(), *outcomes.values()])))
    v = [F.col(f"v{i}") for i in range(q)]
    upper = [(a, b) for a in range(q) for b in range(a, q)]
    # Products of two outcomes are never needed.
    product = lambda a, b: F.sum(v[a] * v[b]) if a == b or a < len(terms) else F.lit(0.0)
    clusters = values.groupBy("cluster", "level").agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, v)).alias("total"), F.array(*(product(a, b) for a, b in upper)).alias("within"),
    ).drop("cluster").checkpoint()
    s = [F.col("total")[i] for i in range(q)]
    found = clusters.groupBy("level", "n").agg(
        F.count(F.lit(1)).alias("clusters"), F.array(*map(F.sum, s)).alias("total"), F.array(*(F.sum(F.col("within")[i]) for i in range(len(upper)))).alias("within"),
        F.array(*(F.sum(s[a] * s[b]) for a, b in upper)).alias("between"),
    ).collect()
    levels = {x: i for i, x in enumerate(sorted({r["level"] for r in found}))}
    fits = {}
    for k in range(len(outcomes)):
        sums = _Sums(found, levels, len(terms), k)
        fits[k] = [f for f in (fit_without(sums, i) for i in range(-1, len(levels))) if f]
    scores = clusters.mapInArrow(_score_sums(fits, levels, len(terms)), "outcome int, fit int, at int, value double") if any(fits.values()) else None
    meat = {k: np.zeros((len(own), len(terms) ** 2)) for k, own in fits.items()}
    for r in scores.groupBy("outcome", "fit", "at").agg(F.sum("value").alias("value")).toLocalIterator() if scores else ():
        meat[r["outcome"]][r["fit"], r["at"]] = r["value"]

    size = {x: sum(r["clusters"] for r in found if r["level"] == x) for x in levels}
    out = []
    for k, outcome in enumerate(outcomes):
        done = {f.left_out: (f, m.reshape(len(terms), -1)) for f, m in zip(fits[k], meat[k], strict=True)}
        for name, i in {None: -1, **levels}.items():
            fit, scored = done.get(i, (None, None))
            errors = np.sqrt(np.maximum(np.diagonal(fit.inverse @ scored @ fit.inverse), 0)) if fit else None
            for j, term in enumerate(terms):
                coef = se = p = None
                if fit and fit.estimable[j]:
                    coef, se = float(fit.beta[j]), float(errors[j])
                    p = two_sided_p(coef / se) if se > 0 else None
                out.append((name, outcome, term, size.get(name, 0), coef, se, p))
    return rows.sparkSession.createDataFrame(out, "level string, outcome string, term string, left_out_clusters long, coef double, robust_se double, p_value double")
