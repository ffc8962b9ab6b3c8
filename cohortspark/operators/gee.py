"""Distributed generalized estimating equations for a Gaussian identity-link model.

For clusters i with design rows Xᵢ, outcome yᵢ and working correlation
Rᵢ(θ), the estimates solve Σᵢ Xᵢᵀ Rᵢ⁻¹ (yᵢ − Xᵢβ) = 0 (Liang and Zeger,
1986).  Every quantity needed is a sum over clusters of small bilinear forms
of z = [x, y], so the work splits into Spark passes and a small solve:

* Pass 1 aggregates, per cluster, ``Σ z zᵀ`` and ``Σ z`` (plus first/last
  and lag-1 products for AR(1)), then sums those per (group, factor level,
  cluster size).  Only these sums reach the driver; their size depends on
  the number of groups, factor levels and distinct cluster sizes, not on
  the number of rows or clusters.
* The driver alternates the closed-form β for the current correlation
  parameter with the moment update of that parameter, without rescanning.
* Pass 2 joins the coefficients back to the persisted cluster table,
  forms each cluster's score uᵢ = Xᵢᵀ Rᵢ⁻¹ rᵢ and sums uᵢuᵢᵀ for the robust
  (sandwich) covariance B⁻¹ (Σ uᵢuᵢᵀ) B⁻¹.

Working correlations, with the inverse written in a few cluster-level forms:

* independence: R⁻¹ = I.
* exchangeable: R⁻¹ = (I − cₙ 11ᵀ) / (1 − ρ), cₙ = ρ / (1 + (n − 1)ρ).
* AR(1) over the cluster's rows ordered by time: R⁻¹ is tridiagonal,
  ((1 + α²) I − α² E − α L) / (1 − α²), E the first and last diagonal
  entries, L the first off-diagonals.

A high-cardinality factor that is constant within a cluster (a subject's
project) enters as one-hot columns; because it is cluster-constant its
blocks reduce to per-level sums, so hundreds of projects cost no more than
a few dense columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.blas import single_thread
from cohortspark.functions.stats import Z_975, two_sided_p
from cohortspark.operators.ranking import ranked

STRUCTURES = ("independence", "exchangeable", "ar1")


@dataclass(frozen=True)
class Term:
    """A dense design column; ``family`` marks dummies whose first level is dropped per group."""

    name: str
    expr: Column
    family: str | None = None
    level: str | None = None


@dataclass(frozen=True)
class Design:
    """Outcome, dense terms and an optional cluster-constant factor."""

    response: str
    terms: tuple[Term, ...]
    required: tuple[str, ...] = ()
    factor: str | None = None
    factor_prefix: str = ""


@dataclass
class GeeResult:
    coefficients: DataFrame  # group..., term, coef, robust_se, naive_se, z, p_value, ci_low, ci_high
    summary: DataFrame  # group..., n_obs, n_clusters, cluster sizes, scale, dep, iterations, n_pairs, rank
    fits: dict = field(default_factory=dict)  # group key tuple -> per-group fit details


def _tri(q: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(q) for b in range(a, q)]


# ---------------------------------------------------------------------------
# Pass 1: per-cluster sums


def _cluster_table(rows: DataFrame, keys: list[str], q: int, ar1: bool, order_cols: list[str]) -> DataFrame:
    v = [F.col(f"v{a}") for a in range(q)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(v[a] * v[b]).alias(f"A_{a}_{b}") for a, b in _tri(q)]
    aggs += [F.sum(v[a]).alias(f"a_{a}") for a in range(q)]
    if ar1:
        r = ranked(rows, keys, [*order_cols], rank_col="_pos", size_col="_size")
        prev = r.select(*keys, (F.col("_pos") + 1).alias("_pos"), *[F.col(f"v{a}").alias(f"p{a}") for a in range(q)])
        r = r.join(prev, [*keys, "_pos"], "left")
        p = [F.col(f"p{a}") for a in range(q)]
        ends = F.when(F.col("_pos") == 1, 1.0).otherwise(0.0) + F.when(F.col("_pos") == F.col("_size"), 1.0).otherwise(0.0)
        has_prev = F.col("p0").isNotNull()
        aggs += [F.sum(ends * v[a] * v[b]).alias(f"E_{a}_{b}") for a, b in _tri(q)]
        aggs += [F.sum(ends * v[a]).alias(f"e_{a}") for a in range(q)]
        aggs += [F.sum(F.when(has_prev, v[a] * p[b] + p[a] * v[b]).otherwise(0.0)).alias(f"L_{a}_{b}") for a, b in _tri(q)]
        aggs += [F.sum(F.when(has_prev, v[a] + p[a]).otherwise(0.0)).alias(f"l_{a}") for a in range(q)]
        rows = r
    return rows.groupBy(*keys, "_level").agg(*aggs)


def _level_stats(clusters: DataFrame, group_cols: list[str], q: int, ar1: bool) -> list:
    a = [F.col(f"a_{i}") for i in range(q)]
    aggs = [F.count(F.lit(1)).alias("clusters")]
    aggs += [F.sum(f"A_{i}_{j}").alias(f"A_{i}_{j}") for i, j in _tri(q)]
    aggs += [F.sum(a[i] * a[j]).alias(f"J_{i}_{j}") for i, j in _tri(q)]
    aggs += [F.sum(a[i]).alias(f"a_{i}") for i in range(q)]
    if ar1:
        aggs += [F.sum(f"E_{i}_{j}").alias(f"E_{i}_{j}") for i, j in _tri(q)]
        aggs += [F.sum(f"e_{i}").alias(f"e_{i}") for i in range(q)]
        aggs += [F.sum(f"L_{i}_{j}").alias(f"L_{i}_{j}") for i, j in _tri(q)]
        aggs += [F.sum(f"l_{i}").alias(f"l_{i}") for i in range(q)]
    return clusters.groupBy(*group_cols, "_level", "n").agg(*aggs).collect()


# ---------------------------------------------------------------------------
# Driver-side algebra


class _Forms:
    """Cluster-level bilinear forms of one group, as full matrices over [dense z | levels]."""

    def __init__(self, rows: list, q: int, ar1: bool):
        rows = [r.asDict() if hasattr(r, "asDict") else r for r in rows]
        self.q = q
        levels = sorted({r["_level"] for r in rows if r["_level"] is not None})
        self.levels = levels
        self.lindex = {lv: q + k for k, lv in enumerate(levels)}
        self.dim = q + len(levels)
        self.sizes = sorted({int(r["n"]) for r in rows})
        dim = self.dim
        self.I = np.zeros((dim, dim))
        self.Jn = {n: np.zeros((dim, dim)) for n in self.sizes}
        self.E = np.zeros((dim, dim)) if ar1 else None
        self.L = np.zeros((dim, dim)) if ar1 else None
        # Σ of each cluster's mean lag-1 product (twice) and mean square, over clusters of two rows or more.
        self.mean_lag, self.mean_square = np.zeros((dim, dim)), np.zeros((dim, dim))
        self.clusters_by_n = {n: 0 for n in self.sizes}
        self.a_total = np.zeros(q)
        tri = _tri(q)
        for r in rows:
            n = int(r["n"])
            c = int(r["clusters"])
            self.clusters_by_n[n] += c
            a = np.array([r[f"a_{i}"] for i in range(q)], dtype=float)
            self.a_total += a
            blocks = [(self.I, "A", a, n * c, 1.0), (self.Jn[n], "J", a * n, n * n * c, 1.0)]
            if ar1:
                e = np.array([r[f"e_{i}"] for i in range(q)], dtype=float)
                lv = np.array([r[f"l_{i}"] for i in range(q)], dtype=float)
                lag = ("L", lv, 2 * (n - 1) * c)
                blocks += [(self.E, "E", e, 2 * c, 1.0), (self.L, *lag, 1.0)]
                if n > 1:
                    blocks += [(self.mean_lag, *lag, 1 / (n - 1)), (self.mean_square, "A", a, n * c, 1 / n)]
            for mat, name, de, ee, share in blocks:
                for i, j in tri:
                    val = r[f"{name}_{i}_{j}"] * share
                    mat[i, j] += val
                    if i != j:
                        mat[j, i] += val
                if r["_level"] is not None:
                    k = self.lindex[r["_level"]]
                    mat[:q, k] += de * share
                    mat[k, :q] += de * share
                    mat[k, k] += ee * share
        self.J = sum(self.Jn.values()) if self.sizes else np.zeros((dim, dim))
        self.n_obs = int(sum(n * c for n, c in self.clusters_by_n.items()))
        self.n_clusters = int(sum(self.clusters_by_n.values()))
        self.n_pairs = int(sum(c * n * (n - 1) // 2 for n, c in self.clusters_by_n.items()))

    def weighted(self, structure: str, dep: float) -> np.ndarray:
        if structure == "independence" or dep == 0.0:
            return self.I.copy()
        if structure == "exchangeable":
            out = self.I / (1.0 - dep)
            for n, mat in self.Jn.items():
                out -= (dep / (1.0 + (n - 1) * dep)) / (1.0 - dep) * mat
            return out
        a2 = dep * dep
        return ((1.0 + a2) * self.I - a2 * self.E - dep * self.L) / (1.0 - a2)


def _independent(gram: np.ndarray, idx: list[int], tol: float = 1e-10) -> list[int]:
    """Columns of ``idx`` (in order) that are not linear combinations of earlier ones.

    Incremental Cholesky on the Gram matrix: a column is kept when its
    residual variance after the kept columns is above ``tol`` of its own.
    """
    keep: list[int] = []
    chol = np.zeros((0, 0))
    for j in idx:
        gjj = gram[j, j]
        if not gjj > 0:
            continue
        g = gram[keep, j]
        w = np.linalg.solve(chol, g) if keep else np.zeros(0)
        d = gjj - float(w @ w)
        if d > tol * gjj:
            k = len(keep)
            grown = np.zeros((k + 1, k + 1))
            grown[:k, :k] = chol
            grown[k, :k] = w
            grown[k, k] = math.sqrt(d)
            chol = grown
            keep.append(j)
    return keep


@dataclass
class _Fit:
    terms: list[str]
    beta: dict[str, float]
    dep: float
    scale: float
    iterations: int
    x_index: list[int]
    names_all: list[str]
    bread_inv: np.ndarray | None
    ok: bool
    forms: _Forms


def _fit_group(forms: _Forms, names: list[str], families: dict[int, tuple[str, str]], structure: str,
               factor_prefix: str, max_iter: int = 100, tol: float = 1e-12) -> _Fit:
    q = forms.q
    y = q - 1
    # Candidate X columns: dense terms present in the group, minus each dummy family's first level.
    present = [i for i in range(y) if i not in families or forms.I[i, i] > 0]
    firsts: dict[str, str] = {}
    for i in present:
        if i in families:
            fam, level = families[i]
            if fam not in firsts or level < firsts[fam]:
                firsts[fam] = level
    dense = [i for i in present if not (i in families and families[i][1] == firsts[families[i][0]])]
    level_cols = [forms.lindex[lv] for lv in forms.levels[1:]]
    candidates = sorted(dense) + level_cols
    label = {i: names[i] for i in range(y)}
    for lv in forms.levels:
        label[forms.lindex[lv]] = f"{factor_prefix}{lv}"
    x_index = _independent(forms.I, candidates)
    p = len(x_index)
    all_terms = [label[i] for i in candidates]
    dep = 0.0
    iterations = 0
    beta = np.zeros(p)
    scale = float("nan")
    if p == 0 or forms.n_obs <= p:
        return _Fit(all_terms, {}, dep, scale, 0, x_index, all_terms, None, False, forms)
    xy = x_index + [y]
    for _ in range(max_iter):
        W = forms.weighted(structure, dep)
        Bxx = W[np.ix_(x_index, x_index)]
        Bxy = W[np.ix_(x_index, [y])][:, 0]
        beta = np.linalg.solve(Bxx, Bxy)
        iterations += 1
        v = np.zeros(forms.dim)
        v[x_index] = -beta
        v[y] = 1.0
        rss = float(v @ forms.I @ v)
        scale = rss / (forms.n_obs - p)
        if structure == "independence":
            break
        if structure == "exchangeable":
            pairs = 0.5 * (float(v @ forms.J @ v) - rss)
            denom = forms.n_pairs - p
            new = pairs / (scale * denom) if denom > 0 and scale > 0 else 0.0
            max_n = max(forms.sizes) if forms.sizes else 1
            lower = -1.0 / (max_n - 1) if max_n > 1 else -1.0
            new = min(max(new, lower + 1e-9), 1.0 - 1e-9)
        else:
            square = float(v @ forms.mean_square @ v)
            new = 0.5 * float(v @ forms.mean_lag @ v) / square if square > 0 else 0.0
            new = min(max(new, -0.999), 0.999)
        if abs(new - dep) < tol:
            dep = new
            break
        dep = new
    W = forms.weighted(structure, dep)
    Bxx = W[np.ix_(x_index, x_index)]
    beta = np.linalg.solve(Bxx, W[np.ix_(x_index, [y])][:, 0])
    v = np.zeros(forms.dim)
    v[x_index] = -beta
    v[y] = 1.0
    scale = float(v @ forms.I @ v) / (forms.n_obs - p)
    coef = {label[i]: float(b) for i, b in zip(x_index, beta)}
    return _Fit(all_terms, coef, dep, scale, iterations, x_index, all_terms, np.linalg.inv(Bxx), True, forms)


# ---------------------------------------------------------------------------
# Pass 2: robust covariance


def _meat(clusters: DataFrame, coef_rows: DataFrame, level_rows: DataFrame | None, group_cols: list[str],
          q: int, structure: str) -> list:
    """Σ uᵢuᵢᵀ per (group, level), from the cluster table and the fitted coefficients."""
    t = clusters.join(F.broadcast(coef_rows), group_cols, "inner")
    if level_rows is not None:
        t = t.join(F.broadcast(level_rows), [*group_cols, "_level"], "left")
        bj = F.coalesce(F.col("_bj"), F.lit(0.0))
    else:
        bj = F.lit(0.0)
    vt = [F.col(f"_b{a}") for a in range(q)]  # ṽ = (−β, 1)

    def sym(prefix: str, i: int, j: int) -> Column:
        return F.col(f"{prefix}_{min(i, j)}_{max(i, j)}")

    n = F.col("n").cast("double")
    dep = F.col("_dep")

    def form(prefix_dd: str, de: list[Column], ee: Column):
        dd = [sum((sym(prefix_dd, i, j) * vt[j] for j in range(q)), F.lit(0.0)) - bj * de[i] for i in range(q)]
        e = sum((de[j] * vt[j] for j in range(q)), F.lit(0.0)) - bj * ee
        return dd, e

    a = [F.col(f"a_{i}") for i in range(q)]
    dd_i, e_i = form("A", a, n)
    if structure == "independence":
        u_d, u_e = dd_i, e_i
    elif structure == "exchangeable":
        c = dep / (F.lit(1.0) + (n - 1) * dep)
        s_r = sum((a[j] * vt[j] for j in range(q)), F.lit(0.0)) - bj * n  # Σ r over the cluster
        u_d = [(dd_i[i] - c * a[i] * s_r) / (F.lit(1.0) - dep) for i in range(q)]
        u_e = (e_i - c * n * s_r) / (F.lit(1.0) - dep)
    else:
        e = [F.col(f"e_{i}") for i in range(q)]
        lv = [F.col(f"l_{i}") for i in range(q)]
        dd_e, e_e = form("E", e, F.lit(2.0))
        dd_l, e_l = form("L", lv, (n - 1) * 2)
        a2 = dep * dep
        u_d = [((1 + a2) * dd_i[i] - a2 * dd_e[i] - dep * dd_l[i]) / (1 - a2) for i in range(q)]
        u_e = ((1 + a2) * e_i - a2 * e_e - dep * e_l) / (1 - a2)
    scored = t.select(*group_cols, "_level", *[u.alias(f"u{i}") for i, u in enumerate(u_d[: q - 1])], u_e.alias("ue"))
    u = [F.col(f"u{i}") for i in range(q - 1)]
    aggs = [F.sum(u[i] * u[j]).alias(f"M_{i}_{j}") for i, j in _tri(q - 1)]
    aggs += [F.sum(u[i] * F.col("ue")).alias(f"m_{i}") for i in range(q - 1)]
    aggs += [F.sum(F.col("ue") * F.col("ue")).alias("mee")]
    return scored.groupBy(*group_cols, "_level").agg(*aggs).collect()


# ---------------------------------------------------------------------------
# Public entry point


def fit_gee(
    df: DataFrame,
    design: Design,
    group_cols: list[str],
    cluster_col: str,
    structure: str = "exchangeable",
    order_cols: tuple[str, ...] = ("time", "sample"),
) -> GeeResult:
    """Fit one model per group; returns coefficient and summary tables."""
    if structure not in STRUCTURES:
        raise ValueError(f"structure must be one of {STRUCTURES}")
    spark: SparkSession = df.sparkSession
    ar1 = structure == "ar1"
    names = [t.name for t in design.terms]
    q = len(names) + 1  # dense terms and the outcome
    families = {i: (t.family, t.level) for i, t in enumerate(design.terms) if t.family}
    keep = F.col(design.response).isNotNull()
    for c in design.required:
        keep = keep & F.col(c).isNotNull()
    level = F.col(design.factor).cast("string") if design.factor else F.lit(None).cast("string")
    rows = df.where(keep).select(
        *group_cols,
        F.col(cluster_col).alias("_cluster"),
        level.alias("_level"),
        *[F.col(c) for c in order_cols if ar1],
        *[t.expr.cast("double").alias(f"v{i}") for i, t in enumerate(design.terms)],
        F.col(design.response).cast("double").alias(f"v{q - 1}"),
    )
    keys = [*group_cols, "_cluster"]
    clusters = _cluster_table(rows, keys, q, ar1, list(order_cols))
    clusters = clusters.checkpoint(eager=True)
    stats = _level_stats(clusters, group_cols, q, ar1)
    by_group: dict[tuple, list] = {}
    for r in stats:
        by_group.setdefault(tuple(r[c] for c in group_cols), []).append(r)

    fits: dict[tuple, _Fit] = {}
    with single_thread():
        for key, rows_g in by_group.items():
            forms = _Forms(rows_g, q, ar1)
            fits[key] = _fit_group(forms, names, families, structure, design.factor_prefix)

    # Pass 2 inputs: dense coefficients (ṽ) and dependence per group, level coefficients per (group, level).
    coef_records, level_records = [], []
    for key, fit in fits.items():
        if not fit.ok:
            continue
        vt = [0.0] * q
        for i, nm in enumerate(names):
            if nm in fit.beta:
                vt[i] = -fit.beta[nm]
        vt[q - 1] = 1.0
        coef_records.append((*key, *vt, float(fit.dep)))
        for lv in fit.forms.levels:
            b = fit.beta.get(f"{design.factor_prefix}{lv}", 0.0)
            level_records.append((*key, lv, float(b)))
    group_schema = [df.schema[c] for c in group_cols]
    from pyspark.sql import types as T

    coef_schema = T.StructType([*group_schema, *[T.StructField(f"_b{a}", T.DoubleType()) for a in range(q)], T.StructField("_dep", T.DoubleType())])
    meat_rows: list = []
    if coef_records:
        coef_df = spark.createDataFrame(coef_records, coef_schema)
        level_df = None
        if design.factor:
            level_schema = T.StructType([*group_schema, T.StructField("_level", T.StringType()), T.StructField("_bj", T.DoubleType())])
            level_df = spark.createDataFrame(level_records, level_schema) if level_records else None
        meat_rows = _meat(clusters, coef_df, level_df, group_cols, q, structure)
    meat_by_group: dict[tuple, list] = {}
    for r in (m.asDict() for m in meat_rows):
        meat_by_group.setdefault(tuple(r[c] for c in group_cols), []).append(r)

    coef_out, summary_out = [], []
    for key, fit in fits.items():
        forms = fit.forms
        se_r: dict[str, float] = {}
        se_n: dict[str, float] = {}
        if fit.ok:
            M = np.zeros((forms.dim, forms.dim))
            for r in meat_by_group.get(key, []):
                for i, j in _tri(q - 1):
                    val = r[f"M_{i}_{j}"]
                    M[i, j] += val
                    if i != j:
                        M[j, i] += val
                if r["_level"] is not None:
                    k = forms.lindex[r["_level"]]
                    m = np.array([r[f"m_{i}"] for i in range(q - 1)])
                    M[: q - 1, k] += m
                    M[k, : q - 1] += m
                    M[k, k] += r["mee"]
            Mx = M[np.ix_(fit.x_index, fit.x_index)]
            binv = fit.bread_inv
            with single_thread():
                robust = binv @ Mx @ binv
            naive = fit.scale * binv
            label_by_pos = [t for t in fit.terms if t in fit.beta]
            for pos, name in enumerate(label_by_pos):
                se_r[name] = math.sqrt(robust[pos, pos]) if robust[pos, pos] >= 0 else float("nan")
                se_n[name] = math.sqrt(naive[pos, pos]) if naive[pos, pos] >= 0 else float("nan")
        for name in fit.terms:
            b = fit.beta.get(name)
            se = se_r.get(name)
            coef_out.append((*key, name, b, se, se_n.get(name), *_wald(b, se)))
        sizes = forms.sizes
        summary_out.append((
            *key,
            forms.n_obs,
            forms.n_clusters,
            min(sizes) if sizes else None,
            max(sizes) if sizes else None,
            forms.n_obs / forms.n_clusters if forms.n_clusters else None,
            fit.scale if fit.ok and math.isfinite(fit.scale) else None,
            float(fit.dep) if fit.ok else None,
            fit.iterations,
            forms.n_pairs,
            len(fit.x_index),
            len(fit.terms),
            bool(fit.ok and len(fit.x_index) == len(fit.terms)),
        ))
    coef_schema_out = T.StructType([*group_schema, T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
                                    T.StructField("robust_se", T.DoubleType()), T.StructField("naive_se", T.DoubleType()),
                                    T.StructField("z", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
                                    T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType())])
    summary_schema = T.StructType([*group_schema,
        T.StructField("n_obs", T.LongType()), T.StructField("n_clusters", T.LongType()),
        T.StructField("min_cluster", T.LongType()), T.StructField("max_cluster", T.LongType()),
        T.StructField("mean_cluster", T.DoubleType()), T.StructField("scale", T.DoubleType()),
        T.StructField("dep", T.DoubleType()), T.StructField("iterations", T.LongType()),
        T.StructField("n_pairs", T.LongType()), T.StructField("rank", T.LongType()),
        T.StructField("n_terms", T.LongType()), T.StructField("full_rank", T.BooleanType())])
    coefficients = spark.createDataFrame(_clean(coef_out), coef_schema_out)
    summary = spark.createDataFrame(_clean(summary_out), summary_schema)
    return GeeResult(coefficients, summary, {k: f for k, f in fits.items()})


def _clean(rows: list[tuple]) -> list[tuple]:
    def fix(v):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        if isinstance(v, np.floating):
            return fix(float(v))
        if isinstance(v, np.integer):
            return int(v)
        return v

    return [tuple(fix(v) for v in r) for r in rows]


def _wald(coef: float | None, se: float | None) -> tuple:
    """z, two-sided normal p-value and 95% interval; NULLs when not estimable."""
    if coef is None or se is None or not math.isfinite(se) or se <= 0:
        return (None, None, None, None)
    z = coef / se
    return (z, two_sided_p(z), coef - Z_975 * se, coef + Z_975 * se)
