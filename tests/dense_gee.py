"""Dense single-machine GEE for checking the distributed fit.

Builds the full design matrix, inverts every cluster's working correlation
matrix explicitly and iterates β and the correlation parameter to a fixed
point.  Only for small test inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def full_design(df: pd.DataFrame, center: float = 0.0, covariates: bool = True, project: bool = True, reduced: bool = False):
    need = ["percentage"] + (["sex", "age"] if covariates and not reduced else [])
    df = df.dropna(subset=need).copy()
    resp = (df["response"] == "yes").astype(float).values
    cols = {"intercept": np.ones(len(df)), "response_yes": resp}
    if not reduced:
        t = df["time"].astype(float).values - center
        cols["time"] = t
        cols["response_yes_time"] = resp * t
        if covariates:
            levels = sorted(df["sex"].unique())
            for lv in levels[1:]:
                cols[f"sex_{lv}"] = (df["sex"] == lv).astype(float).values
            cols["age"] = df["age"].astype(float).values
            if project:
                plv = sorted(df["project_id"].unique())
                for lv in plv[1:]:
                    cols[f"project_{lv}"] = (df["project_id"] == lv).astype(float).values
    names = list(cols)
    X = np.column_stack([cols[n] for n in names])
    return df, names, X


def fit(df: pd.DataFrame, names, X, structure: str = "exchangeable", order=("time", "sample"), iters: int = 200):
    y = df["percentage"].astype(float).values
    df = df.reset_index(drop=True)
    groups = [idx.values for _, idx in df.groupby("subject_id").groups.items()]
    if structure == "ar1":
        groups = [g[np.lexsort([df.loc[g, c].values for c in reversed(order)])] for g in groups]
    N, p = X.shape
    dep = 0.0

    def rinv(n, dep):
        if structure == "independence" or dep == 0:
            return np.eye(n)
        if structure == "exchangeable":
            R = np.full((n, n), dep) + (1 - dep) * np.eye(n)
        else:
            idx = np.arange(n)
            R = dep ** np.abs(idx[:, None] - idx[None, :])
        return np.linalg.inv(R)

    for _ in range(iters):
        B = np.zeros((p, p)); b = np.zeros(p)
        for g in groups:
            W = rinv(len(g), dep)
            B += X[g].T @ W @ X[g]; b += X[g].T @ W @ y[g]
        beta = np.linalg.solve(B, b)
        r = y - X @ beta
        phi = (r @ r) / (N - p)
        if structure == "independence":
            break
        if structure == "exchangeable":
            s = sum((r[g].sum() ** 2 - (r[g] ** 2).sum()) / 2 for g in groups)
            P = sum(len(g) * (len(g) - 1) / 2 for g in groups)
            new = s / (phi * (P - p))
        else:
            pairs = [g for g in groups if len(g) > 1]
            new = sum((r[g][1:] * r[g][:-1]).mean() for g in pairs) / sum((r[g] ** 2).mean() for g in pairs)
        if abs(new - dep) < 1e-13:
            dep = new
            break
        dep = new
    B = np.zeros((p, p)); b = np.zeros(p)
    for g in groups:
        W = rinv(len(g), dep)
        B += X[g].T @ W @ X[g]; b += X[g].T @ W @ y[g]
    beta = np.linalg.solve(B, b)
    r = y - X @ beta
    phi = (r @ r) / (N - p)
    M = np.zeros((p, p))
    for g in groups:
        u = X[g].T @ rinv(len(g), dep) @ r[g]
        M += np.outer(u, u)
    Binv = np.linalg.inv(B)
    robust = np.sqrt(np.diag(Binv @ M @ Binv))
    naive = np.sqrt(np.diag(phi * Binv))
    return {
        "beta": dict(zip(names, beta)),
        "robust": dict(zip(names, robust)),
        "naive": dict(zip(names, naive)),
        "dep": dep,
        "scale": phi,
        "p": {n: math.erfc(abs(bb / ss) / math.sqrt(2)) for n, bb, ss in zip(names, beta, robust)},
    }
