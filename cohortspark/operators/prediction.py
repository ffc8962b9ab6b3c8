"""Treatment response predicted from baseline profiles, scored across projects.

Projects are dealt to groups, and each group is scored by a logistic model
fitted on the subjects of all other groups.  The models are fitted together:
a Newton step needs only the gradient and the Hessian, which are sums over
subjects, so one aggregation a step serves every model and the driver solves
systems of a few unknowns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.operators.ranking import ranked
from cohortspark.schema import PANEL

MAX_STEPS = 100
TOLERANCE = 1e-10


def baseline_profiles(wide: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Each subject's mean percentage per population over its day-0 samples, from the wide cohort."""
    first_day = wide.where((F.col("time") == 0) & F.col(f"{panel[0]}_pct").isNotNull())
    return first_day.groupBy("subject_id", "project_id", "response").agg(*(F.avg(f"{p}_pct").alias(p) for p in panel))


def deal_projects(profiles: DataFrame, folds: int = 5) -> DataFrame:
    """``profiles`` with the fold of each subject: its project's place in byte order, dealt 1, 2, ..., ``folds``, 1, ..."""
    order = Window.orderBy("project_id")
    dealt = profiles.select("project_id").distinct().withColumn("fold", ((F.row_number().over(order) - 1) % folds + 1).cast("long"))
    return profiles.join(dealt, "project_id")


@dataclass
class Model:
    """A logistic model of standardised features; ``weight`` is 1 / deviation, or 0 for a constant feature."""

    mean: np.ndarray
    weight: np.ndarray
    coef: np.ndarray  # intercept first
    before: np.ndarray = field(default=None)
    reached: float = -np.inf
    settled: bool = False

    def step(self, likelihood: float, gradient: np.ndarray, hessian: np.ndarray, penalty: float) -> None:
        """One Newton step from the sums at ``coef``, or half the last one back if it led downhill."""
        held = np.r_[0.0, np.full(len(self.coef) - 1, penalty)]
        value = likelihood - 0.5 * held @ self.coef**2
        if value < self.reached - 1e-9 * abs(self.reached):
            self.coef = (self.coef + self.before) / 2
            return
        change = np.linalg.solve(hessian + np.diag(held), gradient - held * self.coef)
        self.before, self.reached, self.coef = self.coef, value, self.coef + change
        self.settled = bool(np.abs(change).max() < TOLERANCE)


def _parameters(rows: DataFrame, models: dict[int, Model]) -> DataFrame:
    """The models as a small table: one row for each fold."""
    table = [(k, m.mean.tolist(), m.weight.tolist(), m.coef.tolist()) for k, m in models.items()]
    return F.broadcast(rows.sparkSession.createDataFrame(table, "model long, mean array<double>, weight array<double>, coef array<double>"))


def _terms(features: tuple[str, ...]) -> tuple[list[Column], Column]:
    """The intercept and standardised features of a row joined with its model, and their linear predictor."""
    z = [F.lit(1.0), *((F.col(f) - F.col("mean")[j]) * F.col("weight")[j] for j, f in enumerate(features))]
    return z, sum((F.col("coef")[j] * x for j, x in enumerate(z)), F.lit(0.0))


def fit_across_folds(profiles: DataFrame, is_positive: Column, features: tuple[str, ...] = PANEL, penalty: float = 1.0) -> dict[int, Model]:
    """A logistic model for each fold of ``profiles``, fitted on the subjects of all other folds.

    Features are standardised by the fitted subjects' mean and deviation
    (divisor n).  The fit maximises the log-likelihood less ``penalty`` / 2
    times the squared coefficients, without the intercept.  A fold whose
    other subjects lack either response gets no model.  ``profiles`` is read
    once a step, so pass a written or checkpointed table.
    """
    folds = [r[0] for r in profiles.select("fold").distinct().collect()]
    fitted = profiles.withColumn("_y", is_positive.cast("double")).withColumn("model", F.explode(F.array(*map(F.lit, folds)))).where("model <> fold")
    spread = fitted.groupBy("model").agg(
        F.avg("_y").alias("y"), F.array(*map(F.avg, features)).alias("mean"), F.array(*map(F.stddev_pop, features)).alias("dev"),
        F.array(*(F.max(f) - F.min(f) for f in features)).alias("range"),
    )
    models = {}
    for r in spread.where("y > 0 AND y < 1").collect():
        weight = [1 / d if width > 0 and d > 0 else 0.0 for d, width in zip(r["dev"], r["range"], strict=True)]
        models[r["model"]] = Model(np.array(r["mean"]), np.array(weight), np.zeros(len(features) + 1))

    size = len(features) + 1
    upper = [(a, b) for a in range(size) for b in range(a, size)]
    for _ in range(MAX_STEPS):
        open_models = {k: m for k, m in models.items() if not m.settled}
        if not open_models:
            return models
        z, eta = _terms(features)
        chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta")))
        rows = fitted.join(_parameters(profiles, open_models), "model").select("model", "_y", *(x.alias(f"z{j}") for j, x in enumerate(z)), eta.alias("_eta")).withColumn("_p", chance)
        spare = F.greatest("_eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_eta")))  # log(1 + exp(eta)) without overflow
        sums = rows.groupBy("model").agg(
            F.sum(F.col("_y") * F.col("_eta") - spare).alias("likelihood"),
            F.array(*(F.sum((F.col("_y") - F.col("_p")) * F.col(f"z{j}")) for j in range(size))).alias("gradient"),
            F.array(*(F.sum(F.col("_p") * (1 - F.col("_p")) * F.col(f"z{a}") * F.col(f"z{b}")) for a, b in upper)).alias("hessian"),
        )
        for r in sums.collect():
            hessian = np.zeros((size, size))
            for (a, b), x in zip(upper, r["hessian"], strict=True):
                hessian[a, b] = hessian[b, a] = x
            models[r["model"]].step(r["likelihood"], np.array(r["gradient"]), hessian, penalty)
    raise ArithmeticError(f"no maximum after {MAX_STEPS} steps")


def predict(profiles: DataFrame, models: dict[int, Model], features: tuple[str, ...] = PANEL) -> DataFrame:
    """``profiles`` with the probability that the model of each subject's fold gives; NULL without a model."""
    _, eta = _terms(features)
    joined = profiles.join(_parameters(profiles, models), F.col("fold") == F.col("model"), "left")
    return joined.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).drop("model", "mean", "weight", "coef")


def coefficient_table(profiles: DataFrame, models: dict[int, Model], features: tuple[str, ...] = PANEL) -> DataFrame:
    """fold, term, coef, mean, deviation: the coefficients of standardised features; NULL for one left out as constant."""
    rows = []
    for k, m in sorted(models.items()):
        rows.append((k, "intercept", float(m.coef[0]), None, None))
        rows += [(k, f, float(c) if w else None, float(mean), 1 / float(w) if w else 0.0) for f, c, mean, w in zip(features, m.coef[1:], m.mean, m.weight, strict=True)]
    return profiles.sparkSession.createDataFrame(rows, "fold long, term string, coef double, mean double, deviation double")


def roc_area(scored: DataFrame, score: str, is_positive: Column, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Area under the ROC curve per group: the chance that a positive row scores above a negative one, ties counting half.

    NULL if a group lacks either kind.  Ranks come from the distributed
    ranking, so a large group is not sorted in one task.
    """
    rows = scored.select(*group_cols, F.col(score).alias("_score"), is_positive.cast("long").alias("_y")).where("_score IS NOT NULL AND _y IS NOT NULL")
    ties = ranked(rows, list(group_cols), ["_score"]).groupBy(*group_cols, "_score").agg(
        F.avg("_rank").alias("rank"), F.sum("_y").alias("ones"), F.count(F.lit(1)).alias("n"),
    )
    ones, zeros = F.sum("ones").cast("double"), F.sum(F.col("n") - F.col("ones")).cast("double")
    return ties.groupBy(*group_cols).agg(F.try_divide(F.sum(F.col("ones") * F.col("rank")) - ones * (ones + 1) / 2, ones * zeros).alias("auc"))
