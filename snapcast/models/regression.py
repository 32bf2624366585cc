"""Lasso regression of a label on numeric features.

``fit_lasso`` trains MLlib's ``LinearRegression`` (elastic-net mix 1.0), which runs one distributed
pass per iteration. For a single feature the lasso has a closed form that needs one aggregate pass:
with ``c`` the population covariance of x and y and ``sx`` the population standard deviation of x,

    slope = sign(c) * max(|c| / sx - reg, 0) / sx,    intercept = mean(y) - slope * mean(x)

which is the minimiser of ``(1/2n) * sum((y - intercept - slope * x)^2) + reg * sx * |slope|``,
MLlib's objective with standardised features. ``lasso_1d`` computes it from Spark's numerically
stable moment aggregates; scoring then is a projection with two literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], label: str, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """Copy the target to ``label`` and pack the inputs into a dense ``features`` vector.

    A NULL input raises, as the assembler's default: clean the rows first.
    """
    with_label = df.withColumn(label_col, F.col(label).cast("double")) if label_col != label else df
    assembler = VectorAssembler(inputCols=list(features), outputCol=features_col, handleInvalid="error")
    return assembler.transform(with_label)


@dataclass(frozen=True)
class LinearFit:
    """Coefficients and training summary of a one-feature linear fit."""

    row_count: int
    slope: float | None
    intercept: float | None
    reg_param: float
    elastic_net: float
    tol: float
    max_iter: int

    def predict(self, x) -> Column:
        """The prediction as a Column expression of the feature column (NULL without a fit)."""
        c = F.col(x) if isinstance(x, str) else x
        if self.slope is None or self.intercept is None:
            return F.lit(None).cast("double")
        return F.lit(self.intercept) + F.lit(self.slope) * c.cast("double")


def lasso_1d(
    df: DataFrame,
    x: str,
    y: str,
    reg_param: float = 1.0,
    tol: float = 1e-6,
    max_iter: int = 40,
) -> LinearFit:
    """Exact one-feature lasso with intercept (elastic-net mix 1.0) from one aggregate pass.

    Without training rows there is no fit: slope and intercept are None.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(xv, yv).alias("c"),
        F.stddev_pop(xv).alias("sx"),
        F.avg(xv).alias("mx"),
        F.avg(yv).alias("my"),
    ).first()
    n, c, sx, mx, my = row["n"], row["c"], row["sx"], row["mx"], row["my"]
    if not n:
        return LinearFit(0, None, None, float(reg_param), 1.0, float(tol), int(max_iter))
    if not sx:
        slope = 0.0
    else:
        slope = math.copysign(max(abs(c) / sx - reg_param, 0.0), c) / sx
    intercept = my - slope * mx
    return LinearFit(int(n), float(slope), float(intercept), float(reg_param), 1.0, float(tol), int(max_iter))


def fit_lasso(
    df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 40,
    reg_param: float = 1.0,
    elastic_net: float = 1.0,
    tol: float = 1e-6,
) -> LinearRegressionModel:
    """Train MLlib's linear regression with an L1 penalty on an assembled table."""
    lr = LinearRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=tol,
    )
    return lr.fit(df)


def fit_summary(fit: LinearFit, scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: row_count, slope, intercept, reg_param, elastic_net, tol, rmse, r2 (training metrics)."""
    err = F.col(label) - F.col(prediction)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.count(F.lit(1)) * F.var_pop(F.col(label)))).alias("r2"),
    )
    return metrics.select(
        "row_count",
        F.lit(fit.slope).cast("double").alias("slope"),
        F.lit(fit.intercept).cast("double").alias("intercept"),
        F.lit(fit.reg_param).alias("reg_param"),
        F.lit(fit.elastic_net).alias("elastic_net"),
        F.lit(fit.tol).alias("tol"),
        "rmse",
        "r2",
    )


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: row_count, rmse and mae of a scored table, in one aggregate pass."""
    err = F.col(label).cast("double") - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def objective_history(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """The fit's objective value at each iteration: iteration, objective, total_iterations."""
    summary = model.summary
    hist = list(summary.objectiveHistory)
    rows = [(i, float(v), int(summary.totalIterations)) for i, v in enumerate(hist)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


@dataclass(frozen=True)
class Moments:
    """Count, means and sums of squared deviations of x and y. Those of separate rows add up."""

    n: int = 0
    mx: float = 0.0
    my: float = 0.0
    sxx: float = 0.0
    sxy: float = 0.0
    syy: float = 0.0

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not n:
            return self
        dx, dy, weight = other.mx - self.mx, other.my - self.my, self.n * other.n / n
        return Moments(
            n,
            self.mx + dx * other.n / n,
            self.my + dy * other.n / n,
            self.sxx + other.sxx + dx * dx * weight,
            self.sxy + other.sxy + dx * dy * weight,
            self.syy + other.syy + dy * dy * weight,
        )

    def lasso(self, penalty: float) -> tuple[float, float]:
        """Slope and intercept of the lasso over these rows."""
        sx = math.sqrt(self.sxx / self.n)
        c = self.sxy / self.n
        slope = math.copysign(max(abs(c) / sx - penalty, 0.0), c) / sx if sx else 0.0
        return slope, self.my - slope * self.mx

    def squared_error(self, slope: float, intercept: float) -> float:
        """Sum of squared errors of a line over these rows."""
        off = self.my - intercept - slope * self.mx
        return max(0.0, self.syy - 2 * slope * self.sxy + slope * slope * self.sxx) + self.n * off * off


def lasso_search(df: DataFrame, x: str, y: str, fold: Column, penalties: Sequence[float], at: float) -> DataFrame:
    """Cross-validated error of each penalty, its fit on all rows, the prediction at ``at``, and the choice.

    One aggregate pass gives each fold's moments; all fits and errors follow from these few numbers. Of
    equally good penalties the largest is chosen. Where no fold can be predicted from others, the error
    is NULL and nothing is chosen; without rows the fit is NULL too.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.count(F.lit(1))
    sums = [n, F.avg(xv), F.avg(yv), F.var_pop(xv) * n, F.covar_pop(xv, yv) * n, F.var_pop(yv) * n]
    rows = df.groupBy(fold.alias("fold")).agg(*(s.alias(f"m{k}") for k, s in enumerate(sums))).orderBy("fold").collect()
    folds = [Moments(*row[1:]) for row in rows]
    total = sum(folds, Moments())
    results = []
    for penalty in penalties:
        error = None
        if len(folds) > 1:
            others = [sum(folds[:k] + folds[k + 1 :], Moments()) for k in range(len(folds))]
            error = math.sqrt(sum(f.squared_error(*o.lasso(penalty)) for f, o in zip(folds, others)) / total.n)
        slope, intercept = total.lasso(penalty) if total.n else (None, None)
        results.append((float(penalty), error, slope, intercept, intercept + at * slope if total.n else None))
    best = min((r for r in results if r[1] is not None), key=lambda r: (r[1], -r[0]), default=None)
    schema = f"penalty double, cv_rmse double, slope double, intercept double, prediction_{at:g} double, chosen boolean"
    return df.sparkSession.createDataFrame([(*r, r is best) for r in results], schema)
