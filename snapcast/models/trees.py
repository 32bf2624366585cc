"""Gradient-boosted regression trees of a series' daily increments on its day number.

``fit_gbt`` trains MLlib's ``GBTRegressor`` on one assembled table. ``grouped_forecast`` trains one
small boosted-tree model per group at once with ``applyInPandas``: every group (one entity's
anchored daily series) is bounded by the fixed date span, so a task holds at most a few hundred
rows however large the raw data grows, and groups are spread over tasks by Spark's shuffle.

The per-group trainer follows MLlib's scheme for one feature: the first tree fits the label, each
later tree fits the negative gradient of the loss (the sign of the residual for absolute loss,
the residual for squared loss) and is added with the step size; trees are variance-reduction
regression trees of limited depth over at most ``max_bins`` candidate thresholds taken at
quantiles of the feature.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from snapcast.models.regression import assemble


def fit_gbt(
    df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 150,
    loss: str = "absolute",
    max_depth: int = 5,
    max_bins: int = 32,
    step_size: float = 0.1,
    seed: int = 42,
) -> GBTRegressionModel:
    """Train MLlib boosted trees using every feature at every split."""
    gbt = GBTRegressor(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=max_iter,
        lossType=loss,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=step_size,
        featureSubsetStrategy="all",
        seed=seed,
    )
    return gbt.fit(df)


def forecast_days(model: GBTRegressionModel, days: DataFrame, day_col: str = "day") -> DataFrame:
    """Predictions for a table of future day numbers: day, prediction."""
    assembled = assemble(days, [day_col], day_col, label_col=day_col)
    return model.transform(assembled).select(F.col(day_col).cast("int").alias(day_col), "prediction")


# Per-group trainer ---------------------------------------------------------------------------
#
# With one feature, every node of a tree holds a contiguous range of the rows sorted by the
# feature. The rows are sorted once per group; each round computes prefix sums of the target and
# its square once, and a node's best split is a vectorised scan over the candidate cut positions
# inside its range.


def _cut_positions(xs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate splits of sorted values: (threshold, number of rows at or below it).

    Thresholds are the midpoints between all consecutive distinct values.
    """
    distinct = np.unique(xs)
    mids = (distinct[:-1] + distinct[1:]) / 2.0
    return mids, np.searchsorted(xs, mids, side="right")


def _fit_tree(ys: np.ndarray, thresholds: np.ndarray, cuts: np.ndarray, depth: int):
    """Regression tree over rows sorted by the feature; returns (nodes, leaf value per row).

    ``nodes`` is a nested (threshold, left, right) structure with leaf means at the bottom.
    """
    s1 = np.concatenate(([0.0], np.cumsum(ys)))
    s2 = np.concatenate(([0.0], np.cumsum(ys * ys)))
    fitted = np.empty_like(ys)

    def sse(lo, hi):
        n = hi - lo
        return s2[hi] - s2[lo] - (s1[hi] - s1[lo]) ** 2 / n

    def grow(lo, hi, d):
        mean = (s1[hi] - s1[lo]) / (hi - lo)
        inside = (cuts > lo) & (cuts < hi)
        if d == 0 or hi - lo <= 1 or not inside.any():
            fitted[lo:hi] = mean
            return float(mean)
        c = cuts[inside]
        left_n, right_n = c - lo, hi - c
        left = s2[c] - s2[lo] - (s1[c] - s1[lo]) ** 2 / left_n
        right = s2[hi] - s2[c] - (s1[hi] - s1[c]) ** 2 / right_n
        total = left + right
        best = int(np.argmin(total))
        if total[best] >= sse(lo, hi) - 1e-12:
            fitted[lo:hi] = mean
            return float(mean)
        cut = int(c[best])
        return (float(thresholds[inside][best]), grow(lo, cut, d - 1), grow(cut, hi, d - 1))

    return grow(0, ys.size, depth), fitted


def _predict_tree(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(x.shape, tree, dtype=float)
    t, left, right = tree
    out = np.empty(x.shape, dtype=float)
    mask = x <= t
    out[mask] = _predict_tree(left, x[mask])
    out[~mask] = _predict_tree(right, x[~mask])
    return out


def boost(
    x: np.ndarray,
    y: np.ndarray,
    max_iter: int = 150,
    loss: str = "absolute",
    max_depth: int = 5,
    step_size: float = 0.1,
):
    """Train boosted trees on one feature; returns (trees, weights).

    The first tree fits the label with weight 1; every later tree fits the negative gradient of the
    loss at the current prediction (the residual's sign for absolute loss, the residual for squared
    loss) and is added with the step size.
    """
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order].astype(float)
    thresholds, cuts = _cut_positions(xs)
    tree, pred = _fit_tree(ys, thresholds, cuts, max_depth)
    trees, weights = [tree], [1.0]
    for _ in range(1, max_iter):
        residual = ys - pred
        target = np.sign(residual) if loss == "absolute" else residual
        tree, step = _fit_tree(target, thresholds, cuts, max_depth)
        trees.append(tree)
        weights.append(step_size)
        pred = pred + step_size * step
    return trees, weights


def predict_boosted(trees, weights, x: np.ndarray) -> np.ndarray:
    out = np.zeros(np.shape(x), dtype=float)
    for tree, w in zip(trees, weights):
        out += w * _predict_tree(tree, np.asarray(x, dtype=float))
    return out


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spread the groups over as many partitions as the cluster has cores, by ranges of the keys.

    Training is CPU work on a few hundred rows per group, so the partition count is fixed rather
    than derived from the small byte size, which adaptive execution would coalesce into a task or
    two. A range partitioning by the keys still clusters each group in one partition, balances
    the groups by sampled key ranges, and is kept even when the input is already hash-partitioned
    by the same keys (a hash repartition would then be dropped as redundant, leaving the
    coalescible shuffle below it). One partition per core keeps every core busy in one wave
    without starting more Python workers than cores.
    """
    return df.repartitionByRange(df.sparkSession.sparkContext.defaultParallelism, *keys)


def grouped_forecast(
    series: DataFrame,
    keys: Sequence[str],
    future_days: Sequence[int],
    x: str = "day",
    y: str = "new",
    max_iter: int = 150,
    loss: str = "absolute",
    max_depth: int = 5,
    step_size: float = 0.1,
) -> DataFrame:
    """Fit one boosted-tree model per key on (x, y) and forecast the given future x values.

    Output: the keys, day, prediction, training_rows and training_rmse of the key's model.
    """
    keys = list(keys)
    days = np.asarray(list(future_days), dtype=float)
    key_types = dict(series.dtypes)
    schema = ", ".join(
        [f"`{k}` {key_types[k]}" for k in keys] + ["day int", "prediction double", "training_rows bigint", "training_rmse double"]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        trees, weights = boost(xs, ys, max_iter, loss, max_depth, step_size)
        fitted = predict_boosted(trees, weights, xs)
        err = float(np.sqrt(np.mean((ys - fitted) ** 2)))
        out = pd.DataFrame({"day": days.astype("int32"), "prediction": predict_boosted(trees, weights, days)})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["training_rows"] = len(pdf)
        out["training_rmse"] = err
        return out[keys + ["day", "prediction", "training_rows", "training_rmse"]]

    return _spread(series.select(*keys, x, y), keys).groupBy(*keys).applyInPandas(fit_group, schema)


def grouped_scores(
    series: DataFrame,
    keys: Sequence[str],
    x: str = "day",
    y: str = "new",
    max_iter: int = 150,
    loss: str = "absolute",
    max_depth: int = 5,
    step_size: float = 0.1,
) -> DataFrame:
    """The rows of ``series`` with the prediction of boosted trees fitted to their key's rows."""

    def score_group(pdf: pd.DataFrame) -> pd.DataFrame:
        xs, ys = pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float)
        trees, weights = boost(xs, ys, max_iter, loss, max_depth, step_size)
        return pdf.assign(prediction=predict_boosted(trees, weights, xs))

    schema = StructType([*series.schema.fields, StructField("prediction", DoubleType())])
    return _spread(series, keys).groupBy(*keys).applyInPandas(score_group, schema)


def grouped_backtest(
    series: DataFrame,
    keys: Sequence[str],
    holdout: int = 28,
    x: str = "day",
    y: str = "new",
    anchor_count: int = 20,
    anchor_offset: int = 365,
    max_iter: int = 150,
    loss: str = "absolute",
    max_depth: int = 5,
    step_size: float = 0.1,
) -> DataFrame:
    """Held-out accuracy of per-key boosted trees: train on all but the last ``holdout`` rows of
    each key's series (plus zero anchors after the training rows, as for forecasting) and score
    the held-out rows.

    Output per key: train_rows, test_rows, mae, rmse and naive_mae, the error of repeating the last
    training value, for comparison. A key with no more than ``holdout`` rows has no test rows and
    NULL errors.
    """
    keys = list(keys)
    key_types = dict(series.dtypes)
    schema = ", ".join(
        [f"`{k}` {key_types[k]}" for k in keys]
        + ["train_rows bigint", "test_rows bigint", "mae double", "rmse double", "naive_mae double"]
    )

    def score_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x, kind="stable")
        if len(pdf) <= holdout:
            unscored = {"train_rows": len(pdf), "test_rows": 0, "mae": None, "rmse": None, "naive_mae": None}
            return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, **unscored}])
        train, test = pdf.iloc[:-holdout], pdf.iloc[-holdout:]
        xs = train[x].to_numpy(dtype=float)
        ys = train[y].to_numpy(dtype=float)
        if anchor_count > 0:
            anchors = len(train) + anchor_offset + np.arange(anchor_count, dtype=float)
            xs = np.concatenate([xs, anchors])
            ys = np.concatenate([ys, np.zeros(anchor_count)])
        trees, weights = boost(xs, ys, max_iter, loss, max_depth, step_size)
        actual = test[y].to_numpy(dtype=float)
        err = actual - predict_boosted(trees, weights, test[x].to_numpy(dtype=float))
        naive = actual - float(train[y].iloc[-1])
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update(
            train_rows=[len(train)],
            test_rows=[len(test)],
            mae=[float(np.mean(np.abs(err)))],
            rmse=[float(np.sqrt(np.mean(err**2)))],
            naive_mae=[float(np.mean(np.abs(naive)))],
        )
        return pd.DataFrame(row)

    return _spread(series.select(*keys, x, y), keys).groupBy(*keys).applyInPandas(score_group, schema)
