"""Approximate aggregates: distinct counts by HyperLogLog++ and quantiles by Greenwald-Khanna sketches.

Both are mergeable sketches, so they combine map-side like exact sums and never gather a
group's values into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, rsd: float = 0.02, col: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per key (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(col))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10_000,
    count_col: str = "days",
) -> DataFrame:
    """Per key: the row count and approximate quantiles of ``column``; each quantile is one of the
    column's values, with rank error at most about n / accuracy."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col), q.alias("_q"))
    return out.select(*keys, count_col, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
