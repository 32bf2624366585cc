"""Profiles of table columns: value frequencies, top and bottom values, cardinality, column summary.

Frequencies are aggregates with map-side combining. Top-k and bottom-k use ``orderBy().limit()``,
which Spark runs as a per-partition top-k followed by one merge of at most k rows per partition,
so no task ever holds all distinct values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcast.session import checkpoint_root


def value_counts(df: DataFrame, column: str, count_nulls: bool = False) -> DataFrame:
    """Occurrences of every distinct value of a column, NULL included.

    By default NULL values are not counted, so the NULL group shows 0; ``count_nulls`` gives its
    true row count. Columns: value, occurrences.
    """
    counter = F.count(F.lit(1)) if count_nulls else F.count(F.col(column))
    return df.groupBy(F.col(column).alias("value")).agg(counter.alias("occurrences"))


def profile_value_counts(df: DataFrame, columns: Sequence[str], count_nulls: bool = False) -> DataFrame:
    """Value counts of several columns stacked: column_name, value (as text), occurrences."""
    parts = [
        value_counts(df, c, count_nulls).select(
            F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "occurrences"
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _frequency_order(descending: bool) -> list[Column]:
    occ = F.col("occurrences").desc() if descending else F.col("occurrences").asc()
    return [occ, F.col("value").asc_nulls_first()]


def ranked_values(counts: DataFrame, k: int, descending: bool) -> DataFrame:
    """The k most (or least) frequent values of one column's counts, with value_rank 1..k.

    Ties are broken by value in code-point order, NULL first.
    """
    order = _frequency_order(descending)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("value_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, column: str, k: int = 20, count_nulls: bool = False) -> DataFrame:
    """The k most frequent values: value_rank, value, occurrences."""
    return ranked_values(value_counts(df, column, count_nulls), k, True).select("value_rank", "value", "occurrences")


def least_frequent(df: DataFrame, column: str, k: int = 5, count_nulls: bool = False) -> DataFrame:
    """The k least frequent values: value_rank, value, occurrences."""
    return ranked_values(value_counts(df, column, count_nulls), k, False).select("value_rank", "value", "occurrences")


def cardinality(df: DataFrame, column: str) -> Column:
    """Aggregate expression: distinct values of a column, NULL counting as one value when present."""
    c = F.col(column)
    return F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))


def column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name, distinct_values (NULL counted as one)."""
    parts = [
        df.agg(cardinality(df, c).cast("bigint").alias("distinct_values")).select(
            F.lit(c).alias("column_name"), "distinct_values"
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_report(df: DataFrame, columns: Sequence[str], top: int = 20, bottom: int = 5, count_nulls: bool = False) -> DataFrame:
    """Every distinct value of each column with its occurrences, top and bottom rank and cardinality.

    Columns: column_name, value, occurrences, top_rank (1..top else NULL), bottom_rank (1..bottom
    else NULL), distinct_values. Each column's counts are materialised once with ``checkpoint()``
    (written to the session's checkpoint folder, cutting the lineage); the rank lists of at most
    ``top`` and ``bottom`` rows are broadcast and joined on the value, and the number of distinct
    values is counted from the materialised counts.
    """
    checkpoint_root(df.sparkSession)
    parts = []
    for c in columns:
        counts = value_counts(df, c, count_nulls).checkpoint(eager=True)
        distinct = counts.count()
        tops = ranked_values(counts, top, True).select(F.col("value").alias("_tv"), F.col("value_rank").alias("top_rank"))
        bottoms = ranked_values(counts, bottom, False).select(
            F.col("value").alias("_bv"), F.col("value_rank").alias("bottom_rank")
        )
        part = (
            counts.join(F.broadcast(tops), F.col("value").eqNullSafe(F.col("_tv")), "left")
            .join(F.broadcast(bottoms), F.col("value").eqNullSafe(F.col("_bv")), "left")
            .select(
                F.lit(c).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "occurrences",
                "top_rank",
                "bottom_rank",
                F.lit(distinct).cast("bigint").alias("distinct_values"),
            )
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal, column_name, type (SQL name), row_count, nulls.

    All counts come from one aggregate pass.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(names)
    ]
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, c in enumerate(names)
    ]
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``; repeatable by seed."""
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
