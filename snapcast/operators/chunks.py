"""Splitting a table into id ranges of equal width.

The width is ``max(1, n div parts)`` for n rows, and each row's chunk is ``floor(id / width)``, so
ranges are half-open ``[chunk * width, (chunk + 1) * width)``. Sparse or negative ids simply give
other chunk numbers; no row is lost. The chunk is one arithmetic expression, so tagging is a
single pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_width(n_rows: int, parts: int = 10) -> int:
    return max(1, n_rows // parts)


def chunk_of(id_col: str, width: int) -> Column:
    """floor(id / width) in exact integer arithmetic (also for negative ids)."""
    i = f"CAST(`{id_col}` AS BIGINT)"
    w = f"CAST({int(width)} AS BIGINT)"
    return F.expr(f"({i} - pmod({i}, {w})) div {w}")


def with_chunk(df: DataFrame, id_col: str, parts: int = 10, n_rows: int | None = None, col: str = "chunk") -> DataFrame:
    """Tag every row with its id range. The row count, when not given, is one count of ``df``
    (answered from Parquet footers when ``df`` is a plain scan)."""
    n = df.count() if n_rows is None else n_rows
    return df.withColumn(col, chunk_of(id_col, chunk_width(n, parts)))


def write_chunks(df: DataFrame, id_col: str, path: str, parts: int = 10, col: str = "chunk") -> None:
    """Write each id range into its own folder ``<path>/chunk=<n>``.

    Every task writes the rows it holds into the folders of their chunks, so no range is funnelled
    through one task; together the folders hold every input row exactly once.
    """
    with_chunk(df, id_col, parts, col=col).write.mode("errorifexists").partitionBy(col).parquet(path)


def chunk_summary(chunked: DataFrame, id_col: str, col: str = "chunk") -> DataFrame:
    """Per chunk: row_count, min_id, max_id."""
    return chunked.groupBy(col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
    )
