"""Audits of the report table: repeated rows, stale rows, layout usage and alias rewrites."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.functions.timestamps import utc_date
from snapcast.operators.cleaning import COUNTRY_ALIASES, COUNTRY_CONTAINS, clean_country


def duplicate_rows(df: DataFrame, columns: Iterable[str] | None = None, col: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their number of copies.

    NULL equals NULL for this purpose (grouping semantics). Rows are first counted by a hash alone, so tasks
    hold whole rows only of hashes that occur again. Both counts are combined map-side, so a
    row repeated very often is summed in every task before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    mark = F.xxhash64(F.lit(0), *(c for c, kind in df.select(*cols).dtypes if "map<" not in kind))
    again = df.groupBy(mark.alias("mark")).agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    rows = df.select(*cols).join(again, mark == again["mark"], "left_semi")
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(col)).where(F.col(col) >= 2)


def report_lag_histogram(df: DataFrame, time_col: str = "lastUpdate", date_col: str = "reportedDate") -> DataFrame:
    """Rows per number of days from the UTC date of the last update to the report date (NULL included)."""
    lag = F.datediff(F.col(date_col), utc_date(time_col)).cast("int")
    return df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("row_count"))


def stale_rows(df: DataFrame, max_days: int, time_col: str = "lastUpdate", date_col: str = "reportedDate") -> DataFrame:
    """Rows whose last update lies more than ``max_days`` calendar days before the report date,
    with that lag as ``lag_days``; rows with a NULL update or date are not stale."""
    lag = F.datediff(F.col(date_col), utc_date(time_col)).cast("int")
    return df.withColumn("lag_days", lag).where(F.col("lag_days") > F.lit(max_days))


def layout_row_counts(df: DataFrame, layout_col: str = "ingester", date_col: str = "reportedDate") -> DataFrame:
    """Per layout: row_count, report_dates (distinct), first_date and last_date."""
    return df.groupBy(layout_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(date_col).alias("report_dates"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def alias_audit(
    df: DataFrame,
    aliases: Mapping[str, Iterable[str]] = COUNTRY_ALIASES,
    contains: Iterable[tuple[str, str]] = COUNTRY_CONTAINS,
) -> DataFrame:
    """Raw country spellings the cleaning rewrites: raw_country, clean_country, row_count.

    Rows are counted per raw spelling first, so the cleaning expression runs once per distinct
    spelling rather than once per row.
    """
    counts = df.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("row_count"))
    cleaned = counts.withColumn("clean_country", clean_country("raw_country", aliases, contains))
    differs = F.col("raw_country").isNotNull() & (F.col("raw_country") != F.col("clean_country"))
    return cleaned.where(differs).select("raw_country", "clean_country", "row_count")


COPIES_IN_BLOCK = 10_000


def first_fault() -> Column:
    """Why a cleaned report row is unfit for totals on its own: no country, or more outcomes than cases. NULL if fit."""
    outcomes = sum((F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in ("deaths", "recovered")), F.lit(0))
    return F.when(F.col("country").isNull(), F.lit("no country")).when(outcomes > F.col("confirmed"), F.lit("counts"))


def judged_reports(reports: DataFrame) -> DataFrame:
    """All rows with ``reason``: why a row is unfit for totals, NULL for the accepted ones.

    Of equal rows that are fit by themselves one is accepted and the others are 'repeated'. Copies are
    counted, not gathered: the further copies of a row are written out again from its count, in
    blocks that spread over the tasks.
    """
    judged = reports.withColumn("reason", first_fault())
    counted = judged.where("reason is null").groupBy(*reports.columns).agg(F.count("*").alias("copies"))
    blocks = F.explode(F.sequence(F.lit(2).cast("bigint"), "copies", F.lit(COPIES_IN_BLOCK).cast("bigint")))
    further = counted.where("copies > 1").withColumn("first", blocks).repartition("first", *reports.columns)
    in_block = F.least(F.col("copies") - F.col("first") + 1, F.lit(COPIES_IN_BLOCK)).cast("int")
    further = further.select(*reports.columns, F.explode(F.array_repeat(F.lit("repeated"), in_block)).alias("reason"))
    accepted = counted.select(*reports.columns, F.lit(None).cast("string").alias("reason"))
    return judged.where("reason is not null").unionByName(accepted).unionByName(further)
