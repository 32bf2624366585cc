"""Jobs on case counts freed of reporting errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcast.operators.repair import repaired_counts, repaired_series
from snapcast.plans.series import cleaned_reports
from snapcast.session import scratch_path


def repaired_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's cumulative cases without dips, spikes, repeated rows and short gaps."""
    return repaired_counts(cleaned_reports(spark, tables_dir))


def repaired_country_series(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole job: every country's daily new cases from repaired counts, written as a table to ``target`` (a new folder; by default
    one below the checkpoint folder) and read back."""
    table = repaired_series(repaired_location_counts(spark, tables_dir))
    path = target or scratch_path(spark, "repaired_country_series")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
