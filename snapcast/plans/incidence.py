"""Incidence jobs: report rows set against the people living at their location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcast.operators.incidence import checked_rates, weekly_incidence
from snapcast.plans.report_sql import CLEAN_REPORTS_SQL
from snapcast.plans.series import cleaned_reports
from snapcast.session import scratch_path
from snapcast.sources.tables import read_table

# Only the files of this layout carry an incidence rate of their own.
LAYOUT_WITH_RATES = 4


def seven_day_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: every location's weekly new cases per 100,000 people, written as a table and read back."""
    table = weekly_incidence(cleaned_reports(spark, tables_dir), read_table(spark, tables_dir, "location_populations"))
    path = scratch_path(spark, "seven_day_incidence")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def incidence_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports' own incidence rates checked against counts and populations."""
    reports = cleaned_reports(spark, tables_dir).where(f"ingester = {LAYOUT_WITH_RATES}")
    return checked_rates(reports, read_table(spark, tables_dir, "location_populations"))


# The same results stated in DuckDB SQL ----------------------------------------------------------

_POPULATIONS_SQL = """
SELECT fips, CASE WHEN fips IS NULL THEN combinedKey END AS k, CASE WHEN fips IS NULL THEN latitude END AS a,
       CASE WHEN fips IS NULL THEN longitude END AS o,
       CASE WHEN count(DISTINCT population) = 1 THEN min(population) END AS population
FROM location_populations WHERE population > 0 GROUP BY ALL
"""

INCIDENCE_RATE_CHECK_SQL = f"""
SELECT r.fips, r.combinedKey, r.reportedDate, r.confirmed, r.incidenceRate, p.population,
       r.confirmed * 100000.0::DOUBLE / p.population AS expected_rate,
       abs(r.confirmed * 100000.0::DOUBLE / p.population - r.incidenceRate) > 0.001 AS disagrees
FROM ({CLEAN_REPORTS_SQL}) r LEFT JOIN ({_POPULATIONS_SQL}) p
  ON r.fips = p.fips OR (r.fips IS NULL AND p.fips IS NULL AND r.combinedKey IS NOT DISTINCT FROM p.k
                         AND r.latitude IS NOT DISTINCT FROM p.a AND r.longitude IS NOT DISTINCT FROM p.o)
WHERE r.ingester = 4
"""

SEVEN_DAY_INCIDENCE_SQL = f"""
WITH d AS (SELECT fips, CASE WHEN fips IS NULL THEN combinedKey END AS k, CASE WHEN fips IS NULL THEN latitude END AS a,
                  CASE WHEN fips IS NULL THEN longitude END AS o, reportedDate, max(confirmed) AS confirmed
           FROM ({CLEAN_REPORTS_SQL}) WHERE confirmed IS NOT NULL GROUP BY ALL),
w AS (SELECT *, confirmed - last_value(confirmed) OVER (PARTITION BY fips, k, a, o ORDER BY reportedDate
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAY PRECEDING) AS weekly_cases FROM d)
SELECT w.fips, w.k AS combinedKey, w.a AS latitude, w.o AS longitude, w.reportedDate, w.confirmed, w.weekly_cases,
       p.population, w.weekly_cases * 100000.0::DOUBLE / p.population AS incidence_7
FROM w LEFT JOIN ({_POPULATIONS_SQL}) p
  ON w.fips = p.fips OR (w.fips IS NULL AND p.fips IS NULL AND w.k IS NOT DISTINCT FROM p.k
                         AND w.a IS NOT DISTINCT FROM p.a AND w.o IS NOT DISTINCT FROM p.o)
"""
