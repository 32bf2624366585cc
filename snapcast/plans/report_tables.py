"""Jobs over the typed report table ``case_reports``: cleaning, audits and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapcast.operators import audit, profiling
from snapcast.operators.cleaning import clean_reports
from snapcast.plans.report_sql import CLEAN_REPORTS_SQL, as_utc_wall_clock
from snapcast.schema import CLEAN_COLUMNS, INGESTED_COLUMNS, INGESTED_FIELDS
from snapcast.session import scratch_path
from snapcast.sources.tables import read_table

# Columns the profile jobs describe.
PROFILED_COLUMNS = ("state", "country")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table with aliases folded, keys filled and the update date; no row dropped."""
    return clean_reports(_reports(spark, tables_dir)).select(*CLEAN_COLUMNS)


def country_alias_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country spellings the cleaning rewrites, what to, and how many rows each affects."""
    return audit.alias_audit(_reports(spark, tables_dir))


def repeated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that occur more than once, with their number of copies."""
    return audit.duplicate_rows(_reports(spark, tables_dir).select(*INGESTED_COLUMNS))


def lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per number of days between the last update and the report date."""
    return audit.report_lag_histogram(_reports(spark, tables_dir))


STALE_AFTER_DAYS = 2


def stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose last update lies more than two days before the report date, with the lag,
    for review before they enter daily totals."""
    return audit.stale_rows(_reports(spark, tables_dir), STALE_AFTER_DAYS)


def quarantined_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: split the cleaned reports into rows fit for totals and a quarantine; returns the quarantine.

    Both parts are written in one pass, under ``status=accepted`` and ``status=quarantined``.
    """
    judged = audit.judged_reports(cleaned_table(spark, tables_dir))
    path = scratch_path(spark, "report_gate")
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    judged.withColumn("status", status).write.partitionBy("status").parquet(path)
    schema = StructType([*judged.schema.fields, StructField("status", StringType())])
    return spark.read.schema(schema).parquet(path).where("status = 'quarantined'").drop("status")


def layout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, report dates and date range per file layout."""
    return audit.layout_row_counts(_reports(spark, tables_dir))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value of the profiled columns occurs (NULL shown with 0)."""
    return profiling.profile_value_counts(cleaned_table(spark, tables_dir), PROFILED_COLUMNS)


def _ranked(spark: SparkSession, tables_dir: str, k: int, most: bool) -> DataFrame:
    cleaned = cleaned_table(spark, tables_dir)
    rank = profiling.most_frequent if most else profiling.least_frequent
    parts = [
        rank(cleaned, c, k).select(
            F.lit(c).alias("column_name"), "value_rank", F.col("value").cast("string").alias("value"), "occurrences"
        )
        for c in PROFILED_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent values of each profiled column."""
    return _ranked(spark, tables_dir, 20, True)


def bottom_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five least frequent values of each profiled column."""
    return _ranked(spark, tables_dir, 5, False)


def cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each profiled column, NULL counting as one."""
    return profiling.column_cardinalities(cleaned_table(spark, tables_dir), PROFILED_COLUMNS)


def report_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the report table with its type, the row count and its NULL count."""
    return profiling.table_profile(_reports(spark, tables_dir))


# The same results stated in DuckDB SQL ----------------------------------------------------------

CLEANED_TABLE_SQL = as_utc_wall_clock(CLEAN_REPORTS_SQL, "lastUpdate")

COUNTRY_ALIAS_AUDIT_SQL = """
WITH r AS (SELECT country AS raw_country, count(*) AS row_count FROM case_reports GROUP BY country),
a AS (SELECT *, CASE WHEN raw_country IN ('Republic of Korea', 'Korea, South') THEN 'South Korea'
                     ELSE raw_country END AS k FROM r),
c AS (SELECT raw_country, CASE WHEN strpos(k, 'China') > 0 THEN 'China' ELSE k END AS clean_country, row_count FROM a)
SELECT raw_country, clean_country, row_count FROM c
WHERE raw_country IS NOT NULL AND raw_country <> clean_country
"""

REPEATED_REPORTS_SQL = as_utc_wall_clock(
    "SELECT *, count(*) AS copies FROM case_reports GROUP BY ALL HAVING count(*) >= 2", "lastUpdate"
)

LAG_HISTOGRAM_SQL = """
SELECT CAST(date_diff('day', CAST(timezone('UTC', lastUpdate) AS DATE), reportedDate) AS INTEGER) AS lag_days,
       count(*) AS row_count
FROM case_reports GROUP BY 1
"""

STALE_REPORTS_SQL = as_utc_wall_clock(
    """
SELECT *, CAST(date_diff('day', CAST(timezone('UTC', lastUpdate) AS DATE), reportedDate) AS INTEGER) AS lag_days
FROM case_reports
WHERE date_diff('day', CAST(timezone('UTC', lastUpdate) AS DATE), reportedDate) > 2
""",
    "lastUpdate",
)

LAYOUT_COUNTS_SQL = """
SELECT ingester, count(*) AS row_count, count(DISTINCT reportedDate) AS report_dates,
       min(reportedDate) AS first_date, max(reportedDate) AS last_date
FROM case_reports GROUP BY ingester
"""

VALUE_FREQUENCIES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT 'state' AS column_name, state AS value, count(state) AS occurrences FROM c GROUP BY state
UNION ALL
SELECT 'country', country, count(country) FROM c GROUP BY country
"""

_RANKED_SQL = """
WITH v AS ({counts})
SELECT column_name, CAST(r AS INTEGER) AS value_rank, value, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY occurrences {direction}, value ASC NULLS FIRST) AS r
  FROM v) WHERE r <= {k}
"""

TOP_VALUES_SQL = _RANKED_SQL.format(counts=VALUE_FREQUENCIES_SQL, direction="DESC", k=20)

BOTTOM_VALUES_SQL = _RANKED_SQL.format(counts=VALUE_FREQUENCIES_SQL, direction="ASC", k=5)

CARDINALITIES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT 'state' AS column_name, count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM c
UNION ALL
SELECT 'country', count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) FROM c
"""

# One row per column of the report table with its type, the row count and its NULL count.
REPORT_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS ordinal, '{name}' AS column_name, '{sql_type}' AS type, count(*) AS row_count, "
    f"count(*) - count({name}) AS nulls FROM case_reports"
    for i, (name, sql_type) in enumerate(INGESTED_FIELDS, start=1)
)

QUARANTINED_REPORTS_SQL = as_utc_wall_clock(
    f"""
SELECT * EXCLUDE (copy, reason), coalesce(reason, 'repeated') AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(CLEAN_COLUMNS)}) AS copy,
             CASE WHEN country IS NULL THEN 'no country'
                  WHEN coalesce(deaths, 0) + coalesce(recovered, 0) > confirmed THEN 'counts' END AS reason
      FROM ({CLEAN_REPORTS_SQL}))
WHERE reason IS NOT NULL OR copy > 1
""",
    "lastUpdate",
)
