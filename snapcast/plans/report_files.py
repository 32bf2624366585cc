"""Jobs over the raw report lines ``report_lines``: file inventory, ingest, the clean report table
and the jobs that start from it.

The clean report table is written once (a :class:`snapcast.sources.report_table.ReportTable`) and later steps read it
back, so each run parses the raw text once and the lineage of later steps is cut at the written table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.functions.timestamps import utc_date
from snapcast.operators import files as FS
from snapcast.operators import profiling
from snapcast.operators.series import daily_series, situation
from snapcast.plans.report_sql import (
    CLEAN_TABLE_SERIES_SQL,
    CLEAN_TABLE_SQL,
    CLEAN_TABLE_TOTALS_SQL,
    INGESTED_REPORTS_SQL,
    as_utc_wall_clock,
)
from snapcast.schema import CLEAN_FIELDS, struct_of
from snapcast.session import scratch_path
from snapcast.sources.report_lines import file_versions, ingest_lines, ingested_versions, skipped_files
from snapcast.sources.report_table import ReportTable
from snapcast.sources.tables import read_table

# Versions that arrived before this instant make the first build of the table in the merge job.
MERGE_CUTOFF = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def ingested_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report files of the four layouts read into the common typed schema with layout and date."""
    return ingest_lines(_lines(spark, tables_dir))


def csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV file version with its cleaned header line and whether it had a byte-order mark."""
    versions = file_versions(_lines(spark, tables_dir))
    return versions.where(F.col("is_csv")).select("path", "arrived", "header", "had_bom")


def skipped_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path the ingest leaves out, with the reason, its header and the header's length."""
    return skipped_files(_lines(spark, tables_dir))


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct path with its file name and the report date in the name."""
    return FS.file_dates(_lines(spark, tables_dir))


def records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each ingested file contributes (0 for header-only files)."""
    versions = ingested_versions(_lines(spark, tables_dir))
    return versions.select("path", "ingester", "reportedDate", F.col("records").cast("bigint").alias("records"))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each dated file's report date to its first arrival."""
    return FS.arrival_lag(_lines(spark, tables_dir))


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file that arrived more than once, lines its latest version changed against its first."""
    return FS.revision_changes(_lines(spark, tables_dir))


# The clean report table -----------------------------------------------------------------------


def clean_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole job: raw report lines to the cleaned, typed report table, written for later jobs.

    ``target`` is the folder to write to, by default a new one under the session's checkpoint folder. Later jobs read the table with
    ``ReportTable(spark, f"{target}/reports").read()``, without the raw lines; the report of skipped files lies beside it.
    Running the job again publishes a new version; a run that fails leaves the last one in place.
    """
    base = target or scratch_path(spark, "clean_table")
    lines = _lines(spark, tables_dir)
    versions = file_versions(lines).persist()
    try:
        table = ReportTable(spark, os.path.join(base, "reports"))
        number = table.merge(lines, changed=table.paths().unionByName(lines.select("path")), versions=versions)
        skipped_files(lines, versions=versions).write.parquet(os.path.join(base, "skipped", f"version={number}"))
    finally:
        versions.unpersist()
    return table.read()


def country_series_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: raw report lines to the cleaned table to every country's daily new-case series.

    The cleaned table and the skipped-file report are written; the series is computed from the
    written table.
    """
    return daily_series(clean_table(spark, tables_dir))


def column_profile_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: ingest and clean the raw files, then profile state and country: occurrences,
    top-20 and bottom-5 ranks and the number of distinct values."""
    return profiling.column_report(clean_table(spark, tables_dir), ("state", "country"), top=20, bottom=5)


def merged_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean table from versions before the cut-off, then merge all later versions by path. Only the report dates of
    files that arrived later are written again. The result equals the clean table built from all versions."""
    lines = _lines(spark, tables_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
    table = ReportTable(spark, scratch_path(spark, "merged_revisions"))
    table.merge(lines.where(F.col("arrived") < cutoff))
    table.merge(lines.where(F.col("arrived") >= cutoff))
    return table.read()


def monthly_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole job: publish the clean table anew for each month in which files arrived, under the name ``target``, and report what
    each version changed. Months that ``target`` already has are left alone, so the job can be repeated after a stop."""
    lines = _lines(spark, tables_dir)
    table = ReportTable(spark, target or scratch_path(spark, "monthly_versions"))
    month = F.trunc(utc_date("arrived"), "month")
    published = {table.details(version)["label"] for version in table.versions()}
    for (first,) in sorted(lines.select(month).distinct().collect()):
        if str(first) not in published:
            table.merge(lines.where(month == F.lit(first)), label=str(first))
    changes = table.changes()
    return changes.select("version", F.col("label").cast("date").alias("month"), "row_count", "added", "removed")


def country_situation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: raw report lines to a written situation report per country."""
    report = situation(country_series_from_files(spark, tables_dir))
    path = scratch_path(spark, "country_situation")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def write_archive(reports: DataFrame, path: str) -> None:
    """Write report rows so that the files, in name order, hold them by ascending report date, undated rows last.

    Country and location order the rows of one date, so that a date with many rows spans several tasks.
    """
    reports.orderBy(F.col("reportedDate").asc_nulls_last(), "country", "combinedKey").write.parquet(path)


def archive_contents(archive: DataFrame) -> DataFrame:
    """Table of contents of an archive: per report date its position, row count and the rows before it.

    The window runs over one row per date, not over the archive's rows.
    """
    dates = archive.groupBy("reportedDate").agg(F.count("*").alias("row_count"))
    in_order = Window.orderBy(F.col("reportedDate").asc_nulls_last())
    before = F.sum("row_count").over(in_order) - F.col("row_count")
    return dates.select(F.row_number().over(in_order).alias("position"), "reportedDate", "row_count", before.alias("rows_before"))


def report_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: the cleaned reports archived by report date; returns the archive's table of contents."""
    path = scratch_path(spark, "report_archive")
    write_archive(clean_table(spark, tables_dir), path)
    return archive_contents(spark.read.schema(struct_of(CLEAN_FIELDS)).parquet(path))


# The same results stated in DuckDB SQL ----------------------------------------------------------

_VERSIONS_SQL = """
SELECT path, arrived,
       regexp_extract(path, '([^/]*)$', 1) AS name,
       max(CASE WHEN line_no = 1 THEN line END) AS first_line
FROM report_lines GROUP BY path, arrived
"""

_CLEAN_HEADER = """
CASE WHEN first_line IS NULL THEN NULL ELSE
  regexp_replace(CASE WHEN starts_with(first_line, chr(65279)) THEN substr(first_line, 2) ELSE first_line END,
                 '\\r$', '') END
"""

CSV_HEADERS_SQL = f"""
SELECT path, timezone('UTC', arrived) AS arrived, {_CLEAN_HEADER} AS header,
       starts_with(first_line, chr(65279)) AS had_bom
FROM ({_VERSIONS_SQL}) WHERE lower(name) LIKE '%.csv'
"""

_LAYOUT_HEADERS = (
    "'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered'",
    "'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude'",
    "'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key'",
    "'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,"
    "Incidence_Rate,Case-Fatality_Ratio'",
)

SKIPPED_FILES_SQL = f"""
WITH v AS (SELECT *, {_CLEAN_HEADER} AS header FROM ({_VERSIONS_SQL})
           QUALIFY arrived = max(arrived) OVER (PARTITION BY path))
SELECT path,
       CASE WHEN NOT lower(name) LIKE '%.csv' THEN 'not csv' WHEN header IS NULL THEN 'empty'
            ELSE 'unknown header' END AS reason,
       header, CAST(length(header) AS INTEGER) AS length
FROM v
WHERE NOT lower(name) LIKE '%.csv' OR header IS NULL OR header NOT IN ({", ".join(_LAYOUT_HEADERS)})
"""

REPORT_DATES_SQL = """
SELECT path, name, CASE WHEN length(name) >= 10 THEN try_strptime(substr(name, 1, 10), '%m-%d-%Y')::DATE END AS reportedDate
FROM (SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM report_lines)
"""

RECORDS_PER_FILE_SQL = f"""
WITH v AS (SELECT *, {_CLEAN_HEADER} AS header FROM ({_VERSIONS_SQL})
           QUALIFY arrived = max(arrived) OVER (PARTITION BY path)),
k AS (SELECT path, arrived, name,
             CAST(CASE header {" ".join(f"WHEN {h} THEN {i}" for i, h in enumerate(_LAYOUT_HEADERS, start=1))} END
                  AS INTEGER) AS ingester
      FROM v WHERE lower(name) LIKE '%.csv')
SELECT k.path, k.ingester,
       CASE WHEN length(k.name) >= 10 THEN try_strptime(substr(k.name, 1, 10), '%m-%d-%Y')::DATE END AS reportedDate,
       (SELECT count(*) FROM report_lines l WHERE l.path = k.path AND l.arrived = k.arrived AND l.line_no > 1)
         AS records
FROM k WHERE k.ingester IS NOT NULL
"""

ARRIVAL_LAG_SQL = """
WITH p AS (SELECT path, min(arrived) AS first_arrived, count(DISTINCT arrived) AS versions,
                  try_strptime(substr(regexp_extract(path, '([^/]*)$', 1), 1, 10), '%m-%d-%Y')::DATE AS reportedDate
           FROM report_lines GROUP BY path)
SELECT path, reportedDate, timezone('UTC', first_arrived) AS first_arrived, versions,
       CAST(date_diff('day', reportedDate, CAST(timezone('UTC', first_arrived) AS DATE)) AS INTEGER) AS lag_days
FROM p WHERE reportedDate IS NOT NULL AND length(regexp_extract(path, '([^/]*)$', 1)) >= 10
"""

REVISION_CHANGES_SQL = """
WITH p AS (SELECT path, count(DISTINCT arrived) AS versions, min(arrived) AS first_arrived, max(arrived) AS last_arrived
           FROM report_lines GROUP BY path HAVING count(DISTINCT arrived) >= 2),
a AS (SELECT l.path, l.line_no, l.line FROM report_lines l JOIN p ON l.path = p.path AND l.arrived = p.first_arrived),
b AS (SELECT l.path, l.line_no, l.line FROM report_lines l JOIN p ON l.path = p.path AND l.arrived = p.last_arrived),
d AS (SELECT coalesce(a.path, b.path) AS path, count(*) FILTER (WHERE a.line IS DISTINCT FROM b.line) AS changed
      FROM a FULL OUTER JOIN b ON a.path = b.path AND a.line_no = b.line_no GROUP BY 1)
SELECT p.path, p.versions, timezone('UTC', p.first_arrived) AS first_arrived,
       timezone('UTC', p.last_arrived) AS last_arrived, coalesce(d.changed, 0) AS changed_lines
FROM p LEFT JOIN d USING (path)
"""

INGESTED_SQL = as_utc_wall_clock(INGESTED_REPORTS_SQL, "lastUpdate")

CLEAN_TABLE_FROM_LINES_SQL = as_utc_wall_clock(CLEAN_TABLE_SQL, "lastUpdate")

SERIES_FROM_LINES_SQL = CLEAN_TABLE_SERIES_SQL

TOTALS_FROM_LINES_SQL = CLEAN_TABLE_TOTALS_SQL

PROFILE_FROM_LINES_SQL = f"""
WITH c AS ({CLEAN_TABLE_SQL}),
v AS (SELECT 'state' AS column_name, state AS value, count(state) AS occurrences FROM c GROUP BY state
      UNION ALL
      SELECT 'country', country, count(country) FROM c GROUP BY country),
r AS (SELECT *,
             row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, value ASC NULLS FIRST) AS t,
             row_number() OVER (PARTITION BY column_name ORDER BY occurrences ASC, value ASC NULLS FIRST) AS b,
             count(*) OVER (PARTITION BY column_name) AS d
      FROM v)
SELECT column_name, value, occurrences,
       CAST(CASE WHEN t <= 20 THEN t END AS INTEGER) AS top_rank,
       CAST(CASE WHEN b <= 5 THEN b END AS INTEGER) AS bottom_rank,
       d AS distinct_values
FROM r
"""

COUNTRY_SITUATION_SQL = f"""
WITH s AS ({CLEAN_TABLE_SERIES_SQL}),
w AS (SELECT country, reportedDate, confirmed, deaths,
             (SELECT sum(b.new) FROM s b WHERE b.country = a.country
                AND b.reportedDate BETWEEN a.reportedDate - 6 AND a.reportedDate)::BIGINT AS new_7,
             coalesce((SELECT sum(b.new) FROM s b WHERE b.country = a.country
                AND b.reportedDate BETWEEN a.reportedDate - 13 AND a.reportedDate - 7), 0)::BIGINT AS previous_7
      FROM s a),
p AS (SELECT country, reportedDate AS peak_date, new_7 AS peak_7 FROM w
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY new_7 DESC, reportedDate) = 1)
SELECT country, reportedDate AS last_date, confirmed, deaths, new_7, previous_7,
       CASE WHEN previous_7 > 0 THEN new_7 / previous_7 - 1 END AS change, peak_date, peak_7
FROM w JOIN p USING (country) QUALIFY row_number() OVER (PARTITION BY country ORDER BY reportedDate DESC) = 1
"""

REPORT_ARCHIVE_SQL = f"""
SELECT CAST(row_number() OVER o AS INTEGER) AS position, reportedDate, n AS row_count,
       CAST(sum(n) OVER o - n AS BIGINT) AS rows_before
FROM (SELECT reportedDate, count(*) AS n FROM ({CLEAN_TABLE_SQL}) GROUP BY reportedDate)
WINDOW o AS (ORDER BY reportedDate NULLS LAST)
"""
