"""Series jobs over the report table ``case_reports``: totals, daily series and what derives from them.

Every job cleans the table first (row-wise, no shuffle), then runs one aggregate and at most one
entity-partitioned window; see :mod:`snapcast.operators.series` for the plan shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.operators import series as S
from snapcast.operators.cleaning import clean_reports, raw_country_candidates
from snapcast.operators.estimates import approx_distinct, approx_quantiles
from snapcast.plans.report_sql import CLEAN_REPORTS_SQL, DAILY_SERIES_SQL, SNAPSHOT_TOTALS_SQL
from snapcast.schema import MEASURES
from snapcast.sources.tables import read_table

FOCUS_COUNTRY = "Italy"


def cleaned_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table cleaned: aliases folded, location keys filled, update date added."""
    return clean_reports(read_table(spark, tables_dir, "case_reports"))


def country_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's daily new-case series from the day it reaches five cases."""
    return S.daily_series(cleaned_reports(spark, tables_dir))


def focus_country_series(spark: SparkSession, tables_dir: str, country: str = FOCUS_COUNTRY) -> DataFrame:
    """One country's daily series. A superset test on the raw country reaches the Parquet scan;
    the exact test on the cleaned country follows."""
    raw = read_table(spark, tables_dir, "case_reports").where(raw_country_candidates(country))
    cleaned = clean_reports(raw).where(F.col("country") == F.lit(country))
    return S.daily_series(cleaned)


def italy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italy's daily series, the country the forecast jobs model."""
    return focus_country_series(spark, tables_dir, FOCUS_COUNTRY).drop("country")


def country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all locations per country and report date, with the row count."""
    return S.snapshot_totals(cleaned_reports(spark, tables_dir))


def state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per country, state and report date; NULL state is its own group."""
    totals = S.snapshot_totals(
        cleaned_reports(spark, tables_dir), keys=("country", "state"), first_date_col=None, drop_null_keys=("country",)
    )
    return totals.select("country", "state", "reportedDate", *MEASURES, "reports")


def measure_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily increments of all four measures on the kept days of the confirmed-case series."""
    series = S.daily_series(cleaned_reports(spark, tables_dir), increments=True)
    return series.select(
        "country", "reportedDate", "day", *[F.col(f"new_{m}").alias(f"new_{m}") for m in MEASURES]
    )


def anchored_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's series plus twenty zero rows per country that pin a model's tail."""
    return S.with_anchors(country_series(spark, tables_dir))


def start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: first day with five cases, last report date, series length, last total."""
    return S.series_starts(country_series(spark, tables_dir))


def layout_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layout ids of all rows behind each country and report date."""
    return S.layout_lists(cleaned_reports(spark, tables_dir))


def location_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily new-case series of every location key from the day it reaches five cases."""
    return S.daily_series(
        cleaned_reports(spark, tables_dir), keys=("combinedKey",), measures=("confirmed",), first_date_col=None
    )


def location_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location key: first day with five cases, last report date, series length, last total."""
    return S.series_starts(location_series(spark, tables_dir), keys=("combinedKey",))


def gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing report dates inside each country's series."""
    return S.series_gaps(country_series(spark, tables_dir))


def corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a country's cumulative total fell."""
    return S.downward_corrections(country_series(spark, tables_dir))


def weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's new cases per calendar week starting on Monday."""
    return S.weekly_totals(country_series(spark, tables_dir))


def state_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series per country and state from the day each reaches five cases; rows without a
    state form the country-level series of their country."""
    return S.daily_series(cleaned_reports(spark, tables_dir), keys=("country", "state"), drop_null_keys=("country",))


def state_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and state: first day with five cases, last report date, series length, last total."""
    return S.series_starts(state_series(spark, tables_dir), keys=("country", "state"))


def state_weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per calendar week (from Monday) one level below countries.

    Each (country, state) pair has its own daily series from the day it reaches five cases; rows
    without a state form the country-level series of their country.
    """
    return S.weekly_totals(state_series(spark, tables_dir), keys=("country", "state"))


def latest_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's totals on its latest report date."""
    return S.latest_totals(country_totals(spark, tables_dir))


def latest_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per 100 confirmed cases on each country's latest report date, next to the mean
    case-fatality ratio the layout-4 rows of that date carry, to check the files' own ratios.

    One scan: daily sums and the mean reported ratio in one aggregate, then the latest date per
    country as the maximum of a struct led by the date.
    """
    cleaned = cleaned_reports(spark, tables_dir).where(F.col("country").isNotNull() & F.col("reportedDate").isNotNull())
    per_day = cleaned.groupBy("country", "reportedDate").agg(
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.avg("caseFatalityRatio").alias("reported_ratio_mean"),
    )
    latest = S.latest_totals(per_day, measures=("confirmed", "deaths", "reported_ratio_mean"))
    pct = F.try_divide(F.col("deaths") * F.lit(100.0), F.col("confirmed"))
    return latest.select(
        "country", "reportedDate", "confirmed", "deaths", pct.alias("fatality_pct"), "reported_ratio_mean"
    )


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct location keys per country (HyperLogLog++, well within 10%)."""
    cleaned = cleaned_reports(spark, tables_dir).where(F.col("country").isNotNull())
    return approx_distinct(cleaned, ["country"], "combinedKey", col="locations")


def increment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each country's daily new cases."""
    return approx_quantiles(country_series(spark, tables_dir), ["country"], "new")


# The same results stated in DuckDB SQL ----------------------------------------------------------

COUNTRY_SERIES_SQL = DAILY_SERIES_SQL

COUNTRY_TOTALS_SQL = SNAPSHOT_TOTALS_SQL

ITALY_SERIES_SQL = f"""
SELECT reportedDate, date, confirmed, deaths, recovered, active, day, new
FROM ({DAILY_SERIES_SQL}) WHERE country = 'Italy'
"""

STATE_TOTALS_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT country, state, reportedDate,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(active) AS BIGINT) AS active,
       count(*) AS reports
FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL
GROUP BY country, state, reportedDate
"""

MEASURE_INCREMENTS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT country, reportedDate, day,
       coalesce(confirmed, 0) - coalesce(lag(confirmed) OVER w, 0) AS new_confirmed,
       coalesce(deaths, 0) - coalesce(lag(deaths) OVER w, 0) AS new_deaths,
       coalesce(recovered, 0) - coalesce(lag(recovered) OVER w, 0) AS new_recovered,
       coalesce(active, 0) - coalesce(lag(active) OVER w, 0) AS new_active
FROM s WINDOW w AS (PARTITION BY country ORDER BY reportedDate)
"""

ANCHORED_SERIES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), n AS (SELECT country, count(*) AS n FROM s GROUP BY country)
SELECT * FROM s
UNION ALL
SELECT country, CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(0 AS BIGINT), CAST(0 AS BIGINT),
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(n + 365 + i AS INTEGER), CAST(0 AS BIGINT)
FROM n, range(20) r(i)
"""

START_DATES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT country, min(reportedDate) AS start_date, max(reportedDate) AS last_date, count(*) AS days,
       arg_max(confirmed, reportedDate) AS last_confirmed
FROM s GROUP BY country
"""

LAYOUT_LISTS_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL})
SELECT country, reportedDate, list_sort(list(ingester)) AS ingesters
FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL
GROUP BY country, reportedDate
"""

LOCATION_SERIES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
t AS (SELECT combinedKey, reportedDate, CAST(sum(confirmed) AS BIGINT) AS confirmed
      FROM c WHERE reportedDate IS NOT NULL GROUP BY combinedKey, reportedDate),
k AS (SELECT * FROM t WHERE confirmed >= 5)
SELECT combinedKey, reportedDate, confirmed,
       CAST(date_diff('day', min(reportedDate) OVER (PARTITION BY combinedKey), reportedDate) + 1 AS INTEGER) AS day,
       confirmed - coalesce(lag(confirmed) OVER (PARTITION BY combinedKey ORDER BY reportedDate), 0) AS new
FROM k
"""

LOCATION_START_DATES_SQL = f"""
WITH s AS ({LOCATION_SERIES_SQL})
SELECT combinedKey, min(reportedDate) AS start_date, max(reportedDate) AS last_date, count(*) AS days,
       arg_max(confirmed, reportedDate) AS last_confirmed
FROM s GROUP BY combinedKey
"""

GAPS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
p AS (SELECT country, reportedDate, lag(reportedDate) OVER (PARTITION BY country ORDER BY reportedDate) AS prev FROM s)
SELECT country, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(reportedDate - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, reportedDate) - 1 AS INTEGER) AS missing_days
FROM p WHERE date_diff('day', prev, reportedDate) > 1
"""

CORRECTIONS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT country, reportedDate, confirmed, confirmed - new AS previous_confirmed, new
FROM s WHERE new < 0
"""

WEEKLY_NEW_CASES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT country, CAST(date_trunc('week', reportedDate) AS DATE) AS week_start,
       CAST(sum(new) AS BIGINT) AS new, count(*) AS days
FROM s GROUP BY 1, 2
"""

STATE_START_DATES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
t AS (SELECT country, state, reportedDate, CAST(sum(confirmed) AS BIGINT) AS confirmed
      FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL GROUP BY country, state, reportedDate)
SELECT country, state, min(reportedDate) AS start_date, max(reportedDate) AS last_date, count(*) AS days,
       arg_max(confirmed, reportedDate) AS last_confirmed
FROM t WHERE confirmed >= 5 GROUP BY country, state
"""

LATEST_FATALITY_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
t AS (SELECT country, reportedDate, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
             avg(caseFatalityRatio) AS reported_ratio_mean
      FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL GROUP BY country, reportedDate
      QUALIFY row_number() OVER (PARTITION BY country ORDER BY reportedDate DESC) = 1)
SELECT country, reportedDate, confirmed, deaths,
       CASE WHEN confirmed <> 0 THEN deaths * 100.0 / confirmed END AS fatality_pct, reported_ratio_mean
FROM t
"""

STATE_WEEKLY_NEW_CASES_SQL = f"""
WITH c AS ({CLEAN_REPORTS_SQL}),
t AS (SELECT country, state, reportedDate, CAST(sum(confirmed) AS BIGINT) AS confirmed
      FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL GROUP BY country, state, reportedDate),
k AS (SELECT * FROM t WHERE confirmed >= 5),
s AS (SELECT country, state, reportedDate,
             confirmed - coalesce(lag(confirmed) OVER (PARTITION BY country, state ORDER BY reportedDate), 0) AS new
      FROM k)
SELECT country, state, CAST(date_trunc('week', reportedDate) AS DATE) AS week_start,
       CAST(sum(new) AS BIGINT) AS new, count(*) AS days
FROM s GROUP BY 1, 2, 3
"""

LATEST_COUNTRY_TOTALS_SQL = f"""
WITH t AS ({SNAPSHOT_TOTALS_SQL})
SELECT country, reportedDate, confirmed, deaths, recovered, active
FROM t QUALIFY row_number() OVER (PARTITION BY country ORDER BY reportedDate DESC) = 1
"""
