"""DuckDB statements shared by the report-table jobs: the cleaned report table and its series."""

from snapcast.schema import LAYOUTS, REPORT_FIELDS


def as_utc_wall_clock(sql: str, *columns: str) -> str:
    """Wrap a statement so the named time-zone-aware timestamp columns come out as UTC wall-clock
    timestamps, the form Spark returns them in under a UTC session."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"

# The cleaned report table: country aliases folded, then any country containing 'China' becomes
# 'China'; a NULL location key built from state and cleaned country; the UTC date of lastUpdate.
_CLEAN_TEMPLATE = """
SELECT fips, admin, state, cc AS country, lastUpdate, latitude, longitude,
       confirmed, deaths, recovered, active,
       coalesce(combinedKey, concat_ws(', ', state, cc)) AS combinedKey,
       incidenceRate, caseFatalityRatio, ingester, reportedDate,
       CAST(timezone('UTC', lastUpdate) AS DATE) AS date
FROM (
  SELECT *, CASE WHEN strpos(k, 'China') > 0 THEN 'China' ELSE k END AS cc
  FROM (
    SELECT *, CASE WHEN country IN ('Republic of Korea', 'Korea, South') THEN 'South Korea' ELSE country END AS k
    FROM {source}
  )
)
"""

CLEAN_REPORTS_SQL = _CLEAN_TEMPLATE.format(source="case_reports")

# Per-country, per-report-date totals of a cleaned table.
_TOTALS_TEMPLATE = """
WITH c AS ({clean})
SELECT country, reportedDate, min(date) AS date,
       CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(recovered) AS BIGINT) AS recovered, CAST(sum(active) AS BIGINT) AS active,
       count(*) AS reports
FROM c WHERE country IS NOT NULL AND reportedDate IS NOT NULL
GROUP BY country, reportedDate
"""

SNAPSHOT_TOTALS_SQL = _TOTALS_TEMPLATE.format(clean=CLEAN_REPORTS_SQL)

# Every country's daily new-case series from its first report date with at least five cases.
_SERIES_TEMPLATE = """
WITH t AS ({totals}), k AS (SELECT * FROM t WHERE confirmed >= 5)
SELECT country, reportedDate, date, confirmed, deaths, recovered, active,
       CAST(date_diff('day', min(reportedDate) OVER (PARTITION BY country), reportedDate) + 1 AS INTEGER) AS day,
       confirmed - coalesce(lag(confirmed) OVER (PARTITION BY country ORDER BY reportedDate), 0) AS new
FROM k
"""

DAILY_SERIES_SQL = _SERIES_TEMPLATE.format(totals=SNAPSHOT_TOTALS_SQL)

# Raw report lines read into the typed report table: the latest version of each path, CSV names
# with a known header (less one byte-order mark and one trailing carriage return), each later
# line split into CSV fields and bound by position to its layout; numbers and timestamps that do
# not parse are NULL; the report date comes from the file name.
_LAYOUT_CASE = " ".join(f"WHEN header = '{lay.header}' THEN {lay.number}" for lay in LAYOUTS)


def _bound_field(name: str, sql_type: str) -> str:
    branches = " ".join(
        f"WHEN {lay.number} THEN f[{lay.columns.index(name) + 1}]" for lay in LAYOUTS if name in lay.columns
    )
    text = f"(CASE ingester {branches} END)"
    if sql_type == "int":
        return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({text}) AS INTEGER) END"
    if sql_type == "double":
        return f"TRY_CAST({text} AS DOUBLE)"
    if sql_type == "timestamp":
        formats = "['%m/%d/%y %H:%M', '%m/%d/%Y %H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S']"
        return f"timezone('UTC', try_strptime({text}, {formats}))"
    return text


INGESTED_REPORTS_SQL = f"""
WITH v AS (
  SELECT path, arrived, regexp_extract(path, '([^/]*)$', 1) AS name,
         regexp_replace(CASE WHEN starts_with(first_line, chr(65279)) THEN substr(first_line, 2) ELSE first_line END,
                        '\\r$', '') AS header
  FROM (SELECT path, arrived, max(CASE WHEN line_no = 1 THEN line END) AS first_line
        FROM report_lines GROUP BY path, arrived)
  QUALIFY arrived = max(arrived) OVER (PARTITION BY path)
),
k AS (
  SELECT path, arrived, name, CAST(CASE {_LAYOUT_CASE} END AS INTEGER) AS ingester
  FROM v WHERE lower(name) LIKE '%.csv'
),
l AS (
  SELECT k.ingester, k.name,
         list_transform(
           regexp_extract_all(regexp_replace(r.line, '\\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')
         ) AS f
  FROM report_lines r JOIN k ON r.path = k.path AND r.arrived = k.arrived
  WHERE k.ingester IS NOT NULL AND r.line_no > 1
)
SELECT {", ".join(f"{_bound_field(n, t)} AS {n}" for n, t in REPORT_FIELDS)},
       ingester,
       CASE WHEN length(name) >= 10 THEN try_strptime(substr(name, 1, 10), '%m-%d-%Y')::DATE END AS reportedDate
FROM l
"""

# The cleaned report table built from the raw lines, its totals and its daily series.
CLEAN_TABLE_SQL = _CLEAN_TEMPLATE.format(source=f"({INGESTED_REPORTS_SQL})")
CLEAN_TABLE_TOTALS_SQL = _TOTALS_TEMPLATE.format(clean=CLEAN_TABLE_SQL)
CLEAN_TABLE_SERIES_SQL = _SERIES_TEMPLATE.format(totals=CLEAN_TABLE_TOTALS_SQL)
