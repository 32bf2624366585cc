import datetime as dt
import os

import pytest

from snapcast.operators.cleaning import clean_reports
from snapcast.operators.series import daily_series
from snapcast.plans import report_files as plans
from snapcast.schema import CLEAN_COLUMNS, INGESTED_COLUMNS
from snapcast.sources.report_lines import ingest_lines, skipped_files
from tests import brute
from tests.oracle import assert_matches, normalise

SQL_JOBS = [
    (plans.csv_headers, plans.CSV_HEADERS_SQL),
    (plans.skipped_report_files, plans.SKIPPED_FILES_SQL),
    (plans.report_dates, plans.REPORT_DATES_SQL),
    (plans.records_per_file, plans.RECORDS_PER_FILE_SQL),
    (plans.arrival_lag, plans.ARRIVAL_LAG_SQL),
    (plans.revision_changes, plans.REVISION_CHANGES_SQL),
    (plans.ingested_reports, plans.INGESTED_SQL),
    (plans.clean_table, plans.CLEAN_TABLE_FROM_LINES_SQL),
    (plans.country_series_from_files, plans.SERIES_FROM_LINES_SQL),
    (plans.merged_revisions, plans.CLEAN_TABLE_FROM_LINES_SQL),
    (plans.column_profile_from_files, plans.PROFILE_FROM_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_file_jobs_match_sql(spark, tables_dir, job, sql):
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _lines(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "report_lines.parquet"))


def _brute_rows(spark, tables_dir):
    rows = _lines(spark, tables_dir).collect()
    return brute.ingest([(r.path, r.line_no, r.line, r.arrived) for r in rows])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = normalise([tuple(r) for r in ingest_lines(_lines(spark, tables_dir)).collect()])
    want = normalise(_brute_rows(spark, tables_dir))
    assert len(got) == len(want)
    assert got == want


def test_ingest_parses_values(spark, medium_dir):
    df = plans.ingested_reports(spark, medium_dir)
    assert df.columns == INGESTED_COLUMNS
    rows = df.collect()
    # Every layout parses its timestamps; none fall outside the report span.
    stamps = [r.lastUpdate for r in rows if r.lastUpdate is not None]
    assert stamps and min(stamps).year >= 2019 and max(stamps).year <= 2021
    assert {2, 3, 4} <= {r.ingester for r in rows} <= {1, 2, 3, 4}
    assert sum(r.lastUpdate is None for r in rows) < 0.01 * len(rows)


def test_counts_add_up(spark, medium_dir):
    records = plans.records_per_file(spark, medium_dir)
    total = records.groupBy().sum("records").first()[0]
    assert total == plans.ingested_reports(spark, medium_dir).count()
    skipped = {r.path for r in plans.skipped_report_files(spark, medium_dir).collect()}
    ingested = {r.path for r in records.collect()}
    all_paths = {r.path for r in _lines(spark, medium_dir).select("path").distinct().collect()}
    assert skipped | ingested == all_paths and not skipped & ingested


def test_odd_files(spark):
    # Made-up file versions covering the odd cases the ingest must handle.
    t1 = dt.datetime(2020, 3, 23, 6, 0)
    t2 = dt.datetime(2020, 4, 20, 6, 0)
    h3 = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"
    h1 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
    lines = [
        ("m/03-22-2020.csv", 1, "\ufeff" + h3 + "\r", t1),
        ("m/03-22-2020.csv", 2, '1,"Ad, min",S,Italy ,3/22/20 23:45,1.5,2.5,10,1,0,9,\r', t1),
        ("m/03-22-2020.csv", 1, h3, t2),  # a later revision replaces the first version
        ("m/03-22-2020.csv", 2, ",,S,Italy,3/22/20 23:45,,,12,x,,,", t2),
        ("m/01-22-2020.CSV", 1, h1, t1),
        ("m/01-22-2020.CSV", 2, ",Mainland China,1/22/2020 17:00,1,,", t1),
        ("m/01-23-2020.csv", 1, h1, t1),  # header only
        ("m/01-24-2020.csv", 0, "", t1),  # no content
        ("m/01-25-2020_extra.csv", 1, "a,b", t1),
        ("m/README.md", 1, h1, t1),
        ("m/latest.csv", 1, h1, t1),
        ("m/latest.csv", 2, "A,B,2020-04-02 23:25:27,5,0,0", t1),
    ]
    df = spark.createDataFrame(lines, "path string, line_no int, line string, arrived timestamp")
    rows = {r.country: r for r in ingest_lines(df).collect()}
    assert set(rows) == {"Italy", "Mainland China", "B"}
    it = rows["Italy"]
    assert (it.confirmed, it.deaths, it.latitude, it.ingester) == (12, None, None, 3)
    assert it.reportedDate == dt.date(2020, 3, 22) and it.lastUpdate == dt.datetime(2020, 3, 22, 23, 45)
    cn = rows["Mainland China"]
    assert cn.lastUpdate == dt.datetime(2020, 1, 22, 17, 0) and cn.deaths is None and cn.ingester == 1
    assert rows["B"].reportedDate is None and rows["B"].lastUpdate == dt.datetime(2020, 4, 2, 23, 25, 27)
    reasons = {r.path: r.reason for r in skipped_files(df).collect()}
    assert reasons == {
        "m/01-24-2020.csv": "empty",
        "m/01-25-2020_extra.csv": "unknown header",
        "m/README.md": "not csv",
    }


def test_clean_table_job_equals_composed_steps(spark, medium_dir):
    job = plans.clean_table(spark, medium_dir)
    direct = clean_reports(ingest_lines(_lines(spark, medium_dir))).select(*CLEAN_COLUMNS)
    assert normalise(job.collect()) == normalise(direct.collect())
    series = plans.country_series_from_files(spark, medium_dir)
    assert normalise(series.collect()) == normalise(daily_series(direct).collect())


def test_merge_equals_full_build(spark, medium_dir):
    merged = plans.merged_revisions(spark, medium_dir)
    full = clean_reports(ingest_lines(_lines(spark, medium_dir))).select(*CLEAN_COLUMNS)
    assert normalise(merged.collect()) == normalise(full.collect())


def test_profile_job(spark, medium_dir):
    prof = plans.column_profile_from_files(spark, medium_dir).collect()
    for col in ("state", "country"):
        part = [r for r in prof if r.column_name == col]
        assert len({r.distinct_values for r in part}) == 1 and part[0].distinct_values == len(part)
        tops = sorted((r.top_rank, r.value) for r in part if r.top_rank is not None)
        assert [t for t, _ in tops] == list(range(1, min(20, len(part)) + 1))
        bottoms = [r for r in part if r.bottom_rank is not None]
        assert len(bottoms) == min(5, len(part))
        assert all(r.occurrences == 0 for r in part if r.value is None)
