import pytest

from snapcast.operators.cleaning import clean_reports
from snapcast.operators.profiling import column_cardinalities, least_frequent, most_frequent, table_profile, value_counts
from snapcast.plans import report_tables as plans
from tests.oracle import assert_matches

JOBS = [
    (plans.cleaned_table, plans.CLEANED_TABLE_SQL),
    (plans.country_alias_audit, plans.COUNTRY_ALIAS_AUDIT_SQL),
    (plans.repeated_reports, plans.REPEATED_REPORTS_SQL),
    (plans.lag_histogram, plans.LAG_HISTOGRAM_SQL),
    (plans.stale_reports, plans.STALE_REPORTS_SQL),
    (plans.layout_counts, plans.LAYOUT_COUNTS_SQL),
    (plans.value_frequencies, plans.VALUE_FREQUENCIES_SQL),
    (plans.top_values, plans.TOP_VALUES_SQL),
    (plans.bottom_values, plans.BOTTOM_VALUES_SQL),
    (plans.cardinalities, plans.CARDINALITIES_SQL),
    (plans.report_table_profile, plans.REPORT_TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_report_table_jobs_match_sql(spark, tables_dir, job, sql):
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def test_cleaning_cases(spark):
    rows = [
        (None, "Korea, South", None),
        (None, "Republic of Korea", "old"),
        ("North", "Mainland China", None),
        (None, "china", None),
        (None, None, None),
        (None, "Italy ", None),
    ]
    df = spark.createDataFrame(
        [(s, c, k, None) for s, c, k in rows], "state string, country string, combinedKey string, lastUpdate timestamp"
    )
    out = [(r.country, r.combinedKey) for r in clean_reports(df).collect()]
    assert out == [
        ("South Korea", "South Korea"),
        ("South Korea", "old"),
        ("China", "North, China"),
        ("china", "china"),
        (None, ""),
        ("Italy ", "Italy "),
    ]
    twice = clean_reports(clean_reports(df))
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, clean_reports(df).collect()), key=str)


def test_frequency_cases(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    counts = {r.value: r.occurrences for r in value_counts(df, "v").collect()}
    assert counts == {"a": 3, "b": 1, None: 0}
    counts = {r.value: r.occurrences for r in value_counts(df, "v", count_nulls=True).collect()}
    assert counts == {"a": 3, "b": 1, None: 2}
    assert column_cardinalities(df, ["v"]).first().distinct_values == 3
    assert [r.value for r in most_frequent(df, "v", 2).orderBy("value_rank").collect()] == ["a", "b"]
    assert [r.value for r in least_frequent(df, "v", 3).orderBy("value_rank").collect()] == [None, "b", "a"]


def test_table_profile(spark, medium_dir):
    prof = table_profile(spark.read.parquet(f"{medium_dir}/case_reports.parquet")).orderBy("ordinal").collect()
    assert [r.column_name for r in prof][:3] == ["fips", "admin", "state"]
    assert prof[4].type == "timestamp" and prof[15].type == "date"
    assert len({r.row_count for r in prof}) == 1
    assert prof[14].nulls == 0  # ingester is never NULL


def test_approximate_jobs_within_tolerance(spark, medium_dir):
    from pyspark.sql import functions as F

    from snapcast.plans import series as series_plans

    cleaned = plans.cleaned_table(spark, medium_dir).where("country IS NOT NULL")
    exact = {r.country: r.n for r in cleaned.groupBy("country").agg(F.count_distinct("combinedKey").alias("n")).collect()}
    approx = {r.country: r.locations for r in series_plans.distinct_locations(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[c] - exact[c]) <= 0.1 * exact[c] for c in exact)
    series = series_plans.country_series(spark, medium_dir).collect()
    quantiles = {r.country: r for r in series_plans.increment_quantiles(spark, medium_dir).collect()}
    for country, q in quantiles.items():
        values = sorted(r.new for r in series if r.country == country)
        m = len(values)
        assert q.days == m
        for p, got in ((0.5, q.p50), (0.9, q.p90)):
            target = max(1, -(-int(p * m * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m + 1
