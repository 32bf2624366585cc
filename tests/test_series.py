import datetime as dt

import pytest

from snapcast.operators.series import daily_series, with_anchors
from snapcast.plans import series as plans
from tests.oracle import assert_matches

SERIES_JOBS = [
    (plans.country_series, plans.COUNTRY_SERIES_SQL),
    (plans.country_totals, plans.COUNTRY_TOTALS_SQL),
    (plans.italy_series, plans.ITALY_SERIES_SQL),
    (plans.state_totals, plans.STATE_TOTALS_SQL),
    (plans.measure_increments, plans.MEASURE_INCREMENTS_SQL),
    (plans.anchored_series, plans.ANCHORED_SERIES_SQL),
    (plans.start_dates, plans.START_DATES_SQL),
    (plans.layout_lists, plans.LAYOUT_LISTS_SQL),
    (plans.location_series, plans.LOCATION_SERIES_SQL),
    (plans.location_start_dates, plans.LOCATION_START_DATES_SQL),
    (plans.gaps, plans.GAPS_SQL),
    (plans.corrections, plans.CORRECTIONS_SQL),
    (plans.weekly_new_cases, plans.WEEKLY_NEW_CASES_SQL),
    (plans.latest_country_totals, plans.LATEST_COUNTRY_TOTALS_SQL),
    (plans.state_weekly_new_cases, plans.STATE_WEEKLY_NEW_CASES_SQL),
    (plans.latest_fatality, plans.LATEST_FATALITY_SQL),
    (plans.state_start_dates, plans.STATE_START_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", SERIES_JOBS, ids=[j.__name__ for j, _ in SERIES_JOBS])
def test_series_jobs_match_sql(spark, tables_dir, job, sql):
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def _d(day):
    return dt.date(2021, 3, day)


def test_series_edge_cases(spark):
    # Invented rows: (country, state, day of March 2021, confirmed).
    rows = [
        ("A", "n", 1, 2), ("A", "s", 1, 2), ("A", "n", 2, 3), ("A", "s", 2, 2), ("A", "n", 3, 4), ("A", "s", 3, None),
        ("A", "n", 4, 9), ("A", "s", 4, 3), ("A", "n", 7, 10), ("B", "n", 3, 7), ("B", "n", 4, None), ("C", "n", 1, 1),
    ]
    df = spark.createDataFrame(
        [(c, s, _d(d), _d(d), v, None, None, None) for c, s, d, v in rows],
        "country string, state string, reportedDate date, date date, confirmed int, deaths int, recovered int, active int",
    )
    out = daily_series(df)
    got = {(r.country, r.reportedDate): (r.confirmed, r.day, r.new) for r in out.collect()}
    assert ("A", _d(3)) not in got  # a dip below the threshold is removed before the lag
    assert got[("A", _d(2))] == (5, 1, 5)
    assert got[("A", _d(4))] == (12, 3, 7)
    assert got[("A", _d(7))] == (10, 6, -2)
    assert got[("B", _d(3))] == (7, 1, 7)
    assert not any(k[0] == "C" for k in got)
    anchored = with_anchors(out).where("reportedDate IS NULL AND country = 'A'").orderBy("day").collect()
    assert [r.day for r in anchored] == list(range(368, 388))
    assert all(r.new == 0 and r.confirmed == 0 and r.date is None for r in anchored)


def test_increments_sum_to_last_total(spark, medium_dir):
    series = plans.country_series(spark, medium_dir)
    sums = {r.country: r.s for r in series.groupBy("country").agg({"new": "sum"}).withColumnRenamed("sum(new)", "s").collect()}
    last = {r.country: r.last_confirmed for r in plans.start_dates(spark, medium_dir).collect()}
    assert sums == last


def test_anchors_come_from_a_single_pass_over_the_reports(spark, small_dir):
    plan = plans.anchored_series(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
