"""Incidence, situation, quality gate, archive and penalty search: against SQL and on small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapcast.models.regression import lasso_1d, lasso_search
from snapcast.operators.audit import COPIES_IN_BLOCK, judged_reports
from snapcast.operators.incidence import checked_rates, weekly_incidence
from snapcast.operators.series import situation
from snapcast.plans import checks, incidence, report_files, report_tables
from tests.oracle import assert_matches

JOBS = [
    (incidence.seven_day_incidence, incidence.SEVEN_DAY_INCIDENCE_SQL),
    (incidence.incidence_rate_check, incidence.INCIDENCE_RATE_CHECK_SQL),
    (report_files.country_situation, report_files.COUNTRY_SITUATION_SQL),
    (report_files.report_archive, report_files.REPORT_ARCHIVE_SQL),
    (report_tables.quarantined_reports, report_tables.QUARANTINED_REPORTS_SQL),
    (checks.lasso_penalty_search, checks.LASSO_PENALTY_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, tables_dir, job, sql):
    assert_matches(job(spark, tables_dir), tables_dir, sql)


def day(n):
    return dt.date(2020, 3, 1) + dt.timedelta(n)


def test_incidence_cases(spark):
    fields = "fips int, combinedKey string, latitude double, longitude double"
    places = [(1, "a", 0.0, 0.0, 1000), (1, "b", None, None, 1000), (None, "x", None, 2.0, 500), (None, "y", 1.0, 1.0, 5),
              (None, "y", 1.0, 1.0, 6), (None, "y", 1.0, 1.0, None)]
    places = spark.createDataFrame(places, f"{fields}, population bigint")
    rows = [(1, "a", 5.0, 5.0, day(0), 10, 1000.0), (1, "c", 5.0, 5.0, day(6), 15, None), (1, "a", 5.0, 5.0, day(8), 40, 5000.0),
            (1, "a", 5.0, 5.0, day(8), 40, 5000.0), (None, "x", None, 2.0, day(0), 5, 1000.0), (None, "y", 1.0, 1.0, day(0), 5, 1.0)]
    reports = spark.createDataFrame(rows, f"{fields}, reportedDate date, confirmed int, incidenceRate double")
    weekly = {(r.fips, r.combinedKey, r.reportedDate): (r.weekly_cases, r.incidence_7) for r in weekly_incidence(reports, places).collect()}
    assert weekly == {(1, None, day(0)): (None, None), (1, None, day(6)): (None, None), (1, None, day(8)): (30, 3000.0),
                      (None, "x", day(0)): (None, None), (None, "y", day(0)): (None, None)}
    rates = sorted((r.combinedKey, r.confirmed, r.expected_rate, r.disagrees) for r in checked_rates(reports, places).collect())
    assert rates == [("a", 10, 1000.0, False), ("a", 40, 4000.0, True), ("a", 40, 4000.0, True), ("c", 15, 1500.0, None),
                     ("x", 5, 1000.0, False), ("y", 5, None, None)]


def test_situation_cases(spark):
    rows = [("A", day(0), 10, 0, 10), ("A", day(7), 10, 1, 0), ("A", day(13), 20, 2, 10), ("B", day(3), 6, None, 6)]
    series = spark.createDataFrame(rows, "country string, reportedDate date, confirmed bigint, deaths bigint, new bigint")
    found = {r.country: tuple(r)[1:] for r in situation(series).collect()}
    assert found == {"A": (day(13), 20, 2, 10, 10, 0.0, day(0), 10), "B": (day(3), 6, None, 6, 0, None, day(3), 6)}


def test_gate_counts_every_copy(spark):
    copies = 2 * COPIES_IN_BLOCK + 3
    same = spark.range(copies).select(F.lit("A").alias("country"), *(F.lit(1).alias(c) for c in ("confirmed", "deaths", "recovered")))
    same = same.withColumn("recovered", F.lit(None).cast("int"))
    odd = [(None, 1, 5, 5), (None, 1, 5, 5), ("B", 3, 2, 2), ("B", None, 2, 2), ("B", 4, 2, 2)]
    odd = spark.createDataFrame(odd, "country string, confirmed int, deaths int, recovered int")
    judged = judged_reports(same.unionByName(odd))
    assert {r.reason: r["count"] for r in judged.groupBy("reason").count().collect()} == {
        None: 3, "no country": 2, "counts": 1, "repeated": copies - 1}
    again = judged_reports(judged.where("reason is null").drop("reason"))
    assert again.where("reason is not null").isEmpty()


def test_penalty_search_cases(spark):
    points = spark.createDataFrame([(k, float(k % 7), 3.0 * (k % 7) + k % 3) for k in range(40)], "id int, x double, y double")
    found = {r.penalty: r for r in lasso_search(points, "x", "y", F.col("id") % 5, (0, 1, 100, 200), 40).collect()}
    fit = lasso_1d(points, "x", "y", reg_param=1)
    assert found[1.0].slope == pytest.approx(fit.slope) and found[1.0].intercept == pytest.approx(fit.intercept)
    assert [p for p, r in found.items() if r.chosen] == [0.0]
    flat = lasso_search(points.withColumn("x", F.lit(1.0)), "x", "y", F.col("id") % 5, (0, 1), 40).collect()
    assert [(r.slope, r.chosen) for r in flat] == [(0.0, False), (0.0, True)]
    empty = lasso_search(points.where("id < 0"), "x", "y", F.col("id") % 5, (0, 1), 40).collect()
    assert [tuple(r)[1:] for r in empty] == [(None, None, None, None, False)] * 2
