import os

import pytest
from pyspark.sql import functions as F

from snapcast.models.regression import assemble
from snapcast.operators.cleaning import clean_reports
from snapcast.plans import series as series_plans
from snapcast.schema import INGESTED_COLUMNS, LINES_DDL
from snapcast.sources.report_lines import SkippedFilesError, ingest_lines
from tests.oracle import normalise


def _lines(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "report_lines.parquet"))


def test_strict_ingest_raises_on_skipped_files(spark, medium_dir):
    with pytest.raises(SkippedFilesError):
        ingest_lines(_lines(spark, medium_dir), strict=True)


def test_no_lines_give_an_empty_typed_table(spark):
    out = ingest_lines(spark.createDataFrame([], LINES_DDL))
    assert out.columns == INGESTED_COLUMNS and out.count() == 0
    assert dict(out.dtypes)["lastUpdate"] == "timestamp" and dict(out.dtypes)["reportedDate"] == "date"


def test_partitioning_and_order_change_nothing(spark, medium_dir):
    lines = _lines(spark, medium_dir)
    shuffled = lines.repartition(13).orderBy(F.rand(seed=5))
    assert normalise(ingest_lines(shuffled).collect()) == normalise(ingest_lines(lines).collect())


def test_cleaning_keeps_every_row(spark, medium_dir):
    reports = spark.read.parquet(os.path.join(medium_dir, "case_reports.parquet"))
    assert clean_reports(reports).count() == reports.count()


def test_null_feature_raises(spark):
    df = spark.createDataFrame([(None, 5.0)], "guest int, price double")
    with pytest.raises(Exception):
        assemble(df, ["guest"], "price").collect()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_window_is_partitioned_by_entity(spark, medium_dir):
    df = series_plans.country_series(spark, medium_dir)
    df.collect()
    plan = _physical(df)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(country" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_rule_plans_stay_on_the_jvm(spark, medium_dir):
    from snapcast.plans import checks

    for job in (checks.kept_checks, checks.rejection_summary, checks.minimum_rule_values):
        df = job(spark, medium_dir)
        plan = _physical(df)
        assert "Python" not in plan, job.__name__


def test_hot_country_is_summed_before_the_shuffle(spark):
    import datetime as dt

    # Made-up rows: one country holds a third of all rows, spread over many tasks.
    rows = []
    for i in range(3000):
        country = "Hot" if i % 3 == 0 else f"C{i % 50}"
        day = dt.date(2020, 3, 1) + dt.timedelta(days=i % 30)
        rows.append((country, f"s{i % 7}", day, day, 1 + i % 4, 0, 0, 0))
    df = spark.createDataFrame(
        rows, "country string, state string, reportedDate date, date date, confirmed int, deaths int, recovered int, active int"
    ).repartition(24)
    from snapcast.operators.series import daily_series

    out = daily_series(df)
    hot = {r.reportedDate: r.confirmed for r in out.where("country = 'Hot'").collect()}
    expected = {}
    for c, _, d, _, v, *_ in rows:
        if c == "Hot":
            expected[d] = expected.get(d, 0) + v
    assert hot == {d: v for d, v in expected.items() if v >= 5}
    plan = _physical(out)
    assert "partial_sum" in plan


def test_ingest_without_broadcast_gives_the_same_rows(spark, medium_dir):
    lines = _lines(spark, medium_dir)
    expected = normalise(ingest_lines(lines).collect())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = ingest_lines(lines)
        got = normalise(df.collect())
        plan = _physical(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == expected
