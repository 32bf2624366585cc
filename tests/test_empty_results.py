"""Jobs over small checks tables: nothing rejected, no rows, and parties of unknown size."""

from snapcast.operators.profiling import column_cardinalities
from snapcast.plans import checks


def test_nothing_rejected_and_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2, 50.0)], "check_id bigint, guest int, price double")
    rows.write.parquet(f"{tmp_path}/one/restaurant_checks.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/none/restaurant_checks.parquet")
    assert checks.quarantine_checks(spark, f"{tmp_path}/one").count() == 0
    assert [tuple(r)[1:] for r in checks.export_id_ranges(spark, f"{tmp_path}/one").collect()] == [(1, 1, 1)]
    assert checks.export_id_ranges(spark, f"{tmp_path}/none").count() == 0
    assert column_cardinalities(rows.limit(0), ["guest"]).first().distinct_values == 0


def test_rule_report_sorts_unknown_party_sizes_last(spark, tmp_path):
    rows = [(1, None, 50.0), (2, 2, 95.0), (3, 2, 30.0), (4, 2, 10.0), (5, 1, 5.0)]
    spark.createDataFrame(rows, "check_id bigint, guest int, price double").write.parquet(f"{tmp_path}/restaurant_checks.parquet")
    got = [tuple(r) for r in checks.rule_report_in_sql(spark, str(tmp_path)).collect()]
    kept = checks.kept_checks(spark, str(tmp_path)).count()
    assert got[:2] == [(1, 1, 0, 0, None), (2, 3, 2, 1, 30.0)] and got[2][0] is None and sum(r[3] for r in got) == kept
