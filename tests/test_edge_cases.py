import datetime as dt

from snapcast.functions.timestamps import file_date, parse_timestamp, utc_date
from snapcast.operators.chunks import with_chunk
from snapcast.operators.profiling import most_frequent
from snapcast.operators.series import daily_series, with_anchors


def test_timestamp_forms_all_read_into_2020(spark):
    texts = ["3/22/20 23:45", "1/22/2020 17:00", "2020-02-01T19:43:03", "2020-04-02 23:25:27", "12/31/20 0:05"]
    df = spark.createDataFrame([(t,) for t in texts + ["2020-02-30 10:00:00", "garbage", "", None]], "s string")
    got = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert got[:5] == [
        dt.datetime(2020, 3, 22, 23, 45),
        dt.datetime(2020, 1, 22, 17, 0),
        dt.datetime(2020, 2, 1, 19, 43, 3),
        dt.datetime(2020, 4, 2, 23, 25, 27),
        dt.datetime(2020, 12, 31, 0, 5),
    ]
    assert got[5:] == [None, None, None, None]


def test_parsing_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("3/22/20 23:45",)], "s string").select(parse_timestamp("s").alias("t"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select("t", utc_date("t").alias("d"), (df.t.cast("long")).alias("epoch")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.epoch == int(dt.datetime(2020, 3, 22, 23, 45, tzinfo=dt.timezone.utc).timestamp())
    assert row.d == dt.date(2020, 3, 22)


def test_file_dates(spark):
    names = ["01-22-2020.csv", "1-22-2020.csv", "02-30-2020.csv", "latest.csv", "README.md", "07-12-2020 (1).csv", "03-01-2021"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.d for r in df.select(file_date("n").alias("d")).collect()]
    assert got == [dt.date(2020, 1, 22), None, None, None, None, dt.date(2020, 7, 12), dt.date(2021, 3, 1)]


def test_anchors_can_be_turned_off_and_overlap_sparse_series(spark):
    rows = [("A", dt.date(2020, 3, 1), 5), ("A", dt.date(2021, 4, 4), 9)]
    df = spark.createDataFrame(
        [(c, d, d, v, None, None, None) for c, d, v in rows],
        "country string, reportedDate date, date date, confirmed int, deaths int, recovered int, active int",
    )
    series = daily_series(df)
    assert with_anchors(series, count=0).count() == 2
    anchored = with_anchors(series).collect()
    real = sorted(r.day for r in anchored if r.reportedDate is not None)
    anchors = sorted(r.day for r in anchored if r.reportedDate is None)
    assert real == [1, 400]
    # two series rows put the anchors at days 367-386, inside the span of this sparse series
    assert anchors == list(range(367, 387))


def test_ties_are_broken_by_value_with_null_first(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = [(r.value_rank, r.value, r.occurrences) for r in most_frequent(df, "v", 5).orderBy("value_rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 0)]


def test_chunks_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "check_id bigint")
    assert with_chunk(empty, "check_id", 10).count() == 0


def test_column_report_ranks_both_ways(spark):
    from snapcast.operators.profiling import column_report

    df = spark.createDataFrame([("a",), ("a",), ("a",), ("c",), ("b",), (None,), (None,)], "v string")
    got = {r.value: (r.occurrences, r.top_rank, r.bottom_rank, r.distinct_values) for r in column_report(df, ["v"], top=3, bottom=2).collect()}
    assert got == {
        "a": (3, 1, None, 4),
        "b": (1, 2, 2, 4),
        "c": (1, 3, None, 4),
        None: (0, None, 1, 4),
    }


def test_layout_lists_keep_duplicates_in_order(spark):
    from snapcast.operators.series import layout_lists

    d = dt.date(2020, 4, 1)
    rows = [("A", d, 4), ("A", d, 3), ("A", d, 4), ("A", d, 3), ("A", d, 3), ("B", d, 1), (None, d, 2), ("A", None, 1)]
    df = spark.createDataFrame(rows, "country string, reportedDate date, ingester int")
    got = {(r.country, r.reportedDate): r.ingesters for r in layout_lists(df).collect()}
    assert got == {("A", d): [3, 3, 3, 4, 4], ("B", d): [1]}


def test_custom_rule_from_its_value(spark):
    from pyspark.sql import functions as F

    from snapcast.operators.quality import Rule, enforce_rules, rejection_summary

    df = spark.createDataFrame([(1, 5.0), (2, -3.0), (3, None)], "id int, price double")
    positive = Rule.from_value("positive", F.when(F.col("price") > 0, F.col("price")).otherwise(F.lit(-1.0)))
    assert [r.id for r in enforce_rules(df, [positive]).collect()] == [1]
    assert [tuple(r) for r in rejection_summary(df, [positive]).collect()] == [(1, "positive", 3, 2, 1)]


def test_revision_changes_compare_first_and_latest(spark):
    from snapcast.operators.files import arrival_lag, revision_changes

    t1, t2, t3 = (dt.datetime(2020, 3, d, 6) for d in (2, 9, 20))
    # Made-up file versions: three versions of one file, one file that arrived once.
    lines = [
        ("m/03-01-2020.csv", 1, "h", t1), ("m/03-01-2020.csv", 2, "a", t1), ("m/03-01-2020.csv", 3, "b", t1),
        ("m/03-01-2020.csv", 1, "h", t2), ("m/03-01-2020.csv", 2, "x", t2),
        ("m/03-01-2020.csv", 1, "h", t3), ("m/03-01-2020.csv", 2, "a2", t3), ("m/03-01-2020.csv", 3, "b", t3),
        ("m/03-01-2020.csv", 4, "c", t3),
        ("m/03-02-2020.csv", 1, "h", t1),
    ]
    df = spark.createDataFrame(lines, "path string, line_no int, line string, arrived timestamp")
    got = [tuple(r) for r in revision_changes(df).collect()]
    assert got == [("m/03-01-2020.csv", 3, t1, t3, 2)]
    lags = {r.path: (r.versions, r.lag_days) for r in arrival_lag(df).collect()}
    assert lags == {"m/03-01-2020.csv": (3, 1), "m/03-02-2020.csv": (1, 0)}


def test_audits_on_small_cases(spark):
    from snapcast.operators.audit import alias_audit, duplicate_rows, report_lag_histogram

    d = dt.date(2020, 4, 2)
    rows = [
        ("Korea, South", None, dt.datetime(2020, 4, 1, 23, 0), d),
        ("Korea, South", None, dt.datetime(2020, 4, 1, 23, 0), d),
        ("Mainland China", "x", dt.datetime(2020, 4, 3, 1, 0), d),
        ("china", None, None, d),
        (None, None, dt.datetime(2020, 3, 20, 0, 0), d),
    ]
    df = spark.createDataFrame(rows, "country string, state string, lastUpdate timestamp, reportedDate date")
    dups = [tuple(r) for r in duplicate_rows(df).collect()]
    assert dups == [("Korea, South", None, dt.datetime(2020, 4, 1, 23, 0), d, 2)]
    lags = {r.lag_days: r.row_count for r in report_lag_histogram(df).collect()}
    assert lags == {1: 2, -1: 1, None: 1, 13: 1}
    audit = {r.raw_country: (r.clean_country, r.row_count) for r in alias_audit(df).collect()}
    assert audit == {"Korea, South": ("South Korea", 2), "Mainland China": ("China", 1)}


def test_weeks_start_on_monday_and_latest_totals(spark):
    from snapcast.operators.series import latest_totals, weekly_totals

    # 2021-03-07 is a Sunday, 2021-03-08 a Monday.
    series = spark.createDataFrame(
        [("A", dt.date(2021, 3, 7), 5), ("A", dt.date(2021, 3, 8), 2), ("A", dt.date(2021, 3, 14), -1)],
        "country string, reportedDate date, new bigint",
    )
    weeks = {r.week_start: (r.new, r.days) for r in weekly_totals(series).collect()}
    assert weeks == {dt.date(2021, 3, 1): (5, 1), dt.date(2021, 3, 8): (1, 2)}
    totals = spark.createDataFrame(
        [("A", dt.date(2021, 3, 7), 10, 1, None, 9), ("A", dt.date(2021, 3, 9), 12, 1, 2, None)],
        "country string, reportedDate date, confirmed bigint, deaths bigint, recovered bigint, active bigint",
    )
    assert [tuple(r) for r in latest_totals(totals).collect()] == [("A", dt.date(2021, 3, 9), 12, 1, 2, None)]


def test_measure_increments_and_gaps(spark):
    from snapcast.operators.series import daily_series, series_gaps

    # Made-up totals: deaths missing on the middle day; a two-day gap before the last day.
    rows = [
        ("A", dt.date(2021, 3, 1), 5, 1),
        ("A", dt.date(2021, 3, 2), 8, None),
        ("A", dt.date(2021, 3, 5), 9, 3),
    ]
    df = spark.createDataFrame(
        [(c, d, d, v, x, None, None) for c, d, v, x in rows],
        "country string, reportedDate date, date date, confirmed int, deaths int, recovered int, active int",
    )
    series = daily_series(df, increments=True)
    got = [(r.day, r.new, r.new_confirmed, r.new_deaths, r.new_recovered) for r in series.orderBy("reportedDate").collect()]
    assert got == [(1, 5, 5, 1, 0), (2, 3, 3, -1, 0), (5, 1, 1, 3, 0)]
    gaps = [tuple(r) for r in series_gaps(series).collect()]
    assert gaps == [("A", dt.date(2021, 3, 3), dt.date(2021, 3, 4), 2)]


def test_totals_of_all_null_values_are_null(spark):
    from snapcast.operators.series import snapshot_totals

    d = dt.date(2020, 4, 2)
    rows = [("A", d, d, None, 1), ("A", d, dt.date(2020, 4, 1), None, None), ("A", None, d, 5, 5), (None, d, d, 7, 7)]
    df = spark.createDataFrame(
        [(c, r, x, v, w, None, None) for c, r, x, v, w in rows],
        "country string, reportedDate date, date date, confirmed int, deaths int, recovered int, active int",
    )
    got = [tuple(r) for r in snapshot_totals(df).collect()]
    assert got == [("A", d, dt.date(2020, 4, 1), None, 1, None, None, 2)]


def test_duplicate_rows_hold_whole_rows_only_of_repeated_hashes(spark):
    from snapcast.operators.audit import duplicate_rows

    df = spark.createDataFrame([(0.0, None), (-0.0, None), (None, "a"), (None, "a"), (1.0, "a"), (float("nan"), "b"), (float("nan"), "b")], "x double, y string")
    dups = duplicate_rows(df)
    assert sorted(map(str, dups.select("x", "y", "copies").collect())) == ["Row(x=0.0, y=None, copies=2)", "Row(x=None, y='a', copies=2)", "Row(x=nan, y='b', copies=2)"]
    assert "LeftSemi" in dups._jdf.queryExecution().optimizedPlan().toString()
