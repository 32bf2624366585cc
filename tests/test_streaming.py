import datetime as dt
import os
import shutil
import tempfile

import pytest

from snapcast.operators.series import daily_series
from snapcast.schema import LINES_DDL
from snapcast.sources.report_lines import ingest_lines
from snapcast.streaming import ReportStore, start_report_stream
from snapcast.streaming.files import start_report_file_stream

H4 = (
    "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,"
    "Combined_Key,Incidence_Rate,Case-Fatality_Ratio"
)


def _t(day, hour=6):
    return dt.datetime(2020, 7, day, hour, 0)


def _file(path, arrived, rows):
    out = [(path, 1, H4, arrived)]
    out += [(path, i + 2, f",,{s},{c},2020-07-01 10:00:00,,,{n},0,0,{n},,,", arrived) for i, (s, c, n) in enumerate(rows)]
    return out


# Made-up file versions arriving in three landings: the second brings a late file for an old date
# and a revision of the first file; the third replays an older version, which must change nothing.
LANDINGS = [
    _file("m/07-01-2020.csv", _t(2), [("a", "Italy", 5), ("b", "Italy", 3)])
    + _file("m/07-02-2020.csv", _t(3), [("a", "Italy", 9)]),
    _file("m/07-01-2020.csv", _t(20), [("a", "Italy", 6), ("b", "Italy", 4)])
    + _file("m/06-30-2020.csv", _t(21), [("a", "Italy", 5)])
    + [("m/notes.txt", 1, "hello", _t(21))],
    _file("m/07-02-2020.csv", _t(1), [("a", "Italy", 1)]),
]


def _run(spark, landings, base, restart_after):
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "checkpoint")
    store = ReportStore(os.path.join(base, "store"), keep_series=True)
    for group in (landings[:restart_after], landings[restart_after:]):
        for rows in group:
            n = landings.index(rows)
            spark.createDataFrame(rows, LINES_DDL).coalesce(1).write.parquet(os.path.join(landing, f"{n:03d}"))
        stream = spark.readStream.schema(LINES_DDL).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
        start_report_stream(stream, store, checkpoint).awaitTermination()
    return store


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_equals_batch_and_survives_restart(spark):
    all_lines = spark.createDataFrame([r for rows in LANDINGS for r in rows], LINES_DDL)
    expected = _sorted(ingest_lines(all_lines))
    for restart_after in (1, 2):
        store = _run(spark, LANDINGS, tempfile.mkdtemp(prefix="snapcast-stream-"), restart_after)
        assert _sorted(store.current_rows(spark)) == expected
    series = {(r.reportedDate, r.confirmed, r.new) for r in store.current_series(spark).collect()}
    assert series == {
        (dt.date(2020, 6, 30), 5, 5),
        (dt.date(2020, 7, 1), 10, 5),
        (dt.date(2020, 7, 2), 9, -1),
    }
    assert _sorted(store.current_series(spark)) == _sorted(daily_series(store.current_clean_rows(spark)))
    assert _sorted(store.published_series(spark)) == _sorted(store.current_series(spark))
    totals = {(r.reportedDate, r.confirmed, r.reports) for r in store.current_totals(spark).collect()}
    assert (dt.date(2020, 7, 1), 10, 2) in totals


def test_replayed_batch_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="snapcast-replay-")
    store = ReportStore(os.path.join(base, "store"))
    batch = spark.createDataFrame(LANDINGS[0], LINES_DDL)
    store.apply_batch(batch, 0)
    once = _sorted(store.current_rows(spark))
    store.apply_batch(batch, 0)
    assert _sorted(store.current_rows(spark)) == once


def test_compaction_keeps_the_current_state(spark):
    base = tempfile.mkdtemp(prefix="snapcast-compact-")
    store = ReportStore(os.path.join(base, "store"))
    for i, rows in enumerate(LANDINGS[:2]):
        store.apply_batch(spark.createDataFrame(rows, LINES_DDL), i)
    before = (_sorted(store.current_rows(spark)), _sorted(store.current_series(spark)), _sorted(store.current_totals(spark)))
    assert store.compact(spark) == 1
    after = (_sorted(store.current_rows(spark)), _sorted(store.current_series(spark)), _sorted(store.current_totals(spark)))
    assert after == before
    store.apply_batch(spark.createDataFrame(LANDINGS[2], LINES_DDL), 2)
    all_lines = spark.createDataFrame([r for rows in LANDINGS for r in rows], LINES_DDL)
    assert _sorted(store.current_rows(spark)) == _sorted(ingest_lines(all_lines))


def _deliver(folder, path, *cases):
    """A made-up report file of one delivery."""
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    rows = [f",,s{k},Italy,2020-07-01 10:00:00,,,{n},0,0,{n},,," for k, n in enumerate(cases)]
    with open(f"{folder}/{path}", "w") as file:
        file.write("\n".join([H4, *rows]) + "\n")


def _cases(store, spark):
    return sorted(r.confirmed for r in store.current_rows(spark).collect())


def test_a_new_delivery_replaces_the_file_it_revises(spark, tmp_path):
    folder, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = ReportStore(str(tmp_path / "store"))
    run = lambda checkpoint: start_report_file_stream(spark, folder, store, checkpoint).awaitTermination()
    _deliver(folder, "d1/a/07-01-2020.csv", 5)
    _deliver(folder, "d1/b/07-01-2020.csv", 1)
    run(checkpoint)
    assert _cases(store, spark) == [1, 5]
    _deliver(folder, "d2/a/07-01-2020.csv", 8)
    # a delivery may bring a file again as it was, with its old time
    _deliver(folder, "d2/b/07-01-2020.csv", 1)
    shutil.copystat(f"{folder}/d1/b/07-01-2020.csv", f"{folder}/d2/b/07-01-2020.csv")
    run(checkpoint)
    assert _cases(store, spark) == [1, 8]
    store.compact(spark)

    # a new checkpoint reads everything again, and what comes later still counts
    run(str(tmp_path / "another"))
    assert _cases(store, spark) == [1, 8]
    _deliver(folder, "d3/a/07-02-2020.csv", 9)
    run(str(tmp_path / "another"))
    assert _cases(store, spark) == [1, 8, 9]
    with pytest.raises(ValueError):
        ReportStore(str(tmp_path / "other store")).first_batch(spark, checkpoint)


@pytest.mark.parametrize("log", ["rows", "contrib", "countries", "versions"])
def test_a_batch_stopped_after_any_write_is_repeated_whole(spark, tmp_path, monkeypatch, log):
    store = ReportStore(str(tmp_path / "store"))
    store.apply_batch(spark.createDataFrame(LANDINGS[0], LINES_DDL), 0)
    before, plain = _sorted(store.current_rows(spark)), ReportStore._path

    def stop(self, name, batch_id=None):
        if name == log and batch_id == 1:
            raise KeyboardInterrupt
        return plain(self, name, batch_id)

    monkeypatch.setattr(ReportStore, "_path", stop)
    with pytest.raises(KeyboardInterrupt):
        store.apply_batch(spark.createDataFrame(LANDINGS[1], LINES_DDL), 1)
    monkeypatch.undo()
    assert _sorted(store.current_rows(spark)) == before
    store.apply_batch(spark.createDataFrame(LANDINGS[1], LINES_DDL), 1)
    assert _sorted(store.current_rows(spark)) == _sorted(ingest_lines(spark.createDataFrame(LANDINGS[0] + LANDINGS[1], LINES_DDL)))


def _plain_files(folder):
    return [os.path.join(at, x) for at, _, names in os.walk(folder) for x in names if x.endswith(".parquet")]


def test_a_batch_recomputes_the_series_of_its_countries_only(spark, tmp_path):
    store = ReportStore(str(tmp_path / "store"), keep_series=True)
    apply = lambda rows, n: store.apply_batch(spark.createDataFrame(rows, LINES_DDL), n)
    series = lambda: {(r.country, r.reportedDate.day, r.confirmed, r.day, r.new) for r in store.published_series(spark).collect()}
    apply(_file("m/07-02-2020.csv", _t(3), [("a", "Italy", 9), ("a", "Spain", 7)]) + _file("m/07-03-2020.csv", _t(4), [("a", "France", 6)]), 0)
    assert series() == {("Italy", 2, 9, 1, 9), ("Spain", 2, 7, 1, 7), ("France", 3, 6, 1, 6)}

    # What France has contributed is overwritten with made-up bytes that no reader accepts.
    share = spark.sql("select cast(pmod(crc32('France'), 64) as int)").first()[0]
    shares = {spark.sql(f"select cast(pmod(crc32('{c}'), 64) as int)").first()[0] for c in ("Italy", "Spain")}
    assert share not in shares
    spoiled = _plain_files(tmp_path / "store" / "contrib" / "batch_id=0" / f"share={share}")
    kept = {path: open(path, "rb").read() for path in spoiled}
    for path in spoiled:
        os.remove(f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc")
        with open(path, "wb") as file:
            file.write(b"unreadable" * 10)

    # A late file moves Italy's later day; a revision takes Spain out of the only file it was in.
    apply(_file("m/07-01-2020.csv", _t(5), [("a", "Italy", 5)]), 1)
    assert series() == {("Italy", 1, 5, 1, 5), ("Italy", 2, 9, 2, 4), ("Spain", 2, 7, 1, 7), ("France", 3, 6, 1, 6)}
    apply(_file("m/07-02-2020.csv", _t(6), [("a", "Italy", 8)]), 2)
    expected = {("Italy", 1, 5, 1, 5), ("Italy", 2, 8, 2, 3), ("France", 3, 6, 1, 6)}
    assert spoiled and series() == expected

    for path, data in kept.items():
        with open(path, "wb") as file:
            file.write(data)
    assert _sorted(store.published_series(spark)) == _sorted(store.current_series(spark))
    store.compact(spark)
    assert series() == expected
    apply([("m/notes.txt", 1, "hello", _t(7))], 3)
    assert series() == expected
    apply(_file("m/07-04-2020.csv", _t(7), [("a", "France", 8)]), 4)
    assert series() == expected | {("France", 4, 8, 2, 2)}


def test_series_left_out_for_a_while_are_written_whole_again(spark, tmp_path):
    keeping, plain = ReportStore(str(tmp_path / "store"), keep_series=True), ReportStore(str(tmp_path / "store"))
    for n, (store, rows) in enumerate(zip((keeping, plain, keeping), LANDINGS)):
        store.apply_batch(spark.createDataFrame(rows, LINES_DDL), n)
    assert _sorted(keeping.published_series(spark)) == _sorted(keeping.current_series(spark))


def test_a_batch_in_one_file_is_spread_over_the_cores(spark):
    base = tempfile.mkdtemp(prefix="snapcast-stream-")
    rows = [x for k in range(60) for x in _file(f"{k}/07-01-2020.csv", _t(2), [("a", "Italy", k)])]  # made up for the test
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        store = _run(spark, [rows], base, 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    cores = spark.sparkContext.defaultParallelism
    for log in ("rows", "versions"):
        parts = [x for x in os.listdir(os.path.join(base, "store", log, "batch_id=0")) if x.startswith("part-")]
        assert min(2, cores) <= len(parts) <= cores
    assert store.current_rows(spark).count() == 60
