"""Cumulative snapshots to daily series.

Report rows carry cumulative counts per location. The series operators total them per entity and
report date, keep the dates on which the entity reached a threshold, number the days from the
first kept date and difference consecutive kept totals into daily increments.

Plan shape: one aggregate with map-side combining (so a hot entity such as a large country is
summed in every task before the shuffle), then one window partitioned by the entity. The window
sees one row per entity and report date, which the fixed date span bounds, so no window
partition grows with the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcast.schema import MEASURES


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def snapshot_totals(
    df: DataFrame,
    keys: Sequence[str] | str = ("country",),
    date_col: str = "reportedDate",
    measures: Sequence[str] = MEASURES,
    first_date_col: str | None = "date",
    with_reports: bool = True,
    drop_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Sum the measures per key and report date.

    Rows whose report date (or any column of ``drop_null_keys``, by default all keys) is NULL are
    left out. A sum ignores NULLs and is NULL when all are NULL. ``first_date_col`` adds the
    earliest value of that column per group; ``with_reports`` adds the group's row count.
    """
    keys = _keys(keys)
    required = keys if drop_null_keys is None else list(drop_null_keys)
    pred = F.col(date_col).isNotNull()
    for k in required:
        pred = pred & F.col(k).isNotNull()
    aggs = []
    if first_date_col:
        aggs.append(F.min(first_date_col).alias(first_date_col))
    aggs += [F.sum(m).alias(m) for m in measures]
    if with_reports:
        aggs.append(F.count(F.lit(1)).alias("reports"))
    return df.where(pred).groupBy(*keys, date_col).agg(*aggs)


def series_window(keys: Sequence[str] | str, date_col: str = "reportedDate") -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy(date_col)


def day_index(date_col: str, window: Window) -> Column:
    """Calendar days since the first date of the window's partition, the first date being day 1."""
    start = F.first(F.col(date_col), ignorenulls=True).over(window)
    return (F.datediff(F.col(date_col), start) + F.lit(1)).cast("int")


def delta(value: str, window: Window, null_as_zero: bool = False) -> Column:
    """Value minus the previous row's value in the window, or the value itself on the first row."""
    v = F.col(value)
    prev = F.lag(v).over(window)
    if null_as_zero:
        return F.coalesce(v, F.lit(0)) - F.coalesce(prev, F.lit(0))
    return v - F.coalesce(prev, F.lit(0))


def daily_series(
    df: DataFrame,
    keys: Sequence[str] | str = ("country",),
    date_col: str = "reportedDate",
    measures: Sequence[str] = MEASURES,
    value: str = "confirmed",
    threshold: int = 5,
    first_date_col: str | None = "date",
    increments: bool = False,
    drop_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Daily series of new cases for every key at once, from the day each key reaches ``threshold``.

    Per key and report date the measures are summed; groups whose ``value`` total is at least the
    threshold are kept (NULL fails); ``day`` counts calendar days from the key's first kept date
    (day 1), so gaps stay; ``new`` is the total minus the previous kept total, or the total on the
    first kept date, and is negative after a downward correction. A key without a kept date has
    no rows. With ``increments`` the result also has ``new_<measure>`` for every measure, NULLs
    taken as 0. Rows with a NULL in one of ``drop_null_keys`` (by default all keys) are left out;
    a NULL in another key column forms its own group.
    """
    keys = _keys(keys)
    totals = snapshot_totals(
        df, keys, date_col, measures, first_date_col, with_reports=False, drop_null_keys=drop_null_keys
    )
    kept = totals.where(F.col(value) >= F.lit(threshold))
    w = series_window(keys, date_col)
    cols = {"day": day_index(date_col, w), "new": delta(value, w)}
    if increments:
        for m in measures:
            cols[f"new_{m}"] = delta(m, w, null_as_zero=True)
    out = kept.withColumns(cols)
    lead = [*keys, date_col] + ([first_date_col] if first_date_col else [])
    extra = [f"new_{m}" for m in measures] if increments else []
    return out.select(*lead, *measures, "day", "new", *extra)


def with_anchors(
    series: DataFrame,
    keys: Sequence[str] | str = ("country",),
    count: int = 20,
    offset: int = 365,
    zero_cols: Sequence[str] = (*MEASURES, "new"),
    null_cols: Sequence[str] = ("reportedDate", "date"),
) -> DataFrame:
    """Append ``count`` future rows per key that pin a model's tail at zero.

    For a key with n series rows the anchors have day = n + offset + i, i = 0 .. count-1, zero
    measures and NULL dates. n is the row count, not the largest day, so anchors can overlap a very
    sparse series. ``count=0`` adds nothing. The key's last row brings its anchors along, so the series is computed once.
    """
    keys = _keys(keys)
    if count <= 0:
        return series
    types = dict(series.dtypes)
    of_key = Window.partitionBy(*keys)
    counted = series.withColumns({"_n": F.count(F.lit(1)).over(of_key), "_nth": F.row_number().over(of_key.orderBy("day"))})
    first = (F.col("_n") + F.lit(offset)).cast("int")

    def anchor(day: Column) -> Column:
        values = {k: F.col(k) for k in keys} | {"day": day} | {c: F.lit(0) for c in zero_cols} | {c: F.lit(None) for c in null_cols}
        return F.struct(*(values[c].cast(types[c]).alias(c) for c in series.columns))

    row = F.array(F.struct(*series.columns))
    anchors = F.transform(F.sequence(first, first + F.lit(count - 1)), anchor)
    return counted.select(F.inline(F.when(F.col("_nth") == F.col("_n"), F.concat(row, anchors)).otherwise(row)))


def series_starts(series: DataFrame, keys: Sequence[str] | str = ("country",), date_col: str = "reportedDate") -> DataFrame:
    """Per key: start_date (day 1), last_date, days (row count) and last_confirmed."""
    keys = _keys(keys)
    return series.groupBy(*keys).agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("confirmed", date_col).alias("last_confirmed"),
    )


def downward_corrections(series: DataFrame, keys: Sequence[str] | str = ("country",), date_col: str = "reportedDate") -> DataFrame:
    """Series rows whose increment is negative, with the previous kept total.

    The previous total is ``confirmed - new``: a negative increment is never on a first row.
    """
    keys = _keys(keys)
    return series.where(F.col("new") < 0).select(
        *keys,
        date_col,
        "confirmed",
        (F.col("confirmed") - F.col("new")).alias("previous_confirmed"),
        "new",
    )


def weekly_totals(series: DataFrame, keys: Sequence[str] | str = ("country",), date_col: str = "reportedDate") -> DataFrame:
    """Roll daily increments up to calendar weeks starting on Monday: week_start, new, days."""
    keys = _keys(keys)
    return (
        series.withColumn("week_start", F.trunc(F.col(date_col), "week"))
        .groupBy(*keys, "week_start")
        .agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("days"))
    )


def latest_totals(
    totals: DataFrame,
    keys: Sequence[str] | str = ("country",),
    date_col: str = "reportedDate",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Each key's totals on its latest report date, as one aggregate (max of a struct led by the date)."""
    keys = _keys(keys)
    latest = F.max(F.struct(date_col, *measures)).alias("_latest")
    return totals.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (date_col, *measures)]
    )


def layout_lists(
    df: DataFrame,
    keys: Sequence[str] | str = ("country",),
    date_col: str = "reportedDate",
    layout_col: str = "ingester",
) -> DataFrame:
    """Per key and report date, the layout ids of all its rows in ascending order, duplicates kept.

    Rows are first counted per layout id, so only one (id, count) pair per layout travels to the
    group; the array is expanded from those counts at the end.
    """
    keys = _keys(keys)
    pred = F.col(date_col).isNotNull()
    for k in keys:
        pred = pred & F.col(k).isNotNull()
    per_layout = df.where(pred).groupBy(*keys, date_col, layout_col).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.sort_array(F.collect_list(F.struct(layout_col, "_n")))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[layout_col], p["_n"].cast("int"))))
    return per_layout.groupBy(*keys, date_col).agg(expanded.alias(f"{layout_col}s"))


def series_gaps(series: DataFrame, keys: Sequence[str] | str = ("country",), date_col: str = "reportedDate") -> DataFrame:
    """Runs of report dates missing inside each key's series: gap_start, gap_end, missing_days.

    A gap lies between two consecutive kept dates more than one day apart; the increment after a
    gap spans all its missing days.
    """
    keys = _keys(keys)
    w = series_window(keys, date_col)
    prev = F.lag(F.col(date_col)).over(w)
    with_prev = series.select(*keys, F.col(date_col), prev.alias("_prev"))
    missing = (F.datediff(F.col(date_col), F.col("_prev")) - F.lit(1)).cast("int")
    return with_prev.where(missing > 0).select(
        *keys,
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col(date_col), 1).alias("gap_end"),
        missing.alias("missing_days"),
    )


def situation(series: DataFrame, keys: Sequence[str] | str = ("country",), date_col: str = "reportedDate") -> DataFrame:
    """Where each key stands: its latest totals, its last week of new cases against the week before, and its worst week.

    A week is the seven calendar days ending on a date; missing dates count as no new cases and
    corrections as they are. ``change`` is NULL unless the week before had new cases. Of equally bad
    weeks the earliest is the peak.
    """
    keys = _keys(keys)
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    weeks = series.select(
        *keys,
        date_col,
        "confirmed",
        "deaths",
        F.sum("new").over(by_day.rangeBetween(-6, 0)).alias("new_7"),
        F.coalesce(F.sum("new").over(by_day.rangeBetween(-13, -7)), F.lit(0)).alias("previous_7"),
    )
    last = F.max_by(F.struct("confirmed", "deaths", "new_7", "previous_7"), date_col)
    peak = F.max(F.struct(F.col("new_7").alias("cases"), (-F.unix_date(date_col)).alias("earliness")))
    ends = weeks.groupBy(*keys).agg(F.max(date_col).alias("last_date"), last.alias("last"), peak.alias("peak"))
    change = F.when(F.col("last.previous_7") > 0, F.col("last.new_7") / F.col("last.previous_7") - 1)
    return ends.select(
        *keys,
        "last_date",
        "last.*",
        change.alias("change"),
        F.date_from_unix_date(-F.col("peak.earliness")).alias("peak_date"),
        F.col("peak.cases").alias("peak_7"),
    )
