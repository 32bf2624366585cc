"""Forecasts of many series by one model of how series move on from their recent level.

The level of a series is the mean of its last 28 values. The model is a table: for each week ahead and each recent trend it has
the factor by which values lay above or below the level, learned from every series and every day at once. The
factor is the median, each case weighted by its level, which is the choice with the smallest absolute error. Cases are
counted by rounded factor before they are ranked, and all weights are whole numbers, so the model stays small
and equal input gives an equal model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVEL_ROWS = 28
RECENT_ROWS = 7
STEEPEST = 3
LARGEST_FACTOR = 100.0


def with_level(series: DataFrame, key: str = "country", date: str = "reportedDate", value: str = "new") -> DataFrame:
    """``key``, ``date`` and ``value`` with ``level`` and ``recent``, the means of the last 28 and 7 rows up to each date, and ``trend``, their ratio on a
    scale of -3 to 3 with two steps for each doubling."""
    rows = lambda n: F.avg(value).over(Window.partitionBy(key).orderBy(date).rowsBetween(1 - n, 0))
    out = series.select(key, date, value).withColumns({"level": rows(LEVEL_ROWS), "recent": rows(RECENT_ROWS)})
    above_zero = lambda c: F.greatest(F.col(c), F.lit(0.0)) + 1
    steps = F.round(2 * F.log2(above_zero("recent") / above_zero("level")))
    return out.withColumn("trend", F.greatest(F.least(steps, F.lit(STEEPEST)), F.lit(-STEEPEST)).cast("int"))


def week_ahead(days: Column) -> Column:
    return F.ceil(F.greatest(days, F.lit(1)) / 7).cast("int")


def learn_moves(levels: DataFrame, days: int, key: str = "country", date: str = "reportedDate", value: str = "new") -> DataFrame:
    """``week``, ``trend`` and ``factor`` from the rows of :func:`with_level`: each row with a level above zero is compared with the values of its series in
    the next ``days`` days."""
    ahead = levels.where("level > 0").select(key, date, "level", "trend", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    ahead = ahead.withColumn(date, F.date_add(date, F.col("ahead")))
    cases = ahead.join(levels.select(key, date, value), [key, date])
    factor = F.greatest(F.least(F.col(value) / F.col("level"), F.lit(LARGEST_FACTOR)), F.lit(-LARGEST_FACTOR))
    cases = cases.select(week_ahead(F.col("ahead")).alias("week"), "trend", F.round(factor, 2).alias("factor"), F.ceil(F.col("level") * 1000).cast("decimal(38,0)").alias("weight"))
    cases = cases.groupBy("week", "trend", "factor").agg(F.sum("weight").alias("weight"))
    cell = Window.partitionBy("week", "trend")
    ranked = cases.withColumns({"below": F.sum("weight").over(cell.orderBy("factor")), "total": F.sum("weight").over(cell)})
    return ranked.where("2 * below >= total").groupBy("week", "trend").agg(F.min("factor").alias("factor"))


def forecast_from(cases: DataFrame, moves: DataFrame) -> DataFrame:
    """``cases`` (level, trend, horizon in days and own columns) with ``prediction``: never negative, and the level itself where the model
    has seen no such case."""
    expected = F.greatest(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    joined = cases.withColumn("week", week_ahead(F.col("horizon"))).join(F.broadcast(moves), ["week", "trend"], "left")
    return joined.select(*cases.columns, expected.alias("prediction"))


def latest(levels: DataFrame, key: str = "country", date: str = "reportedDate") -> DataFrame:
    """The last row of each series."""
    return levels.groupBy(key).agg(F.max_by(F.struct(*(c for c in levels.columns if c != key)), date).alias("row")).select(key, "row.*")


def backtest(series: DataFrame, days: int, key: str = "country", date: str = "reportedDate", value: str = "new") -> tuple[float | None, float | None]:
    """Mean absolute errors over the last ``days`` calendar days of every series, of a model that has not seen them and of always
    forecasting the mean of the last 7 rows before them. Series without earlier rows don't count; without any other both are None."""
    newest = F.max(date).over(Window.partitionBy(key))
    parts = series.select(key, date, value, (F.col(date) > F.date_sub(newest, days)).alias("hidden"))
    levels = with_level(parts.where("not hidden"), key, date, value)
    origins = latest(levels, key, date).select(key, F.col(date).alias("origin"), "level", "recent", "trend")
    cases = parts.where("hidden").join(origins, key).withColumn("horizon", F.least(F.datediff(date, "origin"), F.lit(days)))
    errors = forecast_from(cases, learn_moves(levels, days, key, date, value))
    mean = lambda forecast: F.round(F.avg(F.abs(F.col(value) - F.col(forecast))), 6)
    return tuple(errors.agg(mean("prediction"), mean("recent")).first())


def forecast_series(series: DataFrame, days: int, key: str = "country", date: str = "reportedDate", value: str = "new") -> DataFrame:
    """``key``, ``horizon`` (1 to ``days``), ``forecast_date`` and ``prediction`` for every series, counted from its last date."""
    levels = with_level(series, key, date, value)
    cases = latest(levels, key, date).select(key, F.col(date).alias("last"), "level", "trend", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon"))
    out = forecast_from(cases, learn_moves(levels, days, key, date, value))
    return out.select(key, "horizon", F.date_add("last", F.col("horizon")).alias("forecast_date"), "prediction")
