"""Forecast jobs: boosted trees of daily new cases on the day number, fit to anchored series.

A series is extended with twenty zero-valued anchor rows past its end so the trees learn that
the tail returns to zero; day is the single feature and new cases the label. A grouped pandas trainer
fits every series, one bounded group per country or location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.models import levels as L
from snapcast.models import regression as R
from snapcast.models import trees as T
from snapcast.operators.series import daily_series, with_anchors
from snapcast.plans import report_files
from snapcast.plans.series import FOCUS_COUNTRY, country_series, focus_country_series, location_series

FORECAST_DAYS = (200, 300, 400, 500)
TREES = 150
LOSS = "absolute"


def features_of(series: DataFrame) -> DataFrame:
    """Anchored series rows with ``features`` = [day] and ``label`` = new."""
    return R.assemble(series, ["day"], "new")


def italy_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italy's anchored daily series with the day as a one-element feature vector."""
    anchored = with_anchors(focus_country_series(spark, tables_dir, FOCUS_COUNTRY))
    return features_of(anchored).drop("label")


def training_set(series: DataFrame) -> DataFrame:
    """Anchored, assembled training rows of one entity's series, in one cached partition.

    One entity's series holds at most one row per report date plus the anchors, a size fixed by
    the date span, so a single partition saves the boosting rounds a task per empty partition.
    """
    return features_of(with_anchors(series)).coalesce(1).persist()


def italy_fit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 150 absolute-loss boosted trees to Italy's anchored series; score the training rows.

    A country that never reaches five cases has no series, so no rows are scored.
    """
    anchored = with_anchors(focus_country_series(spark, tables_dir, FOCUS_COUNTRY))
    return T.grouped_scores(anchored, ["country"], max_iter=TREES, loss=LOSS)


def italy_training_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE (and MAE) of the boosted trees on Italy's anchored series."""
    return R.rmse(italy_fit_scores(spark, tables_dir), "new")


def _forecast(series: DataFrame) -> DataFrame:
    """Forecasts for one country's series; no rows when there is none."""
    forecasts = T.grouped_forecast(with_anchors(series), ["country"], FORECAST_DAYS, max_iter=TREES, loss=LOSS)
    return forecasts.select("day", "prediction")


def italy_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast new cases for days 200, 300, 400 and 500 from Italy's boosted trees (no rows when
    the country has no series)."""
    return _forecast(focus_country_series(spark, tables_dir, FOCUS_COUNTRY))


def country_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One boosted-tree model per country on its anchored series, forecasting days 200 to 500."""
    anchored = with_anchors(country_series(spark, tables_dir))
    return T.grouped_forecast(anchored, ["country"], FORECAST_DAYS, max_iter=TREES, loss=LOSS)


def location_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One boosted-tree model per location key on its anchored series, forecasting days 200 to 500."""
    anchored = with_anchors(
        location_series(spark, tables_dir), keys=("combinedKey",), zero_cols=("confirmed", "new"), null_cols=("reportedDate",)
    )
    return T.grouped_forecast(anchored, ["combinedKey"], FORECAST_DAYS, max_iter=TREES, loss=LOSS)


BACKTEST_DAYS = 28


def country_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the per-country trees: the last 28 series days of every country are
    forecast from the days before them and compared with what was reported."""
    return T.grouped_backtest(country_series(spark, tables_dir), ["country"], BACKTEST_DAYS, max_iter=TREES, loss=LOSS)


def next_four_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: every country's new cases for the next 28 days by one model of all countries, with its error and that of a
    plain forecast over the last 28 days of each country, which both models were kept from."""
    series = country_series(spark, tables_dir).select("country", "reportedDate", "new").persist()
    try:
        model_mae, naive_mae = L.backtest(series, BACKTEST_DAYS)
    finally:
        series.unpersist()
    error = lambda x, name: F.lit(x).cast("double").alias(name)
    return L.forecast_series(series, BACKTEST_DAYS).select("*", error(model_mae, "model_mae"), error(naive_mae, "naive_mae"))


def forecast_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: raw report lines to the cleaned table, Italy's anchored series, boosted trees and
    the forecasts for days 200, 300, 400 and 500."""
    clean = report_files.clean_table(spark, tables_dir)
    return _forecast(daily_series(clean.where(F.col("country") == F.lit(FOCUS_COUNTRY))))
