"""Cases per 100,000 people: report rows matched with the population of their location.

A location is a county code (``fips``) or, without one, a combination of ``combinedKey``, ``latitude``
and ``longitude`` in which NULL equals NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("combinedKey", "latitude", "longitude")
LOCATION = ("fips", *PLACE)
PER_PEOPLE = 100_000
WEEK_DAYS = 7
RATE_TOLERANCE = 0.001


def location_columns() -> list[Column]:
    """The columns that identify a row's location: NULL in all but ``fips`` where there is one."""
    return [F.col("fips"), *(F.when(F.col("fips").isNull(), F.col(c)).alias(c) for c in PLACE)]


def agreed_populations(entries: DataFrame) -> DataFrame:
    """One row per location with the one positive population its entries agree on, NULL if they differ."""
    counted = entries.where(F.col("population") > 0).select(*location_columns(), "population")
    one_figure = F.when(F.min("population") == F.max("population"), F.min("population"))
    return counted.groupBy(*LOCATION).agg(one_figure.alias("population"))


def with_population(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """``rows`` with the population of their location, NULL where it is unknown or disputed. No row is lost or repeated."""
    places = agreed_populations(entries).select(*(F.col(c).alias(f"place_{c}") for c in LOCATION), "population")
    same = F.col("fips").eqNullSafe(F.col("place_fips"))
    for c in PLACE:
        same &= F.when(F.col("fips").isNull(), F.col(c)).eqNullSafe(F.col(f"place_{c}"))
    return rows.join(places, same, "left").drop(*(f"place_{c}" for c in LOCATION))


def per_100k(count: str) -> Column:
    return F.try_divide(F.col(count).cast("double") * PER_PEOPLE, F.col("population"))


def weekly_incidence(reports: DataFrame, entries: DataFrame) -> DataFrame:
    """Each location's new cases within a week per 100,000 people, on each of its report dates.

    The week's cases are the increase since the latest report at least seven days older, NULL when there is
    none and negative after a correction. Of several reports on one day the largest count is taken, so
    repeated rows change nothing.
    """
    counted = reports.where("confirmed is not null").select(*location_columns(), "reportedDate", "confirmed")
    daily = counted.groupBy(*LOCATION, "reportedDate").agg(F.max("confirmed").alias("confirmed"))
    older = Window.partitionBy(*LOCATION).orderBy(F.unix_date("reportedDate")).rangeBetween(Window.unboundedPreceding, -WEEK_DAYS)
    weekly = daily.withColumn("weekly_cases", F.col("confirmed") - F.last("confirmed").over(older))
    return with_population(weekly, entries).withColumn("incidence_7", per_100k("weekly_cases"))


def checked_rates(reports: DataFrame, entries: DataFrame) -> DataFrame:
    """Each report row's own incidence rate next to the one its count and population give, and whether they disagree."""
    rows = with_population(reports.select(*LOCATION, "reportedDate", "confirmed", "incidenceRate"), entries)
    rows = rows.withColumn("expected_rate", per_100k("confirmed"))
    disagrees = F.abs(F.col("expected_rate") - F.col("incidenceRate")) > RATE_TOLERANCE
    return rows.drop("latitude", "longitude").withColumn("disagrees", disagrees)
