"""Data-quality rules for restaurant checks.

A rule returns the checked value when the row passes and -1.0 when it is rejected, so that a
filter on ``> 0`` keeps the passing rows. Both rules are plain Spark expressions; they can also be
registered as SQL functions so SQL text can call them by name, and Spark still inlines them into
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

REJECTED = -1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minimum_ok(value="price", floor: float = 20.0) -> Column:
    """True when the value is not NULL, not NaN and at least ``floor`` (never NULL)."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (v >= F.lit(floor))


def minimum_rule(value="price", floor: float = 20.0) -> Column:
    """The value when it is not NULL, not NaN and at least ``floor``; otherwise -1.0."""
    return F.when(minimum_ok(value, floor), _col(value)).otherwise(F.lit(REJECTED))


def plausibility_ok(value="price", size="guest", size_below: int = 14, value_above: float = 90.0) -> Column:
    """True unless size or value is missing (NULL, NaN) or a small party pays too much (never NULL)."""
    v, s = _col(value), _col(size)
    return s.isNotNull() & v.isNotNull() & ~F.isnan(v) & ~((s < F.lit(size_below)) & (v > F.lit(value_above)))


def plausibility_rule(value="price", size="guest", size_below: int = 14, value_above: float = 90.0) -> Column:
    """-1.0 when size or value is missing (NULL, NaN) or a small party (< size_below) pays more than value_above.

    A threshold test, not a statistical correlation.
    """
    return F.when(plausibility_ok(value, size, size_below, value_above), _col(value)).otherwise(F.lit(REJECTED))


def register_rule_functions(
    spark: SparkSession,
    floor: float = 20.0,
    size_below: int = 14,
    value_above: float = 90.0,
) -> None:
    """Register both rules as temporary SQL functions ``minimumPriceRule(price)`` and
    ``priceCorrelationRule(price, guest)``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION minimumPriceRule(price DOUBLE) RETURNS DOUBLE RETURN "
        f"CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price >= {float(floor)!r} "
        f"THEN price ELSE {REJECTED!r} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION priceCorrelationRule(price DOUBLE, guest INT) RETURNS DOUBLE "
        "RETURN CASE WHEN guest IS NULL OR price IS NULL OR isnan(price) "
        f"OR (guest < {int(size_below)} AND price > {float(value_above)!r}) THEN {REJECTED!r} ELSE price END"
    )
