"""Enforcement of ordered data-quality rules.

A rule returns the checked value when a row passes and -1.0 when it fails. Rules run in order,
each over the rows the earlier ones kept; a row is kept when every rule's value is > 0. Besides its
value expression a rule carries the same test as a plain predicate (comparisons, NULL and NaN
tests), so the filter reaches the Parquet scan as pushed filters. Everything is one projection and
one filter, so Spark generates code for it and pushes nothing to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataclasses import dataclass

from snapcast.functions.rules import (
    minimum_ok,
    minimum_rule,
    plausibility_ok,
    plausibility_rule,
    register_rule_functions,
)


@dataclass(frozen=True)
class Rule:
    """A named rule: ``value`` is the checked value or -1.0; ``passes`` is true exactly when the
    value is > 0 (it must never be NULL)."""

    name: str
    value: Column
    passes: Column

    @classmethod
    def from_value(cls, name: str, value: Column) -> "Rule":
        """A rule known only by its value expression."""
        return cls(name, value, F.coalesce(value > F.lit(0), F.lit(False)))


def price_rules(
    value: str = "price",
    size: str = "guest",
    floor: float = 20.0,
    size_below: int = 14,
    value_above: float = 90.0,
) -> list[Rule]:
    """The two check rules in order: the minimum price, then party size against price."""
    v = F.col(value)
    return [
        Rule("minimum", minimum_rule(value, floor), minimum_ok(value, floor) & (v > F.lit(0))),
        Rule(
            "cross_column",
            plausibility_rule(value, size, size_below, value_above),
            plausibility_ok(value, size, size_below, value_above) & (v > F.lit(0)),
        ),
    ]


def enforce_rules(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Keep the rows every rule passes; the input columns are returned unchanged."""
    rules = list(rules) if rules is not None else price_rules()
    pred = F.lit(True)
    for rule in rules:
        pred = pred & rule.passes
    return df.where(pred)


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, NULL when every rule passes."""
    out = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        out = F.when(~rule.passes, F.lit(rule.name)).otherwise(out)
    return out


def tag_rejections(df: DataFrame, rules: Sequence[Rule] | None = None, col: str = "rule") -> DataFrame:
    """Add the name of the first rule that rejects each row (NULL for kept rows)."""
    rules = list(rules) if rules is not None else price_rules()
    return df.withColumn(col, first_rejection(rules))


def rejected_rows(df: DataFrame, rules: Sequence[Rule] | None = None, col: str = "rule") -> DataFrame:
    """Rows some rule rejects, tagged with the first rule that rejects them."""
    return tag_rejections(df, rules, col).where(F.col(col).isNotNull())


def rejection_summary(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows entering, removed by and leaving each rule, as one aggregate pass.

    Columns: ordinal, rule, rows_in, rows_removed, rows_out.
    """
    rules = list(rules) if rules is not None else price_rules()
    aggs = [F.count(F.lit(1)).alias("n0")]
    alive = F.lit(True)
    for i, rule in enumerate(rules, start=1):
        alive = alive & rule.passes
        aggs.append(F.count(F.when(alive, 1)).alias(f"n{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(name).alias("rule"),
            F.col(f"n{i - 1}").alias("rows_in"),
            (F.col(f"n{i - 1}") - F.col(f"n{i}")).alias("rows_removed"),
            F.col(f"n{i}").alias("rows_out"),
        )
        for i, name in enumerate((r.name for r in rules), start=1)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def rule_values(df: DataFrame, rule: Column, keep: Sequence[str] | None = None, col: str = "rule_value") -> DataFrame:
    """Every row with the value of one rule."""
    cols = list(keep) if keep is not None else df.columns
    return df.select(*cols, rule.alias(col))


def split_by_rules(
    df: DataFrame,
    path: str,
    rules: Sequence[Rule] | None = None,
    col: str = "rule",
) -> tuple[str, str]:
    """Write kept rows and rejected rows (tagged with their first failing rule) to separate folders.

    One pass: every row is tagged once and written into ``<path>/status=kept`` or
    ``<path>/status=rejected``; nothing is cached. Returns the two folder paths.
    """
    tagged = tag_rejections(df, rules, col)
    status = F.when(F.col(col).isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
    tagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(path)
    return f"{path}/status=kept", f"{path}/status=rejected"


def enforce_with_sql(spark: SparkSession, df: DataFrame, view: str = "checks") -> DataFrame:
    """The two price rules through SQL text, as a SQL user applies them.

    The rules are registered as SQL functions and the rows registered as a view; each step keeps
    rows whose rule value is > 0. Spark inlines the functions, so the plan equals
    :func:`enforce_rules` with the default rules.
    """
    register_rule_functions(spark)
    df.createOrReplaceTempView(view)
    first = spark.sql(f"SELECT * FROM {view} WHERE minimumPriceRule(price) > 0")
    first.createOrReplaceTempView(f"{view}_after_minimum")
    return spark.sql(
        f"SELECT * FROM {view}_after_minimum WHERE priceCorrelationRule(price, CAST(guest AS INT)) > 0"
    )
