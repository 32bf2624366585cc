"""Jobs over the restaurant checks: price rules, quarantine, chunking, lasso of price on party size.

The two price rules run in order (minimum price, then party size against price); the lasso is fit
on the checks both rules keep. With one feature the lasso is computed in closed form from one
aggregate pass (:func:`snapcast.models.regression.lasso_1d`); scoring is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapcast.functions.rules import minimum_rule, plausibility_rule, register_rule_functions
from snapcast.models import regression as R
from snapcast.operators import chunks, profiling, quality
from snapcast.session import scratch_path
from snapcast.sources.tables import read_table

PENALTIES = (0, 0.1, 1, 10, 100)
CATERING_PARTY = 40


def _restaurant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "restaurant_checks")


def kept_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks kept by the minimum-price rule and then the party-size rule."""
    return quality.enforce_rules(_restaurant_checks(spark, tables_dir)).select("check_id", "guest", "price")


def minimum_rule_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check with the minimum-price rule's value (the price, or -1.0)."""
    return quality.rule_values(_restaurant_checks(spark, tables_dir), minimum_rule("price"), ["check_id", "guest", "price"])


def cross_column_rule_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check with the party-size plausibility rule's value (the price, or -1.0)."""
    return quality.rule_values(
        _restaurant_checks(spark, tables_dir), plausibility_rule("price", "guest"), ["check_id", "guest", "price"]
    )


def quarantine_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write kept and rejected checks to separate folders; return the rejected ones with their rule."""
    checks, path = _restaurant_checks(spark, tables_dir), scratch_path(spark, "quarantine_checks")
    quality.split_by_rules(checks, path)
    schema = StructType([*checks.schema.fields, StructField("rule", StringType()), StructField("status", StringType())])
    written = spark.read.schema(schema).parquet(path)
    return written.where("status = 'rejected'").select("check_id", "guest", "price", "rule")


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks entering, removed by and leaving each rule."""
    return quality.rejection_summary(_restaurant_checks(spark, tables_dir))


PRICE_RULE_REPORT = """
SELECT guest,
       count(*) AS checks,
       count_if(minimumPriceRule(price) > 0) AS passed_minimum,
       count_if(minimumPriceRule(price) > 0 AND priceCorrelationRule(price, CAST(guest AS INT)) > 0) AS passed_both,
       sum(CASE WHEN minimumPriceRule(price) > 0 AND priceCorrelationRule(price, CAST(guest AS INT)) > 0 THEN price END)
           AS kept_total
FROM price
GROUP BY guest
ORDER BY guest ASC NULLS LAST
"""


def rule_report_in_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What both price rules keep per party size, reported by SQL text that calls the rules by name.

    Leaves the rules registered and the checks in the view ``price``, for further queries.
    """
    register_rule_functions(spark)
    _restaurant_checks(spark, tables_dir).createOrReplaceTempView("price")
    return spark.sql(PRICE_RULE_REPORT)


def price_by_party_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max price of kept checks per party size."""
    return kept_checks(spark, tables_dir).groupBy("guest").agg(
        F.count(F.lit(1)).alias("checks"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def first_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty checks with the smallest ids, in id order."""
    return profiling.preview(_restaurant_checks(spark, tables_dir), ["check_id"], 20)


def sample_tenth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable Bernoulli sample of about a tenth of the checks."""
    return profiling.sample_rows(_restaurant_checks(spark, tables_dir), 0.1, seed=42)


def id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check tagged with its id range, ranges a tenth of the row count wide."""
    return chunks.with_chunk(_restaurant_checks(spark, tables_dir), "check_id", 10)


def export_id_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every id range to its own folder and summarise the written folders per chunk."""
    path = scratch_path(spark, "export_id_ranges")
    checks = _restaurant_checks(spark, tables_dir)
    chunks.write_chunks(checks, "check_id", path, 10)
    written = spark.read.schema(StructType([*checks.schema.fields, StructField("chunk", LongType())])).parquet(path)
    return chunks.chunk_summary(written, "check_id").select(
        F.col("chunk").cast("bigint").alias("chunk"), "row_count", "min_id", "max_id"
    )


# Lasso ----------------------------------------------------------------------------------------


def training_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasso's training rows: the checks both rules keep, repeated checks counted separately."""
    return kept_checks(spark, tables_dir)


def check_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept checks with the price as label and the party size as a one-element feature vector."""
    return R.assemble(training_checks(spark, tables_dir), ["guest"], "price").select(
        "check_id", "guest", "price", "label", "features"
    )


def fit_price_lasso(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, R.LinearFit]:
    """The training rows and the lasso of price on party size fitted to them (penalty 1.0)."""
    train = training_checks(spark, tables_dir)
    return train, R.lasso_1d(train, "guest", "price", reg_param=1.0)


def lasso_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasso's coefficients, settings and training RMSE and R²."""
    train, fit = fit_price_lasso(spark, tables_dir)
    scored = train.withColumn("prediction", fit.predict("guest"))
    return R.fit_summary(fit, scored, "price")


def lasso_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training check with the lasso's predicted price."""
    train, fit = fit_price_lasso(spark, tables_dir)
    return train.withColumn("prediction", fit.predict("guest"))


def lasso_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price minus the lasso prediction, per training check."""
    train, fit = fit_price_lasso(spark, tables_dir)
    return train.select("check_id", (F.col("price") - fit.predict("guest")).alias("residual"))


def lasso_guest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted price for every party size in the table, and for the 40-guest question."""
    train, fit = fit_price_lasso(spark, tables_dir)
    seen = _restaurant_checks(spark, tables_dir).where(F.col("guest").isNotNull()).select("guest")
    asked = spark.range(1).select(F.lit(CATERING_PARTY).cast("int").alias("guest"))
    guests = seen.unionByName(asked).distinct()
    return guests.select("guest", fit.predict("guest").alias("prediction"))


def lasso_scores_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, RMSE and MAE of the lasso's scores of the kept checks."""
    return R.rmse(lasso_scores(spark, tables_dir), "price")


def lasso_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteration count and objective per iteration of MLlib's lasso fit on the kept checks."""
    assembled = check_features(spark, tables_dir).persist()
    try:
        model = R.fit_lasso(assembled, max_iter=40, reg_param=1.0, elastic_net=1.0, tol=1e-6)
    finally:
        assembled.unpersist()
    return R.objective_history(spark, model)


def catering_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: both rules, lasso of price on party size, predicted price for 40 guests.

    One row: rows_in, rows_after_minimum, rows_kept, slope, intercept, prediction_40.
    """
    checks = _restaurant_checks(spark, tables_dir)
    summary = quality.rejection_summary(checks).collect()
    _, fit = fit_price_lasso(spark, tables_dir)
    by_rule = {r.rule: r for r in summary}
    row = (
        by_rule["minimum"].rows_in,
        by_rule["minimum"].rows_out,
        by_rule["cross_column"].rows_out,
        fit.slope,
        fit.intercept,
        None if fit.slope is None else fit.intercept + CATERING_PARTY * fit.slope,
    )
    return spark.createDataFrame(
        [row],
        "rows_in bigint, rows_after_minimum bigint, rows_kept bigint, slope double, intercept double, prediction_40 double",
    )


def lasso_penalty_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: the penalty of the catering regression chosen by five-fold cross-validation, with its forecast."""
    kept = kept_checks(spark, tables_dir)
    return R.lasso_search(kept, "guest", "price", F.pmod("check_id", F.lit(5)), PENALTIES, CATERING_PARTY)


# The same results stated in DuckDB SQL ----------------------------------------------------------

MINIMUM_RULE_SQL = """
SELECT check_id, guest, price,
       CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price >= 20 THEN price ELSE -1.0 END AS rule_value
FROM restaurant_checks
"""

CROSS_COLUMN_RULE_SQL = """
SELECT check_id, guest, price,
       CASE WHEN guest IS NULL OR price IS NULL OR isnan(price) OR (guest < 14 AND price > 90) THEN -1.0
            ELSE price END AS rule_value
FROM restaurant_checks
"""

KEPT_CHECKS_SQL = """
SELECT check_id, guest, price FROM restaurant_checks
WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 20
  AND guest IS NOT NULL AND NOT (guest < 14 AND price > 90)
"""

QUARANTINE_SQL = """
SELECT check_id, guest, price,
       CASE WHEN price IS NULL OR isnan(price) OR price < 20 THEN 'minimum' ELSE 'cross_column' END AS rule
FROM restaurant_checks
WHERE NOT coalesce(price IS NOT NULL AND NOT isnan(price) AND price >= 20
                   AND guest IS NOT NULL AND NOT (guest < 14 AND price > 90), false)
"""

REJECTION_SUMMARY_SQL = f"""
WITH n AS (SELECT (SELECT count(*) FROM restaurant_checks) AS n0,
                  (SELECT count(*) FROM restaurant_checks
                   WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 20) AS n1,
                  (SELECT count(*) FROM ({KEPT_CHECKS_SQL})) AS n2)
SELECT 1 AS ordinal, 'minimum' AS rule, n0 AS rows_in, n0 - n1 AS rows_removed, n1 AS rows_out FROM n
UNION ALL
SELECT 2, 'cross_column', n1, n1 - n2, n2 FROM n
"""

PRICE_BY_PARTY_SIZE_SQL = f"""
SELECT guest, count(*) AS checks, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM ({KEPT_CHECKS_SQL}) GROUP BY guest
"""

FIRST_CHECKS_SQL = "SELECT check_id, guest, price FROM restaurant_checks ORDER BY check_id LIMIT 20"

ID_RANGES_SQL = """
WITH w AS (SELECT greatest(1, count(*) // 10) AS width FROM restaurant_checks)
SELECT check_id, guest, price, CAST(floor(check_id / width) AS BIGINT) AS chunk FROM restaurant_checks, w
"""

EXPORT_ID_RANGES_SQL = f"""
SELECT chunk, count(*) AS row_count, min(check_id) AS min_id, max(check_id) AS max_id
FROM ({ID_RANGES_SQL}) GROUP BY chunk
"""

# The one-feature lasso in closed form over the kept checks.
LASSO_FIT_SQL = f"""
WITH k AS ({KEPT_CHECKS_SQL}),
m AS (SELECT count(*) AS n, covar_pop(guest, price) AS c, stddev_pop(guest) AS sx,
             avg(guest) AS mx, avg(price) AS my FROM k),
f AS (SELECT n, sign(c) * greatest(abs(c) / sx - 1.0, 0) / sx AS slope, mx, my FROM m)
SELECT n, slope, my - slope * mx AS intercept FROM f
"""

LASSO_SCORES_SQL = f"""
SELECT check_id, guest, price, intercept + slope * guest AS prediction
FROM ({KEPT_CHECKS_SQL}), ({LASSO_FIT_SQL})
"""

LASSO_RESIDUALS_SQL = f"""
SELECT check_id, price - (intercept + slope * guest) AS residual
FROM ({KEPT_CHECKS_SQL}), ({LASSO_FIT_SQL})
"""

LASSO_GUEST_PREDICTIONS_SQL = f"""
SELECT guest, intercept + slope * guest AS prediction
FROM (SELECT DISTINCT guest FROM restaurant_checks WHERE guest IS NOT NULL
      UNION SELECT 40), ({LASSO_FIT_SQL})
"""

LASSO_SUMMARY_SQL = f"""
WITH s AS ({LASSO_SCORES_SQL}), f AS ({LASSO_FIT_SQL})
SELECT count(*) AS row_count, any_value(f.slope) AS slope, any_value(f.intercept) AS intercept,
       1.0::DOUBLE AS reg_param, 1.0::DOUBLE AS elastic_net, 1e-6::DOUBLE AS tol,
       sqrt(avg((price - prediction) ^ 2)) AS rmse,
       1 - sum((price - prediction) ^ 2) / (count(*) * var_pop(price)) AS r2
FROM s, f
"""

LASSO_SCORES_RMSE_SQL = f"""
SELECT count(*) AS row_count, sqrt(avg((price - prediction) ^ 2)) AS rmse, avg(abs(price - prediction)) AS mae
FROM ({LASSO_SCORES_SQL})
"""

CATERING_FORECAST_SQL = f"""
SELECT (SELECT count(*) FROM restaurant_checks) AS rows_in,
       (SELECT count(*) FROM restaurant_checks WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 20)
         AS rows_after_minimum,
       n AS rows_kept, slope, intercept, intercept + 40 * slope AS prediction_40
FROM ({LASSO_FIT_SQL})
"""

LASSO_PENALTY_SEARCH_SQL = f"""
WITH k AS (SELECT *, ((check_id % 5) + 5) % 5 AS fold FROM ({KEPT_CHECKS_SQL})),
p AS (SELECT unnest([0, 0.1, 1, 10, 100])::DOUBLE AS penalty),
m AS (SELECT f.fold, covar_pop(guest, price) AS c, stddev_pop(guest) AS sx, avg(guest) AS mx, avg(price) AS my
      FROM (SELECT DISTINCT fold FROM k UNION ALL SELECT -1) f JOIN k ON k.fold != f.fold GROUP BY f.fold),
s AS (SELECT *, CASE WHEN sx = 0 THEN 0 ELSE sign(c) * greatest(abs(c) / sx - penalty, 0) / sx END AS slope FROM m, p),
e AS (SELECT penalty, sqrt(avg((price - (my - slope * mx) - slope * guest) ^ 2)) AS cv_rmse
      FROM k JOIN s USING (fold) GROUP BY penalty)
SELECT penalty, cv_rmse, slope, my - slope * mx AS intercept, my - slope * mx + 40 * slope AS prediction_40,
       row_number() OVER (ORDER BY round(cv_rmse, 9), penalty DESC) = 1 AS chosen
FROM e JOIN s USING (penalty) WHERE fold = -1
"""
