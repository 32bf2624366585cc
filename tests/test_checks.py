import math

import pytest
from pyspark.ml.functions import vector_to_array

from snapcast.functions.rules import minimum_rule, plausibility_rule, register_rule_functions
from snapcast.models import regression as R
from snapcast.operators.chunks import with_chunk
from snapcast.operators.quality import enforce_rules, rejected_rows, rejection_summary
from snapcast.plans import checks as plans
from tests.oracle import assert_matches

JOBS = [
    (plans.minimum_rule_values, plans.MINIMUM_RULE_SQL),
    (plans.cross_column_rule_values, plans.CROSS_COLUMN_RULE_SQL),
    (plans.kept_checks, plans.KEPT_CHECKS_SQL),
    (plans.quarantine_checks, plans.QUARANTINE_SQL),
    (plans.rejection_summary, plans.REJECTION_SUMMARY_SQL),
    (plans.price_by_party_size, plans.PRICE_BY_PARTY_SIZE_SQL),
    (plans.first_checks, plans.FIRST_CHECKS_SQL),
    (plans.id_ranges, plans.ID_RANGES_SQL),
    (plans.export_id_ranges, plans.EXPORT_ID_RANGES_SQL),
    (plans.lasso_scores, plans.LASSO_SCORES_SQL),
    (plans.lasso_residuals, plans.LASSO_RESIDUALS_SQL),
    (plans.lasso_guest_predictions, plans.LASSO_GUEST_PREDICTIONS_SQL),
    (plans.lasso_summary, plans.LASSO_SUMMARY_SQL),
    (plans.lasso_scores_rmse, plans.LASSO_SCORES_RMSE_SQL),
    (plans.catering_forecast, plans.CATERING_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_check_jobs_match_sql(spark, tables_dir, job, sql):
    assert_matches(job(spark, tables_dir), tables_dir, sql, places=6)


RULE_CASES = [
    # guest, price, minimum rule, cross-column rule, kept
    (2, 19.99, -1.0, 19.99, False),
    (2, 20.0, 20.0, 20.0, True),
    (13, 90.0, 90.0, 90.0, True),
    (13, 90.01, 90.01, -1.0, False),
    (14, 500.0, 500.0, 500.0, True),
    (None, 50.0, 50.0, -1.0, False),
    (5, None, -1.0, -1.0, False),
    (20, float("nan"), -1.0, -1.0, False),
]


def _cases(spark):
    return spark.createDataFrame(
        [(i, g, p) for i, (g, p, *_rest) in enumerate(RULE_CASES)], "check_id bigint, guest int, price double"
    )


def test_rule_boundaries(spark):
    df = _cases(spark)
    rows = df.select("check_id", minimum_rule().alias("m"), plausibility_rule().alias("x")).orderBy("check_id").collect()
    for r, (_, _, m, x, _) in zip(rows, RULE_CASES):
        assert r.m == m and r.x == x
    kept = {r.check_id for r in enforce_rules(df).collect()}
    assert kept == {i for i, c in enumerate(RULE_CASES) if c[4]}
    rejected = {r.check_id: r.rule for r in rejected_rows(df).collect()}
    assert set(rejected) | kept == set(range(len(RULE_CASES))) and not set(rejected) & kept
    assert rejected[0] == "minimum" and rejected[3] == "cross_column" and rejected[5] == "cross_column"
    summary = [tuple(r) for r in rejection_summary(df).orderBy("ordinal").collect()]
    assert summary == [(1, "minimum", 8, 3, 5), (2, "cross_column", 5, 2, 3)]


def test_rules_as_sql_functions(spark):
    register_rule_functions(spark)
    _cases(spark).createOrReplaceTempView("rule_cases")
    rows = spark.sql(
        "SELECT check_id, minimumPriceRule(price) AS m, priceCorrelationRule(price, guest) AS x "
        "FROM rule_cases ORDER BY check_id"
    ).collect()
    for r, (_, _, m, x, _) in zip(rows, RULE_CASES):
        assert r.m == m and r.x == x
    plan = spark.sql("SELECT minimumPriceRule(price) FROM rule_cases")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_chunk_cases(spark):
    for n, expect in [(100, 10), (105, 11), (7, 7)]:
        df = spark.range(n).withColumnRenamed("id", "check_id")
        assert with_chunk(df, "check_id", 10).select("chunk").distinct().count() == expect
    sparse = spark.createDataFrame([(-7,), (-1,), (0,), (1000,), (3,)], "check_id bigint")
    chunks = {r.check_id: r.chunk for r in with_chunk(sparse, "check_id", 10).collect()}
    assert chunks == {-7: -7, -1: -1, 0: 0, 1000: 1000, 3: 3}
    wide = spark.createDataFrame([(i,) for i in range(-25, 25)], "check_id bigint")
    chunks = {r.check_id: r.chunk for r in with_chunk(wide, "check_id", 10).collect()}
    assert all(chunks[i] == math.floor(i / 5) for i in range(-25, 25))


def test_mllib_lasso_agrees_with_closed_form(spark, medium_dir):
    assembled = plans.check_features(spark, medium_dir)
    model = R.fit_lasso(assembled)
    _, fit = plans.fit_price_lasso(spark, medium_dir)
    assert model.coefficients[0] == pytest.approx(fit.slope, rel=1e-6)
    assert model.intercept == pytest.approx(fit.intercept, rel=1e-6)
    hist = plans.lasso_history(spark, medium_dir).collect()
    assert 1 <= len(hist) <= 41 and hist[0].total_iterations <= 40


def test_features_are_the_guest(spark, medium_dir):
    rows = plans.check_features(spark, medium_dir).select("guest", "price", "label", vector_to_array("features").alias("f")).collect()
    assert all(r.label == r.price and r.f == [float(r.guest)] for r in rows)


def test_sample_is_about_a_tenth(spark, medium_dir):
    n = spark.read.parquet(f"{medium_dir}/restaurant_checks.parquet").count()
    s = plans.sample_tenth(spark, medium_dir)
    k = s.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert s.select("check_id").distinct().count() == k
    assert sorted(r.check_id for r in s.collect()) == sorted(r.check_id for r in plans.sample_tenth(spark, medium_dir).collect())


def test_quarantine_and_kept_hold_every_check_once(spark, medium_dir):
    from snapcast.operators.quality import split_by_rules
    from snapcast.session import scratch_path

    checks = spark.read.parquet(f"{medium_dir}/restaurant_checks.parquet")
    kept_path, rejected_path = split_by_rules(checks, scratch_path(spark, "test_split"))
    kept = [r.check_id for r in spark.read.parquet(kept_path).collect()]
    rejected = [r.check_id for r in spark.read.parquet(rejected_path).collect()]
    assert sorted(kept + rejected) == sorted(r.check_id for r in checks.collect())
    assert sorted(kept) == sorted(r.check_id for r in enforce_rules(checks).collect())


def test_lasso_without_training_rows(spark):
    empty = spark.createDataFrame([(1, 5.0)], "guest int, price double").where("price > 100")
    fit = R.lasso_1d(empty, "guest", "price")
    assert fit.row_count == 0 and fit.slope is None
    scored = spark.createDataFrame([(3,)], "guest int").select(fit.predict("guest").alias("p")).first()
    assert scored.p is None


def test_lasso_closed_form_minimises_its_objective(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    for scale in (5.0, 0.01):
        # Made-up checks: price roughly linear in party size; a tiny slope is shrunk to zero.
        x = rng.integers(1, 30, 200).astype(float)
        y = 20 + scale * x + rng.normal(0, 1, x.size)
        df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(x, y)], "guest int, price double")
        fit = R.lasso_1d(df, "guest", "price", reg_param=1.0)
        sx = x.std()

        def objective(slope):
            intercept = y.mean() - slope * x.mean()
            return ((y - intercept - slope * x) ** 2).mean() / 2 + 1.0 * sx * abs(slope)

        grid = np.linspace(fit.slope - 1, fit.slope + 1, 2001)
        assert objective(fit.slope) <= min(objective(s) for s in grid) + 1e-9
        if scale < 0.1:
            assert fit.slope == 0.0 and fit.intercept == pytest.approx(y.mean())
