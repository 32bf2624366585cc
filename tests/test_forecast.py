import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from snapcast.models import trees as T
from snapcast.plans import forecast
from snapcast.plans import series as series_plans


def test_single_split_is_the_best_split():
    rng = np.random.default_rng(7)
    x = np.arange(1, 41, dtype=float)
    y = np.where(x < 17, 2.0, 9.0) + rng.normal(0, 0.1, x.size)
    thresholds, cuts = T._cut_positions(x)
    tree, _ = T._fit_tree(y, thresholds, cuts, depth=1)
    best = min(
        ((t, ((y[x <= t] - y[x <= t].mean()) ** 2).sum() + ((y[x > t] - y[x > t].mean()) ** 2).sum()) for t in (x[:-1] + 0.5)),
        key=lambda p: p[1],
    )
    assert tree[0] == pytest.approx(best[0])


def test_boosting_beats_a_constant_and_repeats():
    x = np.arange(1.0, 121.0)
    y = 50 * np.exp(-((x - 40) ** 2) / 200)
    trees, weights = T.boost(x, y, max_iter=30, loss="absolute")
    fitted = T.predict_boosted(trees, weights, x)
    assert np.sqrt(np.mean((fitted - y) ** 2)) < np.std(y)
    trees2, weights2 = T.boost(x, y, max_iter=30, loss="absolute")
    assert np.allclose(T.predict_boosted(trees2, weights2, x), fitted)


def test_country_forecasts_cover_every_country(spark, medium_dir):
    out = forecast.country_forecasts(spark, medium_dir).collect()
    countries = {r.country for r in series_plans.country_series(spark, medium_dir).select("country").distinct().collect()}
    assert {r.country for r in out} == countries
    assert all(sorted(r.day for r in out if r.country == c) == [200, 300, 400, 500] for c in countries)
    assert all(np.isfinite(r.prediction) for r in out)


def test_series_features(spark, medium_dir):
    rows = forecast.italy_features(spark, medium_dir).select("day", "reportedDate", vector_to_array("features").alias("f")).collect()
    assert all(r.f == [float(r.day)] for r in rows)
    assert sum(r.reportedDate is None for r in rows) == 20


def test_mllib_trees_fit_and_forecast(spark, medium_dir):
    series = series_plans.focus_country_series(spark, medium_dir, "Italy")
    train = forecast.training_set(series)
    model = T.fit_gbt(train, max_iter=5, loss="absolute")
    preds = T.forecast_days(model, spark.createDataFrame([(200,), (500,)], "day int")).collect()
    assert [r.day for r in preds] == [200, 500]
    scored = model.transform(train).select("new", "prediction").collect()
    assert len(scored) == series.count() + 20
    train.unpersist()


def test_tree_matches_greedy_brute_force_on_random_data():
    rng = np.random.default_rng(11)

    def sse(v):
        return ((v - v.mean()) ** 2).sum() if v.size else 0.0

    def best_split(xs, ys, thresholds):
        best_t, best = None, sse(ys)
        for t in thresholds:
            l, r = ys[xs <= t], ys[xs > t]
            if l.size and r.size and sse(l) + sse(r) < best - 1e-12:
                best_t, best = t, sse(l) + sse(r)
        return best_t

    def greedy_sse(xs, ys, thresholds, depth):
        t = best_split(xs, ys, thresholds) if depth and ys.size > 1 else None
        if t is None:
            return sse(ys)
        return greedy_sse(xs[xs <= t], ys[xs <= t], thresholds, depth - 1) + greedy_sse(
            xs[xs > t], ys[xs > t], thresholds, depth - 1
        )

    for _ in range(20):
        x = np.sort(rng.integers(0, 30, 25).astype(float))
        y = rng.normal(0, 1, x.size)
        thresholds, cuts = T._cut_positions(x)
        _, fitted = T._fit_tree(y, thresholds, cuts, depth=3)
        assert np.isclose(((y - fitted) ** 2).sum(), greedy_sse(x, y, thresholds, 3))


def test_location_forecasts_cover_every_location(spark, medium_dir):
    out = forecast.location_forecasts(spark, medium_dir)
    keys = series_plans.location_series(spark, medium_dir).select("combinedKey").distinct().count()
    assert out.count() == 4 * keys
    assert out.where("prediction IS NULL OR isnan(prediction)").count() == 0


def test_backtest_scores_held_out_days(spark):
    import pandas as pd

    # Made-up series: a smooth wave per country, long enough to hold out 28 days.
    rows = []
    for c, scale in (("A", 10.0), ("B", 50.0)):
        for d in range(1, 121):
            rows.append((c, d, int(scale * np.sin(d / 20.0) ** 2)))
    rows.append(("C", 1, 5))  # too short to back-test
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["country", "day", "new"]))
    out = {r.country: r for r in T.grouped_backtest(df, ["country"], holdout=28, max_iter=40).collect()}
    assert set(out) == {"A", "B", "C"} and out.pop("C").mae is None
    assert all(r.train_rows == 92 and r.test_rows == 28 for r in out.values())
    assert all(r.mae >= 0 and r.rmse >= r.mae - 1e-9 for r in out.values())


def test_country_backtest_runs(spark, medium_dir):
    out = forecast.country_backtest(spark, medium_dir).collect()
    assert len(out) == series_plans.start_dates(spark, medium_dir).count()
    assert all(r.test_rows == 28 or r.mae is None for r in out)


def test_short_series_are_reported_without_errors(spark):
    df = spark.createDataFrame([("A", d, d) for d in range(5)], "country string, day int, new int")
    row = T.grouped_backtest(df, ["country"], holdout=28).first()
    assert (row.country, row.train_rows, row.test_rows, row.mae) == ("A", 5, 0, None)
