"""One forecast model for all series against a plain version of the same rule."""

import datetime as dt
import math
import random

import pytest

from snapcast.models import levels
from snapcast.plans import forecast

START = dt.date(2020, 1, 1)


def table(spark, series):
    rows = [(name, START + dt.timedelta(days=day), value) for name, values in series.items() for day, value in values.items()]
    return spark.createDataFrame(rows, "country string, reportedDate date, new bigint")


def state(values, until):
    """Level, recent mean and trend from the days up to ``until``."""
    known = [values[day] for day in sorted(values) if day <= until]
    level, recent = (sum(known[-n:]) / len(known[-n:]) for n in (28, 7))
    steps = 2 * math.log2((max(recent, 0) + 1) / (max(level, 0) + 1))
    return level, recent, max(-3, min(3, int(math.copysign(math.floor(abs(steps) + 0.5), steps))))


def plain_moves(series, days):
    cases = {}
    for values in series.values():
        for day in values:
            level, _, trend = state(values, day)
            for ahead in range(1, days + 1):
                if level > 0 and day + ahead in values:
                    factor = max(-100, min(100, values[day + ahead] / level))
                    cases.setdefault((math.ceil(ahead / 7), trend), []).append((factor, math.ceil(level * 1000)))
    out = {}
    for cell, found in cases.items():
        total, below = sum(w for _, w in found), 0
        for factor, weight in sorted(found):
            below += weight
            if 2 * below >= total:
                out[cell] = factor
                break
    return out


def made_up_series():
    some = random.Random(3)
    series = {name: {day: int(scale * (1 + 0.02 * day) * some.uniform(0.2, 2)) for day in range(80) if some.random() < 0.9} for name, scale in [("a", 50), ("b", 9), ("c", 400)]}
    return series | {"short": {70: 12, 71: -3}, "one": {5: 8}, "falling": {day: 5 - day for day in range(40)}}


def test_forecasts_follow_the_plain_rule(spark):
    series = made_up_series()
    moves = plain_moves(series, 28)
    got = {(r.country, r.horizon): r for r in levels.forecast_series(table(spark, series), 28).collect()}
    assert len(got) == 28 * len(series)
    for (name, horizon), r in got.items():
        level, _, trend = state(series[name], max(series[name]))
        assert r.forecast_date == START + dt.timedelta(days=max(series[name]) + horizon)
        # factors are rounded to hundredths
        want = max(0.0, level * moves.get((math.ceil(horizon / 7), trend), 1.0))
        assert r.prediction == pytest.approx(want, abs=0.006 * abs(level) + 1e-9)


def test_backtest_hides_the_last_days(spark):
    series = made_up_series()
    visible = {name: {d: v for d, v in values.items() if d <= max(values) - 28} for name, values in series.items()}
    visible = {name: values for name, values in visible.items() if values}
    moves, errors = plain_moves(visible, 28), []
    for name, values in visible.items():
        level, recent, trend = state(values, max(values))
        for day in series[name].keys() - values.keys():
            week = math.ceil(min(28, day - max(values)) / 7)
            errors.append((abs(series[name][day] - max(0.0, level * moves.get((week, trend), 1.0))), abs(series[name][day] - recent)))
    got = levels.backtest(table(spark, series), 28)
    assert got[0] == pytest.approx(sum(e for e, _ in errors) / len(errors), rel=0.01)
    assert got[1] == pytest.approx(sum(e for _, e in errors) / len(errors), abs=1e-5)
    assert levels.backtest(table(spark, {"one": {5: 8}}), 28) == (None, None)


def test_model_beats_the_plain_forecast(spark, medium_dir):
    rows = forecast.next_four_weeks(spark, medium_dir).collect()
    assert rows and all(r.prediction >= 0 and math.isfinite(r.prediction) for r in rows)
    assert {r.horizon for r in rows} == set(range(1, 29)) and len({(r.model_mae, r.naive_mae) for r in rows}) == 1
    assert rows[0].model_mae < rows[0].naive_mae
    assert sorted(rows) == sorted(forecast.next_four_weeks(spark, medium_dir).collect())
