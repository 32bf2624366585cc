"""Every job's physical plan: no cross joins anywhere, and Python only in the tree trainers and the repair of counts."""

import inspect

import pytest

from snapcast.plans import checks, forecast, incidence, repair, report_files, report_tables, series

# Jobs that fit MLlib trees take about a minute each; their plans are checked elsewhere.
MLLIB_FITS = {"italy_fit_scores", "italy_training_rmse", "italy_forecast", "forecast_from_files"}
PYTHON_ALLOWED = {"country_forecasts", "location_forecasts", "country_backtest", "repaired_location_counts"}


def _jobs():
    out = []
    for mod in (report_files, report_tables, series, checks, forecast, incidence, repair):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in MLLIB_FITS:
                continue
            sig = inspect.signature(fn)
            optional = all(p.default is not p.empty for p in list(sig.parameters.values())[2:])
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and optional and "tuple" not in str(sig.return_annotation):
                out.append(fn)
    return out


def _plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs(), ids=lambda f: f"{f.__module__.split('.')[-1]}.{f.__name__}")
def test_plan_shape(spark, small_dir, job):
    plan = _plan_text(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        assert "Python" not in plan and "ArrowEval" not in plan
