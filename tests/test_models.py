"""Held-out accuracy of the learned outputs: failure probabilities and volume forecasts."""

from __future__ import annotations

import math
import os

from fleetpulse.plans import catalog


def log_loss(p, y) -> float:
    total = 0.0
    for pi, yi in zip(p, y):
        pi = min(max(pi, 1e-6), 1 - 1e-6)
        total -= yi * math.log(pi) + (1 - yi) * math.log(1 - pi)
    return total / len(y)


def test_failure_model_is_no_worse_than_the_base_rate(spark, small):
    """Scored runs are the last week; the model learned from the weeks before."""
    scored = catalog.job_failure_model(spark, small).toPandas()
    assert len(scored) > 0
    assert scored["failure_probability"].between(0, 1).all()
    y = scored["failed"].astype(float).tolist()
    base = float(scored["base_rate"].iloc[0])
    model = log_loss(scored["failure_probability"].tolist(), y)
    assert model <= log_loss([base] * len(y), y) + 0.005


def test_forecast_beats_the_fixed_daily_average(spark, data_root):
    f = catalog.transaction_volume_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    f = f.dropna(subset=["actual", "forecast", "trailing_avg"])
    assert len(f) > 50
    assert f["error"].abs().mean() < f["baseline_error"].abs().mean()
