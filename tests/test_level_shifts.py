"""Lasting changes of transaction volume: planted ones are found, a daily cycle is none."""

from __future__ import annotations

import datetime as dt
from functools import cache

import numpy as np
import pytest

from fleetpulse.operators.level_shifts import cut_levels, hourly_rates, transaction_level_shifts
from fleetpulse.sources.telemetry import SCHEMAS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(8))
def test_levels_equal_all_ways_to_cut(seed):
    rng, least = np.random.default_rng(seed), 3
    x = rng.normal(size=14) * 0.3 + np.repeat([0, seed % 3, 0], [5, 4, 5])
    price = 3 * np.log(len(x)) * np.mean(np.diff(x) ** 2) / 2

    @cache
    def best(at: int) -> tuple[float, tuple]:
        if at == len(x):
            return 0.0, ()
        ways = [(((x[at:to] - x[at:to].mean()) ** 2).sum() + price + best(to)[0], (at, *best(to)[1]))
                for to in range(at + least, len(x) + 1) if best(to)[0] < np.inf]
        return min(ways, default=(np.inf, ()))

    assert cut_levels(x, least) == list(best(0)[1])


def test_planted_shift_and_flat_series(spark):
    """Hourly reads with a daily cycle: server a doubles after 10 days, b never changes, c is new."""
    rows, rng = [], np.random.default_rng(5)
    for server, hours in (("a", 480), ("b", 480), ("c", 30)):
        total = 10**12
        for h in range(hours):
            rate = 100 * (2 + np.sin(h * np.pi / 12)) * (2 if server == "a" and h >= 240 else 1) * np.exp(rng.normal() * 0.05)
            for minute, value in ((0, total), (58, total + int(rate * 3480))):
                rows.append((server, T0 + dt.timedelta(hours=h, minutes=minute), "o", "Transactions/sec  ", "_Total  ", value, 1))
            total += int(rate * 3600)
    got = transaction_level_shifts(hourly_rates(spark.createDataFrame(rows, SCHEMAS["os_counters"]))).orderBy("server", "started_at").collect()
    assert [(r.server, r.hours) for r in got] == [("a", 240), ("a", 240), ("b", 480), ("c", 30)]
    assert got[0].change is None and abs(got[1].change - 1) < 0.05
    assert got[1].started_at.astimezone(dt.timezone.utc) == T0 + dt.timedelta(hours=240)
