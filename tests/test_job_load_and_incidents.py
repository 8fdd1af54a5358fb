"""Slow runs, job load, incidents and disk forecasts on small hand-made telemetry."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np

from fleetpulse.operators import counters, disks, incidents, jobs, waits
from fleetpulse.sources.telemetry import SCHEMAS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def table(spark, kind: str, rows: list[dict]):
    names = SCHEMAS[kind].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[kind])


def run(n: int, minutes: float, seconds: int, status: int = 1, job: str = "j") -> dict:
    t = at(minutes)
    return {"instance_id": n, "server": "a", "job_id": job, "step_id": 0, "run_status": status, "run_date": int(t.strftime("%Y%m%d")),
            "run_time": int(t.strftime("%H%M%S")), "run_duration": seconds // 3600 * 10000 + seconds // 60 % 60 * 100 + seconds % 60}


def test_slow_runs_equal_brute_force(spark):
    rng = random.Random(1)
    minutes = sorted(rng.choices(range(0, 90 * 1440, 180), k=300))   # some runs start together
    rows = [run(i, m, rng.choice([5, 10, 20, 40, 90, 400, 360_000]), rng.choice([0, 1, 1])) for i, m in enumerate(minutes)]
    rows += [run(999, 30 * 1440, 0), run(1000, 60 * 1440, 5000, 0)]     # exactly 30 days apart
    took = {r["instance_id"]: r["run_duration"] // 10000 * 3600 + r["run_duration"] // 100 % 100 * 60 + r["run_duration"] % 100 for r in rows}
    start = {**dict(enumerate(minutes)), 999: 30 * 1440, 1000: 60 * 1440}
    want = {}
    for r in rows:
        n = r["instance_id"]
        base = [took[b["instance_id"]] for b in rows if b["run_status"] == 1 and start[n] - 30 * 1440 <= start[b["instance_id"]] < start[n]]
        if len(base) >= 5 and statistics.median(base) > 0 and took[n] >= 3 * statistics.median(base):
            want[n] = (len(base), statistics.median(base))
    got = jobs.slow_job_runs(table(spark, "job_runs", rows + rows[:20]), table(spark, "job_catalog", [])).collect()
    assert {r.instance_id: (r.baseline_runs, r.median_s) for r in got} == want and len(got) == len(want) > 10


def test_job_load_across_bucket_edges(spark):
    """Polls at 50, 70, 190 and 200 minutes; the server restarts before the last one."""
    w = [{"server": "a", "collected_at": at(m), "wait_type": t, "wait_time_ms": v, "waiting_tasks_count": 1}
         for m, t, v in [(50, "LCK_M_X", 100), (50, "LCK_M_X", 90), (50, "SLEEP_TASK", 0), (70, "LCK_M_X", 1300), (70, "SLEEP_TASK", 10**9),
                         (190, "LCK_M_X", 8500), (190, "CXPACKET", 5), (200, "LCK_M_X", 1), (215, "CXPACKET", 7)]]
    runs = [run(1, 55, 600), run(2, 58, 300), run(3, 61, 7200, job="long"), run(4, 70, 0, job="edge"), run(5, 195, 60, job="restart")]
    intervals, parts = waits.interval_waits(table(spark, "wait_stats", w))
    assert parts.count() == 2 and {(r.collected_at.minute, r.wait_ms) for r in intervals.collect()} == {(10, 1200), (10, 7200), (35, 0)}
    catalog = table(spark, "job_catalog", [{"job_id": "j", "server": "a", "name": "backup"}])
    got = {r.job_id: tuple(r)[2:] for r in jobs.job_load_impact(intervals, table(spark, "job_runs", runs), catalog).collect()}
    assert got == {"j": ("backup", 1, 1.0, 7200 / 8100), "long": (None, 2, 1.0, 0.0)}


def test_incidents_with_ties_and_gaps(spark):
    signs = [("a", 0, "job_failed"), ("a", 0, "blocking"), ("a", 0, "blocking"), ("a", 20, "engine_down"), ("a", 40.1, "blocking"),
             ("a", 1439, "job_failed"), ("a", 1441, "job_failed"), ("b", 0, "engine_down")]
    rows = spark.createDataFrame([(s, at(m), x) for s, m, x in signs], "server string, time timestamp, signal string")
    got = {(r.server, r.started_at.astimezone(dt.timezone.utc)): (r.ended_at.astimezone(dt.timezone.utc), r.events, r.signals, r.first_signal)
           for r in incidents.incidents(rows).collect()}
    assert got == {("a", at(0)): (at(20), 3, ["blocking", "engine_down", "job_failed"], "blocking"), ("a", at(40.1)): (at(40.1), 1, ["blocking"], "blocking"),
                   ("a", at(1439)): (at(1441), 2, ["job_failed"], "job_failed"), ("b", at(0)): (at(0), 1, ["engine_down"], "engine_down")}


def test_forecast_equals_numpy(spark):
    free = {"C:": [10**13 - 7 * 10**9 * i + (i % 3) * 10**8 for i in range(50)], "D:": [5] * 4, "E:": [10, 20, 30], "F:": [1]}
    rows = [{"server": "a", "device": d, "collected_at": at(30 * i), "free_bytes": v} for d, vs in free.items() for i, v in enumerate(vs)]
    rows += [{**r, "mount_point": "x"} for r in rows[:9]] + [{**rows[0], "free_bytes": 10**14}, {**rows[-1], "free_bytes": None, "collected_at": at(900)}]
    got = {r.device: r for r in disks.volume_full_forecast(table(spark, "disk_volumes", rows)).collect()}
    slope = np.polyfit(np.arange(50) / 48, free["C:"], 1)[0]
    assert sorted(got) == ["C:", "D:", "E:"] and got["D:"].slope_bytes_per_day == 0 and got["D:"].days_left is got["E:"].days_left is None
    assert np.isclose(got["C:"].slope_bytes_per_day, slope, rtol=1e-9) and np.isclose(got["C:"].days_left, free["C:"][-1] / -slope, rtol=1e-9)


def test_spikes_look_back_over_hours(spark):
    """Samples every 10 minutes: only a lookback of three hours gives a baseline of 18."""
    rows = [{"server": "a", "ts": at(10 * i), "path": r"\\a\memory\pages/sec", "cooked_value": 10.0 + i % 2} for i in range(18)]
    rows.append({**rows[0], "ts": at(180), "cooked_value": 99.0})
    found = counters.counter_spikes(table(spark, "counter_samples", rows), lookback_seconds=3 * 3600, min_baseline=18).collect()
    assert [(r.value, r.baseline_mean) for r in found] == [(99.0, 10.5)]
