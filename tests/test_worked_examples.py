"""Small hand-built inputs with results worked out by hand, including odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import ( jobs, processes,
                                  transactions, waits)
from fleetpulse.sources.telemetry import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC)


def waits_df(spark, rows, at=T0, server="S1"):
    return spark.createDataFrame(
        [(server, at, w, tasks, ms, ms, sig) for w, tasks, ms, sig in rows], SCHEMAS["wait_stats"])


def test_top_waits_keeps_the_row_crossing_95(spark):
    df = waits_df(spark, [("A", 1, 7000, 0), ("B", 1, 2000, 0), ("C", 1, 600, 0), ("D", 1, 400, 0),
                          ("SLEEP_TASK", 1, 99999, 0), ("E", 0, 500, 0)])
    got = {r.wait_type: r.prior_total for r in waits.top_waits(df).collect()}
    assert got == {"A": 0, "B": 7000, "C": 9000}


def test_top_waits_stops_at_exactly_95(spark):
    df = waits_df(spark, [("A", 1, 9500, 0), ("B", 1, 500, 0)])
    assert [r.wait_type for r in waits.top_waits(df).collect()] == ["A"]


def test_poll_with_zero_total_gives_nothing(spark):
    df = waits_df(spark, [("A", 1, 0, 0), ("B", 2, 0, 0)])
    assert waits.wait_metrics_job(df).count() == 0


def test_wait_points_average_per_task(spark):
    df = waits_df(spark, [("A", 10, 7000, 1000)])
    got = {r.metric: r.value for r in waits.wait_metrics_job(df).collect()}
    assert got == {"sqlserver.waits.resourcewait": 0.6, "sqlserver.waits.cpuwait": 0.1}
    tags = waits.wait_metrics_job(df).first().tags
    assert tags == ["sqlserver:S1", "WaitType:A"]


def test_repeated_wait_rows_count_once(spark):
    df = waits_df(spark, [("A", 1, 7000, 0), ("A", 1, 7000, 0), ("B", 1, 3000, 0)])
    assert waits.wait_metrics_job(df).count() == 4


def test_counter_metric_names(spark):
    from fleetpulse.operators.counters import counter_metric_name
    df = spark.createDataFrame([("\\\\h\\PhysicalDisk(0 C:)\\Avg. Disk sec/Read",),
                                ("\\\\h\\LogicalDisk(C:)\\% Free Space",),
                                ("\\\\h\\SQLServer:Replication Dist.(x)\\Dist:Delivery Latency",)], "path string")
    got = [r[0] for r in df.select(counter_metric_name(F.col("path"))).collect()]
    assert got == ["sqlserver.avg_disk_sec_read", "sqlserver.pct_free_space", "sqlserver.dist:delivery_latency"]


def test_disk_instance_tags(spark):
    from fleetpulse.operators.counters import disk_instance_tag
    df = spark.createDataFrame([("0 c:",), ("_Total",), ("12 d:",), ("e:",)], "n string")
    assert [r[0] for r in df.select(disk_instance_tag(F.col("n"))).collect()] == ["C", "Total", "D", "E"]


@pytest.mark.parametrize("deltas,avg,emitted", [
    ((100, 101, 150), 117, 22),
    ((200, 200, 70), 156, None),
    ((1000, 1002, 999), 1000, 0),
])
def test_transaction_deviation(spark, deltas, avg, emitted):
    rows = [("S1", T0 + dt.timedelta(hours=i), d) for i, d in enumerate(deltas)]
    df = spark.createDataFrame(rows, "server string, time timestamp, total_transactions long")
    with_avg = transactions.trailing_average(df)
    last = with_avg.orderBy(F.col("time").desc()).first()
    assert last.avg_transactions == avg
    pts = transactions.transaction_deviation(with_avg).where(F.col("ts") == last.time).collect()
    assert (pts[0].value if pts else None) == emitted


def test_zero_delta_gives_no_deviation(spark):
    df = spark.createDataFrame([("S1", T0, 0)], "server string, time timestamp, total_transactions long")
    assert transactions.transaction_deviation(transactions.trailing_average(df)).count() == 0


def test_hourly_delta_needs_two_reads_in_the_span(spark):
    def read(minute, value):
        return ("S1", T0 + dt.timedelta(minutes=minute), "SQLServer:Databases" + " " * 10,
                "Transactions/sec" + " " * 20, "_Total" + " " * 30, value, 272696576)
    rows = [read(0, 10), read(58, 70), read(59, 999),  # the read at minute 59 is outside the span
            read(60, 5)]  # a single read in the next hour gives no row
    df = spark.createDataFrame(rows, SCHEMAS["os_counters"])
    got = transactions.hourly_transactions(df).collect()
    assert [(r.total_transactions, r.time.minute) for r in got] == [(60, 58)]


@pytest.mark.parametrize("as_of,normal,legacy", [
    (dt.datetime(2024, 1, 15), 20231215, 20240015),
    (dt.datetime(2024, 3, 31), 20240229, 20240231),
])
def test_month_cutoff(as_of, normal, legacy):
    assert jobs.month_cutoff(as_of) == normal
    assert jobs.month_cutoff(as_of, legacy=True) == legacy


def test_status_labels(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "s int")
    got = [r[0] for r in df.orderBy("s").select(jobs.status_label(F.col("s"))).collect()]
    assert got == ["Failed", "Succesful", None, "Cancelled", "In Progress", None]


def activity(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["job_activity"])


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["job_catalog"])


def test_job_stop_ties_and_never_requested(spark):
    cat = catalog_df(spark, [("J1", "S1", "logreader", None, 13, "REPL-LogReader", True),
                             ("J2", "S1", "dist", None, 10, "REPL-Distribution", True),
                             ("J3", "S1", "other", None, 0, "Database Maintenance", True)])
    r = T0 - dt.timedelta(hours=1)
    act = activity(spark, [
        ("S1", T0, 1, "J1", r, r, None, None), ("S1", T0, 2, "J1", r, r, r, None),  # tie on request date
        ("S1", T0, 1, "J2", None, None, None, None), ("S1", T0, 2, "J2", None, None, T0, None),
        ("S1", T0, 1, "J3", r, r, r, None)])
    got = sorted((row.job_id, row.value) for row in jobs.stopped_jobs(act, cat).collect())
    assert got == [("J1", 0.0), ("J1", 1.0), ("J2", 0.0)]


def test_snapshot_job_latest_session(spark):
    cat = catalog_df(spark, [("J1", "S1", "snap", None, 15, "REPL-Snapshot", True)])
    t1, t2, t3 = T0, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10)
    act = activity(spark, [
        ("S1", t1, 7, "J1", t1, None, None, None),
        ("S1", t2, 1, "J1", t1, t1, None, None), ("S1", t2, 8, "J1", t2, t2, None, None),
        ("S1", t3, 9, "J1", t3, t3, t3, None)])
    got = [r.value for r in jobs.running_snapshot_jobs(act, cat).orderBy("ts").collect()]
    assert got == [0.0, 1.0, 0.0]


def test_process_count_status(spark):
    rule = processes.ProcessRule("svc", ("svc.exe",), True, warning=(3, 5), critical=(1, 7))
    rows = []
    for i, n in enumerate((0, 2, 3, 5, 7, 8)):
        at = T0 + dt.timedelta(minutes=i)
        rows.append(("S1", at, 1, "other.exe", None, None))
        rows += [("S1", at, 100 + p, "SVC.EXE", None, None) for p in range(n)]
    df = spark.createDataFrame(rows, SCHEMAS["process_snapshots"])
    got = [r.status for r in processes.process_check(df, (rule,)).orderBy("collected_at").collect()]
    assert got == ["CRITICAL", "WARNING", "OK", "OK", "WARNING", "CRITICAL"]
