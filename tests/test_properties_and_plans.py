"""Properties that hold for any input, and the shape of the physical plans."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import catalog
from fleetpulse.sources.telemetry import read_telemetry
from fleetpulse.operators import counters, sessions, waits
from tests.conftest import rows_of


def test_fleet_result_is_union_of_single_servers(spark, tiny):
    ws = read_telemetry(spark, "wait_stats", tiny)
    whole = rows_of(waits.wait_metrics_job(ws).collect())
    parts = []
    for (server,) in ws.select("server").distinct().collect():
        parts += waits.wait_metrics_job(ws.where(F.col("server") == server)).collect()
    assert whole == rows_of(parts)


@pytest.mark.parametrize("name", ["wait_interval_deltas", "sampling_bursts", "engine_down_polls",
                                  "job_failure_streaks"])
def test_results_do_not_depend_on_partitioning(spark, tiny, name):
    fn = getattr(catalog, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(fn(spark, tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(fn(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("name,value_cols,keys", [
    ("counter_percentiles_approx", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
     ["server", "path", "instance_name", "hour"]),
])
def test_percentiles_are_sample_values_within_one_percent_rank(spark, small, name, value_cols, keys):
    got = getattr(catalog, name)(spark, small).toPandas()
    s = read_telemetry(spark, "counter_samples", small).where(~F.isnan("cooked_value")).dropDuplicates() \
        .withColumn("path", F.lower("path")).withColumn("hour", F.date_trunc("hour", "ts")).toPandas()
    groups = {k: sorted(g["cooked_value"]) for k, g in s.groupby(keys, dropna=False)}
    checked = 0
    for row in got.itertuples(index=False):
        key = tuple(getattr(row, k) for k in keys)
        vals = groups.get(key)
        if vals is None:
            continue
        n = len(vals)
        assert row.samples == n
        for col, q in value_cols.items():
            v = getattr(row, col)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        checked += 1
    assert checked > 0


def test_distinct_estimates_close_to_exact(spark, small):
    est = catalog.distinct_series_approx(spark, small).toPandas()
    s = read_telemetry(spark, "counter_samples", small)
    exact = s.groupBy("server", F.to_date("ts").alias("day")).agg(
        F.count_distinct(F.lower("path"), F.coalesce("instance_name", F.lit("\u0000"))).alias("n")).toPandas()
    m = est.merge(exact, on=["server", "day"])
    assert len(m) == len(est)
    good = sum(abs(r.series_est - r.n) <= 0.05 * r.n for r in m.itertuples())
    assert good >= math.ceil(0.95 * len(m))


def test_validated_read_keeps_every_row_accounted(spark, odd, state_dir):
    good = catalog.telemetry_read_validate(spark, odd, state_dir)
    bad = spark.read.parquet(f"{state_dir}/rows")
    total = read_telemetry(spark, "counter_samples", odd).count()
    assert good.count() + bad.count() == total
    assert good.where(F.isnan("cooked_value") | F.col("ts").isNull()).count() == 0


def test_validated_reads_share_a_quarantine_without_mixing_kinds(spark, tiny, state_dir):
    from fleetpulse.sources import validate
    # A landing folder with one good file and one written by a collector with other columns.
    landing = os.path.join(state_dir, "landing")
    waits = read_telemetry(spark, "wait_stats", tiny)
    waits.coalesce(1).write.parquet(os.path.join(landing, "wait_stats.parquet"))
    waits.select("server", F.col("wait_type").alias("wait_name")).coalesce(1).write.mode(
        "append").parquet(os.path.join(landing, "wait_stats.parquet"))
    read_telemetry(spark, "job_runs", tiny).coalesce(1).write.parquet(os.path.join(landing, "job_runs.parquet"))
    q = os.path.join(state_dir, "quarantine")
    runs = validate.read_validated(spark, "job_runs", landing, q, problems=F.lit(None).cast("string"))
    got = validate.read_validated(spark, "wait_stats", landing, q, problems=F.lit(None).cast("string"))
    assert runs.count() == read_telemetry(spark, "job_runs", tiny).count()
    assert got.count() == waits.count()
    verdicts = spark.read.parquet(os.path.join(q, "files"))
    by_kind = {(r["kind"], r["accepted"]): r["count"] for r in verdicts.groupBy("kind", "accepted").count().collect()}
    assert by_kind == {("job_runs", True): 1, ("wait_stats", True): 1, ("wait_stats", False): 1}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["wait_metrics_job", "file_io_metrics_job", "counter_hourly_rollup",
                                  "sampling_bursts", "job_failure_streaks", "server_health_daily",
                                  "process_check_job", "custom_counter_metrics"])
def test_batch_plans_have_no_python_rows_or_cartesian_products(spark, tiny, name):
    plan = _plan(getattr(catalog, name)(spark, tiny))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["hot_files_daily_top10", "longest_requests_top10"])
def test_top_k_reports_limit_each_group_before_the_shuffle(spark, tiny, name):
    # A day of a large fleet holds many files; only the first k per map task may cross the shuffle.
    plan = _plan(getattr(catalog, name)(spark, tiny))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    partial = plan.index("Partial")
    assert plan.rfind("Exchange", 0, partial) != -1


def test_parquet_scans_prune_columns(spark, tiny):
    df = catalog.late_sample_report(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<server:string,ts:timestamp,landed_at:timestamp>" in plan


@pytest.mark.parametrize("operator", [counters.counter_percentiles, counters.counter_spikes, counters.counter_metrics_job, counters.counter_hourly_rollup])
def test_a_larger_table_of_samples_takes_more_tasks(spark, tiny, monkeypatch, operator):
    samples = read_telemetry(spark, "counter_samples", tiny)
    want = operator(samples).count()
    monkeypatch.setattr(counters, "TASK_SAMPLES", samples.count() // 40)
    got = operator(samples)
    assert got.rdd.getNumPartitions() >= 40 and got.count() == want


def test_session_points_are_not_shuffled(spark, tiny):
    """Tracked rows are multiplied by the polls that they live for after the last shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = sessions.session_duration_points(read_telemetry(spark, "session_requests", tiny))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")
