"""Streams against batch, restarts from checkpoints, and state kept between runs."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyspark.sql.functions as F
import pytest

from fleetpulse.operators import sessions
from fleetpulse.plans import stateful
from fleetpulse.sinks import tables as tb
from fleetpulse.sources.telemetry import read_telemetry
from fleetpulse.sources.validate import read_validated
from tests.conftest import rows_of


def test_job_status_second_run_emits_nothing(spark, tiny, state_dir):
    first = stateful.job_status_job(spark, tiny, state_dir)
    assert first.count() > 0
    assert stateful.job_status_job(spark, tiny, state_dir).count() == 0
    n, path = tb.latest_version(os.path.join(state_dir, "archive"))
    archive = spark.read.parquet(path)
    assert archive.where(F.col("run_date") < 20260115).count() == 0


class Refusing:
    """A transport that always fails (a made-up outage for the test)."""

    def __call__(self, payload_id, payload):
        return 503, "unavailable"


def test_failed_delivery_stays_unsent(spark, tiny, state_dir):
    first = stateful.replication_error_job(spark, tiny, state_dir, transport=Refusing())
    ones = first.where(F.col("value") == 1).count()
    assert ones > 0
    again = stateful.replication_error_job(spark, tiny, state_dir)
    assert again.where(F.col("value") == 1).count() == ones
    third = stateful.replication_error_job(spark, tiny, state_dir)
    assert third.where(F.col("value") == 1).count() == 0


def test_uncommitted_version_is_skipped(spark, state_dir):
    root = os.path.join(state_dir, "table")
    tb.write_version(spark.range(3), root, 1)
    os.makedirs(os.path.join(root, "v000002", "_temporary"))
    number, path = tb.latest_version(root)
    assert number == 2 and path.endswith("v000001")
    assert spark.read.parquet(path).count() == 3


def test_session_job_persists_final_state(spark, tiny, state_dir):
    points = stateful.session_duration_job(spark, tiny, state_dir)
    requests = read_telemetry(spark, "session_requests", tiny)
    assert rows_of(points.collect()) == rows_of(sessions.session_duration_points(requests).collect())
    kept = sessions.saved_sessions(spark.read.parquet(tb.latest_version(os.path.join(state_dir, "state"))[1]))
    cols = ["server", "session_id", "command", "source_host", "login_name", "db", "elapsedtime_sec",
            "createdate", "updatedate"]
    assert rows_of(kept.select(*cols).collect()) == rows_of(sessions.session_state(requests).collect())


def test_second_delivery_sends_only_what_failed(spark, tiny, state_dir):
    failed = stateful.metric_delivery_job(spark, tiny, state_dir, transport=Refusing(), retries=0)
    assert failed.where("delivered").count() == 0 < failed.count()
    assert stateful.metric_delivery_job(spark, tiny, state_dir).where("delivered").count() == failed.count()
    assert stateful.metric_delivery_job(spark, tiny, state_dir).count() == 0
    assert len([f for f in os.listdir(os.path.join(state_dir, "outbox")) if f.endswith(".json")]) == failed.count()


def test_unreachable_storage_is_an_error(spark):
    with pytest.raises(Exception):
        tb.latest_version("unknown-scheme://nowhere/table")


def test_archive_after_purge(spark, tiny, state_dir):
    rows = stateful.job_archive_after_purge(spark, tiny, state_dir)
    runs, jobs = (read_telemetry(spark, k, tiny) for k in ("job_runs", "job_catalog"))
    expected = runs.where("run_date >= 20260115").join(jobs, ["server", "job_id"], "left_semi").select("server", "instance_id").distinct()
    assert rows_of(rows.select("server", "instance_id").collect()) == rows_of(expected.collect())


def test_validated_read_of_a_folder_with_a_space(spark, tiny, tmp_path):
    samples = read_telemetry(spark, "counter_samples", tiny)
    samples.write.parquet(str(tmp_path / "a b" / "counter_samples"))
    good = read_validated(spark, "counter_samples", str(tmp_path / "a b"), str(tmp_path / "bad rows"))
    bad = spark.read.parquet(str(tmp_path / "bad rows" / "rows"))
    assert good.count() + bad.count() == samples.count() and good.count() > 0


def test_session_job_resumes_from_saved_state(spark, tiny, state_dir):
    """Input in two parts gives the points and the table of one run; a rerun adds nothing."""
    requests = read_telemetry(spark, "session_requests", tiny)
    first, rest = os.path.join(state_dir, "first"), os.path.join(state_dir, "tracker")
    polls = sorted(r[0] for r in requests.select("collected_at").distinct().collect())
    requests.where(F.col("collected_at") < polls[len(polls) // 2]).write.parquet(os.path.join(first, "session_requests"))
    parts = [rows_of(stateful.session_duration_job(spark, folder, rest).collect()) for folder in (first, tiny, tiny)]
    assert parts[0] and parts[1] and not parts[2]
    assert sorted(parts[0] + parts[1], key=repr) == rows_of(sessions.session_duration_points(requests).collect())
    want = rows_of(sessions.session_state(requests).collect())
    for i, cut in enumerate((polls[1], polls[len(polls) // 3], polls[-1])):
        resumed = stateful.session_state_resume(spark, tiny, os.path.join(state_dir, str(i)), cut.replace(tzinfo=dt.timezone.utc))
        assert rows_of(resumed.collect()) == want


def _cut_counters(spark, tiny, folder, minutes):
    """The counter reads up to some minutes into a late hour, as a table of their own."""
    reads = read_telemetry(spark, "os_counters", tiny)
    hour = reads.agg(F.date_trunc("hour", F.max("ts")) - F.expr("INTERVAL 5 HOURS")).first()[0]
    reads.where(F.col("ts") < hour + dt.timedelta(minutes=minutes)).coalesce(1).write.parquet(os.path.join(folder, "os_counters"))
    return reads, reads.where(F.col("ts") >= hour + dt.timedelta(minutes=minutes))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_tables_may_be_folders_under_any_address(spark, tiny, state_dir, scheme):
    runs = read_telemetry(spark, "job_runs", tiny)
    runs.repartition(3).write.parquet(os.path.join(state_dir, "job_runs"))
    assert read_telemetry(spark, "job_runs", scheme + state_dir).count() == runs.count()
    assert read_telemetry(spark, "job_runs", scheme + tiny).count() == runs.count()
    assert read_telemetry(spark, "job_runs", scheme + tiny, streaming=True).isStreaming
