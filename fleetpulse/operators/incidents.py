"""Incidents: trouble signs of several telemetry sources that come close together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import seconds_between
from fleetpulse.functions.sequences import with_neighbours, with_segment_start
from fleetpulse.functions.timeutil import run_timestamp

ENGINE = "sqlservr.exe"
BLOCKED_COUNTER = r"\processes blocked"
SIGNALS = ("blocking", "engine_down", "job_failed", "replica_unhealthy", "replication_error")


def trouble_signs(processes: DataFrame, job_runs: DataFrame, repl_errors: DataFrame, replicas: DataFrame,
                  samples: DataFrame) -> DataFrame:
    """server, time and signal: polls without a database engine, failed job runs, replication
    errors with a text, polls with an unhealthy own replica, and samples with blocked processes."""
    running = F.coalesce(F.lower("name") == ENGINE, F.lit(False))
    down = processes.groupBy("server", "collected_at").agg(F.bool_or(running).alias("_up")).where("NOT _up")
    failed = job_runs.where((F.col("step_id") == 0) & (F.col("run_status") == 0))
    errors = repl_errors.where(F.trim("error_text") != "")
    unhealthy = replicas.where((F.col("replica_server_name") == F.col("server")) & ~F.col("synchronization_health").eqNullSafe(2))
    blocked = samples.where(F.lower("path").endswith(BLOCKED_COUNTER) & (F.col("cooked_value") >= 1) & ~F.isnan("cooked_value"))
    parts = {"engine_down": (down, F.col("collected_at")), "job_failed": (failed, run_timestamp("run_date", "run_time")),
             "replication_error": (errors, F.col("time")), "replica_unhealthy": (unhealthy, F.col("collected_at")),
             "blocking": (blocked, F.col("ts"))}
    return reduce(DataFrame.unionByName, [df.select("server", time.alias("time"), F.lit(name).alias("signal")) for name, (df, time) in parts.items()])


def incidents(signs: DataFrame, gap_minutes: float = 20) -> DataFrame:
    """One row per incident: the longest runs of a server's signs in which neighbours are at most
    ``gap_minutes`` apart. Equal signs count once; of several first ones, the alphabetically
    first is ``first_signal``. A busy server is walked in time buckets, not in one task."""
    seen = [F.bool_or(F.col("signal") == s).alias(s) for s in SIGNALS]
    times = signs.where("server IS NOT NULL AND time IS NOT NULL").groupBy("server", "time").agg(*seen, F.min("signal").alias("_first"))
    near = with_neighbours(times, ["server"], ["time"])
    starts = F.col("prev_time").isNull() | (seconds_between("prev_time", "time") > gap_minutes * 60)
    runs = with_segment_start(near, ["server"], ["time"], starts, name="started_at")
    at_once = reduce(lambda a, b: a + b, [F.col(s).cast("long") for s in SIGNALS])
    found = runs.groupBy("server", "started_at").agg(
        F.max("time").alias("ended_at"), F.sum(at_once).alias("events"), *[F.bool_or(s).alias(s) for s in SIGNALS],
        F.min_by("_first", "time").alias("first_signal"))
    names = F.filter(F.array(*[F.when(F.col(s), F.lit(s)) for s in SIGNALS]), lambda s: s.isNotNull())
    return found.select("server", "started_at", "ended_at", "events", names.alias("signals"), "first_signal")
