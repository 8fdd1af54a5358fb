"""Jobs that keep state between runs: archives, sent ledgers, history and current values.

Every job takes ``state_dir``, the folder holding its tables (by default a new
folder under the session's shared state root). Tables that are replaced as a
whole are written as new versions (``v000001``, ``v000002``, ...), so a run
never overwrites a path it is reading; a run that fails part-way leaves the
previous version in place. Delivery receipts are written once before
anything is marked sent, so a retried task or a re-evaluated plan cannot mark
a point that was not delivered.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.points import POINT_COLUMNS
from fleetpulse.operators import (availability, fileio, jobs, replication, sessions,
                                  transactions, waits)
from fleetpulse.session import new_run_dir
from fleetpulse.sinks import outbox
from fleetpulse.sinks import payloads as pl
from fleetpulse.sinks import tables as tb
from fleetpulse.sources.telemetry import Tables

DEFAULT_JOB_STATUS_AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def _state(spark: SparkSession, state_dir: str | None, name: str) -> str:
    return state_dir or new_run_dir(spark, name)


def _persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps see exactly what was written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _next_version(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    n, _ = tb.latest_version(root)
    path = tb.write_version(rows, root, n + 1)
    return spark.read.schema(rows.schema).parquet(path)


def _current_version(spark: SparkSession, root: str, schema) -> DataFrame:
    _, path = tb.latest_version(root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def deliver_points(points: DataFrame, state_dir: str, key_col: str, transport=None,
                   max_points: int = 100) -> DataFrame:
    """Deliver points as payloads and return the ``(server, record_id)`` keys of the
    points whose payload was delivered. Receipts are appended to ``receipts``."""
    transport = transport or pl.FileTransport(os.path.join(state_dir, "outbox"))
    # Written before it is sent: points keep the batch that they were delivered in.
    batched = _persist(pl.batch_points(points, max_points, record=key_col), os.path.join(
        state_dir, "batches", dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")))
    payloads = pl.payloads_from_batches(batched)
    receipts = _persist(pl.deliver_series(payloads, transport),
                        os.path.join(state_dir, "receipts", dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")))
    ok = receipts.where("delivered").select("host", "ts", "batch_no")
    return batched.join(ok, ["host", "ts", "batch_no"], "left_semi").select(
        F.col("host").alias("server"), F.col(key_col).alias("record_id"))


# --- job status -------------------------------------------------------------

def _archive_job_runs(spark: SparkSession, tables_dir: str, archive_root: str, cutoff: int) -> DataFrame:
    """The archive with the job-step runs since ``cutoff`` that it did not hold yet."""
    t = Tables(spark, tables_dir)
    history = jobs.job_history(t.job_runs, t.job_catalog, cutoff)
    archive = _current_version(spark, archive_root, history.schema)
    new = history.join(archive.select("server", "instance_id"), ["server", "instance_id"], "left_anti")
    return _next_version(spark, archive_root, archive.unionByName(new))


def job_archive_after_purge(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            first_as_of: dt.datetime = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc),
                            as_of: dt.datetime = DEFAULT_JOB_STATUS_AS_OF) -> DataFrame:
    """The job-step archive after two runs a month apart: the second adds new runs and
    purges those older than a month."""
    root = os.path.join(_state(spark, state_dir, "job-archive"), "archive")
    for time in (first_as_of, as_of):
        cutoff = jobs.month_cutoff(time)
        archive = _next_version(spark, root, tb.purge_before(_archive_job_runs(spark, tables_dir, root, cutoff), "run_date", cutoff))
    return archive.select("server", "instance_id", "jobname", "description", "job_id", "step_id", "step_name", "message",
                          "sql_message_id", "run_duration", "run_time", "run_status", "run_status_descrip", "run_date", "category")


def job_status_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                   as_of: dt.datetime = DEFAULT_JOB_STATUS_AS_OF, legacy_cutoff: bool = False,
                   deployment_tags=(), transport=None) -> DataFrame:
    """Archive new job-step history of the last month, emit one status gauge per unsent
    run step, mark delivered ones sent, and purge archive rows older than a month."""
    state = _state(spark, state_dir, "job-status")
    cutoff = jobs.month_cutoff(as_of, legacy_cutoff)
    archive_root = os.path.join(state, "archive")
    archive = _archive_job_runs(spark, tables_dir, archive_root, cutoff)
    ledger_path = os.path.join(state, "ledger")
    ledger = tb.read_or_empty(spark, ledger_path, tb.LEDGER_SCHEMA)
    unsent = archive.join(ledger.where(F.col("kind") == "job_run").select(
        "server", F.col("record_id").alias("instance_id")), ["server", "instance_id"], "left_anti")
    points = _persist(jobs.job_status_metrics(unsent, as_of, deployment_tags),
                      os.path.join(state, "emitted", as_of.strftime("%Y%m%dT%H%M%S")
                                   + dt.datetime.now().strftime("-%H%M%S%f")))
    delivered = deliver_points(points.select(*POINT_COLUMNS, "instance_id"), state, "instance_id",
                               transport)
    tb.mark_sent(ledger, delivered, "job_run", ledger_path, as_of)
    _next_version(spark, archive_root, tb.purge_before(archive, "run_date", cutoff))
    return points


# --- replication errors -----------------------------------------------------

def replication_error_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          as_of=None, transport=None) -> DataFrame:
    """On distributors: archive new errors, emit a 1 per unsent non-blank error and a 0
    when there is none or the newest is blank, then mark delivered errors sent."""
    state = _state(spark, state_dir, "repl-errors")
    t = Tables(spark, tables_dir)
    errors = t.repl_errors
    if as_of is None:
        as_of = errors.agg(F.max("time")).first()[0]
    dists = replication.distributors(t.file_io_stats)
    archive_root = os.path.join(state, "archive")
    archive = _current_version(spark, archive_root, errors.schema)
    new = replication.new_replication_errors(errors, archive, dists)
    archive = _next_version(spark, archive_root, archive.unionByName(new))
    ledger_path = os.path.join(state, "ledger")
    ledger = tb.read_or_empty(spark, ledger_path, tb.LEDGER_SCHEMA)
    sent = ledger.where(F.col("kind") == "repl_error")
    points = _persist(replication.replication_error_metrics(archive, sent, dists, as_of),
                      os.path.join(state, "emitted", dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")))
    delivered = deliver_points(points, state, "id", transport)
    tb.mark_sent(ledger, delivered, "repl_error", ledger_path, as_of)
    return points.select(*POINT_COLUMNS)


# --- transaction deviation ---------------------------------------------------

def transaction_deviation_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                              instance: str = "_Total") -> DataFrame:
    """Hourly transaction deltas in a history table, deviation points from the trailing 24
    hours of history, and each server's newest deviation in a current-value table.

    History holds one row per server and clock hour. An hour that was not over at an
    earlier run gets its new delta; only the days with such changes are written again."""
    state = _state(spark, state_dir, "transactions")
    t = Tables(spark, tables_dir)
    deltas = transactions.hourly_transactions(t.os_counters, instance)
    history_path = os.path.join(state, "history")
    deltas = deltas.withColumn("day", F.to_date("time"))
    history = tb.read_or_empty(spark, history_path, deltas.schema)
    days = deltas.join(history, deltas.columns, "left_anti").select("day").distinct()
    hour = F.date_trunc("hour", "time").alias("hour")
    kept = history.join(days, "day", "left_semi").select("*", hour).join(deltas.select("server", hour), ["server", "hour"], "left_anti")
    changed = deltas.join(days, "day", "left_semi").unionByName(kept.drop("hour"))
    # Written aside first: a partition must not be replaced while it is read.
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    tb.replace_partitions(_persist(changed, os.path.join(state, "changed-days", run)), history_path, ["day"])
    history = tb.read_or_empty(spark, history_path, deltas.schema).drop("day")
    with_avg = transactions.trailing_average(history)
    points = transactions.transaction_deviation(with_avg)
    dev = with_avg.withColumn("deviation", transactions.deviation_pct(
        F.col("total_transactions"), F.col("avg_transactions")))
    latest = dev.groupBy("server").agg(F.max_by(F.struct("time", "total_transactions",
                                                         "avg_transactions", "deviation"), "time")
                                       .alias("_l")).select("server", "_l.*")
    tb.replace_partitions(latest, os.path.join(state, "latest"), ["server"])
    return points


# --- snapshots archived as history ---------------------------------------------

def replication_status_job(spark: SparkSession, tables_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Publication and transactional-subscription gauges per publisher poll, after
    appending both snapshots to dated history tables."""
    state = _state(spark, state_dir, "replication")
    monitor = Tables(spark, tables_dir).repl_monitor
    tb.append_history(replication.publications(monitor), os.path.join(state, "publication_history"))
    tb.append_history(replication.subscriptions(monitor), os.path.join(state, "subscription_history"))
    return replication.replication_status_points(monitor)


def availability_group_job(spark: SparkSession, tables_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Own-replica health and per-database replica gauges per poll, after appending the
    servers' own replicas to a dated history table."""
    state = _state(spark, state_dir, "availability")
    states = Tables(spark, tables_dir).ag_db_replicas
    tb.append_history(availability.replica_history(states), os.path.join(state, "replica_history"))
    return availability.availability_points(states)


def replica_status_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The history of the servers' own replicas, as read back after the availability job
    has archived the table."""
    state = _state(spark, state_dir, "availability")
    availability_group_job(spark, tables_dir, state)
    rows = tb.with_created_date(availability.replica_history(Tables(spark, tables_dir).ag_db_replicas))
    return spark.read.schema(rows.schema).parquet(os.path.join(state, "replica_history")).select(rows.columns)


def history_append(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append replication monitor snapshots to a history table partitioned by date,
    with empty strings stored as NULL; returns the appended rows."""
    state = _state(spark, state_dir, "monitor-history")
    return tb.append_history(Tables(spark, tables_dir).repl_monitor, os.path.join(state, "history"))


def latest_replica_state(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The newest row per server, replica and database, replacing each server's rows in
    a current-value table."""
    state = _state(spark, state_dir, "replica-state")
    latest = availability.latest_replica_state(Tables(spark, tables_dir).ag_db_replicas)
    path = os.path.join(state, "current")
    tb.replace_partitions(latest, path, ["server"])
    return latest


# --- feeds and archives -----------------------------------------------------

def health_feed_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The procedure's whole result: file I/O, top-wait and replication-error points."""
    state = _state(spark, state_dir, "health-feed")
    t = Tables(spark, tables_dir)
    errors = replication_error_job(spark, tables_dir, os.path.join(state, "repl-errors"))
    return (fileio.file_io_metrics_job(t.file_io_stats)
            .unionByName(waits.wait_metrics_job(t.wait_stats))
            .unionByName(errors))


def _whole_feed(t: Tables) -> DataFrame:
    """The health feed's points with the id of the replication error that each reports, if any."""
    errors = replication.distinct_errors(t.repl_errors)
    dists = replication.distributors(t.file_io_stats)
    as_of = errors.agg(F.max("time")).first()[0]
    others = fileio.file_io_metrics_job(t.file_io_stats).unionByName(waits.wait_metrics_job(t.wait_stats))
    columns = ["metric", "ts", F.col("value").cast("double").alias("value"), "host", "tags"]
    return others.select(*columns, F.lit(None).cast("long").alias("record_id")).unionByName(
        replication.replication_error_metrics(errors, None, dists, as_of).select(*columns, F.col("id").alias("record_id")))


def deliver_health_feed(spark: SparkSession, tables_dir: str, state_dir: str | None = None, transport=None,
                        max_points: int = 100) -> DataFrame:
    """Send the health feed's points that no earlier run with this state has delivered (by
    default to files under ``target``), and return this run's receipts."""
    state = _state(spark, state_dir, "health-feed-delivery")
    transport = transport or pl.FileTransport(os.path.join(state, "target"))
    return outbox.deliver_feed(_whole_feed(Tables(spark, tables_dir)), state, transport, "repl_error", max_points)


def health_feed_delivery_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             max_points: int = 100, refused: float = 0.5) -> DataFrame:
    """What a folder on shared storage holds after the health feed was delivered to it in two
    runs: in the first one it refuses a share of the documents, in the second it takes all."""
    state = _state(spark, state_dir, "health-feed-delivery")
    target = os.path.join(state, "target")
    folder = pl.FileTransport(target)
    for transport in (pl.Outage(folder, refused), folder):
        deliver_health_feed(spark, tables_dir, state, transport, max_points)
    return outbox.delivered_points(spark, target)


def fleet_metric_archive(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Points of the wait, file I/O, transaction, replication and availability jobs in one
    archive partitioned by day; a rerun replaces the days it covers. Returns the
    archive as written."""
    state = _state(spark, state_dir, "metric-archive")
    t = Tables(spark, tables_dir)
    parts = {
        "wait_metrics_job": waits.wait_metrics_job(t.wait_stats),
        "file_io_metrics_job": fileio.file_io_metrics_job(t.file_io_stats),
        "transaction_deviation_job": transactions.transaction_deviation_points(t.os_counters),
        "replication_status_job": replication.replication_status_points(t.repl_monitor),
        "availability_group_job": availability.availability_points(t.ag_db_replicas),
    }
    out = None
    for name, pts in parts.items():
        part = pts.select(F.lit(name).alias("source"), *POINT_COLUMNS)
        out = part if out is None else out.unionByName(part)
    out = out.withColumn("day", F.to_date("ts"))
    path = os.path.join(state, "archive")
    tb.replace_partitions(out, path, ["day"])
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def metric_delivery_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        transport=None, max_points: int = 100, retries: int = 3) -> DataFrame:
    """Send the wait-metric payloads to a transport from the executors and keep one
    receipt per payload (written once, then read back). A later run with the same state
    sends only what has no successful receipt yet, and returns its own receipts."""
    state = _state(spark, state_dir, "delivery")
    transport = transport or pl.FileTransport(os.path.join(state, "outbox"))
    points = waits.wait_metrics_job(Tables(spark, tables_dir).wait_stats)
    folder = os.path.join(state, "receipts")
    sent = tb.read_or_empty(spark, folder, pl.RECEIPT_SCHEMA).where("delivered").select("payload_id")
    waiting = pl.with_payload_id(pl.series_payloads(points, max_points)).join(sent, "payload_id", "left_anti")
    run = dt.datetime.now(dt.timezone.utc).strftime("run=%Y%m%dT%H%M%S%f")
    return _persist(pl.deliver_series(waiting, transport, retries), os.path.join(folder, run))


def _track_sessions(requests: DataFrame, state: str, role: str = "", app: str = "") -> tuple[DataFrame, DataFrame]:
    """Resume the session tracker from the state saved under ``state``, apply the polls newer
    than each server's last one and save the new state. Returns the new polls' points and
    the saved rows: the tracked sessions and, with only ``last_poll`` set, one row per server."""
    spark, root = requests.sparkSession, os.path.join(state, "state")
    saved = _current_version(spark, root, sessions.SAVED_SCHEMA)
    points, final = sessions.tracker_outputs(requests, role, app, checkpoint=True, saved=saved)
    return points, _next_version(spark, root, final)


def session_duration_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         role: str = "", app: str = "") -> DataFrame:
    """Duration gauges of the session tracker for every poll since the last run with the same
    state (at first: every poll). The tracker's table is saved for the next run."""
    state = _state(spark, state_dir, "sessions")
    return _track_sessions(Tables(spark, tables_dir).session_requests, state, role, app)[0]


def session_state_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         cut: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The session tracker's table after two runs: one over the polls before ``cut``, and one
    that resumes from its saved state with the rest."""
    state = _state(spark, state_dir, "sessions-resumed")
    requests = Tables(spark, tables_dir).session_requests
    _track_sessions(requests.where(F.col("collected_at") < F.lit(cut)), state)
    return sessions.saved_sessions(_track_sessions(requests, state)[1])
