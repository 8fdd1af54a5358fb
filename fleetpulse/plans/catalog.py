"""Jobs that read a folder of telemetry tables, as functions of ``(spark, tables_dir)``.

Each function here is a complete job: it reads the tables it needs with their
declared schemas and returns the result DataFrame. Stateful jobs live in
:mod:`fleetpulse.plans.stateful`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.constants import POLL_CADENCE_MINUTES
from fleetpulse.functions.points import with_tags
from fleetpulse.operators import (availability, counters, disks, fileio, fleet, incidents, jobs, level_shifts, processes,
                                  replication, sessions, transactions, waits)
from fleetpulse.session import new_run_dir
from fleetpulse.sinks import payloads
from fleetpulse.sources import validate
from fleetpulse.sources.telemetry import Tables

# Deployment tags added to points by default, as (key, value) pairs and as a
# comma-joined tag string.
DEFAULT_STATIC_TAGS = (("env", "prod"), ("team", "dba"))
DEFAULT_TAG_STRING = "product:fleet, dc:euw,,env:prod"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- wait statistics ------------------------------------------------------

def wait_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.wait_metrics_job(_t(spark, tables_dir).wait_stats)


def top_waits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.top_waits_table(_t(spark, tables_dir).wait_stats)


def wait_interval_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.wait_interval_deltas(_t(spark, tables_dir).wait_stats)


def wait_daily_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.wait_daily_pareto(wait_interval_deltas(spark, tables_dir))


def fleet_wait_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.fleet_wait_ranking(wait_interval_deltas(spark, tables_dir))


def wait_signal_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.wait_signal_pressure(wait_interval_deltas(spark, tables_dir))


# --- file I/O -------------------------------------------------------------

def file_io_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.file_io_metrics_job(_t(spark, tables_dir).file_io_stats)


def file_latency_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.file_latency_intervals(_t(spark, tables_dir).file_io_stats)


def hot_files_daily_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.hot_files_daily_top10(fileio.file_intervals(_t(spark, tables_dir).file_io_stats))


def database_io_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.database_io_rollup(fileio.file_intervals(_t(spark, tables_dir).file_io_stats))


def file_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.file_growth_daily(_t(spark, tables_dir).file_io_stats)


def device_io_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.device_io_hourly(fileio.file_intervals(_t(spark, tables_dir).file_io_stats))


def io_rollup_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.io_rollup_sets(fileio.file_intervals(_t(spark, tables_dir).file_io_stats))


def fleet_read_latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fileio.fleet_read_latency_percentiles(
        fileio.file_intervals(_t(spark, tables_dir).file_io_stats))


# --- sampled counters -------------------------------------------------------

def counter_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_hourly_rollup(_t(spark, tables_dir).counter_samples)


def counter_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_spikes(_t(spark, tables_dir).counter_samples)


def sampling_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.sampling_bursts(_t(spark, tables_dir).counter_samples)


def late_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.late_sample_report(_t(spark, tables_dir).counter_samples)


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.duplicate_sample_report(_t(spark, tables_dir).counter_samples)


def stale_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.stale_servers(_t(spark, tables_dir).counter_samples)


def counter_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_percentiles(_t(spark, tables_dir).counter_samples)


def distinct_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.distinct_series_estimate(_t(spark, tables_dir).counter_samples)


def cpu_saturation_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.cpu_saturation_episodes(_t(spark, tables_dir).counter_samples)


def blocked_process_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.blocked_process_episodes(_t(spark, tables_dir).counter_samples)


def counter_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.counter_metrics_job(_t(spark, tables_dir).counter_samples)


def disk_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.disk_queue_job(_t(spark, tables_dir).counter_samples)


# --- server counters and transaction volume ----------------------------------

def transaction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.transaction_rates(_t(spark, tables_dir).os_counters)


def custom_counter_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.custom_counter_metrics(_t(spark, tables_dir).os_counters)


def transaction_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.transaction_forecast(
        transactions.hourly_transactions(_t(spark, tables_dir).os_counters))


def transaction_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each server's transaction volume changed lastingly."""
    return level_shifts.transaction_level_shifts(level_shifts.hourly_rates(_t(spark, tables_dir).os_counters))


# --- running requests ---------------------------------------------------------

def active_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.active_requests(_t(spark, tables_dir).session_requests)


def request_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.request_episodes(_t(spark, tables_dir).session_requests)


def request_wait_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What its server waited for during each request of over an hour."""
    return waits.request_wait_context(request_episodes(spark, tables_dir), _t(spark, tables_dir).wait_stats)


def longest_requests_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.longest_requests_top(request_episodes(spark, tables_dir), 10)


def login_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.login_activity_daily(request_episodes(spark, tables_dir))


def distinct_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.distinct_hosts_estimate(_t(spark, tables_dir).session_requests)


def session_state_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_state(_t(spark, tables_dir).session_requests)


# --- jobs -------------------------------------------------------------------

def job_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.job_run_durations(t.job_runs, t.job_catalog)


def job_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.job_failure_rates(job_run_durations(spark, tables_dir))


def slow_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job runs that took three times their usual time or more."""
    t = _t(spark, tables_dir)
    return jobs.slow_job_runs(t.job_runs, t.job_catalog)


def job_load_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each job's server waits while the job runs, and otherwise."""
    t = _t(spark, tables_dir)
    return jobs.job_load_impact(waits.interval_waits(t.wait_stats)[0], t.job_runs, t.job_catalog)


def job_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.job_failure_streaks(job_run_durations(spark, tables_dir))


def long_running_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.long_running_jobs(t.job_activity, t.job_catalog)


def job_schedule_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.job_schedule_misses(_t(spark, tables_dir).job_activity)


def job_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.stopped_jobs(t.job_activity, t.job_catalog)


def snapshot_job_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.running_snapshot_jobs(t.job_activity, t.job_catalog)


def job_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return jobs.job_failure_model(t.job_runs, t.job_catalog)


# --- replication --------------------------------------------------------------

def subscription_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.subscription_latency_hourly(_t(spark, tables_dir).repl_monitor)


def subscription_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.subscription_status_changes(_t(spark, tables_dir).repl_monitor)


def replication_error_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.replication_error_hourly(_t(spark, tables_dir).repl_errors)


def error_message_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replication.error_message_catalog(_t(spark, tables_dir).repl_errors)


# --- availability groups --------------------------------------------------------

def replica_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability.replica_lag_hourly(_t(spark, tables_dir).ag_db_replicas)


def ag_role_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability.ag_role_changes(_t(spark, tables_dir).ag_db_replicas)


def replica_health_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability.replica_health_episodes(_t(spark, tables_dir).ag_db_replicas)


# --- processes ----------------------------------------------------------------

def process_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processes.process_check(_t(spark, tables_dir).process_snapshots)


def engine_down_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processes.engine_down_polls(_t(spark, tables_dir).process_snapshots)


# --- fleet --------------------------------------------------------------------

INVENTORY_SOURCES = ("counter_samples", "wait_stats", "file_io_stats", "os_counters",
                     "session_requests", "job_runs", "job_activity", "repl_errors",
                     "repl_monitor", "ag_db_replicas", "process_snapshots")


def server_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return fleet.server_inventory({name: getattr(t, name) for name in INVENTORY_SOURCES})


def poll_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return fleet.poll_completeness({name: getattr(t, name) for name in POLL_CADENCE_MINUTES})


def server_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return fleet.server_restarts(t.wait_stats, t.os_counters)


def server_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return fleet.server_health_daily(
        t.wait_stats, fileio.file_intervals(t.file_io_stats), t.job_runs, t.ag_db_replicas,
        t.session_requests, waits.wait_interval_deltas(t.wait_stats), t.file_io_stats)


# --- points -------------------------------------------------------------------

def tag_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_tags(wait_metrics_job(spark, tables_dir), static=DEFAULT_STATIC_TAGS,
                     tag_string=DEFAULT_TAG_STRING)


def series_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.series_payloads(wait_metrics_job(spark, tables_dir), 100)


# --- disks and validated reads ---------------------------------------------------

# Disk tagging used by the fleet disk report: the boot volume is tagged.
FLEET_DISK_RULES = disks.DiskRules(device_tag_re=(("c:", "volume:boot"),))


def filter_and_tag_disks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disks.filter_and_tag_disks(disks.disk_inventory(_t(spark, tables_dir).counter_samples),
                                      FLEET_DISK_RULES)


def telemetry_read_validate(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    quarantine_dir = quarantine_dir or new_run_dir(spark, "quarantine")
    return validate.read_validated(spark, "counter_samples", tables_dir, quarantine_dir)


def disk_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each mounted volume is in every poll, and whether it has turned read-only."""
    return disks.disk_check(_t(spark, tables_dir).disk_volumes)


def volume_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many days each volume will be full."""
    return disks.volume_full_forecast(_t(spark, tables_dir).disk_volumes)


# --- incidents ------------------------------------------------------------

def incident_timeline_job(spark: SparkSession, tables_dir: str, gap_minutes: float = 20) -> DataFrame:
    """What went wrong together on each server, and what came first."""
    t = _t(spark, tables_dir)
    signs = incidents.trouble_signs(t.process_snapshots, t.job_runs, t.repl_errors, t.ag_db_replicas, t.counter_samples)
    return incidents.incidents(signs, gap_minutes)
