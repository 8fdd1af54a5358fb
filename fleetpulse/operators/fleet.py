"""Fleet-level views across sources: inventory, poll completeness, restarts, daily health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.constants import MAX_SYSTEM_SESSION_ID, POLL_CADENCE_MINUTES
from fleetpulse.functions.numeric import seconds_between
from fleetpulse.functions.sequences import with_neighbours
from fleetpulse.functions.timeutil import run_timestamp, utc_day
from fleetpulse.operators import waits
from fleetpulse.sources.telemetry import EVENT_TIME


def event_time(source: str, df: DataFrame):
    if source == "job_runs":
        return run_timestamp("run_date", "run_time")
    return F.col(EVENT_TIME[source])


def server_inventory(sources: dict[str, DataFrame]) -> DataFrame:
    """Per server and source table: first and last event time and rows (repeats included)."""
    parts = []
    for name, df in sources.items():
        t = event_time(name, df)
        parts.append(df.groupBy("server").agg(
            F.min(t).alias("first_seen"), F.max(t).alias("last_seen"),
            F.count(F.lit(1)).alias("total_rows")).withColumn("source", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("server", "source", "first_seen", "last_seen", "total_rows")


def poll_completeness(sources: dict[str, DataFrame], cadence=None) -> DataFrame:
    """Per source, server and day (from the server's first to last poll day): polls
    received against polls expected at the source's cadence."""
    cadence = cadence or POLL_CADENCE_MINUTES
    parts = []
    for name, df in sources.items():
        polls = df.select("server", "collected_at").distinct() \
            .withColumn("day", utc_day("collected_at"))
        per_day = polls.groupBy("server", "day").agg(F.count(F.lit(1)).alias("polls"))
        span = per_day.groupBy("server").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
        days = span.select("server", F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY")))
                           .alias("day"))
        expected = 1440 // cadence[name]
        parts.append(days.join(per_day, ["server", "day"], "left").select(
            F.lit(name).alias("source"), "server", "day",
            F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
            F.lit(expected).cast("int").alias("expected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("missing", F.greatest(F.col("expected") - F.col("polls"), F.lit(0)).cast("long"))


def server_restarts(wait_stats: DataFrame, os_counters: DataFrame) -> DataFrame:
    """Restarts seen as cumulative counters falling between consecutive polls or reads."""
    totals = wait_stats.dropDuplicates().groupBy("server", "collected_at").agg(
        F.sum("wait_time_ms").alias("total"))
    nb = with_neighbours(totals, ["server"], ["collected_at"], carry=["total"])
    from_waits = nb.where(F.col("total") < F.col("prev_total")).select(
        "server", F.lit("wait_stats").alias("source"), F.col("collected_at").alias("detected_at"),
        F.col("prev_collected_at").alias("previous_at"))
    c = os_counters.select("server", F.rtrim("counter_name").alias("counter"),
                           F.rtrim("instance_name").alias("instance"), "ts", "cntr_value").dropDuplicates()
    from pyspark.sql import Window
    w = Window.partitionBy("server", "counter", "instance").orderBy("ts")
    c = c.withColumn("_p", F.lag(F.struct("ts", "cntr_value")).over(w))
    from_counters = (c.where(F.col("cntr_value") < F.col("_p.cntr_value"))
                     .groupBy("server", F.col("ts").alias("detected_at"))
                     .agg(F.max("_p.ts").alias("previous_at"))
                     .select("server", F.lit("os_counters").alias("source"), "detected_at", "previous_at"))
    return from_waits.unionByName(from_counters)


def server_health_daily(wait_stats: DataFrame, file_intervals: DataFrame, job_runs: DataFrame,
                        ag_db_replicas: DataFrame, session_requests: DataFrame,
                        wait_deltas: DataFrame, file_io_stats: DataFrame) -> DataFrame:
    """One row per server and day with any telemetry: dominant accrued wait, worst file
    read latency, failed job steps, worst replica commit lag, longest user request."""
    job_day = F.to_date(F.col("run_date").cast("string"), "yyyyMMdd")
    keys = (wait_stats.select("server", utc_day("collected_at").alias("day"))
            .unionByName(file_io_stats.select("server", utc_day("collected_at").alias("day")))
            .unionByName(job_runs.select("server", job_day.alias("day")))
            .unionByName(ag_db_replicas.select("server", utc_day("collected_at").alias("day")))
            .unionByName(session_requests.select("server", utc_day("collected_at").alias("day")))
            .distinct())
    top_wait = (wait_deltas.where(F.col("d_wait_ms").isNotNull() & waits.not_benign())
                .groupBy("server", utc_day("collected_at").alias("day"), "wait_type")
                .agg(F.sum("d_wait_ms").alias("w"))
                .groupBy("server", "day")
                .agg(F.min(F.struct((-F.col("w")).alias("w"), F.col("wait_type").alias("t"))).alias("_t"))
                .select("server", "day", F.col("_t.t").alias("top_wait")))
    latency = file_intervals.groupBy("server", utc_day("collected_at").alias("day")).agg(
        F.max("read_latency_ms").alias("max_read_latency_ms"))
    failed = (job_runs.where(F.col("run_status") == 0)
              .groupBy("server", job_day.alias("day"))
              .agg(F.count_distinct("instance_id").alias("failed_steps")))
    lag = ag_db_replicas.groupBy("server", utc_day("collected_at").alias("day")).agg(
        F.max(seconds_between("last_commit_time", "collected_at")).alias("max_commit_lag_s"))
    elapsed = (session_requests.where(F.col("session_id") > MAX_SYSTEM_SESSION_ID)
               .groupBy("server", utc_day("collected_at").alias("day"))
               .agg(F.max(F.floor(F.col("total_elapsed_time") / 1000)).cast("long").alias("max_elapsed_s")))
    out = keys
    for part in (top_wait, latency, failed, lag, elapsed):
        out = out.join(part, ["server", "day"], "left")
    return out.select("server", "day", "top_wait", "max_read_latency_ms",
                      F.coalesce("failed_steps", F.lit(0)).cast("long").alias("failed_steps"),
                      "max_commit_lag_s", "max_elapsed_s")
