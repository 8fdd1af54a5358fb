"""Wait statistics: dominant waits per poll, accrued waits between polls.

``wait_stats`` holds cumulative counters as read at each poll. Per poll the
procedure view ranks wait types by wait time and keeps those that make up 95%
of non-benign waiting; between polls the counters are differenced into the
wait that accrued in the interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.constants import (BENIGN_WAIT_TYPES, WAIT_CPU_METRIC,
                                            WAIT_RESOURCE_METRIC)
from fleetpulse.functions.numeric import decimal_ratio, round_half_up_ratio, seconds_between
from fleetpulse.functions.points import tag, tag_array, to_metrics
from fleetpulse.functions.sequences import with_neighbours
from fleetpulse.functions.timeutil import utc_day, utc_hour

POLL = ("server", "collected_at")
REQUEST = ("server", "session_id", "request_id", "start_time")


def distinct_waits(wait_stats: DataFrame) -> DataFrame:
    """Identical repeated rows count once. Rows are clustered by poll first, so the
    de-duplication and the per-poll windows after it share one shuffle."""
    return wait_stats.repartition(*POLL).dropDuplicates()


def not_benign(col: str = "wait_type"):
    return ~F.col(col).isin(*BENIGN_WAIT_TYPES)


def rank_with_totals(df: DataFrame, group: list[str], measure: str, name_col: str) -> DataFrame:
    """Rank rows in each group by ``measure`` descending (ties by ``name_col``) and add
    ``rank``, ``group_total`` and ``prior_total`` (the total ranked before the row)."""
    w_all = Window.partitionBy(*group)
    w_rank = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(name_col).asc())
    w_prior = w_rank.rowsBetween(Window.unboundedPreceding, -1)
    return (df
            .withColumn("group_total", F.sum(measure).over(w_all))
            .withColumn("rank", F.row_number().over(w_rank))
            .withColumn("prior_total", F.coalesce(F.sum(measure).over(w_prior), F.lit(0))))


def pareto_cut(df: DataFrame, group: list[str], measure: str, name_col: str,
               pct: int = 95) -> DataFrame:
    """Keep a row while the rows ranked before it total under ``pct`` percent of the
    group total; the row that crosses the line stays. Groups with total 0 give
    nothing. The test is exact: ``100 * prior < pct * total`` in integers."""
    ranked = rank_with_totals(df, group, measure, name_col)
    keep = (F.lit(100) * F.col("prior_total").cast("decimal(38,0)")
            < F.lit(pct) * F.col("group_total").cast("decimal(38,0)"))
    return ranked.where(keep)


def top_waits(waits: DataFrame, pct: int = 95) -> DataFrame:
    """Rows of each poll within the ``pct`` percent cut (the crossing row stays)."""
    filtered = waits.where(not_benign() & (F.col("waiting_tasks_count") != 0))
    return pareto_cut(filtered, list(POLL), "wait_time_ms", "wait_type", pct=pct)


def top_waits_table(wait_stats: DataFrame, pct: int = 95) -> DataFrame:
    """The per-poll top-waits table: seconds, share and per-task averages."""
    top = top_waits(distinct_waits(wait_stats), pct)
    wait, sig, tasks = F.col("wait_time_ms"), F.col("signal_wait_time_ms"), F.col("waiting_tasks_count")
    res = wait - sig
    k = F.lit(1000)
    return top.select(
        "server", "collected_at", "wait_type", F.col("rank").cast("int").alias("rank"),
        decimal_ratio(wait, k, 16, 2).alias("wait_s"),
        decimal_ratio(res, k, 16, 2).alias("resource_s"),
        decimal_ratio(sig, k, 16, 2).alias("signal_s"),
        tasks.cast("long").alias("wait_count"),
        decimal_ratio(F.lit(100) * wait, F.col("group_total"), 5, 2).alias("percentage"),
        decimal_ratio(wait, k * tasks, 16, 4).alias("avg_wait_s"),
        decimal_ratio(res, k * tasks, 16, 4).alias("avg_res_s"),
        decimal_ratio(sig, k * tasks, 16, 4).alias("avg_sig_s"),
    )


def wait_metrics(top: DataFrame) -> DataFrame:
    """Two gauges per kept wait type, in one pass: average resource and signal (CPU)
    seconds per task."""
    tasks_ms = F.lit(1000) * F.col("waiting_tasks_count")
    tags = tag_array(tag("sqlserver", "server"), tag("WaitType", "wait_type"))
    return to_metrics(top, {
        WAIT_RESOURCE_METRIC: round_half_up_ratio(
            F.col("wait_time_ms") - F.col("signal_wait_time_ms"), tasks_ms, 4),
        WAIT_CPU_METRIC: round_half_up_ratio(F.col("signal_wait_time_ms"), tasks_ms, 4),
    }, "server", "collected_at", tags)


def wait_metrics_job(wait_stats: DataFrame, pct: int = 95) -> DataFrame:
    """Resource-wait and CPU-wait points for the wait types making up ``pct``
    percent of non-benign waiting in each poll."""
    return wait_metrics(top_waits(distinct_waits(wait_stats), pct))


def server_polls(df: DataFrame, time_col: str = "collected_at") -> DataFrame:
    """Distinct polls with the server's previous poll (``previous_at``)."""
    polls = df.select("server", time_col).distinct()
    nb = with_neighbours(polls, ["server"], [time_col], bucket_seconds=86_400)
    return nb.withColumnRenamed(f"prev_{time_col}", "previous_at")


def wait_interval_deltas(wait_stats: DataFrame) -> DataFrame:
    """Wait accrued between consecutive polls of a server, per wait type.

    A wait type present in both polls gives a row; a fall in wait time or task
    count (a restart) gives the row with NULL deltas.
    """
    w = wait_stats.repartition("server", "wait_type").dropDuplicates()
    series = Window.partitionBy("server", "wait_type").orderBy("collected_at")
    prior = F.lag(F.struct("collected_at", "wait_time_ms", "signal_wait_time_ms",
                           "waiting_tasks_count")).over(series)
    w = w.withColumn("_p", prior)
    polls = server_polls(wait_stats)
    j = w.join(polls, ["server", "collected_at"], "inner").where(
        F.col("previous_at").isNotNull() & (F.col("_p.collected_at") == F.col("previous_at")))
    d_wait = F.col("wait_time_ms") - F.col("_p.wait_time_ms")
    d_sig = F.col("signal_wait_time_ms") - F.col("_p.signal_wait_time_ms")
    d_tasks = F.col("waiting_tasks_count") - F.col("_p.waiting_tasks_count")
    restart = (d_wait < 0) | (d_tasks < 0)

    def guard(c):
        return F.when(restart, F.lit(None).cast("long")).otherwise(c).cast("long")

    return j.select(
        "server", "collected_at", "previous_at", "wait_type",
        guard(d_wait).alias("d_wait_ms"), guard(d_sig).alias("d_signal_ms"),
        guard(d_tasks).alias("d_tasks"),
        seconds_between("previous_at", "collected_at").alias("interval_s"))


def interval_waits(wait_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What accrued between a server's consecutive polls, without benign types.

    Returns the intervals (server, previous_at, collected_at, wait_ms, 0 where no type is in
    both polls) and their parts (the same by wait_type). Of a type repeated in a poll the greatest
    value counts. Intervals in which any type falls (a restart) are left out of both."""
    polls = server_polls(wait_stats).where("previous_at IS NOT NULL")
    types = (wait_stats.where(not_benign()).groupBy("server", "wait_type", "collected_at").agg(F.max("wait_time_ms").alias("wait_time_ms"))
             .withColumn("_p", F.lag(F.struct("collected_at", "wait_time_ms")).over(Window.partitionBy("server", "wait_type").orderBy("collected_at"))))
    parts = types.join(polls, ["server", "collected_at"]).where(F.col("_p.collected_at") == F.col("previous_at")).select(
        "server", "previous_at", "collected_at", "wait_type", (F.col("wait_time_ms") - F.col("_p.wait_time_ms")).alias("wait_ms"))
    sums = parts.groupBy("server", "collected_at").agg(F.sum("wait_ms").alias("_ms"), F.min("wait_ms").alias("_least"))
    intervals = polls.join(sums, ["server", "collected_at"], "left").where("_least IS NULL OR _least >= 0").select(
        "server", "previous_at", "collected_at", F.coalesce("_ms", F.lit(0)).alias("wait_ms"))
    return intervals, parts.join(sums.where("_least >= 0").select("server", "collected_at"), ["server", "collected_at"])


def request_wait_context(episodes: DataFrame, wait_stats: DataFrame, limit_s: float = 3600) -> DataFrame:
    """For each request longer than ``limit_s``, what its server waited for meanwhile.

    ``episodes``: requests as ``sessions.request_episodes`` gives them. Requests and wait
    intervals meet by server and day, where their overlap begins."""
    long = episodes.where(F.col("max_elapsed_s") > limit_s).select(*REQUEST, "last_seen", "max_elapsed_s")
    intervals, parts = interval_waits(wait_stats)

    def days(start: str, end: str) -> Column:
        return F.explode(F.sequence(utc_day(start), utc_day(end)))

    begins = utc_day(F.greatest("start_time", "previous_at")) == F.col("_day")
    pairs = (long.withColumn("_day", days("start_time", "last_seen"))
             .join(intervals.withColumn("_day", days("previous_at", "collected_at")), ["server", "_day"])
             .where((F.col("previous_at") < F.col("last_seen")) & (F.col("collected_at") > F.col("start_time")) & begins))
    sums = pairs.groupBy(*REQUEST).agg(F.count("*").alias("intervals"), F.sum("wait_ms").alias("wait_ms"))
    types = (pairs.select(*REQUEST, "collected_at").join(parts.select("server", "collected_at", "wait_type", "wait_ms"), ["server", "collected_at"])
             .groupBy(*REQUEST, "wait_type").agg(F.sum("wait_ms").alias("ms")).where("ms > 0")
             .groupBy(*REQUEST).agg(F.min(F.struct((-F.col("ms")).alias("least"), "wait_type", "ms")).alias("top")))
    return long.join(sums, list(REQUEST), "left").join(types, list(REQUEST), "left").select(
        *REQUEST, "last_seen", "max_elapsed_s", F.coalesce("intervals", F.lit(0)).alias("intervals"),
        F.coalesce("wait_ms", F.lit(0)).alias("wait_ms"), F.col("top.wait_type").alias("top_wait_type"), F.col("top.ms").alias("top_wait_ms"))


def _accrued(deltas: DataFrame) -> DataFrame:
    return deltas.where(F.col("d_wait_ms").isNotNull() & not_benign())


def wait_daily_pareto(deltas: DataFrame, pct: int = 95) -> DataFrame:
    """Per server and day, the wait types making up ``pct`` percent of the wait accrued that day."""
    daily = (deltas.where(F.col("d_wait_ms").isNotNull())
             .groupBy("server", utc_day("collected_at").alias("day"), "wait_type")
             .agg(F.sum("d_wait_ms").alias("wait_ms"), F.sum("d_tasks").alias("tasks"))
             .where(not_benign() & (F.col("tasks") != 0)))
    cut = pareto_cut(daily, ["server", "day"], "wait_ms", "wait_type", pct)
    return cut.select(
        "server", "day", "wait_type", F.col("rank").cast("int").alias("rank"),
        F.col("wait_ms").cast("long").alias("wait_ms"), F.col("tasks").cast("long").alias("tasks"),
        decimal_ratio(F.lit(100) * F.col("wait_ms"), F.col("group_total"), 5, 2).alias("pct"))


def fleet_wait_ranking(deltas: DataFrame) -> DataFrame:
    """Fleet-wide daily ranking of wait types by accrued wait, with servers affected."""
    daily = (_accrued(deltas)
             .groupBy(utc_day("collected_at").alias("day"), "wait_type")
             .agg((F.sum("d_wait_ms") / F.lit(1000.0)).alias("wait_s"),
                  F.count_distinct(F.when(F.col("d_wait_ms") > 0, F.col("server"))).alias("servers"))
             .where(F.col("wait_s") > 0))
    w = Window.partitionBy("day").orderBy(F.col("wait_s").desc())
    return daily.select("day", "wait_type", F.col("wait_s").cast("double").alias("wait_s"),
                        F.col("servers").cast("long").alias("servers"),
                        F.dense_rank().over(w).cast("int").alias("rank"))


def wait_signal_pressure(deltas: DataFrame) -> DataFrame:
    """Per server and hour, the share of accrued wait that was signal (CPU) wait."""
    hourly = (_accrued(deltas)
              .groupBy("server", utc_hour("collected_at").alias("hour"))
              .agg(F.sum("d_wait_ms").cast("long").alias("wait_ms"),
                   F.sum("d_signal_ms").cast("long").alias("signal_ms")))
    pct = F.when(F.col("wait_ms") == 0, F.lit(None)).otherwise(
        F.lit(100.0) * F.col("signal_ms") / F.col("wait_ms"))
    return hourly.select("server", "hour", "wait_ms", "signal_ms", pct.cast("double").alias("signal_pct"))
