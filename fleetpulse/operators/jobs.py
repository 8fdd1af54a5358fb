"""Job history and job activity: outcomes, durations, failures, replication jobs.

``job_runs`` is step history (step 0 is the job outcome) with dates and times
packed as integers; ``job_activity`` is the agent's per-poll view of each job's
latest requested, started and stopped run; ``job_catalog`` names the jobs.
"""

from __future__ import annotations

import calendar
import datetime as dt
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.constants import (JOB_STATUS_LABELS, JOB_STATUS_METRIC,
                                            JOB_STOP_METRIC, LOG_READER_CATEGORIES,
                                            SNAPSHOT_CATEGORY, SNAPSHOT_STARTED_METRIC)
from fleetpulse.functions.numeric import seconds_between
from fleetpulse.functions.points import point, static_tag, tag
from fleetpulse.functions.sequences import with_neighbours, with_segment_start
from fleetpulse.functions.timeutil import hhmmss_seconds, run_timestamp, utc_day

RUN = ("server", "instance_id")
POLL = ("server", "collected_at")


def status_label(status: Column) -> Column:
    """Outcome code to label: 0 Failed, 1 Succesful, 3 Cancelled, 4 In Progress, else NULL."""
    expr = F.lit(None).cast("string")
    for code, label in sorted(JOB_STATUS_LABELS.items(), reverse=True):
        expr = F.when(status == code, F.lit(label)).otherwise(expr)
    return expr


def distinct_runs(job_runs: DataFrame) -> DataFrame:
    """Step history with overlapping reads collapsed: copies share ``(server, instance_id)``."""
    return job_runs.dropDuplicates(list(RUN))


def catalog_names(job_catalog: DataFrame) -> DataFrame:
    return job_catalog.select("server", "job_id", F.col("name").alias("job_name"))


def job_run_durations(job_runs: DataFrame, job_catalog: DataFrame) -> DataFrame:
    """One row per job run (step 0): start, duration in seconds and outcome."""
    runs = distinct_runs(job_runs.where(F.col("step_id") == 0))
    j = runs.join(catalog_names(job_catalog), ["server", "job_id"], "left")
    return j.select("server", "instance_id", "job_id", "job_name",
                    run_timestamp("run_date", "run_time").alias("start_ts"),
                    hhmmss_seconds("run_duration").alias("duration_s"), "run_status",
                    status_label(F.col("run_status")).alias("status"))


def job_failure_rates(durations: DataFrame) -> DataFrame:
    """Per job and day: runs, failures, failure rate and the longest run."""
    g = durations.groupBy("server", "job_id", utc_day("start_ts").alias("day")).agg(
        F.max("job_name").alias("job_name"), F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("run_status") == 0, 1)).alias("failed"),
        F.max("duration_s").alias("max_duration_s"))
    return g.select("server", "job_id", "job_name", "day", "runs", "failed",
                    (F.lit(100.0) * F.col("failed") / F.col("runs")).alias("failure_pct"),
                    "max_duration_s")


def job_failure_streaks(durations: DataFrame, min_failures: int = 2) -> DataFrame:
    """Runs of consecutive failed outcomes per job (at least ``min_failures`` long)."""
    d = durations.select("server", "job_id", "start_ts", "instance_id", "run_status") \
        .withColumn("_ord", F.struct("start_ts", "instance_id"))
    keys = ["server", "job_id"]
    nb = with_neighbours(d, keys, ["start_ts", "instance_id"], carry=["run_status"],
                         next_=True, bucket_seconds=30 * 86_400)
    failed = F.col("run_status") == 0
    start = failed & (F.col("prev_start_ts").isNull() | (F.col("prev_run_status") != 0))
    seg = with_segment_start(nb.where(failed), keys, ["start_ts", "instance_id"], start,
                             value="_ord", bucket_seconds=30 * 86_400, name="_streak")
    last = F.max_by(F.struct("start_ts", "next_run_status", "next_start_ts"), "_ord")
    g = seg.groupBy(*keys, "_streak").agg(F.count(F.lit(1)).alias("failures"), last.alias("_last"))
    return g.where(F.col("failures") >= min_failures).select(
        *keys, F.col("_streak.start_ts").alias("first_failure"),
        F.col("_last.start_ts").alias("last_failure"), "failures",
        F.coalesce(F.col("_last.next_start_ts").isNotNull() & (F.col("_last.next_run_status") == 1),
                   F.lit(False)).alias("ended_by_success"))


def latest_session_activity(activity: DataFrame) -> DataFrame:
    """Per poll and job, the activity row of the largest agent session."""
    a = activity.dropDuplicates(["server", "collected_at", "job_id", "session_id"])
    cols = [c for c in a.columns if c not in ("server", "collected_at", "job_id")]
    latest = F.max_by(F.struct(*cols), "session_id")
    return a.groupBy("server", "collected_at", "job_id").agg(latest.alias("_l")) \
        .select("server", "collected_at", "job_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def long_running_jobs(activity: DataFrame, job_catalog: DataFrame,
                      limit_seconds: int = 3600) -> DataFrame:
    """Per poll, jobs running longer than the limit, from their latest agent session."""
    a = latest_session_activity(activity)
    running = a.where(F.col("start_execution_date").isNotNull() & F.col("stop_execution_date").isNull())
    secs = seconds_between("start_execution_date", "collected_at")
    r = running.where(secs > limit_seconds).join(catalog_names(job_catalog), ["server", "job_id"], "left")
    return r.select("server", "collected_at", "job_id", "job_name",
                    F.col("start_execution_date").alias("started_at"), secs.alias("running_s"))


def job_schedule_misses(activity: DataFrame) -> DataFrame:
    """Polls at which a job's scheduled time passed since the previous poll but no new
    run was requested."""
    a = latest_session_activity(activity).select(
        "server", "job_id", "collected_at", "next_scheduled_run_date", "run_requested_date")
    w = Window.partitionBy("server", "job_id").orderBy("collected_at")
    a = a.withColumn("_p", F.lag(F.struct("next_scheduled_run_date", "run_requested_date")).over(w))
    due = F.col("_p.next_scheduled_run_date")
    req_p, req_c = F.col("_p.run_requested_date"), F.col("run_requested_date")
    no_new = req_c.isNull() | (req_p.isNotNull() & (req_c <= req_p))
    miss = F.col("_p").isNotNull() & due.isNotNull() & (due <= F.col("collected_at")) & no_new
    return a.where(miss).select("server", "job_id", "collected_at", due.alias("scheduled_for"))


def _category_jobs(job_catalog: DataFrame, categories) -> DataFrame:
    return job_catalog.where(F.col("category_name").isin(*categories)).select(
        "server", "job_id", F.col("name").alias("job_name"), "category_name")


def _fmt_ts(c: str) -> Column:
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))


def stopped_jobs(activity: DataFrame, job_catalog: DataFrame, role: str = "",
                 app: str = "") -> DataFrame:
    """Log-reader and distribution jobs: whether the activity at each job's latest
    requested run (per poll) has a stop time. Ties give several rows; a job
    with no requested run gives one row with 0."""
    jobs = _category_jobs(job_catalog, LOG_READER_CATEGORIES)
    a = activity.dropDuplicates().join(jobs, ["server", "job_id"], "inner")
    w = Window.partitionBy("server", "collected_at", "job_id")
    a = a.withColumn("_max_req", F.max("run_requested_date").over(w)) \
         .withColumn("_n", F.row_number().over(w.orderBy("session_id")))
    at_max = a.where(F.col("run_requested_date") == F.col("_max_req"))
    never = (a.where(F.col("_max_req").isNull() & (F.col("_n") == 1))
             .withColumn("stop_execution_date", F.lit(None).cast("timestamp"))
             .withColumn("run_requested_date", F.lit(None).cast("timestamp")))
    rows = at_max.unionByName(never)
    value = F.when(F.col("stop_execution_date").isNotNull(), 1).otherwise(0)
    rows = rows.withColumn("_v", value)
    tags = F.array(static_tag("role", role), static_tag("app", app), tag("recent_job_stop", "_v"),
                   tag("job_name", "job_name"), tag("category", "category_name"),
                   F.concat(F.lit("stop_execution_date:"), _fmt_ts("stop_execution_date")),
                   F.concat(F.lit("run_requested_date:"), _fmt_ts("run_requested_date")))
    return point(rows, JOB_STOP_METRIC, "_v", "collected_at", "server", tags, "job_id")


def running_snapshot_jobs(activity: DataFrame, job_catalog: DataFrame,
                          deployment_tags=()) -> DataFrame:
    """Snapshot jobs: 1 when the latest agent session started the job and has not stopped it."""
    jobs = _category_jobs(job_catalog, (SNAPSHOT_CATEGORY,))
    a = latest_session_activity(activity).join(jobs, ["server", "job_id"], "inner")
    value = F.when(F.col("start_execution_date").isNotNull() & F.col("stop_execution_date").isNull(), 1) \
        .otherwise(0)
    a = a.withColumn("_v", value)
    tags = F.array(*[static_tag(k, v) for k, v in deployment_tags],
                   tag("recent_job_start", "_v"), tag("name", "job_name"))
    return point(a, SNAPSHOT_STARTED_METRIC, "_v", "collected_at", "server", tags, "job_id")


def month_cutoff(as_of: dt.datetime, legacy: bool = False) -> int:
    """The ``yyyymmdd`` cutoff one calendar month before ``as_of``.

    ``legacy`` reproduces the older integer form ``year*10000 + (month-1)*100 + day``
    (which gives month 00 in January and day 31 of February in March).
    """
    if legacy:
        return as_of.year * 10000 + (as_of.month - 1) * 100 + as_of.day
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return year * 10000 + month * 100 + day


def job_history(job_runs: DataFrame, job_catalog: DataFrame, cutoff: int) -> DataFrame:
    """Step history of catalogued jobs since ``cutoff`` (``yyyymmdd``), with job name,
    description, category and the decoded outcome."""
    runs = distinct_runs(job_runs.where(F.col("run_date") >= cutoff))
    cat = job_catalog.select("server", "job_id", F.col("name").alias("jobname"), "description",
                             F.col("category_name").alias("category"), "category_id")
    j = runs.join(cat, ["server", "job_id"], "inner")
    return j.withColumn("run_status_descrip", status_label(F.col("run_status")))


def job_status_metrics(history: DataFrame, as_of: dt.datetime, deployment_tags=()) -> DataFrame:
    """One status gauge per run step, tagged with the job and step details."""
    tags = F.array(
        *[static_tag(k, v) for k, v in deployment_tags],
        tag("sqlserver", "server"), tag("jobName", "jobname"), tag("jobDescrip", "description"),
        tag("jobId", "job_id"), tag("step_id", "step_id"), tag("step_name", "step_name"),
        tag("sqlmessageid", "sql_message_id"), tag("run_duration", "run_duration"),
        tag("run_time", "run_time"), tag("run_status", "run_status"),
        tag("run_status_descrip", "run_status_descrip"), tag("run_date", "run_date"),
        tag("jobcategory", "category"), tag("categoryid", "category_id"))
    return point(history, JOB_STATUS_METRIC, "run_status", F.lit(as_of).cast("timestamp"),
                 "server", tags, "instance_id")


# --- slow runs and load -------------------------------------------------------

_BASELINE = "server string, instance_id long, job_id string, start_ts timestamp, duration_s long, run_status int, baseline_runs long, median_s double"


def _with_baseline(span_s: int):
    """Per group of one job's runs in time order: the number and exact median duration of the
    successful runs in the ``span_s`` seconds before each run."""
    def medians(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_s", kind="stable").reset_index(drop=True)
        start, took, good = pdf["_s"].tolist(), pdf["duration_s"].tolist(), (pdf["run_status"] == 1).tolist()
        held: list[int] = []                       # durations of the baseline, ascending
        oldest = newest = 0
        counts, middles = [], []
        for at in start:
            while start[newest] < at:
                if good[newest]:
                    insort(held, took[newest])
                newest += 1
            while oldest < newest and start[oldest] < at - span_s:
                if good[oldest]:
                    del held[bisect_left(held, took[oldest])]
                oldest += 1
            n = len(held)
            counts.append(n)
            middles.append((held[(n - 1) // 2] + held[n // 2]) / 2 if n else None)
        pdf["baseline_runs"], pdf["median_s"] = counts, pd.Series(middles, dtype="float64")
        return pdf[pdf["_own"]].drop(columns=["_s", "_own", "_span"])
    return medians


def slow_job_runs(job_runs: DataFrame, job_catalog: DataFrame, min_runs: int = 5, factor: float = 3.0,
                  days: int = 30) -> DataFrame:
    """Job runs that took at least ``factor`` times the median of the job's successful runs in
    the ``days`` before them, of which there must be ``min_runs``.

    A job's history is cut into spans of that length; each span also sees the successful runs
    of the one before, so a task never holds more than two spans of one job."""
    span_s = days * 86_400
    runs = distinct_runs(job_runs.where(F.col("step_id") == 0)).select(
        "server", "instance_id", "job_id", run_timestamp("run_date", "run_time").alias("start_ts"),
        hhmmss_seconds("run_duration").alias("duration_s"), "run_status").withColumn("_s", F.unix_seconds("start_ts"))
    span = F.floor(F.col("_s") / span_s)
    spans = runs.withColumn("_own", F.lit(True)).withColumn("_span", span).unionByName(
        runs.where("run_status = 1").withColumn("_own", F.lit(False)).withColumn("_span", span + 1))
    judged = spans.groupBy("server", "job_id", "_span").applyInPandas(_with_baseline(span_s), _BASELINE)
    slow = judged.where((F.col("baseline_runs") >= min_runs) & (F.col("median_s") > 0)
                        & (F.col("duration_s") >= factor * F.col("median_s")))
    return slow.join(catalog_names(job_catalog), ["server", "job_id"], "left").select(
        "server", "instance_id", "job_id", "job_name", "start_ts", "duration_s", "run_status", "baseline_runs",
        "median_s", (F.col("duration_s") / F.col("median_s")).alias("ratio"))


def job_load_impact(intervals: DataFrame, job_runs: DataFrame, job_catalog: DataFrame,
                    bucket_s: int = 3600) -> DataFrame:
    """For each job, how much its server waits per second while the job runs, and otherwise.

    ``intervals``: server, previous_at, collected_at and wait_ms (see ``waits.interval_waits``).
    Runs and intervals meet in time buckets, in the bucket where their overlap begins, so each
    pair meets once and a long run is not compared with a server's whole history."""
    def buckets(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / bucket_s), F.floor(end / bucket_s)))

    i = intervals.select("server", F.unix_micros("previous_at").alias("_p"), F.unix_micros("collected_at").alias("_c"), "wait_ms") \
        .withColumn("_bucket", buckets(F.col("_p") / 1e6, F.col("_c") / 1e6))
    runs = distinct_runs(job_runs.where(F.col("step_id") == 0)).select(
        "server", "job_id", F.unix_seconds(run_timestamp("run_date", "run_time")).alias("_from"),
        hhmmss_seconds("run_duration").alias("_took")).withColumn("_bucket", buckets(F.col("_from"), F.col("_from") + F.col("_took")))
    start, end = F.col("_from") * 1_000_000, (F.col("_from") + F.col("_took")) * 1_000_000
    first = F.floor(F.greatest(start, F.col("_p")) / (bucket_s * 1_000_000))
    busy = (runs.join(i, ["server", "_bucket"]).where((start < F.col("_c")) & (end > F.col("_p")) & (first == F.col("_bucket")))
            .select("server", "job_id", "_p", "_c", "wait_ms").distinct())
    seconds = (F.sum(F.col("_c") - F.col("_p")) / 1e6)
    per_job = busy.groupBy("server", "job_id").agg(F.count("*").alias("busy_intervals"), F.sum("wait_ms").alias("_ms"), seconds.alias("_s"))
    whole = i.where(F.col("_bucket") == F.floor(F.col("_p") / (bucket_s * 1_000_000))).groupBy("server").agg(
        F.count("*").alias("_all"), F.sum("wait_ms").alias("_all_ms"), seconds.alias("_all_s"))
    idle = F.when(F.col("_all") > F.col("busy_intervals"), (F.col("_all_ms") - F.col("_ms")) / (F.col("_all_s") - F.col("_s")))
    return per_job.join(whole, "server").join(catalog_names(job_catalog), ["server", "job_id"], "left").select(
        "server", "job_id", "job_name", "busy_intervals", (F.col("_ms") / F.col("_s")).alias("busy_ms_per_s"), idle.alias("idle_ms_per_s"))


# --- failure model ----------------------------------------------------------

def shrinkage_strength(groups: DataFrame, runs: str, failures: str, prior: str,
                       cap: float = 1e9) -> float:
    """Empirical-Bayes strength (pseudo-runs) of a Beta prior for group failure rates.

    Method of moments: the spread of group rates around their prior beyond
    what binomial noise explains estimates the between-group variance
    ``tau2``; the strength is ``p(1-p) / tau2 - 1``. Groups that do not differ
    give no excess spread and an (effectively) infinite strength, so their
    rates stay at the prior. One aggregate over the group table.
    """
    g = groups.select(F.col(runs).cast("double").alias("n"), F.col(failures).cast("double").alias("k"),
                      F.col(prior).cast("double").alias("p"))
    row = g.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("G"),
                F.sum(F.col("n") * F.col("n")).alias("N2"),
                F.sum((F.col("k") - F.col("n") * F.col("p")) ** 2 / F.col("n")).alias("S"),
                F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("V")).first()
    if not row or not row["N"] or row["G"] < 2:
        return cap
    n_eff = row["N"] - row["N2"] / row["N"]
    noise = row["V"] / row["N"] * (row["G"] - 1)
    tau2 = (row["S"] - noise) / n_eff if n_eff > 0 else 0.0
    mean_var = row["V"] / row["N"]
    if tau2 <= 0:
        return cap
    return float(min(cap, max(0.0, mean_var / tau2 - 1)))


def step_failure_model(history: DataFrame, prior_strength: float | None = None) -> DataFrame:
    """Smoothed failure probability per ``(server, job_id, step_id)``.

    Shrinkage in three levels: the fleet's failure rate is the prior of each
    job's rate, which is the prior of each step's rate. The prior strength of
    each level is estimated from the data (``shrinkage_strength``) unless
    given. All levels are grouped aggregates.
    """
    h = history.withColumn("_fail", (F.col("run_status") == 0).cast("long"))
    fleet_rate = h.agg(F.avg("_fail")).first()[0] or 0.0
    job = h.groupBy("server", "job_id").agg(F.sum("_fail").alias("job_failures"),
                                             F.count(F.lit(1)).alias("job_runs")) \
        .withColumn("fleet_rate", F.lit(fleet_rate))
    k_job = prior_strength if prior_strength is not None else shrinkage_strength(
        job, "job_runs", "job_failures", "fleet_rate")
    job = job.withColumn("job_rate", (F.col("job_failures") + F.lit(k_job) * F.col("fleet_rate"))
                         / (F.col("job_runs") + F.lit(k_job)))
    step = h.groupBy("server", "job_id", "step_id").agg(
        F.sum("_fail").alias("step_failures"), F.count(F.lit(1)).alias("step_runs"),
        F.max("step_name").alias("step_name")).join(job, ["server", "job_id"], "inner")
    k_step = prior_strength if prior_strength is not None else shrinkage_strength(
        step, "step_runs", "step_failures", "job_rate")
    step_rate = (F.col("step_failures") + F.lit(k_step) * F.col("job_rate")) / (F.col("step_runs") + F.lit(k_step))
    return step.select("server", "job_id", "step_id", "step_name", "step_runs", "step_failures",
                       "job_rate", step_rate.alias("failure_probability"), "fleet_rate")


def score_runs(model: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the failure probability of each run's step (the job's, then the fleet's,
    rate for steps or jobs the model has not seen), and the fleet's training rate
    as ``base_rate`` for comparison."""
    step = model.select("server", "job_id", "step_id", "failure_probability")
    job = model.groupBy("server", "job_id").agg(F.max("job_rate").alias("_job_rate"))
    fleet_rate = model.agg(F.max("fleet_rate")).first()[0] or 0.0
    s = (runs.join(step, ["server", "job_id", "step_id"], "left")
         .join(job, ["server", "job_id"], "left"))
    p = F.coalesce("failure_probability", "_job_rate", F.lit(fleet_rate))
    return s.select("server", "instance_id", "job_id", "step_id", "step_name", "run_date",
                    "run_status", (F.col("run_status") == 0).alias("failed"),
                    p.alias("failure_probability"), F.lit(fleet_rate).alias("base_rate"))


def job_failure_model(job_runs: DataFrame, job_catalog: DataFrame, split_date: int | None = None,
                      prior_strength: float | None = None) -> DataFrame:
    """Learn step failure rates from history before ``split_date`` (``yyyymmdd``; by
    default the last 7 days of history are held out) and score the later runs."""
    steps = distinct_runs(job_runs).where(F.col("step_id") > 0) \
        .join(job_catalog.select("server", "job_id"), ["server", "job_id"], "left_semi")
    if split_date is None:
        last = steps.agg(F.max("run_date")).first()[0]
        if last is None:
            split_date = 0
        else:
            d = dt.date(last // 10000, last // 100 % 100, last % 100) - dt.timedelta(days=7)
            split_date = d.year * 10000 + d.month * 100 + d.day
    train = steps.where(F.col("run_date") < split_date)
    test = steps.where(F.col("run_date") >= split_date)
    return score_runs(step_failure_model(train, prior_strength), test)
