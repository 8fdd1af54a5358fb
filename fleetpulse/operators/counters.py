"""Sampled performance counters: rollups, spikes, bursts, episodes and gauges.

``counter_samples`` is the largest table: one row per sampled value of one
counter path and instance, in bursts of consecutive seconds. A *series* is
``(server, lower(path), instance_name)`` with a NULL instance as a value of
its own. Windows over samples are keyed by series and time bucket, never by
server alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.constants import (COUNTER_PATHS, DISK_QUEUE_METRIC,
                                            EXCLUDED_COUNTER_INSTANCES)
from fleetpulse.functions.numeric import seconds_between
from fleetpulse.functions.points import point, static_tag, tag, tag_array
from fleetpulse.functions.sequences import consecutive_runs, with_neighbours, with_segment_start
from fleetpulse.functions.timeutil import utc_day, utc_hour

SERIES = ("server", "lpath", "instance_name")
_RAW = ("server", "ts", "path", "instance_name", "cooked_value", "landed_at")

#: Samples that one task holds in memory while it looks for repeats.
TASK_SAMPLES = 250_000


def tasks_for(samples: DataFrame) -> int:
    """Tasks to deal the table's samples to, so that the memory of each stays the same
    however large the table is. Counting reads no column."""
    return max(samples.sparkSession.sparkContext.defaultParallelism, -(-samples.count() // TASK_SAMPLES))


def path_parts(path: Column) -> tuple[Column, Column]:
    """``(object, counter)`` of ``\\\\host\\object(instance)\\counter``, lower-cased."""
    p = F.lower(path)
    counter = F.substring_index(p, "\\", -1)
    body = F.regexp_extract(p, r"^\\\\[^\\]*\\(.*)\\[^\\]*$", 1)
    obj = F.regexp_replace(body, r"\(.*\)$", "")
    return obj, counter


def _pattern_pairs(paths=COUNTER_PATHS) -> list[str]:
    out = []
    for p in paths:
        body, counter = p.lstrip("\\").rsplit("\\", 1)
        obj = body.split("(", 1)[0]
        out.append(f"{obj.lower()}\\{counter.lower()}")
    return out


def valid_value() -> Column:
    return F.col("cooked_value").isNotNull() & ~F.isnan("cooked_value")


def hourly_samples(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct non-NaN samples with ``lpath`` and ``hour``, clustered by series and
    hour so that de-duplication and the per-series-hour work share one shuffle, which
    deals them to ``tasks`` (default: by the size of the table)."""
    s = (samples.where(valid_value())
         .withColumn("lpath", F.lower("path"))
         .withColumn("hour", utc_hour("ts")))
    keys = [*SERIES, "hour"]
    return s.repartition(tasks or tasks_for(samples), *keys).dropDuplicates([*keys, *_RAW])


def counter_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Per series and hour: count, min, max and mean of the sampled values."""
    s = hourly_samples(samples)
    g = s.groupBy(*SERIES, "hour").agg(
        F.count(F.lit(1)).alias("samples"), F.min("cooked_value").alias("min_value"),
        F.max("cooked_value").alias("max_value"), F.avg("cooked_value").alias("avg_value"))
    return g.select("server", F.col("lpath").alias("path"), "instance_name", "hour", "samples",
                    "min_value", "max_value", "avg_value")


def counter_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile per series and hour (bounded sketch
    per group, rank error about ``1 / accuracy``); the sample count is exact."""
    s = hourly_samples(samples)
    q = F.percentile_approx("cooked_value", [0.5, 0.95, 0.99], accuracy)
    g = s.groupBy(*SERIES, "hour").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    return g.select("server", F.col("lpath").alias("path"), "instance_name", "hour", "samples",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def counter_spikes(samples: DataFrame, lookback_seconds: int = 600, min_baseline: int = 30,
                   z_limit: float = 4.0) -> DataFrame:
    """Samples far above their series' recent level.

    The baseline of a sample is the mean and population standard deviation of
    the same series' samples in ``[ts - lookback, ts)``. Windows run per series
    and hour; each hour also sees the last ``lookback`` before it as context rows,
    so no window group grows beyond an hour and a lookback of one series.
    """
    tasks = tasks_for(samples)
    s = hourly_samples(samples, tasks).select(*SERIES, "ts", F.col("cooked_value").alias("value"))
    lb = lookback_seconds * 1_000_000
    hour_us = 3_600_000_000
    us = F.unix_micros("ts")
    bucket = F.floor(us / hour_us).cast("long")
    reach = F.sequence(bucket, F.floor((us + lb) / hour_us).cast("long"))
    both = s.withColumn("_b", F.explode(reach)).withColumn("_ctx", F.col("_b") != bucket).withColumn("_us", us)
    both = both.repartition(tasks, *SERIES, "_b")
    w = Window.partitionBy(*SERIES, "_b").orderBy("_us").rangeBetween(-lb, -1)
    scored = (both
              .withColumn("_n", F.count("value").over(w))
              .withColumn("baseline_mean", F.avg("value").over(w))
              .withColumn("baseline_sd", F.stddev_pop("value").over(w))
              .where(~F.col("_ctx") & (F.col("_n") >= min_baseline) & (F.col("baseline_sd") > 0)))
    z = F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_sd"))
    return scored.withColumn("z", z).where(F.col("z") > z_limit).select(
        "server", F.col("lpath").alias("path"), "instance_name", "ts", "value", "baseline_mean",
        "baseline_sd", "z")


def sampling_bursts(samples: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Each server's sampling bursts: stretches of samples with no gap over
    ``max_gap_seconds``, with start, end, distinct seconds, rows and the gap before."""
    per_ts = samples.groupBy("server", "ts").agg(F.count(F.lit(1)).alias("rows"))
    nb = with_neighbours(per_ts, ["server"], ["ts"], bucket_seconds=3600)
    gap = seconds_between("prev_ts", "ts")
    start = F.col("prev_ts").isNull() | (gap > max_gap_seconds)
    nb = nb.withColumn("_gap", F.when(start, gap))
    seg = with_segment_start(nb, ["server"], ["ts"], start, bucket_seconds=3600, name="burst_start")
    return (seg.groupBy("server", "burst_start")
            .agg(F.max("ts").alias("burst_end"),
                 F.count_distinct(F.date_trunc("second", "ts")).alias("seconds"),
                 F.sum("rows").cast("long").alias("samples"),
                 F.max(F.when(F.col("ts") == F.col("burst_start"), F.col("_gap"))).alias("gap_before_s")))


def late_sample_report(samples: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per server and day of ``ts``: rows, rows landed more than 5 minutes late,
    the largest delay and the late share (every landed row counts)."""
    delay = seconds_between("ts", "landed_at")
    g = samples.groupBy("server", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(delay > late_after_seconds, 1)).alias("late"),
        F.max(delay).alias("max_delay_s"))
    return g.withColumn("late_pct", (F.lit(100.0) * F.col("late") / F.col("samples")).cast("double"))


def duplicate_sample_report(samples: DataFrame) -> DataFrame:
    """Per server and day: all rows, distinct rows and the extra copies landed."""
    copies = samples.groupBy(*_RAW).agg(F.count(F.lit(1)).alias("n"))
    g = copies.groupBy("server", utc_day("ts").alias("day")).agg(
        F.sum("n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return g.withColumn("extra_copies", F.col("total_rows") - F.col("distinct_rows"))


def stale_servers(samples: DataFrame, as_of=None, limit_seconds: int = 6 * 3600) -> DataFrame:
    """Servers whose newest sample at ``as_of`` is older than the freshness limit.

    ``as_of`` defaults to the newest sample in the table (one scalar aggregate)."""
    if as_of is None:
        as_of = samples.agg(F.max("ts")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp")
    last = samples.where(F.col("ts") <= as_of_col).groupBy("server").agg(F.max("ts").alias("last_ts"))
    age = seconds_between(F.col("last_ts"), as_of_col)
    return last.where(age > limit_seconds).select("server", "last_ts", age.alias("age_s"))


def distinct_series_estimate(samples: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per server and day: an estimate of distinct series (HyperLogLog++ sketches
    merged across partitions) and the exact row count."""
    series = F.xxhash64(F.lower("path"), F.col("instance_name"))
    return samples.groupBy("server", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct(series, rsd).alias("series_est"),
        F.count(F.lit(1)).alias("samples"))


def _counter_seconds(samples: DataFrame, obj: str, counter: str, agg: str,
                     instance: str | None = None) -> DataFrame:
    o, c = path_parts(F.col("path"))
    s = samples.where(valid_value() & (o == obj) & (c == counter))
    if instance is not None:
        s = s.where(F.lower("instance_name") == instance)
    fn = {"avg": F.avg, "max": F.max}[agg]
    return s.groupBy("server", F.date_trunc("second", "ts").alias("ts")).agg(
        fn("cooked_value").alias("value"))


def _episodes(per_second: DataFrame, flag: Column, max_gap: float, min_seconds: int) -> DataFrame:
    runs = consecutive_runs(per_second, ["server"], "ts", flag, bucket_seconds=3600,
                            max_gap_seconds=max_gap, carry_next=False)
    ep = runs.groupBy("server", F.col("run_start").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("seconds"), F.max("value").alias("peak"))
    return ep.where(F.col("seconds") >= min_seconds)


def cpu_saturation_episodes(samples: DataFrame, threshold: float = 90.0, max_gap: float = 10.0,
                            min_seconds: int = 5) -> DataFrame:
    """Stretches where total processor time stayed above ``threshold`` percent."""
    per_second = _counter_seconds(samples, "processor information", "% processor time", "avg",
                                  instance="_total")
    return _episodes(per_second, F.col("value") > threshold, max_gap, min_seconds)


def blocked_process_episodes(samples: DataFrame, max_gap: float = 10.0) -> DataFrame:
    """Stretches in which a server reported blocked processes, with the most blocked."""
    per_second = _counter_seconds(samples, "sqlserver:general statistics", "processes blocked", "max")
    return _episodes(per_second, F.col("value") >= 1, max_gap, 1)


def select_counters(samples: DataFrame, paths=COUNTER_PATHS,
                    exclude=EXCLUDED_COUNTER_INSTANCES) -> DataFrame:
    """Samples of the configured counter paths (any host, any instance, case ignored),
    without system-database instances; samples without an instance are kept."""
    o, c = path_parts(F.col("path"))
    wanted = F.concat_ws("\\", o, c).isin(*_pattern_pairs(paths))
    keep_instance = F.col("instance_name").isNull() | ~F.lower("instance_name").isin(*exclude)
    return samples.where(wanted & keep_instance)


def counter_metric_name(path: Column, group: str = "sqlserver") -> Column:
    """``group.`` + the counter name lower-cased, ``.`` removed, space and ``/`` as
    ``_`` and ``%`` as ``pct``."""
    name = F.substring_index(F.lower(path), "\\", -1)
    name = F.replace(name, F.lit("."), F.lit(""))
    name = F.translate(name, " /", "__")
    name = F.replace(name, F.lit("%"), F.lit("pct"))
    return F.concat(F.lit(f"{group}."), name)


def counter_averages(selected: DataFrame, window: str = "60 seconds") -> DataFrame:
    """Mean value per server, lower-cased path and instance over aligned windows."""
    s = selected.where(valid_value()).withColumn("lpath", F.lower("path"))
    return (s.groupBy("server", "lpath", "instance_name", F.window("ts", window).alias("w"))
            .agg(F.avg("cooked_value").alias("value"))
            .select("server", "lpath", "instance_name", F.col("w.end").alias("ts"), "value"))


def distinct_window_averages(selected: DataFrame, window_seconds: int = 60, tasks: int | None = None) -> DataFrame:
    """Mean of distinct samples per series over aligned windows, with one shuffle to
    ``tasks`` (default: by the number of samples): rows are clustered by series and
    window, so de-duplication and the average share the exchange, and no group grows
    beyond one series-window."""
    us = window_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / us) * us)
    s = (selected.where(valid_value()).withColumn("lpath", F.lower("path"))
         .withColumn("_w", start))
    keys = ["server", "lpath", "instance_name", "_w"]
    s = s.repartition(tasks or tasks_for(selected), *keys).dropDuplicates([*keys, *_RAW])
    g = s.groupBy(*keys).agg(F.avg("cooked_value").alias("value"))
    return g.select("server", "lpath", "instance_name",
                    (F.col("_w") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("ts"), "value")


def counter_metrics(averages: DataFrame, role: str = "", app: str = "",
                    group: str = "sqlserver") -> DataFrame:
    """Name each averaged series as a gauge tagged by role, app and instance
    (``_total`` when the instance is NULL or empty)."""
    inst = F.when(F.col("instance_name").isNull() | (F.col("instance_name") == ""), F.lit("_total")) \
        .otherwise(F.col("instance_name"))
    tags = tag_array(static_tag("role", role), static_tag("app", app), tag("instance", inst))
    return point(averages, counter_metric_name(F.col("lpath"), group), "value", "ts", "server", tags,
                 F.col("lpath").alias("path"))


def counter_metrics_job(samples: DataFrame, role: str = "", app: str = "",
                        window_seconds: int = 60) -> DataFrame:
    """Per-window averages of the selected counters (distinct samples, NaN ignored),
    named as gauges."""
    averages = distinct_window_averages(select_counters(samples), window_seconds, tasks_for(samples))
    return counter_metrics(averages, role, app)


def disk_instance_tag(name: Column) -> Column:
    """Drive letter of a disk instance (``'0 c:'`` -> ``'C'``); ``_Total`` -> ``'Total'``."""
    stripped = F.regexp_replace(name, r"^[0-9]+ ", "")
    return F.when(name.startswith("_"), F.lit("Total")).otherwise(F.upper(F.substring(stripped, 1, 1)))


def disk_queue_job(samples: DataFrame, team: str = "") -> DataFrame:
    """Current disk queue length per disk and second, named by drive letter."""
    o, c = path_parts(F.col("path"))
    s = (samples.where(valid_value() & (o == "physicaldisk") & (c == "current disk queue length")
                       & F.col("instance_name").isNotNull())
         .dropDuplicates())
    per_second = s.groupBy("server", "instance_name", F.date_trunc("second", "ts").alias("ts")).agg(
        F.avg("cooked_value").alias("value"))
    tags = tag_array(tag("instance", disk_instance_tag(F.col("instance_name"))),
                     tag("hostname", "server"), static_tag("team", team))
    return point(per_second, DISK_QUEUE_METRIC, "value", "ts", "server", tags)
