"""Cumulative server counters: hourly transaction volume, deviation, rates, custom gauges.

``os_counters`` holds running totals read from the server's counter view.
Text columns are right-padded, so names are compared after removing trailing
spaces. A restart makes a total fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.constants import TRANSACTION_DEVIATION_METRIC
from fleetpulse.functions.numeric import seconds_between, trunc_div
from fleetpulse.functions.points import point, tag, tag_array


def norm(col: str) -> Column:
    """Text compared case-insensitively without trailing spaces."""
    return F.lower(F.rtrim(F.col(col)))


def counter_reads(counters: DataFrame, counter: str, instance: str | None = None) -> DataFrame:
    """Distinct reads of one counter (and optionally one instance), names compared
    without trailing spaces and ignoring case."""
    c = counters.where(norm("counter_name") == counter.lower())
    if instance is not None:
        c = c.where(norm("instance_name") == instance.lower())
    return c.dropDuplicates()


def counter_delta(reads: DataFrame, keys: Sequence[str] = ("server",), span_minutes: int = 59) -> DataFrame:
    """Per key and clock hour ``h``: the last read minus the first among reads with
    ``h <= ts < h + span``, stamped at the last read. Fewer than two reads give no row."""
    hour = F.date_trunc("hour", "ts")
    inside = reads.where(F.col("ts") < hour + F.expr(f"INTERVAL {span_minutes} MINUTES"))
    g = inside.groupBy(*keys, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("cntr_value", "ts").alias("_last"), F.min_by("cntr_value", "ts").alias("_first"),
        F.max("ts").alias("time"))
    return g.where(F.col("_n") >= 2).select(
        *keys, "time", (F.col("_last") - F.col("_first")).cast("long").alias("total_transactions"))


def trailing_average(deltas: DataFrame, lookback_hours: int = 24, keys: Sequence[str] = ("server",)) -> DataFrame:
    """Adds ``avg_transactions``: the mean of the key's deltas with time in
    ``[time - lookback, time]``, truncated toward zero. The window holds one
    row per key and hour, so it stays small however busy a server is."""
    us = F.unix_micros("time")
    w = Window.partitionBy(*keys).orderBy(us).rangeBetween(-lookback_hours * 3_600_000_000, 0)
    return (deltas.withColumn("_s", F.sum("total_transactions").over(w))
            .withColumn("_c", F.count("total_transactions").over(w))
            .withColumn("avg_transactions", trunc_div(F.col("_s"), F.col("_c")))
            .drop("_s", "_c"))


def deviation_pct(latest: Column, avg: Column) -> Column:
    """``(latest - avg) * 100 / latest`` in integer arithmetic; NULL when latest is 0."""
    return trunc_div((latest - avg) * F.lit(100), latest)


def transaction_deviation(with_avg: DataFrame) -> DataFrame:
    """Deviation points: emitted only when the hour is at or above its trailing average."""
    dev = with_avg.withColumn("deviation", deviation_pct(F.col("total_transactions"),
                                                         F.col("avg_transactions")))
    kept = dev.where(F.col("deviation") >= 0)
    return point(kept, TRANSACTION_DEVIATION_METRIC, "deviation", "time", "server",
                 tag_array(tag("host", "server")))


def hourly_transactions(counters: DataFrame, instance: str = "_Total") -> DataFrame:
    return counter_delta(counter_reads(counters, "Transactions/sec", instance))


def transaction_deviation_points(counters: DataFrame, instance: str = "_Total") -> DataFrame:
    return transaction_deviation(trailing_average(hourly_transactions(counters, instance)))


def transaction_rates(counters: DataFrame) -> DataFrame:
    """Transactions per second between consecutive reads of each database instance's counter."""
    r = (counter_reads(counters, "Transactions/sec")
         .withColumn("instance_name", F.rtrim("instance_name"))
         .select("server", "instance_name", "ts", "cntr_value").dropDuplicates())
    w = Window.partitionBy("server", "instance_name").orderBy("ts")
    r = r.withColumn("_p", F.lag(F.struct("ts", "cntr_value")).over(w)).where(F.col("_p").isNotNull())
    delta = F.col("cntr_value") - F.col("_p.cntr_value")
    secs = seconds_between(F.col("_p.ts"), F.col("ts"))
    ok = delta >= 0
    return r.select("server", "instance_name", "ts", F.col("_p.ts").alias("previous_ts"),
                    F.when(ok, delta).cast("long").alias("delta"),
                    F.when(ok, F.try_divide(delta, secs)).cast("double").alias("rate"))


# Counters named as metrics by default: (metric name, counter, instance, tag key).
DEFAULT_COUNTER_RULES = (
    ("sqlserver.db.transactions", "Transactions/sec", "ALL", "db"),
    ("sqlserver.stats.batch_requests", "Batch Requests/sec", None, None),
)


def custom_counter_metrics(counters: DataFrame, rules: Sequence[tuple] = DEFAULT_COUNTER_RULES) -> DataFrame:
    """Name configured counters as points: no instance (None as rule instance), one named
    instance, or ``ALL`` instances tagged ``<tag_by>:<instance>``.

    Rules are configuration, so each becomes a column expression: the table is read once,
    whatever the number of rules, and no join deals it out by the few counter names.
    """
    inst = F.rtrim("instance_name")
    named = []
    for name, counter, instance, tag_by in rules:
        fits = norm("counter_name") == counter.lower()
        tags = F.array().cast("array<string>")
        if instance == "ALL":
            tags = F.array(F.concat(F.lit(tag_by), F.lit(":"), inst))
        else:
            fits = fits & (inst == (instance or ""))
        named.append(F.when(fits, F.struct(F.lit(name).alias("rule"), tags.alias("rule_tags"))))
    matches = F.filter(F.array(*named), lambda m: m.isNotNull())
    c = counters.dropDuplicates().select("ts", "server", "cntr_value", F.explode(matches).alias("_m"))
    return point(c, F.col("_m.rule"), "cntr_value", "ts", "server", F.col("_m.rule_tags"))


def transaction_forecast(deltas: DataFrame, lookback_hours: int = 24, seasonal_days: int = 7) -> DataFrame:
    """Next-hour transaction forecast per server from its hourly history.

    A restart makes an hour's delta negative (often by billions), which says
    nothing about volume, so restart hours are left out of the forecast's
    inputs and are not forecast. For each hour the next hour is forecast as
    the mean of the non-restart deltas of the trailing ``lookback_hours``; the
    mean of the same hour of day over the previous ``seasonal_days`` days is
    reported beside it. Each row also carries the fixed 24-hour average that
    the deviation job compares against (restarts included), the actual delta
    of the forecast hour where known, and both errors.
    """
    hour_us = 3_600_000_000
    d = deltas.withColumn("_h", F.floor(F.unix_micros("time") / hour_us).cast("long"))
    clean = F.when(F.col("total_transactions") >= 0, F.col("total_transactions"))
    w_trail = Window.partitionBy("server").orderBy("_h").rangeBetween(-(lookback_hours - 1), 0)
    w_season = (Window.partitionBy("server", F.col("_h") % 24).orderBy("_h")
                .rangeBetween(-((seasonal_days - 1) * 24), 0))
    d = (d.withColumn("forecast", F.avg(clean).over(w_trail))
         .withColumn("trailing_avg", F.avg("total_transactions").over(w_trail))
         .withColumn("_season", F.avg(clean).over(w_season)))
    # A delta at hour x speaks for the same hour of day one day later.
    season = d.select("server", (F.col("_h") + 24).alias("_target_h"), F.col("_season").alias("seasonal_avg"))
    actual = d.where(F.col("total_transactions") >= 0).select(
        "server", F.col("_h").alias("_target_h"), F.col("total_transactions").alias("actual"))
    out = (d.withColumn("_target_h", F.col("_h") + 1)
           .join(season, ["server", "_target_h"], "left")
           .join(actual, ["server", "_target_h"], "left"))
    return out.select(
        "server", F.col("time").alias("as_of"),
        F.timestamp_micros(F.col("_target_h") * hour_us).alias("forecast_hour"),
        F.col("forecast").cast("double").alias("forecast"),
        F.col("trailing_avg").cast("double").alias("trailing_avg"),
        F.col("seasonal_avg").cast("double").alias("seasonal_avg"),
        F.col("actual").cast("long").alias("actual"),
        (F.col("forecast") - F.col("actual")).cast("double").alias("error"),
        (F.col("trailing_avg") - F.col("actual")).cast("double").alias("baseline_error"))
