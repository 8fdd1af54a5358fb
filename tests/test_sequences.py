"""The bucketed neighbour and segment helpers agree with plain unbucketed windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.functions.sequences import consecutive_runs, with_neighbours, with_segment_start

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def skewed(spark, n_hot=3000, n_cold=200, seed=7):
    """One hot key with most rows, sparse keys, gaps of many empty buckets, and
    repeated values; made up for the test."""
    rng = random.Random(seed)
    rows = []
    t = 0
    for _ in range(n_hot):
        t += rng.choice([1, 1, 2, 5, 30, 400, 7200])
        rows.append(("hot", T0 + dt.timedelta(seconds=t), rng.random() < 0.3))
    for k in ("a", "b", "c"):
        t = 0
        for _ in range(n_cold):
            t += rng.choice([3, 60, 90000])
            rows.append((k, T0 + dt.timedelta(seconds=t), rng.random() < 0.5))
    return spark.createDataFrame(rows, "k string, ts timestamp, flag boolean")


def test_neighbours_match_lag_and_lead(spark):
    df = skewed(spark)
    got = with_neighbours(df, ["k"], ["ts"], carry=["flag"], bucket_seconds=60, next_=True)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", "flag", F.lag("ts").over(w).alias("prev_ts"),
                     F.lag("flag").over(w).alias("prev_flag"), F.lead("ts").over(w).alias("next_ts"),
                     F.lead("flag").over(w).alias("next_flag"))
    cols = ["k", "ts", "flag", "prev_ts", "prev_flag", "next_ts", "next_flag"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_segment_start_matches_running_max(spark):
    df = skewed(spark)
    got = with_segment_start(df, ["k"], ["ts"], F.col("flag"), bucket_seconds=60)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("segment_start", F.max(F.when(F.col("flag"), F.col("ts"))).over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_runs_break_on_gaps_and_unflagged_rows(spark):
    df = skewed(spark)
    runs = consecutive_runs(df, ["k"], "ts", F.col("flag"), bucket_seconds=60, max_gap_seconds=10)
    w = Window.partitionBy("k").orderBy("ts")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    brk = F.lag("flag").over(w).isNull() | ~F.lag("flag").over(w) | (gap > 10_000_000)
    plain = (df.withColumn("_start", F.col("flag") & brk)
             .withColumn("_id", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .where("flag"))
    want = plain.groupBy("k", "_id").agg(F.min("ts").alias("s"), F.count(F.lit(1)).alias("n"))
    got = runs.groupBy("k", "run_start").agg(F.count(F.lit(1)).alias("n"))
    assert sorted((r.k, r.s, r.n) for r in want.collect()) == sorted(
        (r.k, r.run_start, r.n) for r in got.collect())


def test_windows_are_keyed_by_time_bucket(spark):
    plan = with_neighbours(skewed(spark), ["k"], ["ts"], bucket_seconds=60)._jdf \
        .queryExecution().executedPlan().toString()
    assert "_nb_bucket" in plan
    assert "Window [lag(" in plan
