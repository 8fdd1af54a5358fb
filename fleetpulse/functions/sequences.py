"""Skew-safe neighbours and segments along a time-ordered sequence.

Many health questions walk a sequence in time order: the previous poll, the
gap since the last sample, runs of unhealthy polls. A window partitioned only
by ``server`` would put a whole server's history into one task, and one busy
server can hold a third of all rows. These helpers partition windows by the
sequence key *and* a time bucket, and carry the one value that crosses a
bucket edge (the last row, or the latest segment start, of earlier buckets)
through a small per-bucket table: one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in cols])


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    carry: Sequence[str] = (), bucket_seconds: int = 86_400,
                    time_col: str | None = None, prev: bool = True,
                    next_: bool = False) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for every column in ``order`` and ``carry``:
    the values on the neighbouring row of the same ``keys`` in ``order``.

    Rows must be unique on ``keys + order``. ``time_col`` (default ``order[0]``)
    is a timestamp used to bucket the sequence.
    """
    keys, order = list(keys), list(order)
    fields = order + [c for c in carry if c not in order]
    time_col = time_col or order[0]
    row = F.struct(*[F.col(c) for c in fields])
    b = "_nb_bucket"
    w = Window.partitionBy(*keys, b).orderBy(*order)
    out = df.withColumn(b, _bucket(time_col, bucket_seconds))
    if prev:
        out = out.withColumn("_nb_prev", F.lag(row).over(w))
    if next_:
        out = out.withColumn("_nb_next", F.lead(row).over(w))
    edges = out.groupBy(*keys, b).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    edge_cols = []
    if prev:
        edges = edges.withColumn("_nb_bprev", F.lag("_last").over(wb))
        edge_cols.append("_nb_bprev")
    if next_:
        edges = edges.withColumn("_nb_bnext", F.lead("_first").over(wb))
        edge_cols.append("_nb_bnext")
    out = _null_safe_join(out, edges.select(*keys, b, *edge_cols), keys + [b])
    extra = []
    if prev:
        p = F.coalesce(F.col("_nb_prev"), F.col("_nb_bprev"))
        extra += [p.getField(c).alias(f"prev_{c}") for c in fields]
    if next_:
        n = F.coalesce(F.col("_nb_next"), F.col("_nb_bnext"))
        extra += [n.getField(c).alias(f"next_{c}") for c in fields]
    return out.select(*df.columns, *extra)


def with_segment_start(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       is_start: Column, value: str | None = None,
                       bucket_seconds: int = 86_400, time_col: str | None = None,
                       name: str = "segment_start") -> DataFrame:
    """Label every row with the ``value`` (default ``order[0]``) of the latest row at
    or before it, in ``order`` within ``keys``, where ``is_start`` holds.

    ``value`` must not decrease along the order (a timestamp, an index). Rows
    before the first start get NULL.
    """
    keys, order = list(keys), list(order)
    value = value or order[0]
    time_col = time_col or order[0]
    b = "_sg_bucket"
    start_val = F.when(is_start, F.col(value))
    w = (Window.partitionBy(*keys, b).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (df.withColumn(b, _bucket(time_col, bucket_seconds))
           .withColumn("_sg_start", start_val)
           .withColumn("_sg_run", F.max("_sg_start").over(w)))
    per_bucket = out.groupBy(*keys, b).agg(F.max("_sg_start").alias("_sg_last"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_sg_carry", F.max("_sg_last").over(wb)).drop("_sg_last")
    out = _null_safe_join(out, per_bucket, keys + [b])
    return out.select(*df.columns, F.coalesce("_sg_run", "_sg_carry").alias(name))


def consecutive_runs(df: DataFrame, keys: Sequence[str], t: str, flag: Column,
                     bucket_seconds: int = 86_400, max_gap_seconds: float | None = None,
                     carry_next: bool = True) -> DataFrame:
    """Group maximal runs of consecutive rows (unique on ``keys + t``) where ``flag``
    holds. A run also breaks where the gap to the previous row exceeds
    ``max_gap_seconds`` (when given).

    Returns the flagged rows with ``run_start`` (the ``t`` of the run's first
    row) and, when ``carry_next``, ``next_t`` / ``next_flag`` of the following row
    in the whole sequence.
    """
    base = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    nb = with_neighbours(base, keys, [t], carry=["_flag"], bucket_seconds=bucket_seconds,
                         next_=carry_next)
    breaks = F.col(f"prev_{t}").isNull() | ~F.col("prev__flag")
    if max_gap_seconds is not None:
        gap = (F.unix_micros(F.col(t)) - F.unix_micros(F.col(f"prev_{t}"))) / F.lit(1e6)
        breaks = breaks | (gap > F.lit(max_gap_seconds))
    flagged = nb.where("_flag")
    runs = with_segment_start(flagged, keys, [t], breaks, bucket_seconds=bucket_seconds,
                              name="run_start")
    cols = [c for c in df.columns] + ["run_start"]
    if carry_next:
        runs = runs.withColumnRenamed(f"next_{t}", "next_t").withColumnRenamed("next__flag", "next_flag")
        cols += ["next_t", "next_flag"]
    return runs.select(*cols)
