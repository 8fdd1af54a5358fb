"""Metric points: ``metric, type, ts, value, host, tags``.

Every metric job returns this shape. Tags are an array of ``key:value``
strings, one element per tag (keys may repeat, so not a map).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_COLUMNS = ("metric", "type", "ts", "value", "host", "tags")

POINT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("host", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def tag(key: str, value) -> Column:
    """``key:value`` with a NULL value rendered as ``key:``."""
    v = value if isinstance(value, Column) else F.col(value)
    return F.concat(F.lit(f"{key}:"), F.coalesce(v.cast("string"), F.lit("")))


def static_tag(key: str, value: str | None) -> Column:
    return F.lit(f"{key}:{'' if value is None else value}")


def tag_array(*tags: Column) -> Column:
    if not tags:
        return F.array().cast("array<string>")
    return F.array(*tags)


def point(df: DataFrame, metric, value, ts, host, tags: Column, *extra: str) -> DataFrame:
    """One gauge point per row. ``metric`` is a name or a Column."""
    metric_col = F.lit(metric) if isinstance(metric, str) else metric
    return df.select(
        metric_col.alias("metric"),
        F.lit("gauge").alias("type"),
        _col(ts).cast("timestamp").alias("ts"),
        _col(value).cast("double").alias("value"),
        _col(host).alias("host"),
        tags.alias("tags"),
        *extra,
    )


def to_metrics(df: DataFrame, measures: Mapping[str, Column], host, ts, tags: Column,
               keep: Sequence[str] = ()) -> DataFrame:
    """Wide to long: one gauge per row and measure, in one pass over ``df``.

    A measure that is NULL (or NaN) gives no point. ``keep`` names extra input
    columns carried onto every point.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("metric"), _col(expr).cast("double").alias("value"))
        for name, expr in measures.items()
    ])
    long = df.select(
        _col(ts).cast("timestamp").alias("ts"), _col(host).alias("host"), tags.alias("tags"),
        *keep, F.inline(pairs))
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.select("metric", F.lit("gauge").alias("type"), "ts", "value", "host", "tags",
                       *keep)


def split_tag_string(tag_string: str | None) -> list[str]:
    """``'a:b, c:d,,e:f'`` -> ``['a:b', 'c:d', 'e:f']``: split on commas, trim, drop empties."""
    if not tag_string:
        return []
    return [part.strip() for part in tag_string.split(",") if part.strip()]


def with_tags(points: DataFrame, static: Iterable[tuple[str, str | None]] = (),
              tag_string: str | None = None, from_columns: Mapping[str, str] | None = None,
              server_tags: DataFrame | None = None) -> DataFrame:
    """Append deployment tags, per-row tags and per-server tags to points.

    Order: the point's own tags, then ``static`` as ``key:value`` (NULL value as
    ``key:``), then the comma-joined ``tag_string`` split into elements, then
    ``from_columns`` (tag key -> column), then the ``tags`` array of a
    ``server_tags(host, tags)`` table. Repeated elements after the first are
    removed; order is otherwise kept.

    ``server_tags`` is one row per server (a fleet inventory). It is joined on
    ``host`` and, when Spark's runtime statistics show it small, broadcast.
    """
    extra = [static_tag(k, v) for k, v in static]
    extra += [F.lit(t) for t in split_tag_string(tag_string)]
    extra += [tag(k, c) for k, c in (from_columns or {}).items()]
    out = points
    tail = F.array(*extra) if extra else F.array().cast("array<string>")
    if server_tags is not None:
        st = server_tags.select(F.col("host").alias("_st_host"), F.col("tags").alias("_st_tags"))
        out = out.join(st, out["host"].eqNullSafe(st["_st_host"]), "left")
        tail = F.concat(tail, F.coalesce(F.col("_st_tags"), F.array().cast("array<string>")))
    cols = [F.array_distinct(F.concat(F.col("tags"), tail)).alias("tags") if c == "tags"
            else F.col(c) for c in points.columns]
    return out.select(*cols)
