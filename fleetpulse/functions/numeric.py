"""Exact rounding and integer arithmetic for metric values.

Rounding ``n / d`` half up to ``s`` places is done in exact integer (decimal
with scale 0) arithmetic, so no intermediate rounding of a quotient can move a
tie: ``round_half_up(n / d, s) = sign * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _exact_div(a: Column, b: Column) -> Column:
    """``a div b`` for integral decimals, truncating toward zero, exactly."""
    return ((a - a % b) / b).cast(_INT)


def scaled_half_up(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half up (away from zero) to ``scale`` places, as a long
    holding the value times ``10^scale``. NULL when ``d`` is 0 or NULL."""
    n = n.cast(_INT)
    d = d.cast(_INT)
    num = F.abs(n) * F.lit(2 * 10 ** scale).cast(_INT) + F.abs(d)
    den = F.abs(d) * F.lit(2).cast(_INT)
    q = _exact_div(num, den)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(signed).cast("long")


def round_half_up_ratio(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half up to ``scale`` places, as a double."""
    return (scaled_half_up(n, d, scale) / F.lit(10 ** scale)).cast("double")


def decimal_ratio(n: Column, d: Column, precision: int, scale: int) -> Column:
    """``n / d`` rounded half up to ``scale`` places, as ``decimal(precision, scale)``."""
    q = scaled_half_up(n, d, scale).cast(_INT)
    return (q / F.lit(10 ** scale).cast(_INT)).cast(f"decimal({precision},{scale})")


def trunc_div(n: Column, d: Column) -> Column:
    """Integer division truncating toward zero, as a long; NULL when ``d`` is 0 or NULL."""
    a, b = n.cast(_INT), d.cast(_INT)
    return F.when(b.isNull() | (b == 0), F.lit(None)).otherwise(_exact_div(a, b)).cast("long")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (microsecond precision) as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)
