"""Lasting changes of a server's transaction volume, told from its daily cycle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import seconds_between
from fleetpulse.operators.transactions import counter_reads, hourly_transactions

_LEVELS = "server string, started_at timestamp, ended_at timestamp, hours long, avg_rate double, change double"


def hourly_rates(counters: DataFrame, instance: str = "_Total") -> DataFrame:
    """server, hour and rate: transactions per second between each hour's two reads, where
    there were any."""
    deltas = hourly_transactions(counters, instance)
    first = (counter_reads(counters, "Transactions/sec", instance).groupBy("server", F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.min("ts").alias("_first")))
    rates = deltas.where("total_transactions > 0").withColumn("hour", F.date_trunc("hour", "time")).join(first, ["server", "hour"])
    return rates.select("server", "hour", (F.col("total_transactions") / seconds_between("_first", "time")).alias("rate"))


def cut_levels(x: np.ndarray, least: int) -> list[int]:
    """Where the levels of a series begin, so that the squared distances from each level's mean,
    with a price for each level, are least. The price grows with the series' own noise."""
    n = len(x)
    if n < 2 * least:
        return [0]
    price = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, levels, begins = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        apart = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(apart, 0) + price
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(levels[equal])]
        cost[end], levels[end], begins[end] = total[best], levels[best] + 1, best
    found, at = [], n
    while at:
        at = int(begins[at])
        found.append(at)
    return found[::-1]


def transaction_level_shifts(rates: DataFrame, min_hours: int = 24) -> DataFrame:
    """The levels of each server's hourly rates: first and last hour, number of hours, mean rate
    and change against the level before.

    Rates are compared by their logarithm, less the server's usual one at that hour of the day.
    A server has one row per hour, so its whole history is small enough for one task."""
    def levels(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour", ignore_index=True)
        x = np.log(pdf["rate"])
        x = (x - x.groupby(pdf["of_day"]).transform("mean")).to_numpy()
        begins = cut_levels(x, min_hours)
        ends = [*begins[1:], len(pdf)]
        mean = pd.Series([pdf["rate"].iloc[a:b].mean() for a, b in zip(begins, ends, strict=True)])
        return pd.DataFrame({"server": pdf["server"].iloc[0], "started_at": pdf["hour"].iloc[begins].to_numpy(),
                             "ended_at": pdf["hour"].iloc[[b - 1 for b in ends]].to_numpy(), "hours": np.subtract(ends, begins),
                             "avg_rate": mean, "change": mean / mean.shift() - 1})

    return rates.withColumn("of_day", F.hour("hour")).groupBy("server").applyInPandas(levels, _LEVELS)
