"""Process checks: rule-matched process counts per poll, and engine-down stretches.

``process_snapshots`` lists operating-system processes per poll. A process
rule names processes by exact name or by a regular expression searched in the
command line, optionally for one user or pid, with warning and critical
count ranges.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.sequences import consecutive_runs


@dataclass(frozen=True)
class ProcessRule:
    name: str
    search_string: tuple[str, ...]
    exact_match: bool = True
    user: str | None = None
    pid: int | None = None
    warning: tuple[int, int] | None = None
    critical: tuple[int, int] | None = None
    tags: tuple[str, ...] = field(default_factory=tuple)


# The database engine must run exactly once on every server.
DEFAULT_PROCESS_RULES = (
    ProcessRule(name="sqlserver", search_string=("sqlservr.exe",), exact_match=True,
                warning=(1, 1), critical=(1, 1)),
)


def rule_matches(rule: ProcessRule) -> Column:
    """Whether a process row matches ``rule``."""
    if rule.exact_match:
        cond = F.lower(F.col("name")).isin(*[s.lower() for s in rule.search_string])
    else:
        cond = F.lit(False)
        for s in rule.search_string:
            cond = cond | F.coalesce(F.col("cmdline").rlike(s), F.lit(False))
    if rule.user is not None:
        cond = cond & (F.col("user") == F.lit(rule.user))
    if rule.pid is not None:
        cond = cond & (F.col("pid") == F.lit(rule.pid))
    return F.coalesce(cond, F.lit(False))


def match_processes(processes: DataFrame, rules=DEFAULT_PROCESS_RULES) -> DataFrame:
    """Distinct matching pids per poll and rule; every poll gets every rule, zeros kept.

    Rules are configuration, so each becomes a column expression evaluated
    row by row; no join against the rules is needed.
    """
    names = F.array(*[F.lit(r.name) for r in rules])
    hits = F.array_compact(F.array(*[F.when(rule_matches(r), F.lit(r.name)) for r in rules]))
    matched = processes.select("server", "collected_at", "pid", F.explode(hits).alias("rule"))
    counts = matched.groupBy("server", "collected_at", "rule").agg(
        F.count_distinct("pid").alias("process_count"))
    polls = processes.select("server", "collected_at").distinct() \
        .select("server", "collected_at", F.explode(names).alias("rule"))
    return polls.join(counts, ["server", "collected_at", "rule"], "left") \
        .withColumn("process_count", F.coalesce("process_count", F.lit(0)).cast("long"))


def _outside(count: Column, bounds: tuple[int, int] | None) -> Column:
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    return (count < lo) | (count > hi)


def process_count_status(counts: DataFrame, rules=DEFAULT_PROCESS_RULES) -> DataFrame:
    """CRITICAL outside the inclusive critical range, else WARNING outside the warning
    range, else OK."""
    status = F.lit("OK")
    c = F.col("process_count")
    for r in rules:
        s = (F.when(_outside(c, r.critical), "CRITICAL").when(_outside(c, r.warning), "WARNING")
             .otherwise("OK"))
        status = F.when(F.col("rule") == r.name, s).otherwise(status)
    return counts.withColumn("status", status)


def process_check(processes: DataFrame, rules=DEFAULT_PROCESS_RULES) -> DataFrame:
    return process_count_status(match_processes(processes, rules), rules).select(
        "server", "collected_at", "rule", "process_count", "status")


def engine_down_polls(processes: DataFrame, engine: str = "sqlservr.exe") -> DataFrame:
    """Runs of consecutive polls without the database engine process."""
    up = processes.groupBy("server", "collected_at").agg(
        F.max(F.lower(F.col("name")) == engine.lower()).alias("up"))
    runs = consecutive_runs(up, ["server"], "collected_at", ~F.col("up"), bucket_seconds=86_400,
                            carry_next=True)
    return runs.groupBy("server", F.col("run_start").alias("down_from")).agg(
        F.max("collected_at").alias("down_to"), F.count(F.lit(1)).alias("polls"),
        F.max_by("next_t", "collected_at").alias("back_at"))
