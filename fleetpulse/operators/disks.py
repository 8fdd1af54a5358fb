"""Disk checks: exclusion rules and tags over the fleet's logical disks.

The disk inventory comes from the logical-disk counters each server samples
(``\\LogicalDisk(<volume>)\\...``): one disk per server and volume, with the
newest free-space readings. Exclusion and tagging rules are configuration
and become column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.counters import path_parts, valid_value


@dataclass(frozen=True)
class DiskRules:
    """Which disks to skip and how to tag the rest (all patterns ignore case)."""
    use_mount: bool = False
    excluded_filesystems: tuple[str, ...] = ()
    excluded_disks: tuple[str, ...] = ()
    excluded_disk_re: str | None = None
    excluded_mountpoint_re: str | None = None
    tag_by_filesystem: bool = False
    device_tag_re: tuple[tuple[str, str], ...] = ()
    tags: tuple[str, ...] = ()


def disk_inventory(samples: DataFrame) -> DataFrame:
    """One row per server and logical volume with its newest free-space readings."""
    obj, counter = path_parts(F.col("path"))
    s = samples.where(valid_value() & (obj == "logicaldisk") & F.col("instance_name").isNotNull()
                      & (F.lower("instance_name") != "_total"))
    g = s.groupBy("server", F.upper("instance_name").alias("device")).agg(
        F.max_by(F.when(counter == "% free space", F.col("cooked_value")),
                 F.when(counter == "% free space", F.col("ts"))).alias("pct_free_space"),
        F.max_by(F.when(counter == "free megabytes", F.col("cooked_value")),
                 F.when(counter == "free megabytes", F.col("ts"))).alias("free_megabytes"),
        F.max("ts").alias("last_ts"))
    return g.select("server", "device", F.concat("device", F.lit("\\")).alias("mountpoint"),
                    F.lit(None).cast("string").alias("filesystem"),
                    F.lit(None).cast("boolean").alias("read_only"),
                    "pct_free_space", "free_megabytes", "last_ts")


def _ci(pattern: str) -> str:
    return pattern if pattern.startswith("(?i)") else f"(?i){pattern}"


def _matches_from_start(col: Column, pattern: str) -> Column:
    """Whether ``pattern`` matches at the start of ``col`` (case ignored)."""
    return F.coalesce(col.rlike(_ci(f"^(?:{pattern})")), F.lit(False))


def filter_and_tag_disks(disks: DataFrame, rules: DiskRules = DiskRules()) -> DataFrame:
    """Disks left after the exclusion rules, labelled by device or mount point, with
    static, file-system and pattern-derived tags and a read-only flag (NULL if unknown)."""
    excluded = F.lit(False)
    if rules.excluded_filesystems:
        excluded = excluded | F.coalesce(
            F.lower("filesystem").isin(*[f.lower() for f in rules.excluded_filesystems]), F.lit(False))
    if rules.excluded_disks:
        names = [d.lower() for d in rules.excluded_disks]
        excluded = excluded | F.lower("device").isin(*names) | F.lower("mountpoint").isin(*names)
    if rules.excluded_disk_re:
        excluded = excluded | _matches_from_start(F.col("device"), rules.excluded_disk_re)
    if rules.excluded_mountpoint_re:
        excluded = excluded | _matches_from_start(F.col("mountpoint"), rules.excluded_mountpoint_re)
    kept = disks.where(~excluded)
    label = F.col("mountpoint") if rules.use_mount else F.col("device")
    tag_parts = [F.array(*[F.lit(t) for t in rules.tags]) if rules.tags else F.array().cast("array<string>")]
    if rules.tag_by_filesystem:
        tag_parts.append(F.when(F.col("filesystem").isNotNull(),
                                F.array(F.concat(F.lit("filesystem:"), F.col("filesystem"))))
                         .otherwise(F.array().cast("array<string>")))
    for pattern, tag_list in rules.device_tag_re:
        values = [t.strip() for t in tag_list.split(",") if t.strip()]
        hit = F.coalesce(label.rlike(_ci(pattern)), F.lit(False))
        tag_parts.append(F.when(hit, F.array(*[F.lit(v) for v in values]))
                         .otherwise(F.array().cast("array<string>")))
    tags = F.array_distinct(F.concat(*tag_parts)) if len(tag_parts) > 1 else tag_parts[0]
    return kept.select("server", "device", "mountpoint", "filesystem", label.alias("label"),
                       "read_only",
                       tags.alias("tags"), "pct_free_space", "free_megabytes", "last_ts")


def disk_check(volumes: DataFrame, excluded_filesystems: tuple[str, ...] = ("CDFS",)) -> DataFrame:
    """Per server, poll and device: its mount points, how full it is and whether it is writable.

    Several mount points or repeated rows of a device count as one volume. A volume with an
    excluded file system (case ignored) is left out of that poll; an unknown one excludes
    nothing, and an unknown read-only flag never counts as writable.
    """
    names = [f.lower() for f in excluded_filesystems]
    excluded = F.coalesce(F.lower("file_system").isin(*names), F.lit(False)) if names else F.lit(False)
    polls = volumes.groupBy("server", "collected_at", "device").agg(
        F.sort_array(F.collect_set("mount_point")).alias("mount_points"), F.max("total_bytes").alias("total_bytes"),
        F.min("free_bytes").alias("free_bytes"), F.bool_or("read_only").alias("read_only"), F.bool_or(excluded).alias("excluded"))
    used = (F.col("total_bytes") - F.col("free_bytes")).cast("double")
    status = F.when(F.col("read_only"), "CRITICAL").when(~F.col("read_only"), "OK").otherwise("UNKNOWN")
    return polls.where("NOT excluded").select(
        "server", "collected_at", "device", "mount_points", "total_bytes", "free_bytes",
        F.when(F.col("total_bytes") != 0, F.try_divide(used, F.col("total_bytes"))).alias("in_use"), status.alias("rw_status"))


def volume_full_forecast(volumes: DataFrame) -> DataFrame:
    """When each volume will be full, from the straight line through its free space over time.

    A poll counts once, with the least free space read; polls without any are ignored.
    ``days_left`` is NULL where space does not shrink by more than a byte a day."""
    polls = (volumes.where(F.col("free_bytes").isNotNull()).groupBy("server", "device", "collected_at")
             .agg(F.min("free_bytes").alias("free_bytes")))
    days = F.unix_micros("collected_at") / F.lit(86_400e6)
    lines = polls.groupBy("server", "device").agg(
        F.count("*").alias("polls"), F.max("collected_at").alias("last_seen"), F.max_by("free_bytes", "collected_at").alias("last_free_bytes"),
        F.regr_slope(F.col("free_bytes").cast("double"), days).alias("slope_bytes_per_day")).where("polls > 1")
    slope = F.col("slope_bytes_per_day")
    return lines.withColumn("days_left", F.when(slope < -1, F.col("last_free_bytes") / -slope))
