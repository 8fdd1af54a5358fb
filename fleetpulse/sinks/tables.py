"""Append-only history tables, current-value tables, outbox ledgers and archives.

Parquet files are immutable, so nothing is updated in place: history is
appended in date partitions, current values replace whole ``server``
partitions (dynamic partition overwrite), and "sent" flags live in an
append-only ledger of acknowledged keys.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Every string column's empty value ('') becomes NULL; blanks stay as they are."""
    return df.select(*[
        F.when(F.col(f.name) == "", F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def with_created_date(snapshot: DataFrame, time_col: str = "collected_at") -> DataFrame:
    return empty_strings_to_null(snapshot).withColumn("created_date", F.to_date(F.col(time_col)))


def append_history(snapshot: DataFrame, path: str, time_col: str = "collected_at") -> DataFrame:
    """Append a snapshot to a history table partitioned by ``created_date``.

    Earlier partitions are never rewritten; appending the same poll twice
    stores it twice. Returns the rows as appended.
    """
    rows = with_created_date(snapshot, time_col)
    rows.write.mode("append").partitionBy("created_date").parquet(path)
    return rows


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (e.g. each server's current rows)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written earlier, or an empty one with ``schema`` on the first run."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.inputFiles()
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


LEDGER_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("server", T.StringType()),
    T.StructField("record_id", T.LongType()), T.StructField("sent_at", T.TimestampType()),
])


def mark_sent(ledger: DataFrame, delivered: DataFrame, kind: str, path: str, sent_at) -> DataFrame:
    """Acknowledge delivered outbox rows (``server``, ``record_id``) so they are not
    sent again: append the keys not yet in the ledger. Returns the new entries."""
    new = (delivered.select("server", "record_id").where(F.col("record_id").isNotNull()).distinct()
           .join(ledger.where(F.col("kind") == kind).select("server", "record_id"),
                 ["server", "record_id"], "left_anti")
           .select(F.lit(kind).alias("kind"), "server", "record_id",
                   F.lit(sent_at).cast("timestamp").alias("sent_at")))
    new.write.mode("append").parquet(path)
    return new


def purge_before(archive: DataFrame, cutoff_col: str, cutoff) -> DataFrame:
    """The archive without rows older than ``cutoff`` (sent or not)."""
    return archive.where(F.col(cutoff_col) >= F.lit(cutoff))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write a new version of a table that is replaced as a whole (never overwriting a
    path that may still be read) and return its path."""
    path = os.path.join(root, f"v{version:06d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def _version_folders(root: str) -> list[tuple[str, bool]]:
    """The ``vNNNNNN`` folders under ``root`` in order, and whether their write committed (a
    ``_SUCCESS`` marker exists). Storage that cannot be reached raises an error."""
    spark = SparkSession.active()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not storage.exists(folder):
        return []
    names = [s.getPath().getName() for s in storage.listStatus(folder) if s.isDirectory()]
    return [(n, storage.exists(hadoop.Path(f"{root}/{n}/_SUCCESS"))) for n in sorted(names) if n[:1] == "v" and n[1:].isdigit()]


def latest_version(root: str) -> tuple[int, str | None]:
    """The newest committed ``vNNNNNN`` version of a versioned table, or ``(0, None)``.

    The number returned is the highest folder number seen, so a new version
    never reuses the name of a folder a failed write left behind.
    """
    found = _version_folders(root)
    done = [name for name, committed in found if committed]
    highest = int(found[-1][0][1:]) if found else 0
    return highest, os.path.join(root, done[-1]) if done else None


def append_version(df: DataFrame, root: str) -> DataFrame:
    """Add rows to a log of committed folders and read them back. A write that fails
    part-way leaves nothing that ``read_log`` sees."""
    path = write_version(df, root, latest_version(root)[0] + 1)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_log(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All rows that ``append_version`` has added, or none on the first run."""
    paths = [os.path.join(root, name) for name, committed in _version_folders(root) if committed]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
