"""Declared schemas and typed reads of landed fleet telemetry.

Every table carries ``server`` (the polled host). Snapshot tables carry
``collected_at``; one ``(server, collected_at)`` pair is one poll. Timestamps
are instants and are read with the session zone pinned to UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS, D, B = (T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(),
                     T.DoubleType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "counter_samples": _schema(
        ("server", S), ("ts", TS), ("path", S), ("instance_name", S), ("cooked_value", D),
        ("landed_at", TS)),
    "wait_stats": _schema(
        ("server", S), ("collected_at", TS), ("wait_type", S), ("waiting_tasks_count", L),
        ("wait_time_ms", L), ("max_wait_time_ms", L), ("signal_wait_time_ms", L)),
    "file_io_stats": _schema(
        ("server", S), ("collected_at", TS), ("database_id", I), ("database_name", S),
        ("file_id", I), ("physical_name", S), ("type_desc", S), ("size_pages", L),
        ("num_of_reads", L), ("num_of_writes", L), ("io_stall_read_ms", L),
        ("io_stall_write_ms", L), ("io_stall_queued_read_ms", L), ("io_stall_queued_write_ms", L)),
    "os_counters": _schema(
        ("server", S), ("ts", TS), ("object_name", S), ("counter_name", S), ("instance_name", S),
        ("cntr_value", L), ("cntr_type", I)),
    "session_requests": _schema(
        ("server", S), ("collected_at", TS), ("session_id", I), ("request_id", I), ("command", S),
        ("total_elapsed_time", L), ("database_id", I), ("database_name", S), ("host_name", S),
        ("login_name", S), ("start_time", TS)),
    "job_catalog": _schema(
        ("job_id", S), ("server", S), ("name", S), ("description", S), ("category_id", I),
        ("category_name", S), ("enabled", B)),
    "job_runs": _schema(
        ("instance_id", L), ("server", S), ("job_id", S), ("step_id", I), ("step_name", S),
        ("sql_message_id", I), ("sql_severity", I), ("message", S), ("run_status", I),
        ("run_date", I), ("run_time", I), ("run_duration", I)),
    "job_activity": _schema(
        ("server", S), ("collected_at", TS), ("session_id", I), ("job_id", S),
        ("run_requested_date", TS), ("start_execution_date", TS), ("stop_execution_date", TS),
        ("next_scheduled_run_date", TS)),
    "repl_errors": _schema(
        ("id", L), ("server", S), ("time", TS), ("source_type_id", I), ("error_code", S),
        ("error_text", S), ("xact_seqno", T.BinaryType()), ("command_id", I), ("session_id", I)),
    "repl_monitor": _schema(
        ("server", S), ("collected_at", TS), ("kind", S), ("publisher_db", S), ("publication", S),
        ("publication_type", I), ("subscriber", S), ("subscriber_db", S), ("subtype", I),
        ("status", I), ("warning", I), ("latency", I), ("monitorranking", I),
        ("last_distsync", TS), ("pendingcmdcount", L), ("estimatedprocesstime", L)),
    "ag_db_replicas": _schema(
        ("server", S), ("collected_at", TS), ("group_name", S), ("replica_id", S),
        ("replica_server_name", S), ("is_local", B), ("role_desc", S), ("operational_state", I),
        ("connected_state", I), ("replica_sync_health", I), ("database_id", I),
        ("database_name", S), ("synchronization_state", I), ("synchronization_health", I),
        ("database_state", I), ("last_commit_time", TS), ("log_send_queue_size", L),
        ("redo_queue_size", L), ("last_hardened_lsn", T.DecimalType(25, 0))),
    "process_snapshots": _schema(
        ("server", S), ("collected_at", TS), ("pid", L), ("name", S), ("cmdline", S), ("user", S)),
    "disk_volumes": _schema(
        ("server", S), ("collected_at", TS), ("device", S), ("mount_point", S), ("file_system", S),
        ("read_only", B), ("total_bytes", L), ("free_bytes", L)),
}

# The event-time column of each table.
EVENT_TIME = {
    "counter_samples": "ts", "os_counters": "ts", "repl_errors": "time",
    "wait_stats": "collected_at", "file_io_stats": "collected_at",
    "session_requests": "collected_at", "job_activity": "collected_at",
    "repl_monitor": "collected_at", "ag_db_replicas": "collected_at",
    "process_snapshots": "collected_at", "disk_volumes": "collected_at",
}


def _kind_of_path(path: str) -> str | None:
    """``file``, ``folder`` or None where nothing is; addresses are asked of Spark's file systems."""
    if "://" not in path:
        return "file" if os.path.isfile(path) else "folder" if os.path.exists(path) else None
    context = SparkSession.active().sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(context._jsc.hadoopConfiguration())
    if not storage.exists(place):
        return None
    return "file" if storage.getFileStatus(place).isFile() else "folder"


def table_path(location: str, kind: str, fmt: str = "parquet") -> str:
    """Location of one telemetry table: ``<location>/<kind>.<fmt>`` when that exists,
    else ``<location>/<kind>`` (a folder of files)."""
    candidate = os.path.join(location, f"{kind}.{fmt}")
    return candidate if _kind_of_path(candidate) else os.path.join(location, kind)


def read_telemetry(spark: SparkSession, kind: str, location: str, fmt: str = "parquet",
                   streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Typed scan of one kind of telemetry, as a batch or a stream.

    The declared schema is always supplied, so nothing is inferred and a file
    whose columns cannot be read with the declared types fails the read.
    Streams pick up new files in modification order; pass
    ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` in ``options`` to bound a
    micro-batch.
    """
    if kind not in SCHEMAS:
        raise ValueError(f"unknown telemetry kind {kind!r}")
    # Days and hours of telemetry are UTC days and hours, whatever the session brings.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = SCHEMAS[kind]
    path = table_path(location, kind, fmt)
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    reader = spark.readStream if streaming else spark.read
    if streaming and _kind_of_path(path) == "file":
        # A stream watches a folder: watch the table's folder for this file name.
        opts.setdefault("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    reader = reader.format(fmt).schema(schema).options(**opts)
    return reader.load(path)


class Tables:
    """Lazy access to a folder of telemetry tables: ``Tables(spark, d).wait_stats``."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location, fmt

    def __getattr__(self, kind: str) -> DataFrame:
        if kind.startswith("_") or kind not in SCHEMAS:
            raise AttributeError(kind)
        return read_telemetry(self.spark, kind, self.location, self.fmt)

    def stream(self, kind: str, **options) -> DataFrame:
        return read_telemetry(self.spark, kind, self.location, self.fmt, streaming=True,
                              options=options)


def read_telemetry_jdbc(spark: SparkSession, kind: str, url: str, table: str,
                        partition_column: str | None = None, lower_bound=None, upper_bound=None,
                        num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Typed read of one kind of telemetry from a database table over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on the executors.
    Columns are cast to the declared types and selected in declared order.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[kind].fields])
