"""Validated reads: files checked against the declared schema, bad rows quarantined.

A landing folder can hold files written by other collector versions. Each
file's footer schema is checked against the declared one on the executors (a
small job over the file list), so a mismatched file is rejected whole instead
of failing the read. Rows of accepted files that cannot become metric points
go to a quarantine table with a reason; the good rows pass on unchanged.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.sources.telemetry import SCHEMAS, table_path

_FILE_CHECK = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def _arrow_matches(declared: T.StructType):
    """A function checking one parquet footer against ``declared`` (names and types)."""
    import pyarrow as pa

    def expected(dt: T.DataType):
        if isinstance(dt, T.StringType):
            return lambda t: pa.types.is_string(t) or pa.types.is_large_string(t)
        if isinstance(dt, T.LongType):
            return pa.types.is_int64
        if isinstance(dt, T.IntegerType):
            return pa.types.is_int32
        if isinstance(dt, T.DoubleType):
            return pa.types.is_float64
        if isinstance(dt, T.BooleanType):
            return pa.types.is_boolean
        if isinstance(dt, T.BinaryType):
            return lambda t: pa.types.is_binary(t) or pa.types.is_large_binary(t)
        if isinstance(dt, T.TimestampType):
            # INT96 and NTZ footers carry no zone; Spark still reads them as instants.
            return pa.types.is_timestamp
        if isinstance(dt, T.DecimalType):
            return lambda t: pa.types.is_decimal(t) and t.scale == dt.scale
        return lambda t: True

    checks = {f.name: expected(f.dataType) for f in declared.fields}

    def check(path: str) -> tuple[bool, str]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        if path.startswith("file:"):
            filesystem, inner = pafs.LocalFileSystem(), unquote(urlsplit(path).path)
        elif "://" in path:
            filesystem, inner = pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        else:
            filesystem, inner = pafs.LocalFileSystem(), path
        # A file that cannot be opened fails the read; only one that is no parquet file is rejected.
        with filesystem.open_input_file(inner) as file:
            try:
                schema = pq.read_schema(file)
            except pa.ArrowInvalid as exc:
                return False, f"unreadable: {type(exc).__name__}"
        for name, ok in checks.items():
            if name not in schema.names:
                return False, f"missing column {name}"
            if not ok(schema.field(name).type):
                return False, f"column {name} has type {schema.field(name).type}"
        return True, ""
    return check


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> DataFrame:
    """One row per file: accepted or not, with the reason."""
    check = _arrow_matches(declared)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(p, *check(p)) for p in pdf["path"]]
            yield pd.DataFrame(rows, columns=["path", "accepted", "reason"])

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    return paths.mapInPandas(run, _FILE_CHECK)


def sample_problems() -> Column:
    """Why a counter sample cannot become a point, or NULL when it can."""
    v = F.col("cooked_value")
    return (F.when(F.col("server").isNull(), "server is null")
            .when(F.col("ts").isNull(), "ts is null")
            .when(F.col("path").isNull(), "path is null")
            .when(v.isNull(), "value is null")
            .when(F.isnan(v), "value is NaN")
            .when(F.abs(v) == float("inf"), "value is infinite"))


def read_validated(spark: SparkSession, kind: str, location: str, quarantine_dir: str,
                   problems: Column | None = None) -> DataFrame:
    """Good rows of ``kind`` with their declared types; rejected files and bad rows are
    appended to ``quarantine_dir/files`` and ``quarantine_dir/rows``, partitioned
    by ``kind`` (each kind has its own row schema); the file verdicts of one
    read also get a ``run_id`` of their own, and only those decide which files
    this read takes."""
    declared = SCHEMAS[kind]
    files = spark.read.format("parquet").load(table_path(location, kind)).inputFiles()
    verdicts = check_files(spark, list(files), declared)
    run = os.path.join(quarantine_dir, "files", f"kind={kind}", f"run_id={uuid.uuid4().hex[:12]}")
    verdicts.write.mode("error").parquet(run)
    verdicts = spark.read.schema(_FILE_CHECK).parquet(run)
    accepted = [unquote(r.path) for r in verdicts.where("accepted").select("path").distinct().collect()]
    if not accepted:
        return spark.createDataFrame([], declared)
    rows = spark.read.schema(declared).parquet(*accepted)
    reason = problems if problems is not None else sample_problems()
    tagged = rows.withColumn("_reason", reason)
    (tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("append").parquet(os.path.join(quarantine_dir, "rows", f"kind={kind}")))
    return tagged.where(F.col("_reason").isNull()).drop("_reason")
