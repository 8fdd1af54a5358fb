"""Tables between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared folder and read it back: later steps neither compute
    it again nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
