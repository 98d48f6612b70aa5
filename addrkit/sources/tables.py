"""Reading the workload's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``<data_dir>/<name>.parquet``.

    Parquet scans push filters and column pruning down to the files, so later
    ``select`` and ``filter`` calls read only what they use.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
