"""Access to the input tables of a data folder, by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import configure


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
