"""Parquet tables stored one per file under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``; columns are pruned and filters
    pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))
