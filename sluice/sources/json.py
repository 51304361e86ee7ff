"""JSON Lines with a fixed, an inferred or no schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.records import json_document


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines bound to a fixed schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with a schema inferred from the data, arrays and nesting included."""
    return spark.read.json(path)


def read_json_dynamic(spark: SparkSession, path: str) -> DataFrame:
    """Every line as a variant document; a line that is not exactly one JSON value gives NULL, never an error."""
    return spark.read.text(path).select(json_document(F.col("value")).alias("doc"))
