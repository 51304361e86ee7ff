"""Plain text and delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``value``."""
    return spark.read.text(path)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single string column as text part files; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, sep: str,
                   columns: list[tuple[str, str]], required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Headerless, unquoted records split on ``sep`` into typed columns.

    Every field is kept (also trailing empty ones); empty text becomes NULL.
    Returns ``(rows, rejected)`` where a rejected line has the wrong number of
    fields, a value that does not convert to its column type or an empty ``required`` field.
    """
    lines = read_lines(spark, path)
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    typed = []
    bad = F.size(fields) != len(columns)
    for i, (name, dtype) in enumerate(columns):
        raw = F.get(fields, i)
        text = F.when(F.length(raw) > 0, raw)
        value = text if dtype == "string" else text.try_cast(dtype)
        bad = bad | (text.isNotNull() & value.isNull())
        if name in required:
            bad = bad | text.isNull()
        typed.append(value.alias(name))
    parsed = lines.select(F.col("value").alias("line"), bad.alias("_bad"), *typed)
    rows = parsed.where(~F.col("_bad")).select(*[name for name, _ in columns])
    rejected = parsed.where(F.col("_bad")).select("line")
    return rows, rejected
