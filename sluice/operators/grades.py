"""Exam grades from JSON Lines: typed binding, summaries, filters and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.records import json_document, parse_grade_json, split_valid

GRADE_COLUMNS = ["file_name", "line_no", "name", "grade", "subject", "year"]


def bind_grades(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed grade rows, quarantined lines with file, line number and reason)."""
    return split_valid(parse_grade_json(lines), GRADE_COLUMNS, ["file_name", "line_no", "line"])


def dynamic_docs(lines: DataFrame) -> DataFrame:
    """Each line as a variant document (NULL when not valid JSON); no row dropped."""
    return lines.select("file_name", "line_no", json_document(F.col("line")).alias("doc"))


def describe_grades(grades: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of non-NULL grades."""
    g = F.col("grade")
    return grades.agg(F.count(g).alias("n"), F.avg(g).alias("mean"), F.stddev_samp(g).alias("stddev"),
                      F.min(g).alias("min"), F.max(g).alias("max"))


def filter_grades(grades: DataFrame, subject: str = " math", above: int = 60) -> DataFrame:
    """Rows of ``subject`` (exact text) or with a grade above ``above``."""
    return grades.where((F.col("subject") == subject) | (F.col("grade") > above))


def avg_by(grades: DataFrame, keys: list[str], value: str = "grade", name: str = "avg_grade") -> DataFrame:
    """Mean of ``value`` per ``keys``; NULL keys form their own groups."""
    return grades.groupBy(*keys).agg(F.avg(value).alias(name))


def pivot_avg(grades: DataFrame, key: str, pivot: str, values: list[str], names: list[str],
              value: str = "grade") -> DataFrame:
    """Mean of ``value`` per ``key`` with one column per chosen ``pivot`` value.

    Written as conditional averages, so only the chosen values are read and no
    extra pass discovers pivot values.
    """
    aggs = [F.avg(F.when(F.col(pivot) == v, F.col(value))).alias(n) for v, n in zip(values, names)]
    return grades.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def grade_quantiles(grades: DataFrame, probs: tuple[float, ...] = (0.5, 0.9),
                    names: tuple[str, ...] = ("p50", "p90"), accuracy: int = 10000) -> DataFrame:
    """Approximate per-subject percentiles (mergeable quantile sketches; rank
    error at most 1/accuracy of the group size)."""
    g = F.col("grade").cast("double")
    return (grades.where(F.col("grade").isNotNull()).groupBy("subject")
            .agg(*[F.percentile_approx(g, p, accuracy).cast("double").alias(n) for p, n in zip(probs, names)]))
