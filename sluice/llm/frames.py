"""Helpers shared by the corpus operators: Arrow batches, stored tables, totals."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import sluice
from sluice.session import run_dir

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that Python workers can import it."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(sluice.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='sluice-')}/sluice", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` inside its own task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def extend_schema(schema: StructType, fields: str) -> StructType:
    """``schema`` followed by fields given as in ``"a int, b string"``."""
    return StructType(schema.fields + StructType.fromDDL(fields).fields)


def record_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Strings of a column; a null text is empty."""
    return [text or "" for text in column.to_pylist()]


def portions(documents: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``size`` bytes, to bound what arrays over their characters take."""
    group, total = [], 0
    for text in documents:
        group.append(text)
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def set_apart(documents: DataFrame, text: str) -> DataFrame:
    """The columns ``text`` and ``_own``, which holds all others, so that no name can clash with a new column."""
    others = [name for name in documents.columns if name != text]
    return documents.select(F.struct(*others or [F.lit(0)]).alias("_own"), F.col(text).alias("text"))


def put_back(df: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The original ``columns`` of rows from :func:`set_apart`."""
    return df.select(*[F.col("text").alias(name) if name == text else F.col("_own")[name].alias(name) for name in columns])


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later branches of a plan reuse the files, and a lost executor costs no
    recomputation from the raw input.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def least_count(counts: DataFrame, column: str, most: int) -> int:
    """The least value of ``column`` for which at most ``most`` rows have that value or more."""
    total = 0
    for row in counts.groupBy(column).agg(F.count("*").alias("rows")).orderBy(F.desc(column)).toLocalIterator():
        total += row["rows"]
        if total > most:
            return row[column] + 1
    return 1


def add_running_total(stored: DataFrame, value: str, total: str, row: str = "row") -> DataFrame:
    """Add the sum of ``value`` over all earlier rows as column ``total``.

    ``row`` must come from ``monotonically_increasing_id`` and already be
    stored: its upper bits number the tasks that wrote the rows. Sums run within
    each such slice, and only one total per slice is summed in a single place.
    """
    sliced = stored.withColumn("_slice", F.shiftright(row, 33))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy("_slice").agg(F.sum(value).alias("_sum"))
              .select("_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_slice").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(slices, "_slice")
            .withColumn(total, F.col("_before") + F.col("_within"))
            .drop("_slice", "_before", "_within"))
