"""Exported wide-column tables: a row key and every stored cell version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_cells(rows: DataFrame) -> DataFrame:
    """One row per cell version: ``row_key, ts, qualifier, value``.

    Qualifier and value bytes are decoded as UTF-8, each invalid sequence
    becoming U+FFFD; the column family is not output.
    """
    cells = rows.select("row_key", F.inline("cells"))
    return cells.select("row_key", "ts",
                        _utf8_text("qualifier").alias("qualifier"),
                        _utf8_text("value").alias("value"))


def _utf8_text(col: str):
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string"))


PROFILE_CELLS = {"name": "info", "age": "info", "phone": "info", "city": "info", "tag": "ext"}  # qualifier: family


def latest_cell(cells: Column, family: str, qualifier: str) -> Column:
    """Bytes of the newest version of a cell; of versions with one time, the greatest bytes. NULL without a version."""
    own = F.filter(cells, lambda c: (c.family == F.lit(family.encode())) & (c.qualifier == F.lit(qualifier.encode()))
                   & c.ts.isNotNull() & c.value.isNotNull())
    return F.array_max(F.transform(own, lambda c: F.struct(c.ts, c.value))).getField("value")


def latest_profiles(rows: DataFrame) -> DataFrame:
    """One typed row per user with the newest version of each field, found inside the row without a shuffle.

    An age that is not a whole number gives NULL; an older version never stands in.
    """
    newest = rows.select("row_key", *[latest_cell(F.col("cells"), family, name).alias(name)
                                      for name, family in PROFILE_CELLS.items()])
    text = newest.select("row_key", *[_utf8_text(name).alias(name) for name in PROFILE_CELLS])
    return text.withColumn("age", F.when(F.col("age").rlike("^[0-9]+\\z"), F.col("age").try_cast("int")))
