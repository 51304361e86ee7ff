"""Positions in one order over a whole table, without sorting it in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize


def rank_overall(df: DataFrame, measures: list[str], descending: bool = True, name: str = "rank") -> DataFrame:
    """Rank with gaps: 1 + number of rows strictly ahead by ``measures``; equal rows share a rank.

    Only the distinct values of the measures are sorted. They are dealt out by range, so each task ranks its own
    stretch, and the only thing summed in one place is the number of rows per stretch. Measures must not be null.
    """
    df = materialize(df)
    order = [F.col(m).desc() if descending else F.col(m).asc() for m in measures]
    stretches = materialize(df.groupBy(*measures).agg(F.count(F.lit(1)).alias("_same"))
                            .repartitionByRange(*order).withColumn("_stretch", F.spark_partition_id()))
    ahead = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stretches.groupBy("_stretch").agg(F.sum("_same").alias("_rows"))
              .select("_stretch", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (stretches.withColumn("_within", F.coalesce(F.sum("_same").over(within), F.lit(0)))
             .join(F.broadcast(starts), "_stretch")  # one row per task of the stage before
             .select(*measures, (F.col("_start") + F.col("_within") + 1).alias(name)))
    return df.join(ranks, measures)
