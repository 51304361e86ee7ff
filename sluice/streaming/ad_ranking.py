"""A stored ranking of ads per event day and area, kept up to date by the click stream.

The ranking is a folder of Parquet versions. A micro-batch counts its own clicks, reads the stored
counts of only those (day, area) pairs that it touched, and writes their new ranking under its batch id; a small
list of the touched pairs says which version of a pair is the latest. Folders of older
versions can be deleted once no later list names them. A batch that is repeated after a failure reads only versions older than
itself and overwrites its own, so no click is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import fraud
from sluice.streaming.jobs import distinct_records

GROUP = ["dt", "area"]
RANKING_SCHEMA = "area string, ad_id string, clicks bigint, rank int, batch_id bigint, dt string"


def latest_ranking(spark: SparkSession, path: str, before: int | None = None, touched: DataFrame | None = None) -> DataFrame:
    """The stored ranking ``dt, area, ad_id, clicks, rank``.

    ``before`` leaves out the versions of that batch and later ones; ``touched`` limits the result to these days and areas.
    Days and batches are folders, so only those that hold a latest version are read.
    """
    changes = spark.read.schema("dt string, area string, batch_id bigint").parquet(f"{path}/changes")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    if touched is not None:
        changes = changes.join(touched, GROUP, "left_semi")
    latest = changes.groupBy(*GROUP).agg(F.max("batch_id").alias("batch_id"))
    versions = spark.read.schema(RANKING_SCHEMA).parquet(f"{path}/ranking")
    return versions.join(latest, [*GROUP, "batch_id"], "left_semi").select(*GROUP, "ad_id", "clicks", "rank")


def rank_ads(counts: DataFrame) -> DataFrame:
    """Ads ranked by clicks within day and area; ties share a rank. An area has one row per ad here, however many clicks."""
    by_clicks = Window.partitionBy(*GROUP).orderBy(F.col("clicks").desc())
    return counts.select(*GROUP, "ad_id", "clicks", F.rank().over(by_clicks).alias("rank"))


def update_ranking(records: DataFrame, batch_id: int, blacklist: DataFrame, path: str) -> None:
    """Add one micro-batch of distinct topic records to the ranking stored in ``path``.

    Records that do not parse are set aside in ``path/quarantine``; clicks of users on the blacklist do not count.
    """
    spark = records.sparkSession
    records = records.persist()
    clicks, bad = fraud.parse_clicks(records)
    bad.write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")
    new = (fraud.drop_blocked(clicks, blacklist).groupBy(*GROUP, "ad_id").agg(F.count(F.lit(1)).alias("clicks"))).persist()
    touched = new.select(*GROUP).distinct().persist()
    if batch_id:
        new_and_old = new.unionByName(latest_ranking(spark, path, batch_id, touched).drop("rank"))
    else:
        new_and_old = new
    totals = new_and_old.groupBy(*GROUP, "ad_id").agg(F.sum("clicks").alias("clicks"))
    (rank_ads(totals).repartition("dt").write.mode("overwrite").partitionBy("dt")
     .parquet(f"{path}/ranking/batch_id={batch_id}"))
    touched.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")  # from now on the new version counts
    for frame in (touched, new, records):
        frame.unpersist()


def start_ad_ranking(records: DataFrame, blacklist: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping the ranking in ``path`` from a stream of topic records; returns the running query.

    ``path`` and ``checkpoint`` belong together: a new checkpoint needs a new ``path``. Every record position seen is
    kept as state, so a record counts once however late it is read again. By default the query reads what there is and ends.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        update_ranking(batch, batch_id, blacklist, path)

    writer = distinct_records(records).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
