"""Click totals, blacklist and batch report kept as Parquet tables in a shared folder.

For clusters that have no database: the tables take the same calls as :class:`ClickStateStore`, and only Spark reads
and writes them. A batch writes its rows to a new part of each table: the new totals of the keys that it touched, the users
that it banned, and so on. One row in the list of commits then makes all its parts count at once, under its batch id; parts
that no commit names are ignored, so a batch repeated after a failure is neither lost nor counted twice.

One job at a time may write to a folder. No part is deleted and every read goes over all of them, so a database
suits a stream of many small batches better, and so does a blacklist that people edit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import fraud

TABLES = {
    "totals": "dt string, user_id string, ad_id string, count bigint",
    "blacklist": "user_id string, added_at timestamp, added_by string, batch_id bigint, banned_at timestamp",
    "batch_report": "batch_start timestamp, admitted bigint",
    "positions": "kafka_topic string, kafka_partition int, last_offset bigint",
}
COMMITS = "version bigint, job string, batch_id bigint, part string"


class ClickStateTables:
    """The tables ``totals``, ``blacklist``, ``batch_report`` and ``positions`` below ``path``, and their ``commits``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create_tables(self) -> None:
        """Create any missing table."""
        for table, columns in TABLES.items():
            self.spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{self.path}/{table}/part=none")
        self.spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{self.path}/commits")

    # -- reads ------------------------------------------------------------------
    def _commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")

    def _read(self, table: str) -> DataFrame:
        """All committed rows with the ``version`` that wrote them."""
        rows = self.spark.read.schema(f"{TABLES[table]}, part string").parquet(f"{self.path}/{table}")
        return rows.join(F.broadcast(self._commits().select("part", "version")), "part").drop("part")

    def _latest(self, table: str, keys: list[str], value: str) -> DataFrame:
        return self._read(table).groupBy(*keys).agg(F.max_by(value, "version").alias(value))

    def read_totals(self) -> DataFrame:
        """Stored totals: ``dt, user_id, ad_id, count``."""
        return self._latest("totals", fraud.TOTAL_KEY, "count")

    def read_touched_totals(self, keys: DataFrame) -> DataFrame:
        """Stored totals of ``keys`` (``dt, user_id, ad_id``) only."""
        return fraud.lookup_touched(self.read_totals(), keys)

    def read_blacklist(self) -> DataFrame:
        return self._read("blacklist").drop("version")

    def read_report(self) -> DataFrame:
        return self._latest("batch_report", ["batch_start"], "admitted")

    def read_positions(self) -> DataFrame:
        """The last committed offset of each topic partition."""
        return self._latest("positions", ["kafka_topic", "kafka_partition"], "last_offset")

    def committed(self, job: str, batch_id: int) -> bool:
        return not self._commits().where((F.col("job") == job) & (F.col("batch_id") == int(batch_id))).isEmpty()

    # -- writes -----------------------------------------------------------------
    def _commit(self, job: str, batch_id: int | None, changes: dict[str, DataFrame]) -> None:
        part, last = uuid.uuid4().hex, self._commits().agg(F.max("version")).first()[0]
        for table, rows in changes.items():
            rows.write.parquet(f"{self.path}/{table}/part={part}")
        commit = self.spark.createDataFrame([((last or 0) + 1, job, batch_id, part)], COMMITS)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")  # from now on the parts count

    def load_totals(self, totals: DataFrame) -> None:
        self._commit("load", None, {"totals": totals.select(*fraud.TOTAL_KEY, F.col("count").cast("bigint"))})

    def load_blacklist(self, blacklist: DataFrame) -> None:
        given = [F.col(name) if name in blacklist.columns else F.lit(None).cast(kind).alias(name)
                 for name, kind in (("added_at", "timestamp"), ("added_by", "string"))]
        self._commit("load", None, {"blacklist": blacklist.select(
            "user_id", *given, F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("timestamp").alias("banned_at")).dropDuplicates(["user_id"])})

    def commit_batch(self, job: str, batch_id: int, totals_delta: DataFrame | None = None,
                     bans: DataFrame | None = None, report: DataFrame | None = None,
                     positions: DataFrame | None = None, listed: DataFrame | None = None) -> bool:
        """Apply one batch's changes exactly once; False when already applied.

        ``totals_delta``: ``dt, user_id, ad_id, count`` to add.  ``bans``:
        ``user_id, banned_at`` to insert when absent.  ``report``:
        ``batch_start, admitted`` to add.  ``positions``: ``kafka_topic,
        kafka_partition, last_offset`` reached.  ``listed``: the blacklist, if the caller has read it.
        """
        if self.committed(job, batch_id):
            return False
        changes, cached = {}, []

        def read_twice(rows: DataFrame) -> DataFrame:
            cached.append(rows.persist())
            return cached[-1]

        if totals_delta is not None:
            delta = read_twice(totals_delta)
            changes["totals"] = fraud.upsert_add(self.read_touched_totals(delta), delta)
        if bans is not None:
            listed = self.read_blacklist() if listed is None else listed
            fresh = bans.dropDuplicates(["user_id"]).join(listed.select("user_id"), "user_id", "left_anti")
            changes["blacklist"] = fresh.select(
                "user_id", F.col("banned_at").alias("added_at"), F.lit(job).alias("added_by"),
                F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "banned_at")
        if report is not None:
            report = read_twice(report.select("batch_start", F.col("admitted").cast("bigint")))
            stored = self.read_report().join(report.select("batch_start"), "batch_start", "left_semi")
            changes["batch_report"] = stored.unionByName(report).groupBy("batch_start").agg(F.sum("admitted").alias("admitted"))
        if positions is not None:
            changes["positions"] = positions.select("kafka_topic", "kafka_partition", "last_offset")
        try:
            self._commit(job, int(batch_id), changes)
        finally:
            for rows in cached:
                rows.unpersist()
        return True
