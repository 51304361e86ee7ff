"""Click totals, blacklist and batch report kept in a relational database.

The blacklist stays a database table so that people can edit it while the
stream runs.  Each micro-batch stages its changes with Spark's parallel JDBC
writer and then applies them in **one transaction** together with its batch id,
so a batch replayed after a failure is recognised and skipped: totals are
never added twice and bans of a batch appear exactly once.  A writing task that is repeated
after its commit leaves rows staged twice; the transaction takes each row once.

Databases compare text in their own ways (trailing spaces, letter case) and limit
the length of indexed text.  Rows are therefore matched by ``row_key``, a hash of
their exact key, and ids may have any length.  All statements are plain SQL
without quoted names, which MySQL, PostgreSQL and Derby accept alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources import jdbc

KEY = "row_key CHAR(64) NOT NULL"
TEXT_TYPES = {"derby": "CLOB", "mysql": "LONGTEXT", "mariadb": "LONGTEXT"}
TIME_TYPES = {"mysql": "DATETIME(6)", "mariadb": "DATETIME(6)"}


def row_key(*columns: str) -> Column:
    """Hash of the exact values of ``columns``."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


class ClickStateStore:
    """Tables ``totals``, ``blacklist``, ``batch_report``, ``positions`` and
    ``merge_log`` (optionally prefixed) in the database at ``url``.

    Large tables are read in ``read_parts`` (at most 16) parallel ranges of the row key.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 prefix: str = "", read_parts: int = 16):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.read_parts = read_parts
        self.totals = f"{prefix}totals"
        self.blacklist = f"{prefix}blacklist"
        self.report = f"{prefix}batch_report"
        self.positions = f"{prefix}positions"
        self.merge_log = f"{prefix}merge_log"
        self.stage_keys = f"{prefix}stage_keys"

    # -- schema -----------------------------------------------------------------
    def table_definitions(self) -> dict[str, str]:
        """Columns and keys of every table in this database's types."""
        product = self.url.split(":")[1]
        text, time = TEXT_TYPES.get(product, "TEXT"), TIME_TYPES.get(product, "TIMESTAMP")
        bans = f"user_id {text} NOT NULL, added_at {time}, added_by {text}, batch_id BIGINT, banned_at {time}"
        merged = {
            self.totals: f"{KEY}, dt VARCHAR(10) NOT NULL, user_id {text} NOT NULL, ad_id {text} NOT NULL, clicks BIGINT NOT NULL",
            self.report: f"batch_start {time} NOT NULL, admitted BIGINT NOT NULL",
            self.positions: f"{KEY}, kafka_topic {text} NOT NULL, kafka_partition INTEGER NOT NULL, last_offset BIGINT NOT NULL",
        }
        staged = {self.staged(table): columns for table, columns in [*merged.items(), (self.blacklist, f"{bans}, {KEY}")]}
        return {
            **{table: f"{columns}, PRIMARY KEY ({self.key_of(table)})" for table, columns in merged.items()},
            # Rows can be staged twice, so these tables number their rows and have no unique key.
            **{table: f"{columns}, {jdbc.numbered_rows(self.url)}" for table, columns in staged.items()},
            # An entry made by hand needs no key.
            self.blacklist: f"{bans}, row_key CHAR(64), UNIQUE (row_key)",
            self.stage_keys: KEY,
            self.merge_log: "job VARCHAR(200) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (job, batch_id)",
        }

    @staticmethod
    def staged(table: str) -> str:
        return f"{table}_stage"

    def key_of(self, table: str) -> str:
        return "batch_start" if table == self.report else "row_key"

    def create_tables(self) -> None:
        """Create any missing table."""
        tables = self.table_definitions()
        present = jdbc.existing_tables(self.spark, self.url, list(tables), self.properties)
        missing = [f"CREATE TABLE {t} ({columns})" for t, columns in tables.items() if t not in present]
        missing += [f"CREATE INDEX {stage}_rows ON {stage} ({self.key_of(table)}, {jdbc.ROW_NUMBER})"
                    for table in (self.totals, self.report, self.positions, self.blacklist)
                    for stage in [self.staged(table)] if stage not in present]
        if missing:
            jdbc.execute(self.spark, self.url, missing, self.properties)

    # -- reads ------------------------------------------------------------------
    def _read(self, table: str, keyed: bool = True) -> DataFrame:
        """A table, or a query in parentheses with a name; in parallel if it has a row key."""
        if keyed:
            edges = [f"{i * 16 // self.read_parts:x}" for i in range(1, self.read_parts)]
            parts = [" AND ".join([f"row_key >= '{low}'"] * bool(low) + [f"row_key < '{high}'"] * bool(high)) or "1 = 1"
                     for low, high in zip(["", *edges], [*edges, ""])]
            parts[0] = f"({parts[0]} OR row_key IS NULL)"
            df = self.spark.read.jdbc(self.url, table, predicates=parts, properties=self.properties)
        else:
            df = jdbc.read_jdbc(self.spark, self.url, table, self.properties)
        return df.toDF(*[name.lower() for name in df.columns])

    def read_totals(self) -> DataFrame:
        """Stored totals: ``dt, user_id, ad_id, count``."""
        return self._read(self.totals).select("dt", "user_id", "ad_id", F.col("clicks").alias("count"))

    def read_touched_totals(self, keys: DataFrame) -> DataFrame:
        """Stored totals of ``keys`` (``dt, user_id, ad_id``) only.

        The keys are staged in the database and joined there, so a batch
        fetches the totals it touched instead of scanning whole days.
        """
        self._stage(keys.select(row_key("dt", "user_id", "ad_id").alias("row_key")).distinct(), self.stage_keys)
        touched = (f"(SELECT t.row_key, t.dt, t.user_id, t.ad_id, t.clicks FROM {self.totals} t "
                   f"JOIN (SELECT DISTINCT row_key FROM {self.stage_keys}) k ON t.row_key = k.row_key) touched")
        return self._read(touched).select("dt", "user_id", "ad_id", F.col("clicks").alias("count"))

    def read_blacklist(self) -> DataFrame:
        return self._read(self.blacklist).drop("row_key")

    def read_report(self) -> DataFrame:
        return self._read(self.report, keyed=False)

    def read_positions(self) -> DataFrame:
        """The last committed offset of each topic partition."""
        return self._read(self.positions, keyed=False).drop("row_key")

    def committed(self, job: str, batch_id: int) -> bool:
        found = jdbc.query_scalar(self.spark, self.url,
                                  f"SELECT COUNT(*) FROM {self.merge_log} WHERE job = ? AND batch_id = ?",
                                  [job, int(batch_id)], self.properties)
        return bool(found)

    # -- loading initial state ---------------------------------------------------
    def load_totals(self, totals: DataFrame) -> None:
        jdbc.append_jdbc(self._keyed_totals(totals), self.url, self.totals, self.properties)

    def load_blacklist(self, blacklist: DataFrame) -> None:
        cols = blacklist.columns
        jdbc.append_jdbc(blacklist.select(
            "user_id",
            F.col("added_at") if "added_at" in cols else F.lit(None).cast("timestamp").alias("added_at"),
            F.col("added_by") if "added_by" in cols else F.lit(None).cast("string").alias("added_by"),
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("timestamp").alias("banned_at"), row_key("user_id").alias("row_key")),
            self.url, self.blacklist, self.properties)

    # -- writes -----------------------------------------------------------------
    @staticmethod
    def _keyed_totals(totals: DataFrame) -> DataFrame:
        return totals.select(row_key("dt", "user_id", "ad_id").alias("row_key"), "dt", "user_id", "ad_id",
                             F.col("count").cast("bigint").alias("clicks"))

    def _stage(self, rows: DataFrame, table: str) -> None:
        jdbc.overwrite_jdbc(rows, self.url, table, self.properties)

    def merge_sql(self, table: str, columns: list[str], key: str, value: str, add: bool = True) -> list[str]:
        """Add the staged ``value`` to rows with the same ``key`` (or replace theirs), then insert the other rows."""
        stage = self.staged(table)
        staged_value = f"(SELECT MAX(s.{value}) FROM {stage} s WHERE s.{key} = {table}.{key})"  # rows staged twice are equal
        return [f"UPDATE {table} SET {value} = {f'{value} + ' if add else ''}{staged_value} "
                f"WHERE {key} IN (SELECT {key} FROM {stage})",
                self.insert_absent_sql(table, columns, key)]

    def insert_absent_sql(self, table: str, columns: list[str], key: str) -> str:
        """Insert the staged rows whose key the table lacks; only staged keys are looked up, each in an index."""
        stage = self.staged(table)
        return (f"INSERT INTO {table} ({', '.join(columns)}) SELECT {', '.join(f's.{c}' for c in columns)} "
                f"FROM {stage} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key}) "
                f"AND {jdbc.first_copy(stage, 's', key)}")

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
        statements: list = []

        def stage(rows: DataFrame, table: str) -> list[str]:
            self._stage(rows, self.staged(table))
            return rows.columns

        if totals_delta is not None:
            columns = stage(self._keyed_totals(totals_delta), self.totals)
            statements += self.merge_sql(self.totals, columns, "row_key", "clicks")
        if bans is not None:
            # Entries made by hand have no key, so the users already listed are found by their exact text.
            listed = self.read_blacklist() if listed is None else listed
            fresh = bans.join(listed.select("user_id"), "user_id", "left_anti")
            columns = stage(fresh.select(
                "user_id", F.col("banned_at").alias("added_at"), F.lit(job).alias("added_by"),
                F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "banned_at",
                row_key("user_id").alias("row_key")), self.blacklist)
            statements.append(self.insert_absent_sql(self.blacklist, columns, "row_key"))
        if report is not None:
            columns = stage(report.select("batch_start", F.col("admitted").cast("bigint")), self.report)
            statements += self.merge_sql(self.report, columns, "batch_start", "admitted")
        if positions is not None:
            columns = stage(positions.select(row_key("kafka_topic", "kafka_partition").alias("row_key"), "kafka_topic",
                                             "kafka_partition", "last_offset"), self.positions)
            statements += self.merge_sql(self.positions, columns, "row_key", "last_offset", add=False)
        statements.append((f"INSERT INTO {self.merge_log} (job, batch_id) VALUES (?, ?)", [job, int(batch_id)]))
        jdbc.execute(self.spark, self.url, statements, self.properties)
        return True
