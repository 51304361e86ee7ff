"""Ad-click jobs over the ``ad_log`` topic export and the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import parse_ad_value
from sluice.operators import fraud
from sluice.session import run_dir
from sluice.sources.tables import load_table
from sluice.streaming.blacklist import blacklist_replay


def _utc_micros(text: str) -> int:
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.dedupe_records(load_table(spark, data_dir, "ad_log"))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks, _ = fraud.parse_clicks(_records(spark, data_dir))
    return clicks


# Valid click records in DuckDB: one row per position, value split like Java's
# String.split(" "), five or more fields, integer time, fields 2-5 non-empty.
CLICKS_DUCKDB_CTE = """
rec AS (SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) * FROM ad_log),
sp AS (SELECT *, CASE WHEN length(value) > 0 AND length(regexp_replace(value, ' +$', '')) = 0 THEN []
                      ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM rec),
clicks AS (
  SELECT kafka_topic, kafka_partition, kafka_offset, kafka_ts,
         TRY_CAST(f[1] AS BIGINT) AS ms, f[1] AS ms_text, f[2] AS area, f[3] AS city_name, f[4] AS user_id, f[5] AS ad_id,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(f[1] AS BIGINT) / 86400000) AS INTEGER) AS VARCHAR) AS dt,
         make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS event_time
  FROM sp
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND length(f[2]) > 0 AND length(f[3]) > 0 AND length(f[4]) > 0 AND length(f[5]) > 0)
"""

PARSE_AD_LOG_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT kafka_topic, kafka_partition, kafka_offset, event_time, area, city_name, user_id, ad_id FROM clicks
"""

DAILY_USER_AD_COUNTS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT dt, user_id, ad_id, CAST(count(*) AS BIGINT) AS count FROM clicks GROUP BY dt, user_id, ad_id
"""

DROP_BLOCKED_CLICKS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT kafka_topic, kafka_partition, kafka_offset, event_time, area, city_name, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM user_blacklist)
"""

UPSERT_ADD_TOTALS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """,
u AS (SELECT dt, user_id, ad_id, count FROM ad_user_count
      UNION ALL SELECT dt, user_id, ad_id, 1 FROM clicks)
SELECT dt, user_id, ad_id, CAST(sum(count) AS BIGINT) AS count FROM u GROUP BY dt, user_id, ad_id
"""

LOOKUP_TOUCHED_TOTALS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT * FROM ad_user_count a WHERE EXISTS (
  SELECT 1 FROM clicks c WHERE c.kafka_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
    AND c.kafka_ts < TIMESTAMPTZ '2025-03-02 00:00:00+00'
    AND c.dt = a.dt AND c.user_id = a.user_id AND c.ad_id = a.ad_id)
"""

THRESHOLD_USERS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """,
u AS (SELECT dt, user_id, ad_id, count FROM ad_user_count
      UNION ALL SELECT dt, user_id, ad_id, 1 FROM clicks),
t AS (SELECT dt, user_id, ad_id, sum(count) AS total FROM u GROUP BY dt, user_id, ad_id)
SELECT DISTINCT user_id FROM t WHERE total >= 100
"""

INSERT_BANS_IF_ABSENT_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """,
u AS (SELECT dt, user_id, ad_id, count FROM ad_user_count
      UNION ALL SELECT dt, user_id, ad_id, 1 FROM clicks),
t AS (SELECT dt, user_id, ad_id, sum(count) AS total FROM u GROUP BY dt, user_id, ad_id),
n AS (SELECT DISTINCT user_id FROM t WHERE total >= 100)
SELECT user_id, false AS is_new FROM user_blacklist
UNION ALL SELECT user_id, true FROM n WHERE user_id NOT IN (SELECT user_id FROM user_blacklist)
"""

APPROX_DAILY_AD_USERS_EXACT_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT dt, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM clicks GROUP BY dt
"""

PUBLISH_AD_RECORDS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT CAST(NULL AS BLOB) AS key, ms_text || ' ' || area || ' ' || city_name || ' ' || user_id
       || ' ' || ad_id AS value FROM clicks
"""

# The blacklist loop: running totals per key over 5-second receive-time
# batches; a user is banned after the first batch in which a touched key
# reaches 100, and their clicks count up to and including that batch.
_BAN_LOOP_DUCKDB = "WITH " + CLICKS_DUCKDB_CTE + """,
per AS (SELECT user_id, dt, ad_id, CAST(floor(epoch_us(kafka_ts) / 5000000) AS BIGINT) AS b, count(*) AS n
        FROM clicks WHERE user_id NOT IN (SELECT user_id FROM user_blacklist) GROUP BY ALL),
run AS (SELECT per.*, coalesce(s.count, 0)
               + sum(n) OVER (PARTITION BY per.user_id, per.dt, per.ad_id ORDER BY b ROWS UNBOUNDED PRECEDING) AS total
        FROM per LEFT JOIN ad_user_count s ON s.dt = per.dt AND s.user_id = per.user_id AND s.ad_id = per.ad_id),
bans AS (SELECT user_id, min(b) AS ban_b FROM run WHERE total >= 100 GROUP BY user_id),
adm AS (SELECT per.* FROM per LEFT JOIN bans USING (user_id) WHERE ban_b IS NULL OR b <= ban_b)
"""

CLICK_FRAUD_BLACKLIST_DUCKDB_SQL = _BAN_LOOP_DUCKDB + """
SELECT user_id, CAST(NULL AS TIMESTAMP) AS banned_at FROM user_blacklist
UNION ALL SELECT user_id, make_timestamp(ban_b * 5000000) FROM bans
"""

AD_CLICK_TOTALS_STREAM_DUCKDB_SQL = _BAN_LOOP_DUCKDB + """,
u AS (SELECT dt, user_id, ad_id, count FROM ad_user_count UNION ALL SELECT dt, user_id, ad_id, n FROM adm)
SELECT dt, user_id, ad_id, CAST(sum(count) AS BIGINT) AS count FROM u GROUP BY dt, user_id, ad_id
"""

AD_BATCH_COUNT_DUCKDB_SQL = _BAN_LOOP_DUCKDB + """,
iv AS (SELECT DISTINCT CAST(floor(epoch_us(kafka_ts) / 5000000) AS BIGINT) AS b FROM rec),
a AS (SELECT b, sum(n) AS admitted FROM adm GROUP BY b)
SELECT make_timestamp(iv.b * 5000000) AS batch_start, CAST(coalesce(a.admitted, 0) AS BIGINT) AS admitted
FROM iv LEFT JOIN a USING (b)
"""

AD_LOG_EXACTLY_ONCE_DUCKDB_SQL = """
SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset)
       kafka_topic, kafka_partition, kafka_offset, kafka_ts, value FROM ad_log
"""

STREAM_SUFFIX_DUCKDB_SQL = """
SELECT value || '--------hahahha' AS value FROM (
  SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) value FROM ad_log)
"""


def parse_ad_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Typed clicks, stored in the new folder ``path``.

    The log is de-duplicated and parsed once. Clicks go to ``path/valid=true``; records that do not parse are set aside in
    ``path/valid=false`` with their position, text and reason.
    """
    path = path or f"{run_dir(spark, 'ad_log')}/records"
    parsed = parse_ad_value(_records(spark, data_dir)).withColumn("valid", F.col("reject_reason").isNull())
    (parsed.withColumn("value", F.when(~F.col("valid"), F.col("value")))
     .select(*fraud.CLICK_COLUMNS, "kafka_ts", "value", "reject_reason", "valid").write.partitionBy("valid").parquet(path))
    return spark.read.schema(parsed.select(*fraud.CLICK_COLUMNS, "valid").schema).parquet(path).where("valid").select(*fraud.CLICK_COLUMNS)


def daily_user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.daily_user_ad_counts(_clicks(spark, data_dir))


def drop_blocked_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    blacklist = load_table(spark, data_dir, "user_blacklist")
    return fraud.drop_blocked(_clicks(spark, data_dir), blacklist).select(*fraud.CLICK_COLUMNS)


def merged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals plus the log's clicks per day, user and ad (no blacklist)."""
    return fraud.upsert_add(load_table(spark, data_dir, "ad_user_count"),
                            fraud.daily_user_ad_counts(_clicks(spark, data_dir)))


def lookup_touched_totals(spark: SparkSession, data_dir: str,
                          t0: str = "2025-03-01 00:00:00", t1: str = "2025-03-02 00:00:00") -> DataFrame:
    """Stored totals of the keys touched by records received in ``[t0, t1)``
    (``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone)."""
    lo, hi = (F.timestamp_micros(F.lit(_utc_micros(t))) for t in (t0, t1))
    clicks = _clicks(spark, data_dir).where((F.col("kafka_ts") >= lo) & (F.col("kafka_ts") < hi))
    return fraud.lookup_touched(load_table(spark, data_dir, "ad_user_count"), clicks)


def threshold_users(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    return fraud.threshold_users(merged_totals(spark, data_dir), threshold)


def approx_daily_ad_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event day (HyperLogLog++)."""
    return (_clicks(spark, data_dir).groupBy("dt")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")))


def ad_records(clicks: DataFrame) -> DataFrame:
    """Keyless topic records ``<epoch_ms> <area> <city_name> <user_id> <ad_id>``:
    the first five fields of each record as received, re-joined by single spaces."""
    ms = (F.col("event_ms_text") if "event_ms_text" in clicks.columns
          else F.unix_millis(F.col("event_time")).cast("string"))
    return clicks.select(F.lit(None).cast("binary").alias("key"),
                         F.concat_ws(" ", ms, "area", "city_name", "user_id", "ad_id").alias("value"))


def publish_ad_records(spark: SparkSession, data_dir: str, topic: str | None = None,
                       bootstrap_servers: str | None = None) -> DataFrame:
    """Re-encode valid clicks as topic records and, given a broker, write them to ``topic``."""
    from sluice.sources.kafka import publish_records

    clicks, _ = fraud.parse_clicks(_records(spark, data_dir), extra=("event_ms_text",))
    records = ad_records(clicks)
    if topic and bootstrap_servers:
        publish_records(records, topic, bootstrap_servers)
    return records


def click_fraud_replay(spark: SparkSession, data_dir: str, threshold: int = 100) -> dict[str, DataFrame]:
    """The blacklist stream's final blacklist, totals and batch counts over the
    stored log, computed in one batch pass."""
    return blacklist_replay(load_table(spark, data_dir, "ad_log"),
                            load_table(spark, data_dir, "user_blacklist"),
                            load_table(spark, data_dir, "ad_user_count"), threshold)
