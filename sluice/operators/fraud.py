"""Ad-click fraud building blocks: parsing, daily counts, totals and bans.

Records come from a message topic; a record is identified by
``(kafka_topic, kafka_partition, kafka_offset)`` and a repeated read of it is
an identical copy.  Counts are kept per event day, user and ad; a user whose
daily total on an ad reaches the threshold is banned for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.records import parse_ad_value, split_valid

RECORD_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]
TOTAL_KEY = ["dt", "user_id", "ad_id"]
CLICK_COLUMNS = RECORD_KEY + ["event_time", "area", "city_name", "user_id", "ad_id"]


def dedupe_records(log: DataFrame) -> DataFrame:
    """One row per record position.

    Repeated reads are identical copies, so whole rows are compared: that needs no
    sort, and filters on any column still reach the scan.
    """
    return log.select(*RECORD_KEY, "kafka_ts", "value").distinct()


def unseen_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct records beyond the last offset committed for their topic partition."""
    partition = RECORD_KEY[:2]
    seen = records.join(positions.select(*partition, "last_offset"), partition, "left")
    return dedupe_records(seen.where(F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset"))))


def last_positions(records: DataFrame) -> DataFrame:
    """The highest offset of each topic partition as ``last_offset``."""
    return records.groupBy(*RECORD_KEY[:2]).agg(F.max("kafka_offset").alias("last_offset"))


def parse_clicks(log: DataFrame, extra: tuple[str, ...] = ("dt", "kafka_ts")) -> tuple[DataFrame, DataFrame]:
    """(valid clicks, quarantined records with position and reason).

    Valid clicks carry :data:`CLICK_COLUMNS` plus ``extra`` columns.
    """
    parsed = parse_ad_value(log)
    return split_valid(parsed, CLICK_COLUMNS + list(extra),
                       RECORD_KEY + ["kafka_ts", "value"])


def batch_index(ts: Column | str, seconds: int) -> Column:
    """Number of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def batch_start(index: Column | str, seconds: int) -> Column:
    """Start timestamp of interval ``index``."""
    index = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(index * F.lit(seconds * 1_000_000))


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per event day, user and ad (partial aggregation before the shuffle)."""
    return clicks.groupBy(*TOTAL_KEY).agg(F.count(F.lit(1)).alias("count"))


def drop_blocked(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user_id is not exactly a blacklist entry (anti join)."""
    return clicks.join(blacklist.select("user_id"), "user_id", "left_anti")


def upsert_add(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Totals after merging: new keys inserted, existing keys added to.

    Written as union + sum, so both sides aggregate map-side and no key needs a
    full outer join.
    """
    return (stored.select(*TOTAL_KEY, "count").unionByName(new_counts.select(*TOTAL_KEY, "count"))
            .groupBy(*TOTAL_KEY).agg(F.sum("count").cast("bigint").alias("count")))


def lookup_touched(stored: DataFrame, touched_keys: DataFrame) -> DataFrame:
    """Stored totals of the keys a batch touched (semi join, rows unchanged)."""
    return stored.join(touched_keys.select(*TOTAL_KEY).distinct(), TOTAL_KEY, "left_semi")


def threshold_users(totals: DataFrame, threshold: int = 100) -> DataFrame:
    """Distinct users with any total at or above ``threshold``."""
    return totals.where(F.col("count") >= threshold).select("user_id").distinct()


def insert_if_absent(blacklist: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to append, blacklist after insertion with ``is_new``).

    A candidate already listed (exact text) is left alone; a candidate found
    twice is inserted once.
    """
    fresh = candidates.select("user_id").distinct().join(blacklist.select("user_id"), "user_id", "left_anti")
    after = (blacklist.select("user_id", F.lit(False).alias("is_new"))
             .unionByName(fresh.select("user_id", F.lit(True).alias("is_new"))))
    return fresh, after


# The ban loop.  Batch ``b`` (an epoch-aligned interval of receive time)
# admits the clicks of users not on the blacklist and not banned after an
# earlier batch; after ``b`` a user is banned when a key that ``b`` touched
# has reached the threshold (stored total plus admitted clicks).  A user's bans
# depend only on that user's own keys and totals only grow, so no iteration is
# needed: clicks are counted per key and batch (clicks_per_key_batch), a
# running total per key gives each user's first crossing (first_crossings), and
# the user's clicks up to and including that batch are admitted (admit).  Rows
# per key are bounded by the number of batches in a day, so a hot user or ad
# never lands whole in one task, and clicks spanning any number of batches give
# the same result as one step per batch.


def clicks_per_key_batch(clicks: DataFrame, blacklist: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Clicks per ``(dt, user_id, ad_id, batch)`` as ``n`` that ``blacklist`` does not block.

    A ban with a time (``banned_at``, the start of an interval) blocks later intervals only; an
    entry without one blocks all.
    """
    per = (clicks.groupBy(*TOTAL_KEY, batch_index("kafka_ts", batch_seconds).alias("batch"))
           .agg(F.count(F.lit(1)).alias("n")))
    since = batch_index("banned_at", batch_seconds) if "banned_at" in blacklist.columns else F.lit(None).cast("bigint")
    listed = blacklist.select(F.col("user_id").alias("_listed"), since.alias("_since"))
    blocked = (F.col("user_id") == F.col("_listed")) & (F.col("_since").isNull() | (F.col("batch") > F.col("_since")))
    return per.join(listed, blocked, "left_anti")


def first_crossings(per: DataFrame, stored_totals: DataFrame, threshold: int) -> DataFrame:
    """``(user_id, ban_batch)``: the first batch after which a key the batch
    touched holds at least ``threshold`` (stored total plus clicks so far)."""
    base = lookup_touched(stored_totals, per).select(*TOTAL_KEY, F.col("count").alias("_stored"))
    w = (Window.partitionBy(*TOTAL_KEY).orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (per.join(base, TOTAL_KEY, "left")
               .withColumn("_total", F.coalesce("_stored", F.lit(0)) + F.sum("n").over(w)))
    return (running.where(F.col("_total") >= threshold)
            .groupBy("user_id").agg(F.min("batch").alias("ban_batch")))


def admit(per: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks per key and batch up to and including each user's ban batch."""
    return (per.join(bans, "user_id", "left")
            .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
            .select(*TOTAL_KEY, "batch", "n"))


def admitted_totals(admitted: DataFrame) -> DataFrame:
    """Admitted clicks per key, as new counts for :func:`upsert_add`."""
    return admitted.groupBy(*TOTAL_KEY).agg(F.sum("n").cast("bigint").alias("count"))


def admitted_per_batch(records: DataFrame, admitted: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """``batch_start, admitted`` for every interval holding a record (0 if none admitted)."""
    intervals = records.select(batch_index("kafka_ts", batch_seconds).alias("batch")).distinct()
    counts = admitted.groupBy("batch").agg(F.sum("n").alias("admitted"))
    return (intervals.join(counts, "batch", "left")
            .select(batch_start("batch", batch_seconds).alias("batch_start"),
                    F.coalesce("admitted", F.lit(0)).cast("bigint").alias("admitted")))


def final_blacklist(blacklist: DataFrame, bans: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Existing entries (``banned_at`` NULL) plus new bans with their batch start."""
    existing = blacklist.select("user_id", F.lit(None).cast("timestamp").alias("banned_at"))
    fresh = bans.select("user_id", batch_start("ban_batch", batch_seconds).alias("banned_at"))
    return existing.unionByName(fresh)
