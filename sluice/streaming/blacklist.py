"""The click-fraud blacklist stream.

Each micro-batch: drop repeated record reads, parse and quarantine bad
records, drop clicks of banned users, add the day totals, ban users whose
daily total on an ad reaches the threshold, and report admitted clicks per
batch.  State lives in a :class:`ClickStateStore` or in :class:`ClickStateTables`; the stream's offsets live in
its checkpoint, and each batch commits to the store once, so a restart neither
loses nor double-counts clicks.

Batches are the epoch-aligned intervals of the records' receive time.  A
micro-batch may hold many such intervals (catching up on a backlog) and they
are applied in time order with the same result as one trigger per interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import fraud
from sluice.session import materialize
from sluice.streaming.click_store import ClickStateStore
from sluice.streaming.click_tables import ClickStateTables

JOB = "click_fraud_blacklist"


def process_click_batch(records: DataFrame, batch_id: int, store: ClickStateStore | ClickStateTables,
                        quarantine_dir: str, threshold: int = 100, batch_seconds: int = 5,
                        job: str = JOB, in_order: bool = False) -> bool:
    """Apply one micro-batch of topic records; False when it was already applied.

    With ``in_order`` every topic partition delivers its records by rising offset, and
    records up to the last committed offset are repeated reads.
    """
    if store.committed(job, batch_id):
        # Spark commits its own state of a batch only if the batch was read to its end.
        records.write.format("noop").mode("overwrite").save()
        return False
    if in_order:
        records = fraud.unseen_records(records, store.read_positions())
    cached = [records.persist()]
    try:
        if records.isEmpty():
            return False
        clicks, bad = fraud.parse_clicks(records)
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/job={job}/batch_id={batch_id}")
        listed = store.read_blacklist().select("user_id", "banned_at").persist()
        cached.append(listed)
        per = fraud.clicks_per_key_batch(clicks, listed, batch_seconds).persist()
        cached.append(per)
        stored = store.read_touched_totals(per)
        bans = fraud.first_crossings(per, stored, threshold).join(listed, "user_id", "left_anti").persist()
        cached.append(bans)
        bans.count()  # read the touched totals while this batch's keys are staged
        admitted = fraud.admit(per, bans).persist()
        cached.append(admitted)
        store.commit_batch(
            job, batch_id,
            totals_delta=fraud.admitted_totals(admitted),
            bans=bans.select("user_id", fraud.batch_start("ban_batch", batch_seconds).alias("banned_at")),
            report=fraud.admitted_per_batch(records, admitted, batch_seconds),
            positions=fraud.last_positions(records) if in_order else None, listed=listed)
        return True
    finally:
        for frame in reversed(cached):
            frame.unpersist()


def start_blacklist_stream(records: DataFrame, store: ClickStateStore | ClickStateTables, checkpoint: str,
                           quarantine_dir: str, threshold: int = 100, batch_seconds: int = 5,
                           available_now: bool = False, in_order: bool = False):
    """Start the stream over topic records (``kafka_topic, kafka_partition,
    kafka_offset, kafka_ts, value``).  Returns the running query.

    A record counts once however often and however late it is read again. A live topic
    delivers each partition by rising offset (``in_order``), so the store only keeps the
    last offset of each. The files of a stored log may come in any order; then Spark keeps
    every position that it has seen as state.  Commits are known by the id that Spark gives the
    checkpoint, so a new checkpoint on the same store starts its own count of batches.
    """
    def apply(df: DataFrame, batch_id: int) -> None:
        stream_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_click_batch(df, batch_id, store, quarantine_dir, threshold, batch_seconds,
                            f"{JOB}-{stream_id}", in_order)

    source = records if in_order else records.dropDuplicates(fraud.RECORD_KEY)
    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=f"{batch_seconds} seconds")
    return writer.start()


def blacklist_replay(records: DataFrame, blacklist: DataFrame, stored_totals: DataFrame,
                     threshold: int = 100, batch_seconds: int = 5) -> dict[str, DataFrame]:
    """The stream's final state computed over a stored log in one pass.

    The de-duplicated log and the per-key batch counts are each read by
    several branches, so they are materialized in the shared folder once.

    Returns ``blacklist`` (user_id, banned_at), ``totals`` (dt, user_id, ad_id,
    count) and ``batches`` (batch_start, admitted).
    """
    records = materialize(fraud.dedupe_records(records))
    clicks, _ = fraud.parse_clicks(records)
    per = materialize(fraud.clicks_per_key_batch(clicks, blacklist, batch_seconds))
    bans = fraud.first_crossings(per, stored_totals, threshold)
    admitted = fraud.admit(per, bans)
    return {
        "blacklist": fraud.final_blacklist(blacklist, bans, batch_seconds),
        "totals": fraud.upsert_add(stored_totals, fraud.admitted_totals(admitted)),
        "batches": fraud.admitted_per_batch(records, admitted, batch_seconds),
    }


def store_results(spark: SparkSession, store: ClickStateStore | ClickStateTables) -> dict[str, DataFrame]:
    """The stream's outputs as read back from its store."""
    return {
        "blacklist": store.read_blacklist().select("user_id", "banned_at"),
        "totals": store.read_totals(),
        "batches": store.read_report().select("batch_start", "admitted"),
    }
