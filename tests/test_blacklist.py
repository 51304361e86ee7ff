"""The blacklist loop against a brute-force, batch-by-batch simulation."""

import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.operators import fraud
from sluice.sources.tables import load_table
from sluice.streaming.blacklist import blacklist_replay, start_blacklist_stream
from sluice.streaming.click_store import ClickStateStore
from sluice.streaming.click_tables import ClickStateTables
from sluice.streaming.jobs import table_stream
from tests.conftest import data_root


def simulate(records, blacklist, stored, threshold, seconds=5):
    """One step per interval, exactly as the stream would run it."""
    by_batch = defaultdict(list)
    for r in records:
        by_batch[int(r.kafka_ts.timestamp() * 1_000_000) // (seconds * 1_000_000)].append(r)
    banned = set(blacklist)
    totals = dict(stored)
    new_bans, admitted_per_batch = {}, {}
    for b in sorted(by_batch):
        touched, admitted = set(), 0
        for r in by_batch[b]:
            if r.user_id in banned:
                continue
            key = (r.dt, r.user_id, r.ad_id)
            totals[key] = totals.get(key, 0) + 1
            touched.add(key)
            admitted += 1
        admitted_per_batch[b] = admitted
        for key in touched:
            if totals[key] >= threshold and key[1] not in banned:
                banned.add(key[1])
                new_bans[key[1]] = b
    return new_bans, totals, admitted_per_batch


@pytest.mark.parametrize("which,threshold", [("sf0.001", 3), ("odd", 3), ("sf0.01", 5), ("sf0.01", 100)])
def test_replay_equals_simulation(spark, which, threshold):
    folder = os.path.join(data_root(), which)
    log = load_table(spark, folder, "ad_log")
    blacklist = load_table(spark, folder, "user_blacklist")
    stored = load_table(spark, folder, "ad_user_count")
    clicks, _ = fraud.parse_clicks(fraud.dedupe_records(log))
    rows = clicks.select("kafka_ts", "dt", "user_id", "ad_id").collect()
    bl = [r.user_id for r in blacklist.collect()]
    st = {(r.dt, r.user_id, r.ad_id): r["count"] for r in stored.collect()}
    new_bans, totals, per_batch = simulate(rows, bl, st, threshold)

    out = blacklist_replay(log, blacklist, stored, threshold)
    got_bans = {r.user_id: r.banned_at for r in out["blacklist"].collect()}
    assert set(got_bans) == set(bl) | set(new_bans)
    for user, b in new_bans.items():
        assert got_bans[user] == datetime.fromtimestamp(b * 5, tz=timezone.utc).replace(tzinfo=None)
    assert {(r.dt, r.user_id, r.ad_id): r["count"] for r in out["totals"].collect()} == totals
    got_batches = {int(r.batch_start.replace(tzinfo=timezone.utc).timestamp()) // 5: r.admitted
                   for r in out["batches"].collect()}
    assert {b: got_batches[b] for b in per_batch} == per_batch
    all_batches = {int(r.kafka_ts.timestamp()) // 5 for r in log.select("kafka_ts").collect()}
    assert set(got_batches) == all_batches
    if threshold <= 5:
        assert new_bans, "the low threshold should ban someone"


def test_fixture_batches(spark):
    """Threshold 3; one user, ad and day; batches of 2, 2 and 1 clicks:
    2, 2 and 0 admitted, total 4, banned after the second batch."""
    def rec(offset, second):
        ms = 1740787200000 + second * 1000
        return ("t", 0, offset, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), f"{ms} North CityA u1 ad1")
    log = spark.createDataFrame([rec(0, 0), rec(1, 1), rec(2, 5), rec(3, 6), rec(4, 10)],
                                "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    empty_bl = spark.createDataFrame([], "user_id string")
    empty_totals = spark.createDataFrame([], "dt string, user_id string, ad_id string, count bigint")
    out = blacklist_replay(log, empty_bl, empty_totals, threshold=3)
    assert [r.admitted for r in out["batches"].orderBy("batch_start").collect()] == [2, 2, 0]
    assert [r["count"] for r in out["totals"].collect()] == [4]
    ban = out["blacklist"].collect()
    assert [(r.user_id, r.banned_at.second) for r in ban] == [("u1", 5)]


def test_no_ban_across_midnight(spark):
    """Threshold 3: two clicks before midnight and two after count on different days."""
    def rec(offset, ms):
        return ("t", 0, offset, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), f"{ms} North CityA u1 ad1")
    midnight = 1740787200000
    log = spark.createDataFrame([rec(0, midnight - 2000), rec(1, midnight - 1000), rec(2, midnight + 1000),
                                 rec(3, midnight + 2000)],
                                "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    out = blacklist_replay(log, spark.createDataFrame([], "user_id string"),
                           spark.createDataFrame([], "dt string, user_id string, ad_id string, count bigint"), 3)
    assert out["blacklist"].count() == 0
    assert sorted(r["count"] for r in out["totals"].collect()) == [2, 2]


def test_repeated_reads_count_once(spark):
    ms = 1740787200000
    row = ("t", 0, 7, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), f"{ms} North CityA u1 ad1")
    log = spark.createDataFrame([row, row, row], "kafka_topic string, kafka_partition int, kafka_offset bigint, "
                                                 "kafka_ts timestamp, value string")
    out = blacklist_replay(log, spark.createDataFrame([], "user_id string"),
                           spark.createDataFrame([], "dt string, user_id string, ad_id string, count bigint"), 100)
    assert out["totals"].select(F.sum("count")).first()[0] == 1


TOPIC = "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
START = 1740787200  # 2025-03-01 00:00:00 UTC


def click(offset, second, user="u1", partition=0, event_ms=None):
    """A made-up record received ``second`` seconds after midnight."""
    event_ms = (START + second) * 1000 if event_ms is None else event_ms
    return ("t", partition, offset, datetime.fromtimestamp(START + second, tz=timezone.utc), f"{event_ms} North CityA {user} ad1")


class StreamTrial:
    """The blacklist stream over files that a test adds one by one, each read by its own trigger."""

    def __init__(self, spark, folder, threshold=3, in_order=False, store=None):
        self.spark, self.folder, self.threshold, self.in_order = spark, folder, threshold, in_order
        self.store = store or ClickStateStore(spark, f"jdbc:derby:{folder}/db;create=true",
                                              {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
        self.store.create_tables()

    def run(self, *records, checkpoint="ck"):
        if records:
            self.spark.createDataFrame(list(records), TOPIC).coalesce(1).write.mode("append").parquet(f"{self.folder}/ad_log.parquet")
        query = start_blacklist_stream(table_stream(self.spark, self.folder, "ad_log", 1), self.store,
                                       f"{self.folder}/{checkpoint}", f"{self.folder}/quarantine",
                                       threshold=self.threshold, available_now=True, in_order=self.in_order)
        query.awaitTermination()
        assert query.exception() is None

    def totals(self):
        return {r.user_id: r["n"] for r in self.store.read_totals().groupBy("user_id").agg(F.sum("count").alias("n")).collect()}


def test_interval_shared_by_two_triggers(spark, scratch_dir):
    """The ban follows from the first trigger's clicks; the rest of its interval still counts."""
    trial = StreamTrial(spark, scratch_dir, threshold=2)
    trial.run(click(0, 0), click(1, 1))
    trial.run(click(2, 2), click(3, 3), click(4, 5))
    assert trial.totals() == {"u1": 4}
    assert sorted(r.admitted for r in trial.store.read_report().collect()) == [0, 4]
    assert [r.user_id for r in trial.store.read_blacklist().collect()] == ["u1"]


def test_crash_between_the_two_commits(spark, scratch_dir):
    """The store has the batch, Spark's log does not: it is repeated once and changes nothing."""
    trial = StreamTrial(spark, scratch_dir, threshold=100)
    trial.run(click(0, 0), click(1, 1))
    os.remove(f"{scratch_dir}/ck/commits/0")
    os.remove(f"{scratch_dir}/ck/commits/.0.crc")
    trial.run(click(2, 9), click(1, 1))
    assert trial.totals() == {"u1": 3}


def test_new_checkpoint_on_the_same_store(spark, scratch_dir):
    """With the last offsets in the store, a new checkpoint adds new clicks only."""
    trial = StreamTrial(spark, scratch_dir, threshold=100, in_order=True)
    trial.run(click(0, 0), click(1, 1))
    trial.run(click(2, 9), checkpoint="other")
    assert trial.totals() == {"u1": 3}


@pytest.mark.parametrize("in_order", [False, True])
def test_lagging_partition_loses_nothing(spark, scratch_dir, in_order):
    trial = StreamTrial(spark, scratch_dir, threshold=100, in_order=in_order)
    trial.run(click(0, 90_000), click(1, 90_001))
    trial.run(click(0, 10, partition=1), click(1, 11, partition=1), click(1, 90_001))
    assert sum(trial.totals().values()) == 4


def test_long_ids_exact_ids_and_impossible_times(spark, scratch_dir):
    trial = StreamTrial(spark, scratch_dir, threshold=1)
    trial.store.load_blacklist(spark.createDataFrame([("u5 ",)], "user_id string"))
    long = "x" * 40_000
    trial.run(click(0, 0, long), click(1, 0, "u5"), click(2, 0, "U5"), click(3, 0, event_ms=START * 10**9),
              click(4, 0, event_ms=START * 10**6))
    assert trial.totals() == {long: 1, "u5": 1, "U5": 1}
    assert {r.user_id for r in trial.store.read_blacklist().collect()} == {"u5 ", long, "u5", "U5"}
    reasons = [r.reject_reason for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()]
    assert reasons == ["event time is out of range"] * 2


@pytest.mark.parametrize("in_order", [False, True])
def test_state_in_tables_counts_every_click_once(spark, scratch_dir, in_order):
    """A batch repeated after a crash changes nothing, an interval shared by two triggers adds up, a ban holds."""
    trial = StreamTrial(spark, scratch_dir, threshold=2, in_order=in_order, store=ClickStateTables(spark, f"{scratch_dir}/state"))
    trial.store.load_totals(spark.createDataFrame([("2025-03-01", "u0", "ad1", 7)], "dt string, user_id string, ad_id string, count bigint"))
    trial.store.load_blacklist(spark.createDataFrame([("u5 ",)], "user_id string"))
    trial.run(click(0, 0), click(1, 1), click(2, 1, "u5"))
    os.remove(f"{scratch_dir}/ck/commits/0")
    os.remove(f"{scratch_dir}/ck/commits/.0.crc")
    trial.run(click(1, 1), click(3, 2), click(4, 5), click(5, 5, "u0"))
    assert trial.totals() == {"u0": 8, "u1": 3, "u5": 1}
    assert sorted(r.admitted for r in trial.store.read_report().collect()) == [1, 4]
    bans = {r.user_id: r.banned_at for r in trial.store.read_blacklist().collect()}
    assert bans == {"u5 ": None, "u1": datetime(2025, 3, 1), "u0": datetime(2025, 3, 1, 0, 0, 5)}


def test_parts_without_a_commit_do_not_count(spark, scratch_dir):
    store = ClickStateTables(spark, scratch_dir)
    store.create_tables()
    row = spark.createDataFrame([("2025-03-01", "u1", "ad1", 5)], "dt string, user_id string, ad_id string, count bigint")
    row.write.parquet(f"{scratch_dir}/totals/part=broken-off")
    assert store.commit_batch("job", 0, totals_delta=row)
    assert not store.commit_batch("job", 0, totals_delta=row)
    assert store.commit_batch("job", 1, totals_delta=row)
    store.create_tables()
    assert [r["count"] for r in store.read_totals().collect()] == [10]


def test_store_statements_for_mysql(spark):
    store = ClickStateStore(spark, "jdbc:mysql://db/ads")
    tables = store.table_definitions()
    assert "LONGTEXT" in tables["totals"] and "DATETIME(6)" in tables["batch_report"]
    statements = store.merge_sql("totals", ["row_key", "clicks"], "row_key", "clicks")
    assert not any(word in " ".join([*statements, *tables.values()]) for word in ("MERGE", '"', "CLOB"))
