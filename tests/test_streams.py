"""Streams: multi-batch replays, repeated batches and restarts from checkpoints."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sluice.operators import fraud, words as word_ops
from sluice.plans import streams, words
from sluice.sources import replay
from sluice.sources.tables import load_table
from sluice.streaming import blacklist, jobs
from sluice.streaming.click_store import ClickStateStore
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_root

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
TOPIC_SCHEMA = "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def fresh_store(spark, folder, scratch):
    store = ClickStateStore(spark, f"jdbc:derby:{scratch}/db;create=true", DERBY)
    store.create_tables()
    store.load_totals(load_table(spark, folder, "ad_user_count"))
    store.load_blacklist(load_table(spark, folder, "user_blacklist"))
    return store


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("threshold", [3])
def test_blacklist_stream_in_many_batches_with_restart(spark, scratch_dir, threshold):
    folder = os.path.join(data_root(), "sf0.001")
    log = load_table(spark, folder, "ad_log")
    expected = blacklist.blacklist_replay(log, load_table(spark, folder, "user_blacklist"),
                                          load_table(spark, folder, "ad_user_count"), threshold)
    # Whole days per folder, so micro-batches split at 5-second boundaries.
    replay.write_batch_folders(log, "kafka_ts", 86400, f"{scratch_dir}/days")
    store = fresh_store(spark, folder, scratch_dir)

    def run(max_batches=None):
        src = replay.stream_batch_folders(spark, f"{scratch_dir}/days", TOPIC_SCHEMA + ", batch_id bigint",
                                          f"{scratch_dir}/ck", 2)
        q = blacklist.start_blacklist_stream(src.drop("batch_id"), store, f"{scratch_dir}/ck",
                                             f"{scratch_dir}/quarantine", threshold=threshold)
        if max_batches is None:
            q.processAllAvailable()
        else:
            while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < max_batches:
                assert q.exception() is None
                q.awaitTermination(0.2)
        q.stop()

    run(max_batches=2)
    run()
    got = blacklist.store_results(spark, store)
    assert rows(got["blacklist"], ["user_id", "banned_at"]) == rows(expected["blacklist"], ["user_id", "banned_at"])
    assert rows(got["totals"], ["dt", "user_id", "ad_id", "count"]) == \
        rows(expected["totals"], ["dt", "user_id", "ad_id", "count"])
    assert rows(got["batches"], ["batch_start", "admitted"]) == rows(expected["batches"], ["batch_start", "admitted"])
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() > 0


def test_repeated_batch_changes_nothing(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    store = fresh_store(spark, folder, scratch_dir)
    records = fraud.dedupe_records(load_table(spark, folder, "ad_log"))
    assert blacklist.process_click_batch(records, 0, store, f"{scratch_dir}/q", threshold=3)
    first = rows(store.read_totals(), ["dt", "user_id", "ad_id", "count"])
    bans = rows(store.read_blacklist(), ["user_id", "batch_id"])
    assert not blacklist.process_click_batch(records, 0, store, f"{scratch_dir}/q", threshold=3)
    assert rows(store.read_totals(), ["dt", "user_id", "ad_id", "count"]) == first
    assert rows(store.read_blacklist(), ["user_id", "batch_id"]) == bans


def test_store_merge_and_insert_if_absent(spark, scratch_dir):
    store = ClickStateStore(spark, f"jdbc:derby:{scratch_dir}/db2;create=true", DERBY)
    store.create_tables()
    store.load_totals(spark.createDataFrame([("2025-03-01", "u1", "a1", 5)], "dt string, user_id string, ad_id string, count long"))
    store.load_blacklist(spark.createDataFrame([(" u9",)], "user_id string"))
    delta = spark.createDataFrame([("2025-03-01", "u1", "a1", 2), ("2025-03-02", "u2", "a1", 1)],
                                  "dt string, user_id string, ad_id string, count long")
    bans = spark.createDataFrame([("u9", None), ("u2", None), ("u2", None)], "user_id string, banned_at timestamp")
    assert store.commit_batch("t", 1, totals_delta=delta, bans=bans.dropDuplicates(["user_id"]))
    assert not store.commit_batch("t", 1, totals_delta=delta)
    assert rows(store.read_totals(), ["dt", "user_id", "ad_id", "count"]) == [
        ("2025-03-01", "u1", "a1", 7), ("2025-03-02", "u2", "a1", 1)]
    assert sorted(r.user_id for r in store.read_blacklist().collect()) == [" u9", "u2", "u9"]


def test_window_of_one_word(spark):
    """One word at second 10 lies in windows [5, 15) and [10, 20)."""
    ts = datetime(2025, 3, 1, 0, 0, 10, tzinfo=timezone.utc)
    lines = spark.createDataFrame([(ts, "w")], "arrival_ts timestamp, line string")
    out = word_ops.sliding_word_count(lines, "arrival_ts", "10 seconds", "5 seconds").orderBy("window_start").collect()
    assert [(r.window_start.second, r.window_end.second, r.word, r["count"]) for r in out] == [
        (5, 15, "w", 1), (10, 20, "w", 1)]


STREAM_CASES = [
    (streams.batch_word_count, words.BATCH_WORD_COUNT_DUCKDB_SQL),
    (streams.custom_source_word_count, words.CUSTOM_SOURCE_WORD_COUNT_DUCKDB_SQL),
    (streams.running_word_count, words.RUNNING_WORD_COUNT_DUCKDB_SQL),
    (streams.windowed_word_count, words.WINDOWED_WORD_COUNT_DUCKDB_SQL),
    (streams.restart_running_counts, words.WORD_COUNT_DUCKDB_SQL),
    (streams.sliding_word_count, words.SLIDING_WORD_COUNT_DUCKDB_SQL),
    (streams.batch_score_sum, streams.BATCH_SCORE_SUM_DUCKDB_SQL),
    (streams.passing_scores, streams.PASSING_SCORES_DUCKDB_SQL),
    (streams.running_course_stats, streams.RUNNING_COURSE_STATS_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference(spark, job, sql):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same_rows(job(spark, folder), duckdb_frame(sql, folder))


def test_closing_windows_lose_no_line_over_many_triggers(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").orderBy(F.desc("arrival_ts"))  # the latest lines come first
    lines.repartitionByRange(3, F.desc("arrival_ts")).write.parquet(f"{scratch_dir}/text_lines.parquet")
    assert_same_rows(streams.sliding_word_count(spark, scratch_dir, max_files=1),
                     duckdb_frame(words.SLIDING_WORD_COUNT_DUCKDB_SQL, sf0001))


def test_records_once_and_suffix(spark):
    from sluice.plans import fraud as fraud_plans

    folder = os.path.join(data_root(), "odd")
    assert_same_rows(streams.ad_log_exactly_once(spark, folder),
                     duckdb_frame(fraud_plans.AD_LOG_EXACTLY_ONCE_DUCKDB_SQL, folder))
    assert_same_rows(streams.stream_suffix(spark, folder), duckdb_frame(fraud_plans.STREAM_SUFFIX_DUCKDB_SQL, folder))


def test_replay_delivers_hours_in_order(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = streams.replay_table_stream(spark, folder)
    assert_same_rows(out, duckdb_frame(streams.REPLAY_TABLE_STREAM_DUCKDB_SQL, folder))


def test_running_counts_equal_batch_counts(spark):
    folder = os.path.join(data_root(), "odd")
    running = streams.running_word_count(spark, folder).withColumnRenamed("value", "word")
    batch = words.word_count(spark, folder)
    assert rows(running, ["word", "count"]) == rows(batch, ["word", "count"])


def test_closing_windows_emit_once(spark, scratch_dir):
    """Append mode with a watermark emits closed windows once with final counts."""
    folder = os.path.join(data_root(), "sf0.001")
    lines = load_table(spark, folder, "text_lines")
    replay.write_batch_folders(lines, "arrival_ts", 86400, f"{scratch_dir}/days")
    src = replay.stream_batch_folders(spark, f"{scratch_dir}/days",
                                      "arrival_ts timestamp, source string, line string, batch_id bigint",
                                      f"{scratch_dir}/ck", 1)
    q = jobs.run_append(jobs.closing_window_word_count(src, delay="1 day"), f"{scratch_dir}/out",
                        f"{scratch_dir}/ck", trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    emitted = spark.read.parquet(f"{scratch_dir}/out")
    final = word_ops.sliding_word_count(lines, "arrival_ts", "20 seconds", "10 seconds")
    keys = ["window_start", "word", "count"]
    assert emitted.count() > 0
    assert emitted.groupBy("window_start", "word").count().where("count > 1").count() == 0
    assert set(rows(emitted, keys)) <= set(rows(final, keys))


def test_watched_folder_picks_each_file_once(spark, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)

    def drop(name, text, stamp):
        path = f"{incoming}/{name}"
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (stamp, stamp))

    base = 1740787200  # 2025-03-01 00:00:00 UTC, a multiple of 5 seconds
    drop("a.txt", "x\ty\nx\n", base)
    first = streams.file_stream_word_count(spark, incoming, f"{scratch_dir}/job")
    assert rows(first, ["word", "count"]) == [("x", 2), ("y", 1)]
    drop("b.txt", "y z \n", base + 7)
    again = streams.file_stream_word_count(spark, incoming, f"{scratch_dir}/job")
    got = {(r.batch_start.second, r.word): r["count"] for r in again.collect()}
    assert got == {(0, "x"): 2, (0, "y"): 1, (5, "y z "): 1}


def test_stamped_lines_of_one_file_fall_into_their_own_intervals(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/incoming")
    base = 1740787200 * 1_000_000
    with open(f"{scratch_dir}/incoming/a.txt", "w") as f:
        f.write(f"{base}\tx\ty\n{base + 4_999_999}\t\tx\t\n{base + 5_000_000}\tx\n{base + 5_000_000}\t\n")
    got = streams.file_stream_word_count(spark, f"{scratch_dir}/incoming", f"{scratch_dir}/job", stamped=True)
    assert {(r.batch_start.second, r.word): r["count"] for r in got.collect()} == {
        (0, "x"): 2, (0, "y"): 1, (0, ""): 1, (5, "x"): 1, (5, ""): 1}


def test_course_stats_survive_restart(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    feed = load_table(spark, folder, "score_feed")
    replay.write_batch_folders(feed, "arrival_ts", 86400, f"{scratch_dir}/days")
    schema = "arrival_ts timestamp, line string, batch_id bigint"

    def run(limit=None):
        src = replay.stream_batch_folders(spark, f"{scratch_dir}/days", schema, f"{scratch_dir}/ck", 3)
        q = jobs.run_update(jobs.running_course_stats(src), f"{scratch_dir}/out", f"{scratch_dir}/ck",
                            trigger={"processingTime": "0 seconds"})
        if limit:
            while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < limit:
                assert q.exception() is None
                q.awaitTermination(0.2)
        else:
            q.processAllAvailable()
        q.stop()

    run(limit=2)
    run()
    got = jobs.latest_per_key(spark, f"{scratch_dir}/out", ["course"]).select("course", "avg_score", "n", "total")
    assert_same_rows(got, duckdb_frame(streams.RUNNING_COURSE_STATS_DUCKDB_SQL, folder))
    assert spark.read.parquet(f"{scratch_dir}/out").select("batch_id").distinct().count() > 2


def test_records_once_across_restart_and_repeated_delivery(spark, scratch_dir):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root(), "sf0.001")
    log = load_table(spark, folder, "ad_log")
    # Made-up repeated delivery: some records are read again a day later.
    again = log.where(F.col("kafka_offset") % 7 == 0).withColumn("kafka_ts", F.col("kafka_ts") + F.expr("INTERVAL 1 DAY"))
    replay.write_batch_folders(log.unionByName(again), "kafka_ts", 86400, f"{scratch_dir}/days")

    def run(limit=None):
        src = replay.stream_batch_folders(spark, f"{scratch_dir}/days", TOPIC_SCHEMA + ", batch_id bigint",
                                          f"{scratch_dir}/ck", 2)
        q = jobs.run_append(jobs.distinct_records(src.drop("batch_id")), f"{scratch_dir}/out",
                            f"{scratch_dir}/ck", trigger={"processingTime": "0 seconds"})
        if limit:
            while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < limit:
                assert q.exception() is None
                q.awaitTermination(0.2)
        else:
            q.processAllAvailable()
        q.stop()

    run(limit=2)
    run()
    out = spark.read.parquet(f"{scratch_dir}/out")
    keys = ["kafka_topic", "kafka_partition", "kafka_offset"]
    assert out.count() == log.select(*keys).distinct().count()
    assert out.groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize("job,table", [(streams.batch_word_count, "text_lines"), (streams.batch_score_sum, "score_feed"),
                                       (streams.running_word_count, "text_lines"), (streams.passing_scores, "score_feed")],
                         ids=lambda value: getattr(value, "__name__", value))
def test_table_of_many_files_read_one_by_one(spark, scratch_dir, monkeypatch, job, table):
    """Rows dealt at random over files, so triggers share intervals."""
    folder = os.path.join(data_root(), "odd")
    load_table(spark, folder, table).repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    whole = job(spark, folder)
    one_by_one = jobs.table_stream
    monkeypatch.setattr(jobs, "table_stream", lambda *args: one_by_one(*args, max_files=1))
    parts = job(spark, scratch_dir)
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0
