"""Stream jobs run over the stored tables.

Each function streams a stored table through the job's streaming query (with
its own checkpoint under the shared folder), waits until the input is
consumed, and returns the sink's contents.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import set_aside
from sluice.operators import fraud
from sluice.plans.fraud import CLICKS_DUCKDB_CTE
from sluice.plans.words import _lines
from sluice.session import run_dir
from sluice.sources import replay
from sluice.sources.kafka import stream_suffix as suffix_records
from sluice.sources.tables import load_table
from sluice.streaming import ad_ranking, jobs

log = logging.getLogger(__name__)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _per_interval(spark: SparkSession, path: str, keys: list[str], value: str) -> DataFrame:
    """Per key, the sum of what each trigger wrote: two triggers can share an interval."""
    return spark.read.parquet(path).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def batch_word_count(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    base = run_dir(spark, "batch_word_count")
    _finish(jobs.run_per_batch(jobs.table_stream(spark, data_dir, "text_lines"),
                               jobs.interval_word_counts(seconds), f"{base}/out", f"{base}/checkpoint"))
    return _per_interval(spark, f"{base}/out", ["batch_start", "word"], "count")


def file_stream_word_count(spark: SparkSession, folder: str, out_dir: str, seconds: int = 5,
                           stamped: bool = False) -> DataFrame:
    """Tab-separated word counts per interval of arrival over new text
    files in ``folder``; each file is picked up once.  Lines arrive with their file, or at the time
    that they start with if the files are ``stamped``."""
    _finish(jobs.run_per_batch(jobs.text_dir_stream(spark, folder, stamped=stamped),
                               jobs.interval_word_counts(seconds, sep="\t"),
                               f"{out_dir}/out", f"{out_dir}/checkpoint"))
    return _per_interval(spark, f"{out_dir}/out", ["batch_start", "word"], "count")


def custom_source_word_count(spark: SparkSession, data_dir: str, seconds: int = 5,
                             hours_per_trigger: int = 96) -> DataFrame:
    """Word counts per interval over socket lines delivered by the replayable
    ``batch_folders`` source (hour folders, whole hours per trigger)."""
    base = run_dir(spark, "custom_source_word_count")
    lines = _lines(spark, data_dir).where(F.col("source") == "socket").select("arrival_ts", "line")
    replay.write_batch_folders(lines, "arrival_ts", 3600, f"{base}/folders")
    stream = replay.stream_batch_folders(spark, f"{base}/folders", "arrival_ts timestamp, line string",
                                         f"{base}/checkpoint", hours_per_trigger)
    query = jobs.run_per_batch(stream, jobs.interval_word_counts(seconds), f"{base}/out",
                               f"{base}/checkpoint", trigger={"processingTime": "0 seconds"})
    query.processAllAvailable()
    query.stop()
    return _per_interval(spark, f"{base}/out", ["batch_start", "word"], "count")


def replay_table_stream(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """``text_lines`` replayed one hour of arrival time per trigger, in order;
    every row once with its hour's batch number."""
    base = run_dir(spark, "replay_table_stream")
    lines = _lines(spark, data_dir)
    replay.write_batch_folders(lines, "arrival_ts", seconds, f"{base}/folders")
    stream = replay.stream_batch_folders(
        spark, f"{base}/folders", "arrival_ts timestamp, source string, line string, batch_id bigint",
        f"{base}/checkpoint", 1)
    query = jobs.run_append(stream, f"{base}/out", f"{base}/checkpoint", trigger={"processingTime": "0 seconds"})
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(f"{base}/out").select("arrival_ts", "source", "line", "batch_id")


def restart_running_counts(spark: SparkSession, data_dir: str, hours_per_trigger: int = 48,
                           trigger: str = "1 second", stop_after: int = 2) -> DataFrame:
    """Running word counts on a fixed trigger, stopped after ``stop_after``
    batches and resumed from the checkpoint; returns the final complete table."""
    base = run_dir(spark, "restart_running_counts")
    replay.write_batch_folders(_lines(spark, data_dir), "arrival_ts", 3600, f"{base}/folders")
    schema = "arrival_ts timestamp, source string, line string, batch_id bigint"

    def start():
        stream = replay.stream_batch_folders(spark, f"{base}/folders", schema,
                                             f"{base}/checkpoint", hours_per_trigger)
        counts = jobs.running_word_count(spark, stream)
        return jobs.run_complete(counts, f"{base}/out", f"{base}/checkpoint",
                                 trigger={"processingTime": trigger})

    first = start()
    deadline = time.time() + 600
    while len([p for p in first.recentProgress if p["numInputRows"] > 0]) < stop_after and time.time() < deadline:
        if first.exception():
            raise first.exception()
        time.sleep(0.2)
    first.stop()
    second = start()
    second.processAllAvailable()
    second.stop()
    return jobs.latest_complete(spark, f"{base}/out").select(F.col("value").alias("word"), "count")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "running_word_count")
    counts = jobs.running_word_count(spark, jobs.table_stream(spark, data_dir, "text_lines"))
    _finish(jobs.run_complete(counts, f"{base}/out", f"{base}/checkpoint"))
    return jobs.latest_complete(spark, f"{base}/out")


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "windowed_word_count")
    counts = jobs.windowed_word_count(jobs.table_stream(spark, data_dir, "text_lines"))
    _finish(jobs.run_complete(counts, f"{base}/out", f"{base}/checkpoint"))
    # Ordered once, when the current table is read, rather than on every trigger.
    return jobs.latest_complete(spark, f"{base}/out").orderBy("window_start", "word")


def sliding_word_count(spark: SparkSession, data_dir: str, size: str = "20 seconds", slide: str = "10 seconds",
                       max_files: int | None = None) -> DataFrame:
    """Words per sliding window, each window emitted once, after it has closed.

    Lines of a stored table may come in any order, so windows stay open for as long as its lines are apart, however many
    triggers (of ``max_files`` files) read them. When the table has been read, a line far beyond its end closes every window still open;
    that line's own windows never close.
    """
    base = run_dir(spark, "sliding_word_count")
    lines = _lines(spark, data_dir).select("arrival_ts", "line")
    apart = lines.agg(F.max(F.unix_seconds("arrival_ts")) - F.min(F.unix_seconds("arrival_ts"))).first()[0]
    delay = f"{(apart or 0) + 1} seconds"
    closing = f"{base}/closing"
    lines.limit(0).write.parquet(closing)
    stream = (jobs.table_stream(spark, data_dir, "text_lines", max_files).select("arrival_ts", "line")
              .unionByName(spark.readStream.schema(lines.schema).parquet(closing)))

    def read_new_files() -> None:
        _finish(jobs.run_append(jobs.closing_window_word_count(stream, delay, size, slide),
                                f"{base}/out", f"{base}/checkpoint"))

    read_new_files()
    beyond = F.expr(f"max(arrival_ts) + INTERVAL {delay} + INTERVAL {size} + INTERVAL 1 day")
    lines.agg(beyond.alias("arrival_ts"), F.lit("end").alias("line")).write.mode("append").parquet(closing)
    read_new_files()
    return spark.read.parquet(f"{base}/out")


def batch_score_sum(spark: SparkSession, data_dir: str, seconds: int = 2) -> DataFrame:
    base = run_dir(spark, "batch_score_sum")
    _finish(jobs.run_per_batch(jobs.table_stream(spark, data_dir, "score_feed"),
                               jobs.interval_score_sums(seconds), f"{base}/out", f"{base}/checkpoint"))
    return _per_interval(spark, f"{base}/out", ["batch_start"], "total")


def passing_scores(spark: SparkSession, data_dir: str, cutoff: int = 60) -> DataFrame:
    base = run_dir(spark, "passing_scores")
    _finish(jobs.run_append(jobs.passing_scores(jobs.table_stream(spark, data_dir, "score_feed"), cutoff),
                            f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def running_course_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "running_course_stats")
    _finish(jobs.run_update(jobs.running_course_stats(jobs.table_stream(spark, data_dir, "score_feed")),
                            f"{base}/out", f"{base}/checkpoint"))
    return jobs.latest_per_key(spark, f"{base}/out", ["course"]).select("course", "avg_score", "n", "total")


def parse_scores(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed score rows from the feed; invalid lines go to a quarantine table."""
    scores, bad = jobs.parse_scores(load_table(spark, data_dir, "score_feed"))
    quarantine_path = quarantine_path or f"{run_dir(spark, 'score_quarantine')}/quarantine"
    log.info("%d score lines set aside in %s", set_aside(bad, quarantine_path), quarantine_path)
    return scores


def daily_area_ads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads ranked by clicks per event day and area, without the clicks of blacklisted users."""
    base = run_dir(spark, "daily_area_ads")
    _finish(ad_ranking.start_ad_ranking(jobs.table_stream(spark, data_dir, "ad_log"), load_table(spark, data_dir, "user_blacklist"),
                                        f"{base}/ads", f"{base}/checkpoint"))
    return ad_ranking.latest_ranking(spark, f"{base}/ads")


def ad_log_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "ad_log_exactly_once")
    records = jobs.distinct_records(jobs.table_stream(spark, data_dir, "ad_log"))
    _finish(jobs.run_append(records, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(*fraud.RECORD_KEY, "kafka_ts", "value")


def stream_suffix(spark: SparkSession, data_dir: str, suffix: str = "--------hahahha") -> DataFrame:
    base = run_dir(spark, "stream_suffix")
    records = jobs.distinct_records(jobs.table_stream(spark, data_dir, "ad_log"))
    _finish(jobs.run_append(suffix_records(records, suffix), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


# Valid score lines in DuckDB: split like Java's String.split(" "), four or
# more fields, integer third field, fields 1, 2 and 4 non-empty.
SCORES_DUCKDB_CTE = """
sp AS (SELECT arrival_ts, CASE WHEN length(line) > 0 AND length(regexp_replace(line, ' +$', '')) = 0 THEN []
                               ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f FROM score_feed),
scores AS (SELECT arrival_ts, f[1] AS name, f[2] AS course, TRY_CAST(f[3] AS INTEGER) AS score, f[4] AS year
           FROM sp WHERE len(f) >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
             AND length(f[1]) > 0 AND length(f[2]) > 0 AND length(f[4]) > 0)
"""

PARSE_SCORES_DUCKDB_SQL = "WITH " + SCORES_DUCKDB_CTE + "SELECT * FROM scores"

PASSING_SCORES_DUCKDB_SQL = "WITH " + SCORES_DUCKDB_CTE + """
SELECT name, course, score, year FROM scores WHERE score >= 60
"""

RUNNING_COURSE_STATS_DUCKDB_SQL = "WITH " + SCORES_DUCKDB_CTE + """
SELECT course, avg(score) AS avg_score, CAST(count(*) AS BIGINT) AS n, CAST(sum(score) AS BIGINT) AS total
FROM scores GROUP BY course
"""

BATCH_SCORE_SUM_DUCKDB_SQL = "WITH " + SCORES_DUCKDB_CTE + """
SELECT make_timestamp(CAST(floor(epoch_us(arrival_ts) / 2000000) AS BIGINT) * 2000000) AS batch_start,
       CAST(sum(score) AS BIGINT) AS total FROM scores GROUP BY 1
"""

REPLAY_TABLE_STREAM_DUCKDB_SQL = """
SELECT arrival_ts, source, line,
       CAST(dense_rank() OVER (ORDER BY floor(epoch_us(arrival_ts) / 3600000000)) - 1 AS BIGINT) AS batch_id
FROM text_lines
"""

DAILY_AREA_ADS_DUCKDB_SQL = "WITH " + CLICKS_DUCKDB_CTE + """
SELECT dt, area, ad_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(rank() OVER (PARTITION BY dt, area ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM clicks WHERE user_id NOT IN (SELECT user_id FROM user_blacklist) GROUP BY dt, area, ad_id
"""
