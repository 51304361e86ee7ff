"""Stream jobs over text lines, score lines and topic records.

Each job takes a streaming DataFrame and sink locations, and returns the
started query.  Per-batch results are computed inside ``foreachBatch`` and
written under the batch id with ``overwrite``, so a batch replayed after a
failure replaces its own output instead of adding to it; running results use
Spark's state store, which is kept in the checkpoint.

Batches are epoch-aligned intervals of the rows' arrival time, the interval a
processing-time trigger of that length would have put them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import parse_score_line, split_valid
from sluice.operators import fraud, words

SCORE_COLUMNS = ["arrival_ts", "name", "course", "score", "year"]


# -- sources ----------------------------------------------------------------------
def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>.parquet``, a single file or a folder of
    files (new files are picked up as they appear)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path}*")


def text_dir_stream(spark: SparkSession, folder: str, max_files: int | None = None, stamped: bool = False) -> DataFrame:
    """Lines of new text files in ``folder``: ``line, arrival_ts``.  Each file is read once; the
    list of files already seen is kept in the checkpoint.

    The arrival time is the file's modification time.  In ``stamped`` files every line starts with
    its own, in microseconds since 1970, and a tab, so one file can hold the lines of many intervals.
    """
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.load(folder)
    if stamped:
        return lines.select(F.expr("substr(value, locate('\t', value) + 1)").alias("line"),
                            F.timestamp_micros(F.substring_index("value", "\t", 1).try_cast("bigint")).alias("arrival_ts"))
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrival_ts"))


def socket_stream(spark: SparkSession, host: str, port: int, with_timestamp: bool = False) -> DataFrame:
    """Lines received on a TCP socket (``value``, and ``timestamp`` on request).

    The socket source keeps no replayable offsets; use it for demos only.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", str(with_timestamp).lower()).load())


# -- runners ----------------------------------------------------------------------
def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_per_batch(stream: DataFrame, fn, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Write ``fn(batch_df, batch_id)`` for each micro-batch to
    ``out_path/batch_id=<id>`` (replays overwrite their own part)."""
    def write(df: DataFrame, batch_id: int) -> None:
        fn(df, batch_id).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def run_append(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append rows to a Parquet folder; the file sink commits each batch once."""
    return _start(stream.writeStream.outputMode("append").format("parquet").option("path", out_path),
                  checkpoint, trigger)


def run_complete(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                 order_by: list | None = None):
    """Keep the whole result table up to date for :func:`latest_complete`.

    Batches write to two folders in turn, so the previous result stays readable
    while the next one replaces the one before it.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = df.orderBy(*order_by) if order_by else df
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_path}/turn={batch_id % 2}"))
    return _start(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def run_update(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Emit only the rows a batch changed, each batch under its id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return _start(stream.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def latest_complete(spark: SparkSession, out_path: str) -> DataFrame:
    """The most recent complete result written by :func:`run_complete`."""
    all_batches = spark.read.parquet(out_path)
    last = all_batches.agg(F.max("batch_id")).scalar()
    return all_batches.where(F.col("batch_id") == last).drop("batch_id", "turn")


def latest_per_key(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the last batch that emitted it (:func:`run_update` output)."""
    rows = spark.read.parquet(out_path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*value_cols), "batch_id").alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, "_last.*")


# -- transforms -------------------------------------------------------------------
def interval_word_counts(seconds: int, sep: str = " "):
    """``foreachBatch`` body: word counts per interval, restarting every batch."""
    def fn(df: DataFrame, batch_id: int) -> DataFrame:
        return words.interval_word_count(df, "arrival_ts", seconds, sep=sep)
    return fn


def parse_scores(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed scores, quarantined lines with reason); works on streams too."""
    return split_valid(parse_score_line(lines), SCORE_COLUMNS, ["arrival_ts", "line"])


def interval_score_sums(seconds: int = 2):
    """``foreachBatch`` body: sum of valid scores per interval."""
    def fn(df: DataFrame, batch_id: int) -> DataFrame:
        scores, _ = parse_scores(df)
        return (scores.groupBy(F.window("arrival_ts", f"{seconds} seconds").start.alias("batch_start"))
                .agg(F.sum("score").cast("bigint").alias("total")))
    return fn


def passing_scores(lines: DataFrame, cutoff: int = 60) -> DataFrame:
    """Valid scores of at least ``cutoff``; stateless, so append mode emits each once."""
    scores, _ = parse_scores(lines)
    return scores.where(F.col("score") >= cutoff).select("name", "course", "score", "year")


def running_course_stats(lines: DataFrame) -> DataFrame:
    """Running mean, count and sum of scores per course (update mode)."""
    scores, _ = parse_scores(lines)
    return scores.groupBy("course").agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n"),
                                        F.sum("score").cast("bigint").alias("total"))


RUNNING_WORD_COUNT_SQL = "SELECT word AS value, count(*) AS count FROM {view} GROUP BY word"


def running_word_count(spark: SparkSession, lines: DataFrame, view: str = "stream_words") -> DataFrame:
    """Cumulative word counts by SQL over a streaming view of the words."""
    words.explode_words(lines).createOrReplaceTempView(view)
    return spark.sql(RUNNING_WORD_COUNT_SQL.format(view=view))


def windowed_word_count(lines: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Counts per sliding window of the line timestamps; no window ever closes."""
    return words.sliding_word_count(lines, "arrival_ts", size, slide)


def closing_window_word_count(lines: DataFrame, delay: str, size: str = "20 seconds",
                              slide: str = "10 seconds") -> DataFrame:
    """Counts per sliding window, each emitted once after the watermark passes
    its end (append mode); state of closed windows is dropped.  ``delay`` is how far
    a line may lag behind the latest one; later lines no longer count."""
    return words.sliding_word_count(lines.withWatermark("arrival_ts", delay), "arrival_ts", size, slide)


def distinct_records(records: DataFrame) -> DataFrame:
    """Topic records with repeated reads of a position removed, however far apart
    they are; every position seen is kept as state."""
    return records.dropDuplicates(fraud.RECORD_KEY)
