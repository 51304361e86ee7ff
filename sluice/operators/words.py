"""Word counts over lines of text, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import split_fields


def explode_words(lines: DataFrame, line: str = "line", sep: str = " ",
                  keep: tuple[str, ...] = (), name: str = "word") -> DataFrame:
    """One row per word of each line, carrying the ``keep`` columns.

    Words follow Java's ``split``: trailing separators dropped, adjacent ones
    give the empty word, a line of separators gives none, an empty line one.
    """
    return lines.select(*keep, F.explode(split_fields(F.col(line), sep)).alias(name))


def word_count(lines: DataFrame, line: str = "line", sep: str = " ", name: str = "word") -> DataFrame:
    """Occurrences per distinct word (map-side combined, so hot words are cheap)."""
    return (explode_words(lines, line, sep, name=name).groupBy(name)
            .agg(F.count(F.lit(1)).alias("count")))


def count_lines_format(counts: DataFrame, name: str = "word") -> DataFrame:
    """``(word,count)`` text lines."""
    return counts.select(F.concat(F.lit("("), F.col(name), F.lit(","), F.col("count").cast("string"),
                                  F.lit(")")).alias("value"))


def interval_word_count(lines: DataFrame, ts: str, seconds: int, line: str = "line",
                        sep: str = " ") -> DataFrame:
    """Word counts per epoch-aligned interval of ``ts``: ``batch_start, word, count``."""
    start = F.window(F.col(ts), f"{seconds} seconds").start
    return (lines.select(start.alias("batch_start"), F.explode(split_fields(F.col(line), sep)).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def sliding_word_count(lines: DataFrame, ts: str, size: str, slide: str, line: str = "line",
                       sep: str = " ") -> DataFrame:
    """Counts per sliding window of ``ts``: ``window_start, window_end, word, count``."""
    words = lines.select(ts, F.explode(split_fields(F.col(line), sep)).alias("word"))
    return (words.groupBy(F.window(ts, size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def heavy_words(lines: DataFrame, support: float = 0.001, line: str = "line", sep: str = " ") -> DataFrame:
    """Words with at least ``support`` of all word occurrences, with their counts.

    Counts are combined map-side, so each task ships at most one partial count
    per distinct word it saw; the total number of words is a scalar subquery
    evaluated once, not a join.
    """
    counts = word_count(lines, line, sep)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= total * F.lit(support))
            .select("word", F.col("count").alias("est_count")))
