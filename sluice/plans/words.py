"""Batch word jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import words
from sluice.session import run_dir
from sluice.sources.tables import load_table
from sluice.sources.text import write_text

# Words of a line in DuckDB, split like Java's String.split(sep).
def words_duckdb(sep: str = " ", where: str = "", keep: str = "") -> str:
    sep_re = "\\t" if sep == "\t" else " "
    lit = "chr(9)" if sep == "\t" else "' '"
    return f"""
SELECT {keep} unnest(CASE WHEN length(line) > 0 AND length(regexp_replace(line, '{sep_re}+$', '')) = 0
                    THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, '{sep_re}+$', ''), {lit}) END) AS word
FROM text_lines {where}
"""


WORD_COUNT_DUCKDB_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({words_duckdb()}) GROUP BY word
"""

RUNNING_WORD_COUNT_DUCKDB_SQL = f"""
SELECT word AS value, CAST(count(*) AS BIGINT) AS count FROM ({words_duckdb()}) GROUP BY word
"""

WORD_COUNT_TO_TEXT_DUCKDB_SQL = f"""
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value FROM ({words_duckdb()}) GROUP BY word
"""

EXPLODE_TOKENS_DUCKDB_SQL = words_duckdb(keep="arrival_ts, source,")


def interval_words_duckdb(seconds: int, sep: str = " ", where: str = "") -> str:
    return f"""
SELECT make_timestamp(CAST(floor(epoch_us(arrival_ts) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})
         AS batch_start, word, CAST(count(*) AS BIGINT) AS count
FROM ({words_duckdb(sep, where, keep="arrival_ts,")}) GROUP BY ALL
"""


BATCH_WORD_COUNT_DUCKDB_SQL = interval_words_duckdb(10)
FILE_STREAM_WORD_COUNT_DUCKDB_SQL = interval_words_duckdb(5, "\t", "WHERE source = 'file'")
CUSTOM_SOURCE_WORD_COUNT_DUCKDB_SQL = interval_words_duckdb(5, " ", "WHERE source = 'socket'")


def sliding_words_duckdb(size: int, slide: int) -> str:
    return f"""
WITH w AS ({words_duckdb(keep="arrival_ts,")}),
s AS (SELECT CAST(floor(epoch_us(arrival_ts) / {slide * 1_000_000}) AS BIGINT) AS k, word FROM w),
win AS (SELECT k - j AS start_k, word FROM s, range(0, {size // slide}) AS r(j))
SELECT make_timestamp(start_k * {slide * 1_000_000}) AS window_start,
       make_timestamp(start_k * {slide * 1_000_000} + {size * 1_000_000}) AS window_end,
       word, CAST(count(*) AS BIGINT) AS count
FROM win GROUP BY ALL
"""


WINDOWED_WORD_COUNT_DUCKDB_SQL = sliding_words_duckdb(10, 5)
SLIDING_WORD_COUNT_DUCKDB_SQL = sliding_words_duckdb(20, 10)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count(_lines(spark, data_dir))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.explode_words(_lines(spark, data_dir), keep=("arrival_ts", "source"))


def word_count_to_text(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write ``(word,count)`` lines as text part files to a new folder and
    return the written lines."""
    out_path = out_path or f"{run_dir(spark, 'word_counts')}/counts"
    write_text(words.count_lines_format(words.word_count(_lines(spark, data_dir))), out_path)
    return spark.read.text(out_path)


def approx_heavy_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    return words.heavy_words(_lines(spark, data_dir), support)
