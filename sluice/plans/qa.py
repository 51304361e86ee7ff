"""Q&A corpus jobs over ``qa_answers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import qa
from sluice.sources.tables import load_table

ANSWERS_DUCKDB_CTE = "a AS (SELECT DISTINCT ON (answer_id) * FROM qa_answers)"

ANSWERS_PER_QUESTION_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """
SELECT qid, CAST(count(*) AS BIGINT) AS answers FROM a GROUP BY qid ORDER BY answers, qid
"""

TAG_FREQUENCY_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """,
t AS (SELECT unnest(regexp_extract_all(answerer_tags, '[\\x{4E00}-\\x{9FA5}]+')) AS tag FROM a)
SELECT tag, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY tag ORDER BY count DESC, tag
"""

TOP_ANSWERS_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """
SELECT answer_id, qid, star, title, topic FROM a ORDER BY star DESC, answer_id DESC LIMIT 10
"""

TOP_TERMS_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """,
latin AS (SELECT unnest(regexp_extract_all(regexp_replace(content, '[\\x{4E00}-\\x{9FA5}]', ' ', 'g'),
                                          '[\\p{L}\\p{Nd}]+')) AS term FROM a),
runs AS (SELECT unnest(regexp_extract_all(content, '[\\x{4E00}-\\x{9FA5}]+')) AS r FROM a),
pairs AS (SELECT substr(r, i, 2) AS term FROM runs, range(1, length(r)) AS g(i)),
terms AS (SELECT term FROM latin UNION ALL SELECT term FROM pairs)
SELECT term, CAST(count(*) AS BIGINT) AS count FROM terms WHERE length(term) > 1
GROUP BY term ORDER BY count DESC, term LIMIT 10
"""

AVG_TITLE_LENGTH_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """
SELECT CAST(sum(length(title) + length(regexp_replace(title, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))
            // count(*) AS BIGINT) AS avg_len
FROM a WHERE title IS NOT NULL
"""

TOP_TOPICS_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """
SELECT topic, CAST(count(*) AS BIGINT) AS count FROM a WHERE topic IS NOT NULL
GROUP BY topic ORDER BY count DESC, topic LIMIT 10
"""

TOPIC_KEYWORDS_DUCKDB_SQL = "WITH " + ANSWERS_DUCKDB_CTE + """,
latin AS (SELECT topic, unnest(regexp_extract_all(regexp_replace(content, '[\\x{4E00}-\\x{9FA5}]', ' ', 'g'),
                                                 '[\\p{L}\\p{Nd}]+')) AS term FROM a),
runs AS (SELECT topic, unnest(regexp_extract_all(content, '[\\x{4E00}-\\x{9FA5}]+')) AS r FROM a),
pairs AS (SELECT topic, substr(r, i, 2) AS term FROM runs, range(1, length(r)) AS g(i)),
terms AS (SELECT topic, term FROM latin UNION ALL SELECT topic, term FROM pairs),
c AS (SELECT topic, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS holding FROM terms
      WHERE topic IS NOT NULL AND length(term) > 1 GROUP BY topic, term),
s AS (SELECT topic, term, n, holding, (SELECT count(DISTINCT topic) FROM a) AS topics FROM c),
r AS (SELECT topic, term, n, round(n * ln(topics / holding), 6) AS score FROM s WHERE holding < topics),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, term) AS rank FROM r)
SELECT topic, term, CAST(n AS BIGINT) AS occurrences, score, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
"""


def _answers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return qa.distinct_answers(load_table(spark, data_dir, "qa_answers"), *columns)


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.answers_per_question(_answers(spark, data_dir, "qid"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.tag_frequency(_answers(spark, data_dir, "answerer_tags"))


def top_answers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return qa.top_answers(_answers(spark, data_dir, "qid", "star", "title", "topic"), k)


def top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return qa.top_terms(_answers(spark, data_dir, "content"), k)


def avg_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.avg_title_length(_answers(spark, data_dir, "title"))


def top_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return qa.top_topics(_answers(spark, data_dir, "topic"), k)


def qa_corpus_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The corpus report as one table ``section, item, value``: hot questions,
    hot tags, most-liked answers, frequent terms, mean title length and topics."""
    def s(name):
        return F.lit(name).alias("section")
    parts = [
        answers_per_question(spark, data_dir).limit(k).select(s("hot_questions"), F.col("qid").cast("string").alias("item"),
                                                         F.col("answers").alias("value")),
        tag_frequency(spark, data_dir).limit(k).select(s("hot_tags"), F.col("tag").alias("item"), F.col("count").alias("value")),
        top_answers(spark, data_dir, k).select(s("top_answers"), F.col("answer_id").cast("string").alias("item"),
                                          F.col("star").cast("bigint").alias("value")),
        top_terms(spark, data_dir, k).select(s("top_terms"), F.col("term").alias("item"), F.col("count").alias("value")),
        avg_title_length(spark, data_dir).select(s("avg_title_length"), F.lit(None).cast("string").alias("item"),
                                            F.col("avg_len").alias("value")),
        top_topics(spark, data_dir, k).select(s("top_topics"), F.col("topic").alias("item"), F.col("count").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return qa.topic_keywords(_answers(spark, data_dir, "topic", "content"), k)
