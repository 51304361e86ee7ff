"""Q&A corpus statistics over answers (one row per answer)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import han_runs, utf16_length, word_terms


def distinct_answers(answers: DataFrame, *columns: str) -> DataFrame:
    """One row per answer with its id and ``columns``.  Repeats are identical copies, so
    whole rows are compared, which needs no sort."""
    return answers.select("answer_id", *columns).distinct()


def answers_per_question(answers: DataFrame, descending: bool = False) -> DataFrame:
    """Answers per question, least answered first (``descending`` flips it); ties by qid."""
    counts = answers.groupBy("qid").agg(F.count(F.lit(1)).alias("answers"))
    order = F.col("answers").desc() if descending else F.col("answers").asc()
    return counts.orderBy(order, F.col("qid").asc())


def tag_frequency(answers: DataFrame, runs: Column | None = None) -> DataFrame:
    """Occurrences of each Han run in ``answerer_tags``, most frequent first."""
    runs = han_runs(F.col("answerer_tags")) if runs is None else runs
    return (answers.select(F.explode(runs).alias("tag")).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col("tag").asc()))


def top_answers(answers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-liked answers; the later answer (larger id) wins a tie."""
    return (answers.orderBy(F.col("star").desc(), F.col("answer_id").desc()).limit(k)
            .select("answer_id", "qid", "star", "title", "topic"))


def top_terms(answers: DataFrame, k: int = 10, tokenizer=word_terms) -> DataFrame:
    """The ``k`` most frequent terms longer than one character in ``content``.

    ``tokenizer`` maps a text column to an array of terms; the default keeps
    runs of non-Han letters and digits and cuts Han runs into character pairs.
    """
    terms = answers.select(F.explode(tokenizer(F.col("content"))).alias("term"))
    return (terms.where(F.length("term") > 1).groupBy("term").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("term").asc()).limit(k))


def avg_title_length(answers: DataFrame) -> DataFrame:
    """Integer mean of title lengths in UTF-16 units over answers with a title."""
    titled = answers.where(F.col("title").isNotNull())
    return titled.agg(F.call_function("div", F.sum(utf16_length("title")), F.count(F.lit(1)))
                      .cast("bigint").alias("avg_len"))


def top_topics(answers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` topics with the most answers; ties by topic."""
    return (answers.where(F.col("topic").isNotNull()).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("topic").asc()).limit(k))


def topic_keywords(answers: DataFrame, k: int = 10, tokenizer=word_terms) -> DataFrame:
    """The ``k`` terms that most set each topic's answers apart: ``topic, term, occurrences, score, rank``.

    A term scores its occurrences in the topic times the logarithm of how few topics use it; a term found in
    every topic says nothing and is left out. Terms are counted per topic before they are compared across topics.
    """
    answers = answers.where(F.col("topic").isNotNull())
    terms = answers.select("topic", F.explode(tokenizer(F.col("content"))).alias("term")).where(F.length("term") > 1)
    counts = terms.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    topics = answers.agg(F.count_distinct("topic")).scalar()
    rarity = counts.withColumn("_holding", F.count(F.lit(1)).over(Window.partitionBy("term"))).withColumn("_topics", topics)
    score = F.round(F.col("occurrences") * F.log(F.col("_topics") / F.col("_holding")), 6)
    best = Window.partitionBy("topic").orderBy(F.col("score").desc(), "term")
    return (rarity.where(F.col("_holding") < F.col("_topics")).withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("topic", "term", "occurrences", "score", "rank"))
