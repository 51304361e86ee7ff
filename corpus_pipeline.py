"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the data
folder, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.contamination import remove_contaminated
from sluice.llm.credentials import mask_secrets
from sluice.llm.frames import store
from sluice.llm.language import keep_identified, learn_languages
from sluice.llm.packing import pack_texts
from sluice.llm.simhash import keep_one_of_each
from sluice.sources.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language the corpus is labelled with."""
    return keep_identified(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    return remove_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by placeholders; ``n_chars`` follows the new texts."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next one reads it."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
