"""Exact top-k search by inner product, term at a time.

The components of a vector are its terms. Inside a block of vectors each term has a
list of postings: the rows where it is not zero, with their weights. A block of queries
scatters its weights over these postings into dense arrays of scores, one term after
the other, and keeps the best rows of the block; the blocks' best are merged at last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import record_batch, ship_library, store
from sluice.sources.tables import load_table

SCALE = 1024


def quantized(vector: Column) -> Column:
    """Each component x as the integer floor(1024 x), or null if the vector is null or has a null or non-finite one."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * SCALE)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes, values = np.diff(rows.offsets.to_numpy()), rows.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def score_block(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of every query against every row, accumulated term by term."""
    terms = min(queries.shape[1], rows.shape[1])
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(terms, 1)
    kind = np.int32 if largest < 2 ** 31 else np.int64  # half the memory to move, where the sums fit
    queries, postings = queries.astype(kind), np.ascontiguousarray(rows.T.astype(kind))
    scores = np.zeros((len(queries), len(rows)), kind)
    for term in range(terms):
        weights = postings[term]
        held = np.flatnonzero(weights)
        asking = np.flatnonzero(queries[:, term])
        if 2 * len(held) > len(weights):
            for query in asking:
                scores[query] += queries[query, term] * weights
        else:
            for query in asking:
                scores[query, held] += queries[query, term] * weights[held]
    return scores


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and score of the ``k`` best rows of the block for each query, ties to the smaller id.

    ``ids`` must be ascending; a row never answers a query with its own id.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), 32):
        own = query_ids[at:at + 32]
        for scores, query in zip(score_block(queries[at:at + 32], rows), own):
            others = np.flatnonzero(ids != query)
            values = scores[others]
            if len(values) > k:
                least = np.partition(values, len(values) - k)[len(values) - k]
                others, values = others[values >= least], values[values >= least]
            order = np.argsort(-values, kind="stable")[:k]
            found.append((np.full(len(order), query), ids[others[order]], values[order].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          rows_per_block: int = 16384, queries_per_block: int = 2048) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row for which ``is_query`` holds, by exhaustive search.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Rows with a null id or an unusable vector take no
    part. Of rows that share an id one counts, the one whose vector sorts first. Every block of queries meets
    every block of rows in one task of bounded size.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).cast("long").alias("id"), quantized(F.col(vector)).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null and vector is not null")
    usable = store(usable, "vectors")
    size = usable.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = -(-size["rows"] // rows_per_block) or 1, -(-size["queries"] // queries_per_block) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = usable.select("id", "vector", block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    queries = usable.where("asks").select("id", "vector", block(query_blocks).alias("q"), every(row_blocks).alias("r"))

    def distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, matrix = table["id"].to_numpy(), _matrix(table["vector"])
        order = np.lexsort([*matrix.T[::-1], ids])
        ids, first = np.unique(ids[order], return_index=True)
        return ids, matrix[order[first]]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query, row, score = best_of_block(*distinct(asked), *distinct(held), k)
        return pa.Table.from_batches([record_batch(query_id=pa.array(query), vec_id=pa.array(row), score=pa.array(score))])

    ship_library(spark)
    best = (queries.groupBy("q", "r").cogroup(rows.groupBy("q", "r"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each hundredth one, among all others."""
    return top_k(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
