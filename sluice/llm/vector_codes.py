"""Short codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

Components become whole numbers, so codes, errors and codebooks are exact and do not depend on how the rows are
spread. The nearest entry is found by equal-average search: the entries are sorted by the sum of their components
and tried outwards from the part's own sum. By the Cauchy-Schwarz inequality the squared gap between the sums, over the number of
components, is never more than the squared distance, so the search stops when it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import extend_schema, record_batch, ship_library, store
from sluice.sources.tables import load_table

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
LARGEST = 65536  # with greater components the squared errors might not fit 64 bits


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for each row of ``parts``, ties to the lower one, and its squared distance."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, entries, own = book.sum(axis=1)[order], book[order], parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(book))
    sides = {1: np.arange(len(parts)), -1: np.arange(len(parts))}  # rows still searching upwards and downwards
    for step in range(len(book)):
        for side, rows in sides.items():
            place = start[rows] + step if side > 0 else start[rows] - 1 - step
            inside = (place >= 0) & (place < len(book))
            rows, place = rows[inside], place[inside]
            gap = sums[place] - own[rows]
            near = -(gap * gap // -parts.shape[1]) <= best[rows]  # rounded up, which compares like the exact quotient
            sides[side], rows, place = rows[near], rows[near], place[near]
            difference = parts[rows] - entries[place]
            distance = (difference * difference).sum(axis=1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (order[place] < index[rows]))
            best[rows[nearer]], index[rows[nearer]] = distance[nearer], order[place[nearer]]
        if not any(map(len, sides.values())):
            break
    return index, best


def whole_numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their components x as floor(256 x)."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), width), False)
    values = column.filter(usable).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    with np.errstate(invalid="ignore"):
        finite = (np.abs(values) <= LARGEST).all(axis=1)  # null components are NaN here
    usable = usable.to_numpy(zero_copy_only=False).astype(bool)
    usable[usable] = finite
    return usable, np.floor(values[finite] * SCALE).astype(np.int64)


def first_books(vectors: DataFrame, key: str, vector: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the usable vectors with the smallest keys, as an array of part, entry and component.

    Vectors must have a multiple of ``parts`` components, and as many as the first one; others are not usable.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = vectors.select(F.col(key).alias("key"), numbers.alias("vector")).where(
        (F.size("vector") > 0) & (F.size("vector") % parts == 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)))
    first = [F.col("key").asc_nulls_last(), F.col("vector")]
    width = usable.orderBy(*first).select(F.size("vector")).first()
    if width is None:
        return np.zeros((parts, 0, 0), np.int64)
    rows = usable.where(F.size("vector") == width[0]).orderBy(*first).limit(entries).collect()
    whole = np.floor(np.array([row.vector for row in rows]) * SCALE).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(rows), parts, -1).transpose(1, 0, 2))


def improve_books(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Books whose entries are the rounded-down means of the parts nearest to them; unused entries stay.

    Each task adds up what it reads; only sums per entry, whose number is fixed, are shuffled and collected.
    """
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            _, whole = whole_numbers(batch.column(0), parts * size)
            for part, own in enumerate(whole.reshape(-1, parts, size).transpose(1, 0, 2)):
                index, _ = nearest_entries(own, books[part])
                np.add.at(sums[part], index, own)
                counts[part] += np.bincount(index, minlength=entries)
        part, entry = np.nonzero(counts)
        yield record_batch(part=pa.array(part), entry=pa.array(entry), n=pa.array(counts[part, entry]),
                           sums=pa.array(list(sums[part, entry]), pa.list_(pa.int64())))

    totals = (vectors.select(vector).mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
              .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size)]))
    improved = books.copy()
    for part, entry, n, *sums in totals.collect():
        improved[part, entry] = np.array(sums) // n
    return improved


def encode(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """The usable rows with their other columns, ``code`` (two hex digits per part) and ``error``, the squared distance.

    Input columns called ``code`` or ``error`` are replaced.
    """
    parts, _, size = books.shape
    kept = vectors.drop(vector, "code", "error")
    names = [*kept.columns, "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = whole_numbers(batch.column(batch.num_columns - 1), parts * size)
            codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
            for part, own in enumerate(whole.reshape(-1, parts, size).transpose(1, 0, 2)):
                codes[:, part], distance = nearest_entries(own, books[part])
                error += distance
            rest = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns[:-1], pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)],
                names)

    return vectors.select(*kept.columns, vector).mapInArrow(run, extend_schema(kept.schema, "code string, error long"))


def learn_books(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of at most 256 ``entries`` for each part position, learned from all rows."""
    ship_library(vectors.sparkSession)
    books = first_books(vectors, key, vector, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = improve_books(vectors, vector, books)
    return books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors.

    ``label_error`` adds up the errors of all rows with the same label, null being one. Vectors that are null, or hold a null,
    non-finite or huge component, are left out. Repeated rows count each time; rows without an id come last when the first
    entries are chosen. ``codebooks_sha256`` identifies the books.
    """
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = learn_books(vectors)
    if not books.size:
        return vectors.limit(0).selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = store(encode(vectors, "embedding", books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
