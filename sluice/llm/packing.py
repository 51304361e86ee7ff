"""Best-fit packing of documents into training sequences of a fixed length.

Only how many pieces there are of each length matters for the packing, and a
sequence has few possible lengths. So the plan is made from that short
histogram: whole groups of equal sequences at a time, first those that one, two or
three further pieces fill exactly (looked up by the length that is missing),
then best fit for the rest. Pieces then find their places in parallel by their
rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import extend_schema, map_batches, record_batch, ship_library, store, texts
from sluice.llm.wordpieces import END, encoder, tokenizer_file
from sluice.sources.tables import load_table

SEQUENCE = 2048


def _pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths that sum to ``gap``, the longer one as long as possible."""
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = (left[longer] > 0) & (left[gap - longer] > (longer * 2 == gap))
    return (int(longer[fits.argmax()]), int(gap - longer[fits.argmax()])) if fits.any() else None


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to exactly ``gap``."""
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for first in np.flatnonzero(left[:gap])[::-1].tolist():
        if first * 3 < gap:
            return None
        left[first] -= 1
        rest = _pair(left, gap - first) if first < gap else None
        left[first] += 1
        if rest:
            return (first, *rest)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in them, how many such sequences); ``counts[n]`` pieces have length ``n``.

    Every step uses up the pieces of some length or all but a few of them, so there are far
    fewer kinds of sequences than sequences.
    """
    left, plan = counts.copy(), []

    def use(parts: tuple[int, ...]) -> None:
        times = min(int(left[part]) // n for part, n in Counter(parts).items())
        for part in parts:
            left[part] -= times
        plan.append((parts, times))

    if left[capacity]:
        use((capacity,))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            others = _complement(left, capacity - longest)
            left[longest] += 1
            if others is None:
                break
            use((longest, *others))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            parts, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap and (fitting := np.flatnonzero(left[1:gap + 1])).size:
                parts.append(int(fitting[-1]) + 1)
                left[parts[-1]] -= 1
                gap -= parts[-1]
            for part in parts:
                left[part] += 1
            use(tuple(parts))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, sequence, offset, pieces of that length in a sequence), ordered for lookup."""
    rows, used, sequence = [], Counter(), 0
    for parts, times in plan:
        offset = 0
        for length, n in sorted(Counter(parts).items(), reverse=True):
            rows.append((length, used[length], sequence, offset, n))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, so that no sequence exceeds ``capacity``.

    Lengths must be between 1 and ``capacity``. Offsets leave no gap from 0; equal pieces are told
    apart by their stored order only. The result has all columns of ``pieces``; those called like the two new ones are replaced.
    """
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    sliced = pieces.select(F.struct(*names).alias("piece"), F.col(length).cast("long").alias("length"),
                           F.spark_partition_id().alias("slice"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task."""
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.repeat(starts - seen[values], counts)
            seen[values] += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks)], [*batch.schema.names, "rank"])

    ship_library(pieces.sparkSession)
    ranked = sliced.mapInArrow(number, extend_schema(sliced.schema, "rank long"))
    ranked = store(ranked, "pieces")
    in_slices = ranked.groupBy("length", "slice").count()
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = in_slices.select("length", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    counts = np.zeros(capacity + 1, np.int64)
    for row in ranked.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = shared.value
        lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy() + batch["before"].to_numpy()
        shift = int(ranks.max()) + 2
        keys = table[:, 0] * shift + np.minimum(table[:, 1], shift - 1)
        _, first, sequence, offset, n = table[np.searchsorted(keys, lengths * shift + ranks, side="right") - 1].T
        return record_batch(piece=batch["piece"], sequence_id=pa.array(sequence + (ranks - first) // n),
                            offset=pa.array(offset + (ranks - first) % n * lengths))

    placed = ranked.join(before, ["length", "slice"]).select("piece", "length", "rank", "before")
    schema = extend_schema(placed.select("piece").schema, "sequence_id long, offset long")
    return map_batches(placed, place, schema).select(
        *[F.col("piece")[name].alias(name) for name in names], "sequence_id", "offset")


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Whole texts as token ids closed by id 0, cut only where longer than ``capacity``.

    One row per piece: the key, ``piece`` (from 0), ``start`` (ids of the text before it), ``length`` and
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit numbers. A null text is empty.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, piece, length, crc = [], [], [], []
        for row, ids in enumerate(encoder(tokenizer).encode(texts(batch["text"]))):
            ids += END
            for n, at in enumerate(range(0, len(ids), capacity * 4)):
                part = ids[at:at + capacity * 4]
                rows.append(row)
                piece.append(n)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
        number = pa.array(piece, pa.int32())
        return record_batch(key=batch["key"].take(pa.array(rows)), piece=number,
                            start=pa.array(np.array(piece, np.int64) * capacity),
                            length=pa.array(length, pa.int64()), ids_crc32=pa.array(crc, pa.int64()))

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = extend_schema(rows.select("key").schema, "piece int, start long, length long, ids_crc32 long")
    return map_batches(rows, cut, schema).withColumnRenamed("key", key)


def pack_texts(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenize ``documents`` and pack them: the columns of ``token_pieces`` and ``pack``."""
    return pack(token_pieces(documents, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document placed in training sequences of at most 2048 tokens."""
    return pack_texts(load_table(spark, data_dir, "documents").select("doc_id", "text"))
