"""Near-duplicate detection with SimHash fingerprints.

Texts with equal fingerprints form a class. To find classes that differ in few bits,
the 64 bits are divided into partitions of correlated bits, and the allowed
difference is shared out among them: if two fingerprints differ in at most ``d``
bits and partition ``i`` is given ``u_i`` shares with a sum of ``d + 1``, some partition
differs in fewer than ``u_i`` bits. Dynamic programming shares them out where
the expected number of candidates is lowest. Fingerprints that agree in a
partition up to its threshold meet in a bucket and are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, map_batches, put_back, record_batch, set_apart, ship_library, store
from sluice.sources.tables import load_table

WORDS = 4
DISTANCE = 4
SEED = 42
# Relative costs of one more row in the shuffle and of one comparison inside a bucket.
_ROW_COST, _PAIR_COST = 1.0, 0.02
_SMALL_BUCKET = 64


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of the lower-cased text's shingles of ``words`` words, as a signed number.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    split = text.lower().split()
    if not split:
        return 0
    joined, ends = b" ".join(split), np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(words, len(split)) - 1:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(documents: DataFrame, text: str = "text", words: int = WORDS) -> DataFrame:
    """Add the column ``fingerprint`` to all rows; a null text has no words."""
    ship_library(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprints(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint(own, words) for own in byte_texts(batch)], pa.int64())

    return documents.withColumn("fingerprint", fingerprints.asNondeterministic()(F.col(text)))


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together."""

    def together(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        return record_batch(place=pa.array(np.arange(4096)), n=pa.array((bits.T @ bits).astype(np.int64).ravel()))

    counts = map_batches(fingerprints.select("fingerprint"), together, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    both = np.zeros(4096)
    for row in counts.collect():  # 64 x 64 numbers
        both[row["place"]] = row["n"]
    return fingerprints.count(), both.reshape(64, 64)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of nearly equal size, each grown from the bits most correlated with it."""
    share = both.diagonal() / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(64)), []
    for size in [len(own) for own in np.array_split(np.arange(64), parts)]:
        group = [min(left, key=lambda bit: (-related[bit, sorted(left)].sum(), bit))]
        left.remove(group[0])
        while len(group) < size:
            group.append(min(left, key=lambda bit: (-related[bit, group].sum(), bit)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _rows(width: int, shares: int) -> int:
    """Buckets that a fingerprint enters for a partition: by value, by value without one bit, or by all
    values at most one bit away."""
    return (0, 1, width, width + 1)[shares]


def plan_partitions(both: np.ndarray, total: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions as (bits, shares), with ``distance + 1`` shares in all, at the lowest expected cost."""
    agree = 1 - 2 * (both.diagonal() / total) * (1 - both.diagonal() / total)
    best, plan = np.inf, []
    for parts in range(-(-(distance + 1) // 3), distance + 2):
        groups = group_bits(both, total, parts)
        # reach[n]: lowest cost, and the shares, of the partitions so far if they have n shares together
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            differ = np.array([1.0])  # probability that a pair differs in 0, 1, ... bits of this partition
            for bit in bits:
                differ = np.convolve(differ, [agree[bit], 1 - agree[bit]])
            longer: dict[int, tuple[float, list[int]]] = {}
            for n, (cost, shares) in reach.items():
                for own in range(min(3, distance + 1 - n) + 1):
                    pairs = total * total / 2 * differ[:own].sum()
                    new = cost + _ROW_COST * total * _rows(len(bits), own) + _PAIR_COST * pairs
                    if new < longer.get(n + own, (np.inf,))[0]:
                        longer[n + own] = (new, [*shares, own])
            reach = longer
        if distance + 1 in reach and reach[distance + 1][0] < best:
            best, shares = reach[distance + 1]
            plan = [(bits, own) for bits, own in zip(groups, shares) if own]
    return plan


def _signatures(values: np.ndarray, plan: list[tuple[list[int], int]]) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket (number, value) of each fingerprint, for every way in which the plan lets them meet."""
    number = 0
    for bits, shares in plan:
        mask = np.bitwise_or.reduce(np.uint64(1) << np.array(bits, np.uint64))
        flips = [np.uint64(1) << np.uint64(bit) for bit in bits]
        if shares == 1:
            yield number, values & mask
        elif shares == 2:
            for i, flip in enumerate(flips):
                yield number + i, values & mask & ~flip
        else:  # two values that differ in two bits are both one bit away from a third
            yield number, values & mask
            for flip in flips:
                yield number, (values & mask) ^ flip
        number += len(bits)


def _link(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join everything in a bucket that chains of near fingerprints connect, one fewer than its members."""
    links, left = [], values
    while left.size:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= distance
            if near.any():
                queue.extend(left[near])
                links += [(here, other) for other in left[near]]
                left = left[~near]
    return links


def _compare(number: np.ndarray, value: np.ndarray, fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """Links between near fingerprints of each bucket; the rows are ordered by bucket."""
    first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (value[1:] != value[:-1])]))
    sizes = np.diff(np.append(first, len(number)))
    links = [np.array(_link(np.unique(fingerprints[at:at + n]), distance), np.uint64).reshape(-1, 2)
             for at, n in zip(first[sizes > _SMALL_BUCKET], sizes[sizes > _SMALL_BUCKET])]
    after = np.repeat(np.where(sizes > _SMALL_BUCKET, 0, first + sizes), sizes)  # where a small bucket ends
    at = np.arange(len(number))
    for step in range(1, _SMALL_BUCKET):
        at = at[at + step < after[at]]
        if not at.size:
            break
        one, other = fingerprints[at], fingerprints[at + step]
        near = (np.bitwise_count(one ^ other) <= distance) & (one != other)
        links.append(np.stack([one[near], other[near]], axis=1))
    return np.concatenate([np.zeros((0, 2), np.uint64), *links])


def near_links(fingerprints: DataFrame, plan: list[tuple[list[int], int]], distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprints``, enough to connect all that differ in at most ``distance`` bits."""

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        numbers, parts = zip(*_signatures(values, plan))
        return record_batch(number=pa.array(np.repeat(np.array(numbers, np.int32), len(values))),
                            value=pa.array(np.concatenate(parts).view(np.int64)),
                            fingerprint=pa.array(np.tile(values, len(parts)).view(np.int64)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)]

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            found = _compare(columns[0], columns[1], columns[2].view(np.uint64), distance).view(np.int64)
            return record_batch(a=pa.array(found.min(axis=1)), b=pa.array(found.max(axis=1)))

        for batch in batches:
            columns = [np.concatenate([old, new.to_numpy()]) for old, new in zip(kept, batch.columns)]
            # The last bucket may go on in the next batch.
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            split = int(last[-1]) + 1 if last.size else 0
            kept = [column[split:] for column in columns]
            if split:
                yield links([column[:split] for column in columns])
        if len(kept[0]):
            yield links(kept)

    buckets = map_batches(fingerprints.select("fingerprint"), spread, "number int, value long, fingerprint long")
    return (buckets.repartition("number", "value").sortWithinPartitions("number", "value")
            .mapInArrow(compare, "a long, b long").distinct())


def connect(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (``a`` < ``b``) as ``node`` and ``component``, its smallest node.

    In turn, every node's larger neighbours and its smaller ones are linked to the smallest
    node around, until only stars are left; each round is stored.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = store(links.select("a", "b"), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(low, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
        links = store(small.union(low.select("least", "b")).distinct(), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def near_duplicate_groups(rows: DataFrame, key: str, distance: int = DISTANCE) -> DataFrame:
    """Add ``component_id`` to stored ``rows`` with a ``fingerprint``: the smallest ``key`` among all rows that chains
    of fingerprints at most ``distance`` bits apart connect. Null keys are ignored unless a group has no other."""
    classes = store(rows.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    total, both = bit_statistics(classes)
    if not total:
        return rows.withColumn("component_id", F.col(key))
    groups = connect(near_links(classes, plan_partitions(both, total, distance), distance))
    linked = store(groups.join(classes, groups["node"] == classes["fingerprint"]).select("component", "fingerprint", "first"), "linked")
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = linked.join(firsts, "component").select("fingerprint", "component_id")
    ids = classes.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(ids, "fingerprint")


def keep_one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                     distance: int = DISTANCE) -> DataFrame:
    """One row of every group of near duplicates, the one with the smallest ``key`` (nulls last), with all its columns."""
    own = set_apart(documents, text)
    rows = store(add_fingerprints(own, "text", words).withColumn("_row", F.monotonically_increasing_id()), "simhash")
    value = F.col("_own")[key]
    order = F.struct(value.isNull().alias("empty"), value.alias("key"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(rows.select("fingerprint", order.alias("order")), "order", distance)
    kept = groups.where(F.col("order") == F.col("component_id")).select(F.col("order.row").alias("_row"))
    return put_back(rows.join(kept, "_row", "left_semi"), documents.columns, text)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document: fingerprints of 4-word shingles linked at 4 bits or fewer.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id in the group.
    """
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = store(add_fingerprints(documents).select("doc_id", "fingerprint"), "simhash")
    return near_duplicate_groups(rows, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
