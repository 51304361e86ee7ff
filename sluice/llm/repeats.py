"""Long passages that occur more than once in a corpus, found byte by byte.

Every string of ``length`` bytes is a *window*. To bring equal windows together without comparing all texts,
each window is filed under its *anchor*: the gram inside it with the smallest hash. Equal windows have equal anchors.
Neighbouring windows mostly share one, so a text falls into *segments* of windows with the same anchor, each
known by the hash of its anchor and the hash of its bytes.

1. A segment that occurs twice has only repeated windows, and none of its bytes need to move.
2. Different segments with the same anchor may share some windows. Their bytes are gathered in blocks. The suffixes of a block
   are sorted, and breadth-first backward extension on its Burrows-Wheeler transform finds the common prefixes of neighbouring
   suffixes by increasing length. It stops at ``length``: boundaries without a value by then lie between repeated windows.
3. An anchor with too many segments for one block (a passage in a large part of all texts) has its windows counted by
   128-bit hashes instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, extend_schema, record_batch, ship_library, store
from sluice.sources.tables import load_table

LENGTH, GRAM = 400, 128
STREAM = 1 << 18  # texts are worked on in streams of about this many bytes
BLOCK = 1 << 19  # bytes of segments whose suffixes are sorted together
LARGEST_GROUP = 3000  # segments with one anchor that still go to one block
_PLACE = (1 << 20) - 1  # low bits that hold a place in a stream


# -- segments -----------------------------------------------------------------------
@lru_cache
def _hash_tables(kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the 256 bytes, and the powers of an odd number and of its inverse modulo 2^64."""
    rng = np.random.default_rng(kind)
    base = int(rng.integers(1 << 62)) * 2 + 1
    powers = [np.cumprod(np.full(_PLACE + 1, number, np.uint64)) for number in (base, pow(base, -1, 1 << 64))]
    return rng.integers(1 << 63, size=256).astype(np.uint64), *powers


class RollingHash:
    """Hashes of any ranges of a stream, equal for equal bytes."""

    def __init__(self, data: np.ndarray, kind: int):
        values, powers, self.inverse = _hash_tables(kind)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        x = (self.sums[start + size] - self.sums[start]) * self.inverse[start]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))


def streams(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (number of the text, place in it, bytes). Pieces of a long text overlap, so that each window is in one piece."""
    group, total = [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, STREAM):
            group.append((number, at, text[at:at + STREAM + length - 1]))
            total += len(group[-1][2])
            if total >= STREAM:
                yield group
                group, total = [], 0
    if group:
        yield group


def segments(group: list[tuple[int, int, bytes]], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The segments of a stream: number of the text, first window, number of windows, hash of the anchor, hash of the bytes."""
    sizes = np.array([len(piece) for _, _, piece in group])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(piece for _, _, piece in group), np.uint8)
    first, second = RollingHash(data, 1), RollingHash(data, 2)
    places = np.arange(len(data) - gram + 1)
    grams = first.of(places, gram)
    least = (grams & np.uint64(~_PLACE & (1 << 64) - 1)) | places.astype(np.uint64)
    reach, width = 1, length - gram + 1  # the least of ``reach`` neighbours, doubled until it covers a window
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchors = (least & np.uint64(_PLACE)).astype(np.int64)
    inside = np.ones(len(anchors) + length, bool)
    for end in begins + sizes:
        inside[end - length + 1:end] = False  # windows that would reach into the next piece
    inside = inside[:len(anchors)]
    starts = inside.copy()
    starts[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    at = np.flatnonzero(starts)
    windows = np.bincount(np.cumsum(starts)[inside] - 1, minlength=len(at))
    piece = np.searchsorted(begins, at, side="right") - 1
    number, place = np.array([(n, a) for n, a, _ in group]).T
    content = second.of(at, windows + length - 1)
    return (number[piece], at - begins[piece] + place[piece], windows, grams[anchors[at]].view(np.int64), content.view(np.int64))


# -- repeated windows among few texts ------------------------------------------------------
def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling; only suffixes that still tie are sorted again.

    The last symbol of each text must occur only once, so that no comparison goes beyond it.
    """
    n = len(symbols)
    bits = int(symbols.max()).bit_length()
    width = 62 // bits
    key = np.zeros(n, np.int64)
    for step in range(width):
        key = key << bits | np.roll(symbols, -step)
    order, slots = np.argsort(key, kind="stable"), np.arange(n)
    key, rank = key[order], np.empty(n, np.int64)
    own = order
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~(new & np.concatenate([new[1:], [True]]))
        slots, own = slots[tied], own[tied]
        if not len(slots):
            return order
        key = rank[own] * n + rank[(own + width) % n]
        by = np.argsort(key, kind="stable")
        key, own = key[by], own[by]
        order[slots] = own
        width *= 2


def long_matches(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place i in ``order``, whether suffixes i - 1 and i share their first ``length`` symbols.

    An interval of suffixes starting with some string is extended to the left by each symbol before them. The end of the new
    interval is a boundary; the first time it is met, its common prefix is as long as the string was. Intervals are extended
    level by level, all of a level at once.
    """
    n = len(symbols)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    target = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    target[by_symbol] = np.arange(n)
    keys = before[by_symbol] * n + by_symbol
    following = np.full(n, n)  # next place with the same symbol before it
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    change = before[1:] != before[:-1]
    run, run_end = np.concatenate([[0], np.cumsum(change)]), np.append(np.flatnonzero(change), n - 1)
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        count = run[high - 1] - run[low] + 1
        owner = np.repeat(np.arange(len(low)), count)
        runs = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + run[low][owner]
        last = np.minimum(run_end[runs], high[owner] - 1)
        keep = following[last] >= high[owner]  # the symbol's last place in the interval
        owner, last = owner[keep], last[keep]
        end = target[last] + 1
        fresh = ~known[end]
        owner, last, end = owner[fresh], last[fresh], end[fresh]
        known[end] = True
        low, high = np.searchsorted(keys, before[last] * n + low[owner]), end
        if not len(low):
            break
    return ~known


def blocks(anchors: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows to sort together: all with the same anchor, and those of other anchors as long as they fit into ``BLOCK`` bytes."""
    order = np.argsort(anchors, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
    first, total = 0, 0
    for begin, size in zip(begins, np.add.reduceat(sizes[order], begins)):
        if total and total + size > BLOCK:
            yield order[first:begin]
            first, total = begin, 0
        total += size
    yield order[first:]


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a string of ``length`` bytes starts that also starts elsewhere in ``texts``."""
    sizes = np.array([len(text) + 1 for text in texts])
    begins = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    symbols[begins + sizes - 1] = np.arange(len(texts))  # each text ends with a symbol of its own
    order = suffix_order(symbols)
    match = long_matches(symbols, order, length)
    repeated = np.empty(len(symbols), bool)
    repeated[order] = match[:-1] | match[1:]
    return [np.flatnonzero(repeated[begin:begin + size]) for begin, size in zip(begins, sizes)]


# -- the corpus -------------------------------------------------------------------------
def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as texts take several times their size while they are worked on."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _segment_rows(length: int, gram: int):
    """Distinct segments of each text with their number and one place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for group in streams(byte_texts(batch.column(2)), length):
                number, at, windows, anchor, content = segments(group, length, gram)
                order = np.lexsort((at, content, anchor, number))
                same = [column[order] for column in (number, anchor, content)]
                first = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in same], axis=0)]))
                n, own = np.diff(np.append(first, len(order))), order[first]
                yield record_batch(a=pa.array(a[number[own]]), b=pa.array(b[number[own]]), anchor=pa.array(anchor[own]),
                                   content=pa.array(content[own]), n=pa.array(n), at=pa.array(at[own]), windows=pa.array(windows[own]))
    return run


def _cut_out(length: int):
    """Bytes of the wanted segments of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows = [(w["anchor"], w["content"], w["large"], text[w["at"]:w["at"] + w["windows"] + length - 1])
                    for text, wanted in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist()) for w in wanted]
            if rows:
                anchor, content, large, own = zip(*rows)
                yield record_batch(anchor=pa.array(anchor, pa.int64()), content=pa.array(content, pa.int64()), large=pa.array(large),
                                   bytes=pa.array(own, pa.binary()))
    return run


def _window_hashes(length: int):
    """One row per window of each segment, with two hashes of its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = STREAM // (2 * length) + 1  # a segment has at most twice ``length`` bytes
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                own = part.column(2).to_pylist()
                windows = np.array([len(text) - length + 1 for text in own])
                begins = np.cumsum([0, *map(len, own[:-1])])
                row = np.repeat(np.arange(len(own)), windows)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                data = np.frombuffer(b"".join(own), np.uint8)
                x, y = (RollingHash(data, kind).of(begins[row] + offset, length).view(np.int64) for kind in (3, 4))
                yield record_batch(anchor=part.column(0).take(pa.array(row)), content=part.column(1).take(pa.array(row)),
                                   offset=pa.array(offset.astype(np.int32)), x=pa.array(x), y=pa.array(y))
    return run


def _covered(text: bytes, known: dict, found: list[tuple], length: int) -> list[dict]:
    """Maximal ranges of bytes covered by repeated windows."""
    change = np.zeros(len(text) + 1, np.int64)
    for at, windows, anchor, content in found:
        if (anchor, content) in known:
            offsets = known[anchor, content]
            if offsets is None:
                change[at] += 1
                change[at + windows + length - 1] -= 1
            else:
                change[at + np.array(offsets)] += 1
                np.subtract.at(change, at + np.array(offsets) + length, 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0])))
    return [{"start": int(start), "end": int(end)} for start, end in zip(edges[::2], edges[1::2])]


def _mark(length: int, gram: int):
    """Replace the known segments of each text by the ranges that they cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            *rest, column, known = batch.columns
            own = [{(k["anchor"], k["content"]): k["offsets"] for k in ks or []} for ks in known.to_pylist()]
            texts = byte_texts(column)
            found: list[list] = [[] for _ in texts]
            for group in streams([text if ks else b"" for text, ks in zip(texts, own)], length):
                for number, *segment in zip(*(c.tolist() for c in segments(group, length, gram))):
                    found[number].append(segment)
            spans = [_covered(text, ks, fs, length) if ks else [] for text, ks, fs in zip(texts, own, found)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*rest, column, pa.array(spans, kind)], [*batch.schema.names[:-1], "repeats"])
    return run


def find_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH, gram: int = GRAM,
                 largest_group: int = LARGEST_GROUP, key: str = "doc_id") -> DataFrame:
    """Documents with ``repeats``: the ranges of UTF-8 bytes covered by strings of ``length`` bytes that start anywhere else too.

    Other documents and other places of the same one count alike, and matches never run from one document into the next.
    The ranges are maximal and in order; the first byte is 0. All other columns stay; an input column called ``repeats`` is
    replaced. Repeated rows are repeats of each other; null and short texts have none.
    """
    ship_library(documents.sparkSession)
    documents = documents.drop("repeats")
    names = ["_a", "_b"]  # together they identify a row, null and repeated keys included
    keyed = documents.withColumns({"_a": F.xxhash64(key, text), "_b": F.xxhash64(text, key)})
    segment = ["anchor", "content"]
    rows = store(keyed.where(F.octet_length(text) >= length).select(*names, text).mapInArrow(
        _segment_rows(length, gram), "_a long, _b long, anchor long, content long, n long, at long, windows long"), "segments")

    place = F.struct(*names, "at", "windows")
    distinct = rows.groupBy(*segment).agg(F.sum("n").alias("n"), F.min(place).alias("place"))
    groups = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds"), F.count_if(F.col("n") == 1).alias("_single"))
              .where("_kinds > 1 and _single > 0"))
    unclear = store(distinct.join(groups, "anchor").select(*segment, "place.*", (F.col("_kinds") > largest_group).alias("large")), "unclear")
    wanted = unclear.groupBy(*names).agg(F.collect_list(F.struct(*segment, "large", "at", "windows")).alias("_wanted"))
    cut = store(keyed.select(*names, text).join(wanted.hint("shuffle_hash"), names).select(text, "_wanted").mapInArrow(
        _cut_out(length), "anchor long, content long, large boolean, bytes binary"), "unclear-bytes")

    size = unclear.where("not large").agg(F.coalesce(F.sum(F.col("windows") + length), F.lit(0))).first()[0]

    def match(group: pa.Table) -> pa.Table:
        found = []
        for own in blocks(group["anchor"].to_numpy(), pc.binary_length(group["bytes"]).to_numpy()):
            block = group.take(pa.array(own))
            offsets = repeated_windows(block["bytes"].to_pylist(), length)
            held = pa.array([len(o) > 0 for o in offsets])
            found.append(pa.table({"anchor": block["anchor"], "content": block["content"],
                                   "offsets": pa.array(offsets, pa.list_(pa.int32()))}).filter(held))
        return pa.concat_tables(found)

    schema = "anchor long, content long, offsets array<int>"
    group = F.pmod(F.xxhash64("anchor"), F.lit(size // BLOCK + 1)).alias("_group")
    small = cut.where("not large").groupBy(group).applyInArrow(match, schema)
    hashes = cut.where("large").select(*segment, "bytes").mapInArrow(
        _window_hashes(length), "anchor long, content long, offset int, x long, y long")
    twice = hashes.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    large = hashes.join(twice, ["x", "y"], "left_semi").groupBy(*segment).agg(F.collect_list("offset").alias("offsets"))

    whole = distinct.where("n > 1").select(*segment, F.lit(None).cast("array<int>").alias("offsets"))
    single = distinct.where("n = 1").select(*segment)
    known = whole.unionByName(small.unionByName(large).join(single, segment, "left_semi"))
    found = (rows.join(known, segment).groupBy(*names)
             .agg(F.collect_list(F.struct(*segment, "offsets")).alias("_known")))
    rest = [c for c in documents.columns if c != text]
    marked = keyed.join(found.hint("shuffle_hash"), names, "left").select(*rest, text, "_known").mapInArrow(
        _mark(length, gram), extend_schema(documents.select(*rest, text).schema, "repeats array<struct<start: long, end: long>>"))
    return marked.select(*documents.columns, "repeats")


def without(text: bytes, ranges: list[dict]) -> bytes:
    """``text`` without the bytes of ``ranges``."""
    ends = [0, *(r["end"] for r in ranges)]
    return b"".join(text[end:start] for end, start in zip(ends, [*(r["start"] for r in ranges), len(text)]))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when all bytes in passages of 400 bytes that occur elsewhere too are removed."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, ranges = byte_texts(batch.column(1)), batch.column(2).to_pylist()
            rest = [without(text, own) for text, own in zip(texts, ranges)]
            yield record_batch(doc_id=batch.column(0), n_bytes=pa.array([len(text) for text in texts], pa.int64()),
                               n_removed=pa.array([len(text) - len(kept) for text, kept in zip(texts, rest)], pa.int64()),
                               n_spans=pa.array([len(own) for own in ranges], pa.int64()),
                               kept_sha256=pa.array([hashlib.sha256(kept).hexdigest() for kept in rest]))

    found = find_repeats(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
