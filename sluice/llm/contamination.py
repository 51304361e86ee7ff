"""Finding and removing benchmark passages in training documents.

The benchmark is cut into windows of consecutive words. Each document is scanned
once for places where as many words in a row as a window has all occur in the
benchmark; only those places are looked up in the broadcast set of windows.
Windows are compared word by word, so there are no false hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, map_batches, put_back, record_batch, set_apart, ship_library, store
from sluice.sources.tables import load_table

WINDOW = 13
# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


@dataclass
class WindowIndex:
    """Numbers of the benchmark's words, and the items of each window of word numbers, by window length."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    windows: dict[int, dict[bytes, set[str]]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, window: bytes, items: list[str]) -> None:
        split = window.split()
        key = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in split], np.int32)
        self.windows[len(split)].setdefault(key.tobytes(), set()).update(items)

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, places of the words inside any window, and the items whose windows occur."""
        split, items = words(text), set()
        ids = np.fromiter((self.numbers.get(word, 0) for word in split), np.int32, len(split))
        known, hit = np.concatenate([[0], np.cumsum(ids > 0)]), np.zeros(len(split), bool)
        for length, windows in self.windows.items():
            if length > len(split):
                continue
            for at in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                found = windows.get(ids[at:at + length].tobytes())
                if found is not None:
                    hit[at:at + length] = True
                    items |= found
        return len(split), np.flatnonzero(hit), items


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW, text: str = "text", key: str = "item_id") -> DataFrame:
    """Distinct windows of ``size`` words with the ids of their items; an item with fewer words is one window.

    Items without words have none. A null id adds its windows but names no item.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, items = [], []
        for item, own in zip(batch["item"].to_pylist(), map(words, byte_texts(batch["text"]))):
            new = {b" ".join(own[at:at + size]) for at in range(max(1, len(own) - size + 1))} - {b""}
            windows += new
            items += [item] * len(new)
        return record_batch(window=pa.array(windows, pa.binary()), item=pa.array(items, pa.string()))

    rows = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return (map_batches(rows, cut, "window binary, item string")
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def _hits(spark: SparkSession, index: WindowIndex, text: Column) -> Column:
    ship_library(spark)
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<n_words long, places array<int>, items array<string>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.scan(own) for own in byte_texts(batch)]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array([places for _, places, _ in found], pa.list_(pa.int32())),
                 pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string()))],
                ["n_words", "places", "items"])

    return scan.asNondeterministic()(text)  # costly: never evaluate it twice for one row


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", size: int = WINDOW,
                       broadcast_windows: int = 300_000) -> DataFrame:
    """Add a column ``hits`` to all rows: ``n_words``, ``places`` (numbers, from 0, of the words inside a benchmark
    window) and ``items`` (ids of the items concerned). A null text has no words.

    At most about ``broadcast_windows`` windows are broadcast at once; a larger benchmark is
    split by a hash of the window, and the documents are scanned once for each part.
    """
    spark = documents.sparkSession
    windows = store(benchmark_windows(benchmark, size), "benchmark-windows")
    parts = max(1, -(-windows.count() // broadcast_windows))
    out = documents
    for part in range(parts):
        index = WindowIndex()
        for row in windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toLocalIterator():
            index.add(bytes(row["window"]), row["items"])
        if part == 0:
            out = out.withColumn("hits", _hits(spark, index, F.col(text)))
            continue
        more = store(out, "contamination").withColumn("_more", _hits(spark, index, F.col(text)))
        out = more.withColumn("hits", F.struct(
            F.col("hits.n_words"), F.array_union("hits.places", "_more.places").alias("places"),
            F.array_union("hits.items", "_more.items").alias("items"))).drop("_more")
    return out


def is_contaminated(hits: str = "hits") -> Column:
    """Whether benchmark windows cover at least a twentieth of a document's words."""
    covered = F.size(f"{hits}.places")
    return (covered > 0) & (covered * 20 >= F.col(f"{hits}.n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows that are not contaminated, with all their columns."""
    kept = find_contamination(set_apart(documents, text), benchmark, "text").where(~is_contaminated())
    return put_back(kept, documents.columns, text)


def cut_benchmark_words(text: Column, hits: str = "hits") -> Column:
    """The text without the stretches of words inside benchmark windows, for documents worth keeping."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for own, drop in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist()):
            if own is None or not drop:
                out.append(own)
                continue
            folded, at, spans = own.translate(_FOLD), 0, []
            for word in folded.split():
                at = folded.index(word, at)
                spans.append((at, at + len(word)))
                at += len(word)
            kept, last, drop = [], 0, sorted(drop)
            runs = np.split(np.array(drop), np.flatnonzero(np.diff(drop) > 1) + 1)
            for run in runs:
                kept.append(own[last:spans[run[0]][0]])
                last = spans[run[-1]][1]
            out.append(b"".join([*kept, own[last:]]))
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, F.col(f"{hits}.places"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark windows), ``n_items``, ``items_sha256``
    (of the item ids, sorted as strings and joined by commas) and ``contaminated``.
    """
    found = find_contamination(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                               load_table(spark, data_dir, "benchmark"))
    items = F.concat_ws(",", F.array_sort("hits.items"))
    return found.select("doc_id", "hits.n_words", F.size("hits.places").cast("long").alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
