"""How document filters interact: what each removes in every order in which they could run.

Every document fails some of the filters, and documents of one part of the corpus that fail the same ones
behave alike, whatever the order. So the texts are read once and counted in cells, one per part and set of
failed filters. Each cell then folds across the array of all orders, and the cells of a part are added up
element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import store
from sluice.sources.tables import load_table

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SPACE = "[ \\t-\\r]+"


def failed_filters(text: Column) -> Column:
    """Bits of the filters on a single text that ``text`` fails.

    A (1): under 50 words. B (2): under 65 % of the words differ. C (4): over 5 % capitals A to Z. D (8): one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failures = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
                100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def fail_repeats(documents: DataFrame, bit: int = 16) -> DataFrame:
    """Add ``bit`` to ``failed`` where a document with a smaller ``doc_id`` has the same ``text_hash``.

    The first document of each text is looked up by text and id together, so the copies of a frequent text are spread
    over many tasks. A document without an id is no repeat.
    """
    first = documents.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeat = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    return (documents.join(first, ["text_hash", "doc_id"], "left")
            .withColumn("failed", F.col("failed") + F.when(repeat, bit).otherwise(0)).drop("_first", "text_hash"))


def _fold(cell: Column, orders: Column) -> Column:
    """Counts of one cell after each step of each order: an array with a struct per order and step."""
    def step(state: Column, bit: Column) -> Column:
        fails = cell.failed.bitwiseAND(bit) != 0
        gone = cell.failed.bitwiseAND(state.done) != 0
        removed = fails & ~gone

        def when(condition: Column, count: Column) -> Column:
            return F.when(condition, count).otherwise(F.lit(0).cast("long"))

        now = F.struct(
            when(~fails & ~gone, cell.n).alias("kept"), when(removed, cell.n).alias("removed"),
            when(fails & gone, cell.n).alias("redundant"), when(cell.failed == bit, cell.n).alias("unique_fails"),
            when(removed, cell.good).alias("good_lost"), when(removed, cell.toxic).alias("toxic_lost"),
            # of all orders, each of k failed filters comes first in one of k
            when(fails, F.call_function("div", cell.n * F.size(orders), F.bit_count(cell.failed))).alias("shapley"))
        return F.struct(state.done.bitwiseOR(bit).alias("done"), F.concat(state.out, F.array(now)).alias("out"))

    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(0).alias("done"), none.alias("out"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state.out)))


def interactions(documents: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``part, filter_order, step`` and :data:`COUNTS` for all orders of ``filters``.

    ``documents`` has ``part``, ``failed`` (bit i for the i-th filter), ``good`` and ``toxic`` (0 or 1). A part has at most one
    cell per set of filters, so its cells fit one row. No documents give no rows.
    """
    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*[F.array(*[F.lit(1 << filters.index(f)) for f in name]) for name in names])
    cells = documents.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic"))
    zero = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(names) * len(filters))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, _fold(cell, orders), lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))

    totals = (cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
              .select("part", F.posexplode(F.aggregate("cells", zero, add)).alias("place", "counts")))
    order = F.element_at(F.array(*map(F.lit, names)), (F.floor(F.col("place") / len(filters)) + 1).cast("int"))
    return totals.select("part", order.alias("filter_order"), (F.col("place") % len(filters) + 1).alias("step"), "counts.*")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source of ``documents`` in all 120 orders.

    The filters are those of :func:`failed_filters` and E: the text of a document with a smaller id. ``good_lost`` and
    ``toxic_lost`` count removed documents labelled so in ``labels``; of repeated labels one is enough. A null text counts as
    empty, a null source as the empty one. Repeated rows count each time; they do not make each other repeats.
    """
    text = F.coalesce("text", F.lit(""))
    documents = store(load_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("text_hash")), "filter-audit")
    labels = load_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return interactions(fail_repeats(documents).join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]))
