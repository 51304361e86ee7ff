"""Text quality by the perplexity of a smoothed language model.

An interpolated n-gram model with modified Kneser-Ney discounts is trained on text
that people have judged good. Its units are characters as they are, in any script
(UTF-16 units, so that four fit into one number). Counts stay in sharded tables, which
are joined with those of their contexts and lower orders to give the probability of every n-gram
that occurs. A document passes if its perplexity is not above a high quantile of the trusted
texts in its language.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, extend_schema, least_count, map_batches, portions, record_batch, store
from sluice.sources.tables import load_table

ORDER, BITS = 4, 16  # an n-gram is a number with 16 bits for each character, the last one lowest


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of the texts, one text after the other, and each text's number of them.

    A text follows ``ORDER - 1`` spaces and ends with a space, so it has at least one n-gram.
    """
    pad = " " * (ORDER - 1)
    encoded = [f"{pad}{text.decode(errors='replace')} ".encode("utf-16-le") for text in texts]
    units = np.frombuffer(b"".join(encoded), "<u2").astype(np.uint64)
    codes = units[ORDER - 1:].copy()
    for back in range(1, ORDER):
        codes |= units[ORDER - 1 - back:len(units) - back] << np.uint64(BITS * back)
    sizes = np.array([len(text) // 2 for text in encoded])
    inside = np.ones(len(units), bool)  # no n-gram ends in the spaces before a text
    for back in range(ORDER - 1):
        inside[np.cumsum(sizes) - sizes + back] = False
    return codes[inside[ORDER - 1:]].view(np.int64), sizes - ORDER + 1


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``code`` of every n-gram of highest order in the column ``text``, how often it occurs (``seen``), and how often
    in rows that are ``trusted`` (``n``)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, trusted, found = byte_texts(batch["text"]), batch["trusted"].to_pylist(), [np.zeros((3, 0), np.int64)]
        for kind in (True, False):
            for portion in portions([text for text, good in zip(own, trusted) if good == kind], 1 << 22):
                codes, seen = np.unique(_codes(portion)[0], return_counts=True)
                found.append(np.stack([codes, seen * kind, seen]))
        codes, n, seen = np.concatenate(found, axis=1)
        return record_batch(code=pa.array(codes), n=pa.array(n), seen=pa.array(seen))

    return (map_batches(texts.select("text", "trusted"), count, "code long, n long, seen long")
            .groupBy("code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


def lower(code: str, order: int) -> Column:
    """The last ``order`` characters of an n-gram."""
    return F.col(code) if order == ORDER else F.col(code).bitwiseAND(F.lit((1 << BITS * order) - 1))


def discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join every n-gram's count with the statistics of its context.

    Returns ``share``, the discounted probability of each ``code``, and ``rest``, what each ``context`` leaves to the lower order.
    """
    many = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    one, two, three, four = (max(many.get(i, 0), 1) for i in (1, 2, 3, 4))
    unit = one / (one + 2 * two)
    cuts = [min(max(i - (i + 1) * unit * above / below, 0.1), i - 0.05)
            for i, (below, above) in enumerate([(one, two), (two, three), (three, four)], 1)]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    counts = counts.withColumn("context", F.shiftrightunsigned("code", BITS)).withColumn("cut", cut)
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("saved"))
    return (counts.join(contexts, "context").select("code", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share")),
            contexts.select("context", (F.col("saved") / F.col("total")).alias("rest")))


def chances(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """``code`` and ``chance``, the probability of the last character after the others, for each n-gram of ``codes``.

    ``counts`` holds ``code`` and ``n`` of the n-grams to learn from. Lower orders count in how many contexts an n-gram occurs.
    """
    tables = [counts.select("code", "n")]
    for order in range(ORDER - 1, 0, -1):
        tables.append(store(tables[-1].groupBy(lower("code", order).alias("code")).agg(F.count("*").alias("n")), "ngrams"))
    found = None
    for order, table in enumerate(reversed(tables), 1):
        shares, rests = discounted(table)
        wanted = codes.select(lower("code", order).alias("code")).distinct().withColumn("context", F.shiftrightunsigned("code", BITS))
        if found is None:
            wanted = wanted.withColumn("before", F.lit(0.5 ** BITS))
        else:  # an n-gram's lower order drops its first character
            wanted = wanted.withColumn("end", lower("code", order - 1)).join(found.toDF("end", "before"), "end")
        chance = F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("before")
        found = store(wanted.join(shares, "code", "left").join(rests, "context", "left").select("code", chance.alias("chance")), "chances")
    return found


def perplexity(rows: DataFrame, counts: DataFrame, known_ngrams: int = 1_000_000) -> DataFrame:
    """Add ``perplexity`` per character of each whole ``text``, null if it is null or empty, and drop the text.

    ``counts`` comes from :func:`count_ngrams` over the same rows. At most ``known_ngrams`` frequent n-grams are sent to all
    tasks; rarer ones are joined.
    """
    model = store(chances(counts.where("n > 0"), counts).join(counts, "code").select("code", "seen", F.log10("chance").alias("log")), "model")
    least = least_count(model, "seen", known_ngrams)
    frequent = model.where(F.col("seen") >= least).select("code", "log").toPandas().sort_values("code")
    shared = rows.sparkSession.sparkContext.broadcast(
        (np.append(frequent["code"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(frequent["log"].to_numpy(np.float64), 0)))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, logs = shared.value
        sums, sizes, rare, misses = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for own in portions(byte_texts(batch["text"])):
            codes, size = _codes(own)
            places, starts = np.searchsorted(known, codes), np.cumsum(size) - size
            missing = known[places] != codes
            sums.append(np.add.reduceat(np.where(missing, 0, logs[places]), starts))
            sizes.append(size)
            rare.append(codes[missing])
            misses.append(np.add.reduceat(missing.astype(np.int64), starts))
        others = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(misses)), pa.int32()), pa.array(np.concatenate(rare)))
        return pa.RecordBatch.from_arrays(
            [batch[name] for name in kept] + [pa.array(np.concatenate(sums)), pa.array(np.concatenate(sizes)), others],
            [*kept, "_sum", "_size", "_rare"])

    numbered = rows.withColumns({"_row": F.monotonically_increasing_id(), "_any": F.coalesce(F.length("text") > 0, F.lit(False))})
    kept = [name for name in numbered.columns if name != "text"]
    schema = extend_schema(numbered.drop("text").schema, "_sum double, _size long, _rare array<long>")
    scored = store(map_batches(numbered, score, schema), "quality")
    more = (scored.select("_row", F.explode("_rare").alias("code")).join(model.where(F.col("seen") < least), "code")
            .groupBy("_row").agg(F.sum("log").alias("_more")))
    total = F.col("_sum") + F.coalesce("_more", F.lit(0.0))
    return (scored.join(more, "_row", "left").withColumn("perplexity", F.when(F.col("_any"), F.pow(F.lit(10.0), -total / F.col("_size"))))
            .drop("_row", "_any", "_sum", "_size", "_rare", "_more"))


def judge(documents: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang",
          quantile: float = 0.99, margin: float = 1.05, broadcast_ids: int = 2_000_000) -> DataFrame:
    """``key``, ``language``, ``perplexity``, ``limit`` and ``keep`` of every document.

    ``trusted`` holds the keys of good texts. The limit of a language is the ``quantile`` of the perplexity of its
    trusted texts, times ``margin``; a language without any, or null, gets the quantile over all. Texts that a model has learned
    look better than others as good: it learns from four fifths of them, and limits are raised by what the median of the others is higher. Null and empty texts
    have no perplexity and are not kept. Without trusted texts nothing can be judged: all other texts are kept, and
    the limit is null.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    ids = trusted.select(F.col(key).alias("key")).distinct().withColumn("trusted", F.lit(True))
    if ids.count() <= broadcast_ids:  # else the join moves the texts
        ids = F.broadcast(ids)
    rows = rows.join(ids, "key", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    apart = F.pmod(F.xxhash64("key", F.lit("limit")), F.lit(5)) == 0
    counts = store(count_ngrams(rows.where("text is not null").withColumn("trusted", F.col("trusted") & ~apart)), "ngrams")
    scored = store(perplexity(rows, counts), "quality")
    known = scored.where("trusted")
    new, learned = (F.percentile_approx(F.when(kind, F.col("perplexity")), F.lit(0.5), F.lit(10_000)) for kind in (apart, ~apart))
    at = (F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * margin
          * F.greatest(F.lit(1.0), F.coalesce(new / learned, F.lit(1.0))))
    overall = known.agg(at.alias("limit")).first()["limit"]
    limits = {r["language"]: r["limit"] for r in known.groupBy("language").agg(at.alias("limit")).collect()}
    limit = reduce(lambda other, own: F.when(F.col("language") == own[0], F.lit(own[1])).otherwise(other),
                   [(name, value) for name, value in limits.items() if name is not None], F.lit(overall).cast("double"))
    return (scored.drop("trusted").withColumn("limit", limit)
            .withColumn("keep", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))
            .withColumnsRenamed({"key": key, "language": language}))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good and not toxic, and whether it passes.

    Most well-written toxic texts still pass, as their perplexity is close to that of other prose.
    """
    good = load_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return judge(load_table(spark, data_dir, "documents"), good)
