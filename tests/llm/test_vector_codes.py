"""Vector codes against a plain search through all entries, on vectors made up for the test."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code int"


@pytest.mark.parametrize("size", [1, 2, 4])
def test_nearest_entry_with_ties(size):
    rng = np.random.default_rng(size)
    parts, book = rng.integers(-6, 7, (4000, size)), rng.integers(-6, 7, (50, size))
    distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    index, best = vector_codes.nearest_entries(parts, book)
    assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def plain_codes(rows):
    """The whole method row by row in plain Python."""
    kept = sorted(((i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[:2])
    size = len(kept[0][1]) // 16
    pieces = [[v[p * size:(p + 1) * size] for _, v, _ in kept] for p in range(16)]
    books = [[list(piece) for piece in own[:64]] for own in pieces]

    def assign(part):
        found = [min((sum((a - b) ** 2 for a, b in zip(piece, entry)), e) for e, entry in enumerate(books[part])) for piece in pieces[part]]
        return [e for _, e in found], [d for d, _ in found]

    for _ in range(2):
        for part in range(16):
            codes, _ = assign(part)
            for e in set(codes):
                own = [piece for piece, code in zip(pieces[part], codes) if code == e]
                books[part][e] = [sum(c) // len(own) for c in zip(*own)]
    last = [assign(part) for part in range(16)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(last[p][1][r] for p in range(16)) for r in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    return sorted((i, "".join(f"{last[p][0][r]:02x}" for p in range(16)), errors[r], by_label[label], digest)
                  for r, (i, _, label) in enumerate(kept))


@pytest.mark.parametrize("n", [300, 20])
def test_codes_like_the_plain_method(spark, scratch_dir, n):
    rng = np.random.default_rng(n)
    rows = [(i * 7 % 997, [float(np.float32(x)) for x in rng.normal(0, 0.2, 32).round(2)], None if i % 5 == 0 else i % 3, 1) for i in range(n)]
    rows += rows[:3] + [(1000, None, 1, 1), (1001, [1.0, None] * 16, 1, 1), (-1, [math.nan] * 32, None, 1), (1002, [math.inf] * 32, 1, 1)]
    spark.createDataFrame(rows, VECTORS).repartition(4).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, scratch_dir)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == plain_codes(rows)


def test_clashing_columns_stay_and_no_usable_vector_gives_no_row(spark, scratch_dir):
    rows = [(1, [0.5] * 16, 1, 7), (2, [0.25] * 16, 1, 8), (3, [0.5] * 5, 1, 9)]
    frame = spark.createDataFrame(rows, VECTORS).withColumn("place", F.col("code"))
    coded = vector_codes.encode(frame, "embedding", vector_codes.learn_books(frame))
    assert sorted((r.vec_id, r.place, r.error) for r in coded.collect()) == [(1, 7, 0), (2, 8, 0)]
    spark.createDataFrame([(1, None, 1, 1)], VECTORS).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, scratch_dir).count() == 0
