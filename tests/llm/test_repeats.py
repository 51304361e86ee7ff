"""Repeated passages against a plain search, on texts made up for the test."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import repeats

DOCS = "doc_id long, text string, lang string, repeats int"


def plain_ranges(texts, length):
    """Ranges covered by windows that occur more than once in all texts."""
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        covered = [False] * (len(text) + 1)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                covered[i:i + length] = [True] * length
        edges = [i for i, (a, b) in enumerate(zip([False, *covered], covered)) if a != b]
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


@pytest.mark.parametrize("seed", range(30))
def test_windows_of_a_block_like_counting(seed):
    rng = np.random.default_rng(seed)
    length = int(rng.integers(1, 12))
    texts = [bytes(rng.integers(97, 97 + rng.integers(1, 4), rng.integers(0, 60)).astype(np.uint8)) for _ in range(rng.integers(1, 12))]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    want = [[i for i in range(len(text) - length + 1) if counts[text[i:i + length]] > 1] for text in texts]
    assert [own.tolist() for own in repeats.repeated_windows(texts, length)] == want


@pytest.mark.parametrize("stream", [50, 1 << 20])
def test_segments_hold_each_window_once(monkeypatch, stream):
    monkeypatch.setattr(repeats, "STREAM", stream)
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in (0, 19, 20, 21, 300, 45, 5)] + [b"a" * 130]
    places = [(int(n), int(at) + i) for group in repeats.streams(texts, 20)
              for n, at, windows, _, _ in zip(*repeats.segments(group, 20, 7)) for i in range(windows)]
    assert sorted(places) == [(n, i) for n, text in enumerate(texts) for i in range(len(text) - 19)]


def corpus():
    rng = np.random.default_rng(5)
    word = [f"wörd{i}" for i in range(400)]

    def words(n):
        return " ".join(rng.choice(word, n))

    passage, line = words(40), words(6)
    texts = [words(rng.integers(1, 80)) for _ in range(60)]
    texts += [f"{words(12)} {passage} {words(9)}" for _ in range(25)] + [f"{words(3)}\n{line}\n{words(20)}" for _ in range(25)]
    near = words(90)
    texts += [near[:int(i)] + "X" + near[int(i):] for i in rng.integers(0, len(near), 25)] + [near, near]
    texts += [None, "", "short", "ab" * 700, "a" * 300, "字" * 90, f"{passage} {passage}"]
    return [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, texts[0], None, 2), (3, texts[3], "x", 1), (3, texts[4] + "!", "x", 1)]


def test_memory_of_a_large_batch():
    rng = np.random.default_rng(0)
    texts = [rng.integers(97, 123, 3000).astype(np.uint8).tobytes().decode() for _ in range(1000)]
    batch = pa.record_batch({"a": pa.array(range(1000)), "b": pa.array(range(1000)), "text": pa.array(texts)})
    repeats._hash_tables.cache_clear()
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in repeats._segment_rows(400, 128)([batch])) > 1000
        assert tracemalloc.get_traced_memory()[1] < 75 << 20
    finally:
        tracemalloc.stop()


def test_blocks_stay_small_and_keep_anchors_together():
    rng = np.random.default_rng(2)
    anchors, sizes = rng.integers(0, 900, 9000), rng.integers(400, 673, 9000)
    found = list(repeats.blocks(anchors, sizes))
    assert sorted(np.concatenate(found).tolist()) == list(range(9000))
    assert sum(len(set(anchors[own])) for own in found) == len(set(anchors))
    assert max(sizes[own].sum() for own in found) <= repeats.BLOCK
    common = np.append(anchors, np.full(2000, 7))  # one anchor fills more than a block and gets one to itself
    found = list(repeats.blocks(common, np.append(sizes, np.full(2000, 600))))
    assert [set(common[own]) for own in found if 7 in common[own]] == [{7}]


@pytest.mark.parametrize("largest_group", [3, 3000])  # with 3, most anchors have too many segments for a block
def test_ranges_like_a_plain_search(spark, largest_group):
    rows = corpus()
    frame = spark.createDataFrame(rows, DOCS).repartition(5)
    got = repeats.find_repeats(frame, length=60, gram=20, largest_group=largest_group)
    assert got.columns == ["doc_id", "text", "lang", "repeats"]
    want = plain_ranges([(text or "").encode() for _, text, _, _ in rows], 60)
    expected = sorted((str(row[:3]), own) for row, own in zip(rows, want))
    assert sorted((str(tuple(r)[:3]), [tuple(s) for s in r.repeats]) for r in got.collect()) == expected


def test_digest_and_empty_table(spark, scratch_dir):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    rows = [(1, "A" + text, None, 1), (2, text + "B", None, 1), (3, None, None, 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/full/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats.document_repeats(spark, f"{scratch_dir}/full").collect()}
    n = len(text)
    assert got == {1: (n + 1, n, 1), 2: (n + 1, n, 1), 3: (0, 0, 0)}
    assert repeats.without(b"0123456", [{"start": 1, "end": 3}, {"start": 5, "end": 7}]) == b"034"
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert repeats.document_repeats(spark, f"{scratch_dir}/none").count() == 0
