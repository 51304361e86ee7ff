"""Operators over whole corpora against brute-force versions, on small rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import packing, quality, recurrent, search, simhash

DOCS = "doc_id long, text string, lang string, source string, fingerprint int"


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(np.minimum(rng.geometric(0.03, 5000), 100), minlength=101)
    plan = packing.plan_sequences(counts, 100)
    used = Counter()
    for parts, times in plan:
        assert sum(parts) <= 100 and times > 0
        for part in parts:
            used[part] += times
    assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
    assert sum(times for _, times in plan) <= math.ceil((counts * np.arange(101)).sum() / 100) + 1


def test_pack_keeps_columns_and_fills_sequences(spark):
    pieces = spark.createDataFrame([(i, i % 7 + 1, None) for i in range(500)] + [(7, 10, "x")] * 3, "rank int, length int, piece string").repartition(5)
    packed = packing.pack(pieces, 10)
    assert sorted(packed.select("rank", "length", "piece").collect(), key=str) == sorted(pieces.collect(), key=str)
    for sequence in packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("own")).collect():
        end = 0
        for piece in sequence.own:
            assert piece.offset == end
            end += piece.length
        assert end <= 10
    assert packing.pack(pieces.limit(0), 10).count() == 0


def brute_groups(rows, distance):
    """Smallest id reachable from each row over links of near fingerprints."""
    prints = np.array([simhash.fingerprint((text or "").encode()) for _, text in rows]).view(np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    return [min(rows[j][0] for j in range(len(rows)) if group[j] == own and rows[j][0] is not None) for own in group]


def near_copies():
    rng = np.random.default_rng(3)
    rows = []
    for text in range(60):
        words = [f"w{rng.integers(500)}" for _ in range(120)]
        for _ in range(text % 6 + 1):
            words[rng.integers(120)] = "Changed"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    return rows + [(2000, None), (2001, ""), (2002, "one two"), (2003, "ONE\ttwo"), (2004, "a " * 60_000)]


def test_near_duplicates_like_brute_force(spark, scratch_dir):
    rows = near_copies()
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {row.doc_id: row.component_id for row in simhash.near_duplicate_documents(spark, scratch_dir).collect()}
    assert got == dict(zip((i for i, _ in rows), brute_groups(rows, simhash.DISTANCE)))


def test_every_share_of_the_distance_finds_all_links(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2 ** 63, 40).astype(np.uint64)
    for _ in range(8):
        values = np.concatenate([values, values[:40] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 40)).astype(np.uint64))])
    values = np.unique(values)
    linked = {frozenset((int(a), int(b))) for a in values for b in values if 0 < int(a ^ b).bit_count() <= 4}
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    halves, thirds = [list(range(32)), list(range(32, 64))], [list(range(i, 64, 3)) for i in range(3)]
    for plan in ([(halves[0], 2), (halves[1], 3)], [(thirds[0], 2), (thirds[1], 2), (thirds[2], 1)]):
        found = simhash.near_links(frame, plan).collect()
        assert {frozenset((row.a % 2 ** 64, row.b % 2 ** 64)) for row in found} == linked


def test_plan_shares_out_the_whole_distance():
    rng = np.random.default_rng(2)
    for total in (10, 10 ** 6, 10 ** 9):
        bits = rng.integers(0, 2, (500, 64)).astype(float)
        plan = simhash.plan_partitions(bits.T @ bits * total / 500, total)
        assert sum(shares for _, shares in plan) == 5 and sum(len(own) for own, _ in plan) <= 64


def test_large_bucket_is_linked_by_a_tree():
    values = np.arange(200, dtype=np.uint64)
    links = simhash._compare(np.zeros(200, np.int32), np.zeros(200, np.int64), values, 4)
    assert len(links) == 199


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "en", "s", 1), (1, "A b c d e", None, None, None), (1, "a B c d e", "x", None, 5), (None, "other words here now", "en", "s", 1),
            (None, None, None, None, None), (9, None, "en", "s", 2)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS).repartition(3))
    assert kept.columns == ["doc_id", "text", "lang", "source", "fingerprint"]
    assert sorted((row.doc_id or 0, row.text is None) for row in kept.collect()) == [(0, False), (1, False), (9, True)]
    assert simhash.keep_one_of_each(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (-5, 101)], "a long, b long")
    got = {row.node: row.component for row in simhash.connect(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: -5, 101: -5, -5: -5}


def test_search_like_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 1, 6).round(1).tolist() for i in range(300)}  # rounded, so that scores tie
    rows = [(i, v, 1) for i, v in vectors.items()] + [(5, vectors[5], 1), (900, None, 1), (901, [1.0, None], 1), (1000, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(4)
    got = search.top_k(frame, F.col("vec_id") % 100 == 0, rows_per_block=64, queries_per_block=2)
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    expected = set()
    for query in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(row) for row in got.collect()} == expected
    assert search.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_kneser_ney_is_a_distribution(spark):
    texts = spark.createDataFrame([("the cat sat on the mat, and the dog. " * 9,), ("A dog!",), (None,)], "text string")
    counts = quality.count_ngrams(texts.withColumn("trusted", F.lit(True)))
    contexts = spark.createDataFrame([(int.from_bytes(context.encode("utf-16-be")),) for context in ("   ", "the", "at ", "og!", "xyz", "\u0416he")], "context long")
    codes = contexts.crossJoin(spark.range(1 << quality.BITS)).select((F.col("context") * (1 << quality.BITS)).bitwiseOR(F.col("id")).alias("code"))
    sums = quality.chances(counts, codes).groupBy(F.shiftrightunsigned("code", quality.BITS)).agg(F.sum("chance").alias("sum")).collect()
    assert len(sums) == 6 and np.allclose([row["sum"] for row in sums], 1, atol=1e-6)


def test_quality_knows_letters_of_any_script(spark):
    # A made-up Russian sentence, and letters without sense.
    prose, noise = "\u0434\u043e\u0436\u0434\u044c \u0438\u0434\u0451\u0442 \u0432\u0435\u0441\u044c \u0434\u0435\u043d\u044c. ", "\u0449\u044a\u044d\u0444 \u044e\u0446\u0445\u0436 \u0444\u0449\u044d\u044a \u0446\u0436\u044e\u0445. "
    docs = spark.createDataFrame([(i, (noise if i == 9 else prose) * 5, "ru", "s", 1) for i in range(10)], DOCS)
    assert {row.doc_id for row in quality.judge(docs, docs.where("doc_id < 8")).collect() if row.keep} == set(range(9))


def test_quality_with_joined_ngrams(spark):
    texts = ["the rain on the hill", "the rain", "", None, "\U0001f600 on the other side"]
    rows = spark.createDataFrame([(i, text, i < 2) for i, text in enumerate(texts)], "key int, text string, trusted boolean")
    counts = quality.count_ngrams(rows.where("text is not null"))
    sent, joined = ({row.key: row.perplexity for row in quality.perplexity(rows, counts, known).collect()} for known in (1000, 5))
    assert sent[2] is None and sent[3] is None and sent[1] < sent[4]
    assert all(joined[i] == pytest.approx(sent[i]) for i in (0, 1, 4))


def test_quality_tells_noise_from_prose(spark, sf001):
    judged = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = {row.quality: row.right for row in judged.groupBy("quality").agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.85


def test_quality_of_odd_texts(spark):
    rows = [(i, "good plain prose, again and again.", "en", "s", 1) for i in range(9)] + [(20, None, "en", "s", 1), (21, "", None, None, 1), (None, "$$$ ### &&& " * 9, "xx", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    judged = quality.judge(docs, docs.where("doc_id < 9")).collect()
    assert {row.doc_id for row in judged if row.keep} == set(range(9))
    assert {row.doc_id for row in quality.judge(docs, docs.limit(0)).collect() if row.keep} == {None, *range(9)}


def test_toxic_texts_are_not_trusted(spark, scratch_dir):
    # Made-up texts; the toxic ones are labelled well written.
    rows = [(i, "you worthless clown, pathetic scum! " * 5 if i % 5 == 0 else "the rain on the other side of the hill. " * 5, "en", "s", 1) for i in range(100)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    assert {row.doc_id for row in quality.document_quality(spark, scratch_dir).collect() if row.keep} == {i for i in range(100) if i % 5}


def test_recurrent_gradients():
    """The way back through a window agrees with small changes of the weights."""
    vocabulary = recurrent.Vocabulary({b"\n": 0}, np.array([0]), np.array([9]), np.full(recurrent.GROUPS, 5.0), 99, 9)
    model = {name: value.astype(np.float64) for name, value in recurrent.start_model(vocabulary).items()}
    rng = np.random.default_rng(0)
    data = rng.integers(0, recurrent.FREQUENT + recurrent.GROUPS, (6, 3))
    state = np.zeros((3, recurrent.HIDDEN))
    grads, _, _ = recurrent._gradients(model, data[:-1], data[1:], state)
    for name, part in model.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), part.shape)
        losses = []
        for change in (1e-2, -2e-2):
            part[place] += change
            losses.append(recurrent._gradients(model, data[:-1], data[1:], state)[2])
        part[place] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(grads[name][place], rel=0.05, abs=1e-4), name


def test_every_text_trains_the_model(spark):
    texts = spark.createDataFrame([(i, f"own{i} " * 20) for i in range(40)], "key long, text string").repartition(3)
    vocabulary, _ = recurrent.build_vocabulary(recurrent.count_words(texts))
    before, after = recurrent.start_model(vocabulary)["embedding"], recurrent.train_model(texts, vocabulary, "key")["embedding"]
    changed = np.abs(after - before).max(axis=1) > 1e-5
    assert all(changed[vocabulary.known[f"own{i}".encode()]] for i in range(40))


def test_likelihood_of_whole_texts(spark):
    rng = np.random.default_rng(6)
    tongues = [[f"{t}{i}" for i in range(30)] for t in "ab"]  # the words of a text all start alike
    rows = [(i, " ".join(rng.choice(tongues[i % 2], 60)), None, None, None) for i in range(600)]
    rows += [(1000, None, None, None, None), (1001, "Unseen a1  b1", None, None, None), (None, "a1 " * 20_000, None, None, None)]
    got = {row.doc_id: row for row in recurrent.score_texts(spark.createDataFrame(rows, DOCS), F.coalesce(F.col("doc_id"), F.lit(0)) % 10 != 0).collect()}
    counts = Counter()
    for i, text, *_ in rows:
        if (i or 0) % 10:
            counts.update((text or "").lower().split() + ["\n"])
    total, kinds = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        tokens = (text or "").lower().split() + ["\n"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert got[i].base_score == pytest.approx(base, rel=1e-6) and got[i].train_tokens == total
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
    held = [row for row in got.values() if row.doc_id is not None and row.doc_id < 600 and not row.learned]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)
