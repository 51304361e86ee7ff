"""The pipeline keeps clean documents and acts on the others."""

import corpus_pipeline
from sluice.llm import contamination, credentials, packing, simhash


def test_stages_on_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, odd), "stage")
        if name != "packing":
            assert docs.columns == columns and 0.85 * before < docs.count() <= before, name
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_stages_on_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0


# Clean texts, and some with credentials made up for the test.
CLEAN = ["see https://example.org/articles/2024/03/some-title-of-page for more", "open src/main/java/org/example2/Service2024Handler now",
         "watch www.example.org/v/x9K2mQ7vT4pL8wZ3nB6j today", "in /home/user1/x9K2mQ7vT4pL8wZ3nB6j/notes"]
SHARED = "the id x1K2mQ7vT4pL8wZ3nB6j of the licence"
CLASHING = "doc_id long, text string, source string, examples int, candidates int, hits int, fingerprint int, _own int"


def test_stages_leave_clean_texts_and_clashing_columns_alone(spark):
    rows = [(i, text, "s", i, i, i, i, i) for i, text in enumerate(CLEAN)]
    rows += [(10 + i, SHARED, f"s{i}", 1, 2, 3, 4, 5) for i in range(4)] + [(20, "key x9K2mQ7vT4pL8wZ3nB6j here", "s", 1, 2, 3, 4, 5)]
    documents = spark.createDataFrame(rows, CLASHING)
    masked = credentials.mask_secrets(documents)
    assert masked.columns == documents.columns
    assert sorted(tuple(r) for r in masked.collect()) == [*rows[:-1], (20, "key <secret> here", *rows[-1][2:])]
    one = simhash.keep_one_of_each(documents)
    assert one.columns == documents.columns
    assert sorted(tuple(r) for r in one.collect()) == [*rows[:5], rows[-1]]
    benchmark = spark.createDataFrame([("b", "something else")], "item_id string, text string")
    kept = contamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and sorted(tuple(r) for r in kept.collect()) == rows
    pieces = spark.createDataFrame([(1, 5, 7, 8)], "doc_id long, length long, offset long, sequence_id long")
    assert packing.pack(pieces, 10).columns == ["doc_id", "length", "sequence_id", "offset"]
