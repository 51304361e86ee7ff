"""Approximate queries within their tolerances; cells, JSON documents and
results that must not depend on partitioning."""

import math
import os

from pyspark.sql import functions as F

from sluice.operators import fraud, grades, words as word_ops
from sluice.plans import clicks, fraud as fraud_plans, qa, records, words
from sluice.sources.tables import load_table
from tests.compare import duckdb_frame
from tests.conftest import data_root


def folder(name):
    return os.path.join(data_root(), name)


def test_distinct_users_by_area_within_tolerance(spark):
    for d in (folder("sf0.01"), folder("odd")):
        exact = duckdb_frame("""
            SELECT c.area, count(DISTINCT v.user_id) AS n FROM user_visit_action v
            JOIN product_info p ON v.click_product_id = p.product_id JOIN city_info c ON v.city_id = c.city_id
            GROUP BY c.area""", d)
        truth = {r.area if isinstance(r.area, str) else None: r.n for r in exact.itertuples()}
        got = {r.area: r.users for r in clicks.approx_distinct_users_by_area(spark, d).collect()}
        assert set(got) == set(truth)
        for area, n in truth.items():
            assert abs(got[area] - n) <= max(0.05 * n, 2), (area, got[area], n)


def test_daily_users_within_tolerance(spark):
    d = folder("sf0.01")
    truth = {r.dt: r.users for r in duckdb_frame(fraud_plans.APPROX_DAILY_AD_USERS_EXACT_DUCKDB_SQL, d).itertuples()}
    got = {r.dt: r.users for r in fraud_plans.approx_daily_ad_users(spark, d).collect()}
    assert set(got) == set(truth)
    for dt, n in truth.items():
        assert abs(got[dt] - n) <= max(0.05 * n, 2)


def test_grade_quantiles_rank_error(spark):
    d = folder("sf0.01")
    rows, _ = grades.bind_grades(load_table(spark, d, "grade_json"))
    values = {}
    for r in rows.where(F.col("grade").isNotNull()).collect():
        values.setdefault(r.subject, []).append(r.grade)
    got = {r.subject: (r.p50, r.p90) for r in records.approx_grade_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for subject, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[subject]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1), (subject, q)


def test_heavy_words_tolerances(spark):
    d = folder("sf0.01")
    counts = {r.word: r["count"] for r in words.word_count(spark, d).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in words.approx_heavy_words(spark, d).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert counts[word] <= est <= counts[word] + 0.0005 * n


def test_cell_scan_matches_python_decoding(spark):
    d = folder("odd")
    expected = []
    for row in load_table(spark, d, "wide_cells").collect():
        for c in row.cells:
            expected.append((bytes(row.row_key), c.ts, bytes(c.qualifier).decode("utf-8", "replace"),
                             bytes(c.value).decode("utf-8", "replace")))
    got = [(bytes(r.row_key), r.ts, r.qualifier, r.value) for r in records.wide_cell_scan(spark, d).collect()]
    assert sorted(got) == sorted(expected)


def test_dynamic_documents_keep_every_line(spark):
    d = folder("odd")
    lines = load_table(spark, d, "grade_json")
    docs = records.read_grades_dynamic(spark, d)
    assert docs.count() == lines.count()
    bad = docs.where(F.col("doc").isNull()).count()
    assert bad == lines.where(F.try_parse_json("line").isNull()).count()
    remarks = docs.where(F.variant_get("doc", "$.remarks[0]", "string").isNotNull()).count()
    assert remarks > 0


def test_inferred_schema_has_arrays(spark):
    df = records.read_grades_inferred(spark, folder("sf0.01"))
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert {"name", "grade", "subject", "year"} <= set(fields)
    assert fields.get("remarks", "").startswith("array")


def test_reports_run(spark):
    report = qa.qa_corpus_report(spark, folder("sf0.01"))
    assert {r.section for r in report.select("section").distinct().collect()} == {
        "hot_questions", "hot_tags", "top_answers", "top_terms", "avg_title_length", "top_topics"}
    sections = {r.section for r in records.grade_report(spark, folder("sf0.01")).select("section").distinct().collect()}
    assert sections == {"summary", "filtered", "mean", "pivot"}


def _sorted(df):
    return sorted((tuple((x is None, "" if x is None else x) for x in r) for r in df.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    d = folder("sf0.01")
    out = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        out.append(_sorted(clicks.top_products_by_area(spark, d)))
        out.append(_sorted(clicks.rank_area_products(spark, d)))
        out.append(_sorted(fraud_plans.click_fraud_replay(spark, d, 5)["blacklist"]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert out[0] == out[3] and out[1] == out[4] and out[2] == out[5]


def test_remark_edge_cases(spark):
    from sluice.operators.clicks import city_share_remark, register_city_remark

    register_city_remark(spark)
    cases = {"g1": ["A"], "g2": ["A", "A", "B"], "g3": ["A", "B", "C"], "g4": ["B", "A", "C", "C"]}
    rows = [(g, c) for g, cities in cases.items() for c in cities]
    df = spark.createDataFrame(rows, "g string, city_name string")
    got = {r.g: r.city_remark for r in city_share_remark(df, ["g"]).collect()}
    assert got == {"g1": "A 100%", "g2": "A 66%,B 33%", "g3": "A 33%,B 33%,其他34%", "g4": "C 50%,A 25%,其他25%"}


def test_rank_ties_keep_gaps(spark):
    from sluice.operators.clicks import rank_area_products, top_products_by_area, register_city_remark

    counts = spark.createDataFrame([("X", f"p{i}", c) for i, c in enumerate([5, 4, 3, 3, 2])],
                                   "area string, product_name string, click_count long")
    assert sorted(r["rank"] for r in rank_area_products(counts).collect()) == [1, 2, 3, 3, 5]
    register_city_remark(spark)
    enriched = spark.createDataFrame(
        [(1, "c", "X", f"p{i}", 0) for i, c in enumerate([5, 4, 3, 3, 2]) for _ in range(c)],
        "city_id long, city_name string, area string, product_name string, click_product_id long")
    top = top_products_by_area(enriched).collect()
    assert sorted(r["rank"] for r in top) == [1, 2, 3, 3]


def test_tokens_and_counts_agree(spark):
    d = folder("odd")
    lines = load_table(spark, d, "text_lines")
    total = word_ops.word_count(lines).agg(F.sum("count")).first()[0]
    assert word_ops.explode_words(lines).count() == total
    clicks_, _ = fraud.parse_clicks(fraud.dedupe_records(load_table(spark, d, "ad_log")))
    assert fraud.daily_user_ad_counts(clicks_).agg(F.sum("count")).first()[0] == clicks_.count()


def test_catalog_never_replaces_managed_tables(spark):
    import pytest

    from sluice.sources.catalog import register_parquet_tables

    spark.sql("CREATE DATABASE IF NOT EXISTS guarded")
    spark.sql("CREATE TABLE IF NOT EXISTS guarded.city_info (city_id BIGINT) USING parquet")
    with pytest.raises(ValueError):
        register_parquet_tables(spark, "guarded", {"city_info": os.path.join(folder("odd"), "city_info.parquet")})
    assert spark.table("guarded.city_info").columns == ["city_id"]
    register_parquet_tables(spark, "guarded", {"product_info": os.path.join(folder("odd"), "product_info.parquet")})
    register_parquet_tables(spark, "guarded", {"product_info": os.path.join(folder("sf0.01"), "product_info.parquet")})
    assert spark.table("guarded.product_info").count() == load_table(spark, folder("sf0.01"), "product_info").count()
