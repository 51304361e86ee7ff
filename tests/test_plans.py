"""Physical plans: no Python evaluation in batch jobs, filters and column
pruning reach the scan, and the top-n report trims rows before its shuffle."""

import os

import pytest

from sluice.plans import clicks, fraud, qa, records, words
from tests.conftest import data_root

PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow", "PythonMapInArrow")

BATCH_JOBS = [
    clicks.top_products_by_area, clicks.area_product_clicks, clicks.rank_area_products, clicks.area_city_share,
    clicks.city_remark_sql_function, clicks.partition_contents, fraud.daily_user_ad_counts, fraud.threshold_users,
    fraud.drop_blocked_clicks, records.describe_grades, records.pivot_avg_grades, records.top_students,
    qa.top_terms, qa.tag_frequency, qa.avg_title_length, words.word_count,
    words.approx_heavy_words,
]


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, job, capsys):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert not [n for n in PYTHON_NODES if n in text], text[:2000]


def test_click_scan_is_filtered_and_pruned(spark, capsys):
    text = plan_text(clicks.area_product_clicks(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "Not(EqualTo(click_product_id,-1))" in text
    assert "ReadSchema: struct<click_product_id:bigint,city_id:bigint>" in text


def test_top_n_trims_before_shuffle(spark, capsys):
    text = plan_text(clicks.top_products_by_area(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregates_combine_map_side(spark, capsys):
    text = plan_text(words.word_count(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert "partial_count" in text


def test_repeated_reads_are_dropped_without_a_sort(spark):
    """Copies are whole rows, so a hash aggregate drops them and a time filter reaches the scan."""
    folder = os.path.join(data_root(), "sf0.001")
    for job in (fraud.daily_user_ad_counts, fraud.lookup_touched_totals, qa.top_terms, qa.tag_frequency):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
    plan = fraud.lookup_touched_totals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(kafka_ts" in plan
