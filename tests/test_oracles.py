"""Each batch job equals its DuckDB reference on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import pytest

from sluice.plans import clicks, fraud, qa, records, streams, visits, words
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (clicks.top_products_by_area, clicks.TOP_PRODUCTS_BY_AREA_DUCKDB_SQL),
    (clicks.top_products_by_area_frame, clicks.TOP_PRODUCTS_BY_AREA_DUCKDB_SQL),
    (clicks.area_product_clicks, clicks.AREA_PRODUCT_CLICKS_DUCKDB_SQL),
    (clicks.enrich_clicks, clicks.ENRICH_CLICKS_DUCKDB_SQL),
    (clicks.catalog_area_clicks, clicks.AREA_PRODUCT_CLICKS_DUCKDB_SQL),
    (clicks.city_remark_sql_function, clicks.CITY_REMARK_SQL_FUNCTION_DUCKDB_SQL),
    (clicks.rank_area_products, clicks.RANK_AREA_PRODUCTS_DUCKDB_SQL),
    (clicks.area_city_share, clicks.AREA_CITY_SHARE_DUCKDB_SQL),
    (clicks.preview_rows, clicks.PREVIEW_ROWS_DUCKDB_SQL),
    (clicks.partition_by_first_char, clicks.PARTITION_BY_FIRST_CHAR_DUCKDB_SQL),
    (clicks.partition_contents, clicks.PARTITION_CONTENTS_DUCKDB_SQL),
    (fraud.parse_ad_log, fraud.PARSE_AD_LOG_DUCKDB_SQL),
    (fraud.daily_user_ad_counts, fraud.DAILY_USER_AD_COUNTS_DUCKDB_SQL),
    (fraud.drop_blocked_clicks, fraud.DROP_BLOCKED_CLICKS_DUCKDB_SQL),
    (fraud.merged_totals, fraud.UPSERT_ADD_TOTALS_DUCKDB_SQL),
    (fraud.lookup_touched_totals, fraud.LOOKUP_TOUCHED_TOTALS_DUCKDB_SQL),
    (fraud.threshold_users, fraud.THRESHOLD_USERS_DUCKDB_SQL),
    (fraud.publish_ad_records, fraud.PUBLISH_AD_RECORDS_DUCKDB_SQL),
    (lambda s, d: fraud.click_fraud_replay(s, d)["blacklist"], fraud.CLICK_FRAUD_BLACKLIST_DUCKDB_SQL),
    (lambda s, d: fraud.click_fraud_replay(s, d)["totals"], fraud.AD_CLICK_TOTALS_STREAM_DUCKDB_SQL),
    (lambda s, d: fraud.click_fraud_replay(s, d)["batches"], fraud.AD_BATCH_COUNT_DUCKDB_SQL),
    (records.load_grades_typed, records.LOAD_GRADES_TYPED_DUCKDB_SQL),
    (records.describe_grades, records.DESCRIBE_GRADES_DUCKDB_SQL),
    (records.filter_grades, records.FILTER_GRADES_DUCKDB_SQL),
    (records.avg_grade_by_name_subject, records.AVG_GRADE_BY_NAME_SUBJECT_DUCKDB_SQL),
    (records.pivot_avg_grades, records.PIVOT_AVG_GRADES_DUCKDB_SQL),
    (records.parse_student_records, records.PARSE_STUDENT_RECORDS_DUCKDB_SQL),
    (records.top_students, records.TOP_STUDENTS_DUCKDB_SQL),
    (qa.answers_per_question, qa.ANSWERS_PER_QUESTION_DUCKDB_SQL),
    (qa.tag_frequency, qa.TAG_FREQUENCY_DUCKDB_SQL),
    (qa.top_answers, qa.TOP_ANSWERS_DUCKDB_SQL),
    (qa.top_terms, qa.TOP_TERMS_DUCKDB_SQL),
    (qa.avg_title_length, qa.AVG_TITLE_LENGTH_DUCKDB_SQL),
    (qa.top_topics, qa.TOP_TOPICS_DUCKDB_SQL),
    (words.word_count, words.WORD_COUNT_DUCKDB_SQL),
    (words.word_count_to_text, words.WORD_COUNT_TO_TEXT_DUCKDB_SQL),
    (words.explode_tokens, words.EXPLODE_TOKENS_DUCKDB_SQL),
    (qa.topic_keywords, qa.TOPIC_KEYWORDS_DUCKDB_SQL),
    (visits.page_jump_conversion, visits.PAGE_JUMP_CONVERSION_DUCKDB_SQL),
    (visits.keyword_orders, visits.KEYWORD_ORDERS_DUCKDB_SQL),
    (visits.category_funnel, visits.CATEGORY_FUNNEL_DUCKDB_SQL),
    (visits.products_ordered_together, visits.PRODUCTS_ORDERED_TOGETHER_DUCKDB_SQL),
    (visits.daily_hot_keywords, visits.DAILY_HOT_KEYWORDS_DUCKDB_SQL),
    (visits.user_retention, visits.USER_RETENTION_DUCKDB_SQL),
    (streams.parse_scores, streams.PARSE_SCORES_DUCKDB_SQL),
]

ORDERED = {qa.answers_per_question, qa.tag_frequency}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{i}-{getattr(c[0], '__name__', 'replay')}" for i, c in enumerate(CASES)])
def test_job_matches_reference(spark, job, sql, which):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), which)
    assert_same_rows(job(spark, folder), duckdb_frame(sql, folder), ordered=job in ORDERED)
