"""Jobs over the visit log ``user_visit_action``: sessions, popularity, orders and user models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import utc_day
from sluice.operators import users, visits
from sluice.sources.tables import load_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_visit_action")


def page_jump_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.page_jumps(_actions(spark, data_dir))


def keyword_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.keyword_orders(_actions(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.category_popularity(_actions(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.ordered_together(_actions(spark, data_dir))


def daily_hot_keywords(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return visits.hot_keywords(_actions(spark, data_dir), n)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.retention(_actions(spark, data_dir))


def product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on known products: ``user_id, product_id, day``, repeated rows included."""
    products = load_table(spark, data_dir, "product_info").select("product_id")
    return (_actions(spark, data_dir).where(F.col("click_product_id") != -1)
            .select("user_id", F.col("click_product_id").alias("product_id"), utc_day("action_time").alias("day"))
            .join(products, "product_id", "left_semi"))


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``n`` products for every user, learned from the clicks before the last day.

    The last day is left out because it may still be incomplete; it also serves to measure the recommendations.
    """
    clicks = product_clicks(spark, data_dir)
    return users.recommend(clicks.where(F.col("day") < clicks.agg(F.max("day")).scalar()), n)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.segments(users.activity(_actions(spark, data_dir)))


PAGE_JUMP_CONVERSION_DUCKDB_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_visit_action),
j AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page FROM a),
p AS (SELECT page_id, count(*) AS actions FROM a GROUP BY page_id)
SELECT j.page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS jumps,
       count(*) / any_value(actions) AS rate
FROM j JOIN p ON j.page_id = p.page_id WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_ORDERS_DUCKDB_SQL = """
WITH s AS (SELECT session_id, action_time, min(lower(search_keyword)) AS keyword FROM user_visit_action
           WHERE search_keyword IS NOT NULL GROUP BY 1, 2),
o AS (SELECT session_id, action_time FROM user_visit_action WHERE order_product_ids IS NOT NULL),
c AS (SELECT (SELECT keyword FROM s WHERE s.session_id = o.session_id AND s.action_time < o.action_time
              ORDER BY s.action_time DESC LIMIT 1) AS keyword FROM o),
n AS (SELECT keyword, count(*) AS orders FROM c GROUP BY keyword),
k AS (SELECT lower(search_keyword) AS keyword, count(*) AS searches FROM user_visit_action
      WHERE search_keyword IS NOT NULL GROUP BY 1)
SELECT k.keyword, CAST(searches AS BIGINT) AS searches, CAST(coalesce(orders, 0) AS BIGINT) AS orders
FROM k LEFT JOIN n ON k.keyword = n.keyword
"""

CATEGORY_FUNNEL_DUCKDB_SQL = """
WITH e AS (
  SELECT click_category_id AS id, 1 AS c, 0 AS o, 0 AS p FROM user_visit_action WHERE click_category_id <> -1
  UNION ALL SELECT TRY_CAST(i AS BIGINT), 0, 1, 0 FROM (SELECT unnest(string_split(order_category_ids, ',')) AS i
    FROM user_visit_action) WHERE regexp_full_match(i, '[0-9]+')
  UNION ALL SELECT TRY_CAST(i AS BIGINT), 0, 0, 1 FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS i
    FROM user_visit_action) WHERE regexp_full_match(i, '[0-9]+'))
SELECT id AS category_id, CAST(sum(c) AS BIGINT) AS clicks, CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(p) AS BIGINT) AS pays,
       CAST(rank() OVER (ORDER BY sum(c) DESC, sum(o) DESC, sum(p) DESC) AS INTEGER) AS rank
FROM e WHERE id IS NOT NULL GROUP BY id
"""

PRODUCTS_ORDERED_TOGETHER_DUCKDB_SQL = """
WITH r AS (SELECT row_number() OVER () AS o, order_product_ids AS ids FROM user_visit_action
           WHERE order_product_ids IS NOT NULL),
x AS (SELECT o, unnest(string_split(ids, ',')) AS i FROM r),
e AS (SELECT DISTINCT o, TRY_CAST(i AS BIGINT) AS id FROM x
      WHERE regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL),
c AS (SELECT id, count(*) AS n FROM e GROUP BY id),
p AS (SELECT a.id AS product_a, b.id AS product_b, count(*) AS n FROM e a JOIN e b ON a.o = b.o AND a.id < b.id
      GROUP BY 1, 2)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS orders_together,
       p.n * CAST((SELECT count(DISTINCT o) FROM e) AS DOUBLE) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.id = product_a JOIN c cb ON cb.id = product_b
"""

DAILY_HOT_KEYWORDS_DUCKDB_SQL = """
WITH u AS (SELECT action_date, lower(search_keyword) AS keyword, CAST(count(DISTINCT user_id) AS BIGINT) AS users
           FROM user_visit_action WHERE search_keyword IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY action_date ORDER BY users DESC) AS INTEGER) AS rank FROM u)
SELECT action_date, keyword, users, rank FROM r WHERE rank <= 3
"""

USER_RETENTION_DUCKDB_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS day FROM user_visit_action),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM a),
n AS (SELECT first_day, count(DISTINCT user_id) AS all_users FROM f GROUP BY first_day)
SELECT f.first_day, CAST(day - f.first_day AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS users,
       count(*) / any_value(all_users) AS share
FROM f JOIN n ON f.first_day = n.first_day GROUP BY 1, 2
"""
