"""Sessions, orders and user models against brute-force versions, on visit rows made up for the tests."""

import datetime
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators import ranking, visits
from sluice.plans import visits as jobs
from sluice.sources.cells import latest_profiles

SCHEMA = """action_date string, user_id long, session_id string, page_id long, action_time timestamp, search_keyword string,
    click_category_id long, click_product_id long, order_category_ids string, order_product_ids string,
    pay_category_ids string, pay_product_ids string, city_id long"""
START = datetime.datetime(2025, 3, 1, 23, 50)


def action(session="a", seconds=0, page=1, user=1, search=None, category=-1, product=-1, orders=(None, None), pays=(None, None)):
    time = START + datetime.timedelta(seconds=seconds)
    return (str(time.date()), user, session, page, time, search, category, product, *orders, *pays, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_jumps_of_a_huge_session(spark):
    rows = [action("huge", i * 37, i * i % 11) for i in range(900)] + [action(f"s{i % 50}", i * 1300, i % 3) for i in range(200)]
    rows += [action("tie", 5, 9), action("tie", 5, 2), action("tie", 5, 2)]  # the last two are one action
    got = {(r.from_page, r.to_page): (r.jumps, r.rate) for r in visits.page_jumps(frame(spark, rows)).collect()}
    distinct, sessions = sorted(set(rows), key=lambda r: (r[2], r[4], r[3])), {r[2] for r in rows}
    want = Counter((a[3], b[3]) for a, b in zip(distinct, distinct[1:]) if a[2] == b[2])
    on_page = Counter(r[3] for r in distinct)
    assert got == {k: (n, pytest.approx(n / on_page[k[0]])) for k, n in want.items()}
    assert sum(n for n, _ in got.values()) == len(distinct) - len(sessions)


def test_orders_are_credited_across_stretches(spark):
    rows = [action(seconds=0, search="B"), action(seconds=0, search="a"), action(seconds=0, orders=("1", "1")),
            action(seconds=4000, orders=("1", "1")), action(seconds=4000, orders=("1", "1")),
            action(seconds=9000, search="C"), action(seconds=9001, orders=("1", "1")), action("b", 9999, orders=("1", "1"))]
    got = {tuple(r) for r in visits.keyword_orders(frame(spark, rows)).collect()}
    assert got == {("a", 1, 2), ("b", 1, 0), ("c", 1, 1)}


def test_pairs_of_one_very_long_order_and_odd_lists(spark):
    lists = [",".join(str(i % 150) for i in range(400)), "3,1,3,2", "2,1", "1", "", "x,-1,1.5, 4", "007,1", "9" * 30 + ",1", "1,2\n", None]
    rows = [action(orders=(None, ids)) for ids in lists + lists[1:3]]
    orders = [sorted({int(i) for i in (r[9] or "").split(",") if i.isascii() and i.isdigit() and int(i) < 2 ** 63}) for r in rows]
    orders = [o for o in orders if o]
    holding, together = Counter(i for o in orders for i in o), Counter(p for o in orders for p in combinations(o, 2))
    got = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in visits.ordered_together(frame(spark, rows)).collect()}
    assert got == {(a, b): (n, pytest.approx(n * len(orders) / (holding[a] * holding[b]))) for (a, b), n in together.items()}


def test_categories_equal_in_all_measures_share_a_rank(spark):
    rows = [action(category=1), action(category=2), action(category=2), action(category=3), action(orders=("3,x,,4,4", None)),
            action(pays=("5, 5,-5", None)), action(orders=("6", None)), action(orders=("7", None))]
    got = {r.category_id: tuple(r)[1:] for r in visits.category_popularity(frame(spark, rows)).collect()}
    assert got == {2: (2, 0, 0, 1), 3: (1, 1, 0, 2), 1: (1, 0, 0, 3), 4: (0, 2, 0, 4), 6: (0, 1, 0, 5), 7: (0, 1, 0, 5), 5: (0, 0, 1, 7)}


def test_ranks_over_many_tasks(spark):
    rows = spark.range(5000).selectExpr("id % 700 AS a", "id % 3 AS b")
    ranks = ranking.rank_overall(rows, ["a", "b"])
    values = sorted(((i % 700, i % 3) for i in range(5000)), reverse=True)
    assert {(r.a, r.b): r.rank for r in ranks.collect()} == {v: values.index(v) + 1 for v in set(values)}


def test_keywords_by_users_ignore_case_and_repeats(spark):
    rows = [action(user=u, search=k) for u, k in [(1, "Ä"), (2, "ä"), (2, "ä"), (1, "x"), (1, "X"), (3, ""), (4, "z"), (5, "z")]]
    got = {(r.keyword, r.users, r["rank"]) for r in visits.hot_keywords(frame(spark, rows), 3).collect()}
    assert got == {("ä", 2, 1), ("z", 2, 1), ("x", 1, 3), ("", 1, 3)}


def test_recommendations_follow_the_users_and_keep_the_hits(spark, sf001):
    lists = jobs.recommend_products(spark, sf001).persist()
    clicks = jobs.product_clicks(spark, sf001).persist()
    last = clicks.agg(F.max("day")).first()[0]
    before, after = clicks.where(F.col("day") < last), clicks.where(F.col("day") == last).drop("day").distinct()
    assert lists.groupBy("user_id").agg(F.count_distinct("product_id").alias("n"), F.max("rank").alias("m")).where("n != 10 OR m != 10").isEmpty()
    assert lists.select("user_id").distinct().count() == before.select("user_id").distinct().count()
    popular = before.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10)
    after = after.join(before, "user_id", "left_semi").persist()
    hits = after.join(lists, ["user_id", "product_id"]).select("user_id").distinct().count()
    assert hits >= 0.9 * after.join(popular, "product_id").select("user_id").distinct().count() > 0
    own = lists.groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("own"))
    assert own.select("own").distinct().count() > own.count() / 4


def cell(qualifier, ts, value, family=b"info"):
    return (family, qualifier, ts, value)


CELLS = [cell(b"age", 5, b"30"), cell(b"age", 9, b"x1"), cell(b"name", 3, b"\x7f"), cell(b"name", 3, b"\xc3\xa9"), cell(b"name", 2, b"zz"),
         cell(b"city", 1, b"a\xffb\xe4\xb8"), cell(b"tag", 7, b"no"), cell(b"tag", 1, b"", b"ext"), cell(b"phone", None, b"1"),
         cell(b"phone", 1, None), cell(None, 1, b"1"), None]  # values that are not valid UTF-8 are corrupted on purpose


@pytest.mark.parametrize("cells", [CELLS, CELLS[::-1]])
def test_newest_version_of_each_profile_field(spark, cells):
    rows = spark.createDataFrame([(b"\x00k", cells), (b"e", []), (b"n", None), (b"a", [cell(b"age", 1, b"041"), cell(b"age", 0, b"5")])],
                                 "row_key binary, cells array<struct<family binary, qualifier binary, ts long, value binary>>")
    got = {bytes(r.row_key): tuple(r)[1:] for r in latest_profiles(rows).collect()}
    nothing = (None,) * 5
    assert got == {b"\x00k": ("é", None, None, "a�b�", ""), b"e": nothing, b"n": nothing, b"a": (None, 41, None, None, None)}
