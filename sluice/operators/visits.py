"""What visitors do on the shop site: sessions, searches, orders and returning users.

One row of the visit log is one action: a search, a click, an order or a payment. A session can
be huge (a crawler keeps one open for days), so nothing here sorts a session in one
task: :func:`stretches` cuts sessions by time, each stretch is worked on by itself, and only one row per
stretch is put in order within its session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.records import utc_day
from sluice.operators.ranking import rank_overall

STRETCH = ["session_id", "_stretch"]


def stretches(actions: DataFrame, seconds: int = 600) -> DataFrame:
    """Number the epoch-aligned interval of ``seconds`` in which each action happened, as ``_stretch``."""
    return actions.withColumn("_stretch", F.floor(F.unix_micros("action_time") / F.lit(seconds * 1_000_000)))


def id_list(ids: Column) -> Column:
    """The entries of a comma-joined list that are digits only and fit a bigint, repeats included.

    A null list gives an empty array.
    """
    entries = F.filter(F.split(ids, ",", -1), lambda e: e.rlike("^[0-9]+\\z"))
    return F.coalesce(F.array_compact(F.transform(entries, lambda e: e.try_cast("bigint"))), F.array().cast("array<bigint>"))


def page_jumps(actions: DataFrame) -> DataFrame:
    """How often visitors of each page went straight on to each other page of their session.

    Repeated rows are one action. ``from_page, to_page, jumps, rate``; the rate is the share of all actions on
    ``from_page``, those that ended a session included.
    """
    steps = stretches(actions.distinct().select("session_id", "action_time", "page_id"))
    order = Window.partitionBy(*STRETCH).orderBy("action_time", "page_id")
    inside = (steps.select("page_id", F.lead("page_id").over(order).alias("next_page"))
              .where(F.col("next_page").isNotNull()))
    moment = F.struct("action_time", "page_id")
    edges = steps.groupBy(*STRETCH).agg(F.min(moment).alias("first"), F.max(moment).alias("last"))
    between = edges.select(F.col("last.page_id").alias("page_id"), F.lead("first.page_id").over(
        Window.partitionBy("session_id").orderBy("_stretch")).alias("next_page"))
    jumps = inside.unionByName(between).groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("jumps"))
    actions_on_page = F.sum("jumps").over(Window.partitionBy("page_id"))
    return (jumps.withColumn("rate", F.col("jumps") / actions_on_page).where(F.col("next_page").isNotNull())
            .select(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"), "jumps", "rate"))


def keyword_orders(actions: DataFrame) -> DataFrame:
    """Searches of each keyword (in lower case) and the orders that followed them.

    An order is credited to the latest search strictly before it in its session; of several searches at that time, to
    the smallest keyword.
    """
    keyword = F.lower("search_keyword")
    moments = (stretches(actions.where(F.col("search_keyword").isNotNull() | F.col("order_product_ids").isNotNull()))
               .groupBy(*STRETCH, "action_time")
               .agg(F.min(keyword).alias("keyword"), F.count("order_product_ids").alias("orders")))
    before = Window.partitionBy(*STRETCH).orderBy("action_time").rowsBetween(Window.unboundedPreceding, -1)
    found = moments.withColumn("earlier", F.last("keyword", ignorenulls=True).over(before))
    inside = found.where("earlier IS NOT NULL AND orders > 0").select(F.col("earlier").alias("keyword"), "orders")
    ends = found.groupBy(*STRETCH).agg(
        F.max_by("keyword", F.when(F.col("keyword").isNotNull(), F.col("action_time"))).alias("last_keyword"),
        F.sum(F.when(F.col("earlier").isNull(), F.col("orders"))).alias("orders"))
    before = Window.partitionBy("session_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ends.select(F.last("last_keyword", ignorenulls=True).over(before).alias("keyword"), "orders")
               .where("keyword IS NOT NULL AND orders > 0"))
    searches = actions.where(F.col("search_keyword").isNotNull()).groupBy(keyword.alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"))
    credits = inside.unionByName(carried).select("keyword", F.lit(0).cast("bigint").alias("searches"), "orders")
    return (searches.withColumn("orders", F.lit(0).cast("bigint")).unionByName(credits)
            .groupBy("keyword").agg(F.sum("searches").alias("searches"), F.sum("orders").alias("orders")))


def category_popularity(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments of every category, ranked by the three in that order; equal categories share a rank."""
    def events(ids: Column, kind: str) -> Column:
        return F.transform(ids, lambda i: F.struct(i.alias("category_id"), *[
            F.lit(int(kind == k)).alias(k) for k in ("clicks", "orders", "pays")]))

    clicked = F.when(F.col("click_category_id") != -1, F.array("click_category_id")).otherwise(F.array().cast("array<bigint>"))
    rows = actions.select(F.inline(F.concat(
        events(clicked, "clicks"), events(id_list(F.col("order_category_ids")), "orders"),
        events(id_list(F.col("pay_category_ids")), "pays"))))
    totals = rows.groupBy("category_id").agg(*[F.sum(k).alias(k) for k in ("clicks", "orders", "pays")])
    return (rank_overall(totals, ["clicks", "orders", "pays"])
            .select("category_id", "clicks", "orders", "pays", F.col("rank").cast("int").alias("rank")))


def ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products found in a common order, and how much more often than chance (``lift``).

    Pairs are made inside an order, one product's partners at a time, and counted before they are shuffled. The pairs of
    a product with itself count the orders that hold it.
    """
    orders = (actions.where(F.col("order_product_ids").isNotNull())
              .select(F.array_sort(F.array_distinct(id_list(F.col("order_product_ids")))).alias("ids"))
              .where(F.size("ids") > 0))
    pairs = (orders.select("ids", F.posexplode("ids").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice("ids", F.col("place") + 1, F.size("ids"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    holding = pairs.where(F.col("product_a") == F.col("product_b"))
    a = holding.select("product_a", F.col("orders_together").alias("_a"))
    b = holding.select("product_b", F.col("orders_together").alias("_b"))
    n = orders.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (pairs.where(F.col("product_a") < F.col("product_b")).join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") * n / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))


def hot_keywords(actions: DataFrame, n: int = 3) -> DataFrame:
    """Each day's search keywords with the most distinct users, ranks 1 to ``n``; ties may add rows.

    Users are made distinct first, so the searches of a hot keyword are spread over many tasks before they are counted.
    """
    searches = actions.where(F.col("search_keyword").isNotNull()).select(
        "action_date", F.lower("search_keyword").alias("keyword"), "user_id")
    users = searches.distinct().groupBy("action_date", "keyword").agg(F.count("user_id").alias("users"))
    by_users = Window.partitionBy("action_date").orderBy(F.col("users").desc())
    return users.withColumn("rank", F.rank().over(by_users)).where(F.col("rank") <= n)


def retention(actions: DataFrame) -> DataFrame:
    """Users who first came on a day and how many of them were active so many days later, with their share."""
    days = actions.groupBy("user_id").agg(F.collect_set(utc_day("action_time")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    users = (active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("users")))
    all_users = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return users.select("first_day", "days_later", "users", (F.col("users") / all_users).alias("share"))
