"""Click analytics over the shop's visit log.

A *click* is a visit row whose ``click_product_id`` names a product and whose
``city_id`` names a city; non-click rows carry -1 and drop out, as do ids
without a dimension row.  Products are grouped by their **name**, so
namesakes merge, and a city-share remark describes where each group's clicks
come from.

Scale notes: the click definition's ``click_product_id <> -1`` test is pushed
into the Parquet scan so non-click rows never reach a shuffle; the dimension
joins are left to the optimizer, which broadcasts a side only when its size
statistics are under the broadcast threshold.  Every grouping pre-aggregates
map-side, and rankings avoid a single task per area (see
:func:`rank_by_larger_count`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import materialize

OTHERS_LABEL = "其他"  # "others": the remainder label of the city-share remark


def enrich_clicks(actions: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks joined to their product and city: ``city_id, city_name, area,
    product_name, click_product_id``; one row per matching visit row."""
    visits = (actions.where(F.col("click_product_id") != -1)
              .select("click_product_id", "city_id"))
    prod = products.select(F.col("product_id").alias("click_product_id"), "product_name")
    city = cities.select("city_id", "city_name", "area")
    return (visits.join(prod, "click_product_id").join(city, "city_id")
            .select("city_id", "city_name", "area", "product_name", "click_product_id"))


def clicks_per_city(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Click count per ``keys`` and city name (``n``)."""
    return enriched.groupBy(*keys, "city_name").agg(F.count(F.lit(1)).alias("n"))


def area_product_clicks(enriched: DataFrame) -> DataFrame:
    """Clicks per area and product name; the NULL-area group counts 0."""
    return (enriched.groupBy("area", "product_name")
            .agg(F.count("area").alias("click_count")))


def remark_from_counts(counts: Column) -> Column:
    """City-share remark from an array of ``struct(city, clicks)``.

    The two cities with the most clicks (ties by name) each give
    ``<city> <p>%`` with ``p = clicks * 100 div total``; with more than two
    cities ``其他<rest>%`` follows, ``rest = 100 - p1 - p2``.  Joined by ','.
    """
    return F.call_function("city_remark", counts)


# Orders (city, clicks) pairs by clicks descending, then city name ascending.
_BY_CLICKS_THEN_CITY = """(a, b) ->
    CASE WHEN a.clicks > b.clicks THEN -1 WHEN a.clicks < b.clicks THEN 1
         WHEN a.city < b.city THEN -1 WHEN a.city > b.city THEN 1 ELSE 0 END"""

CITY_REMARK_PARTS_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_remark_parts(
    top ARRAY<STRUCT<city: STRING, pct: BIGINT>>, has_others BOOLEAN)
RETURNS STRING RETURN concat_ws(',',
    concat_ws(',', transform(top, x -> concat(x.city, ' ', CAST(x.pct AS STRING), '%'))),
    CASE WHEN has_others
         THEN concat('{OTHERS_LABEL}', CAST(100 - aggregate(top, 0L, (s, x) -> s + x.pct) AS STRING), '%')
    END)
"""

CITY_REMARK_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_remark(counts ARRAY<STRUCT<city: STRING, clicks: BIGINT>>)
RETURNS STRING RETURN city_remark_parts(
    transform(slice(array_sort(counts, {_BY_CLICKS_THEN_CITY}), 1, 2),
              x -> named_struct('city', x.city,
                                'pct', x.clicks * 100 div aggregate(counts, 0L, (s, y) -> s + y.clicks))),
    size(counts) > 2)
"""


def register_city_remark(spark: SparkSession) -> None:
    """Register ``city_remark(collect_list(struct(city, clicks)))`` for SQL.

    The function takes a group's per-city click counts, so callers
    pre-aggregate clicks per city (a map-side combinable count) and collect at
    most one entry per city: a hot group never ships its raw clicks to one task,
    and the remark does not depend on partitioning.
    """
    spark.sql(CITY_REMARK_PARTS_SQL)
    spark.sql(CITY_REMARK_SQL)


def city_share_remark(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, total, city_remark`` from enriched clicks; DataFrame form."""
    per_city = clicks_per_city(enriched, keys)
    return (per_city.groupBy(*keys)
            .agg(F.sum("n").alias("total"),
                 remark_from_counts(F.collect_list(F.struct(F.col("city_name").alias("city"),
                                                             F.col("n").alias("clicks"))))
                 .alias("city_remark")))


def rank_by_larger_count(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """Rank with gaps: 1 + number of rows in the group with a larger ``value``.

    Equal to ``rank() over (partition by group order by value desc)`` but
    computed from a histogram of values per group, so a group holding a large
    share of the rows is never sorted in a single task: only the distinct
    values of a group meet in one window, and the ranks join back on
    (group, value).  NULL groups rank among themselves.  The input is
    materialized once, as both the histogram and the join read it.
    """
    df = materialize(df)
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_same"))
    w = (Window.partitionBy(group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                        (F.coalesce(F.sum("_same").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return (df.join(ranks, F.col(group).eqNullSafe(F.col("_g")) & (F.col(value) == F.col("_v")))
            .drop("_g", "_v"))


def rank_area_products(counts: DataFrame) -> DataFrame:
    """Every (area, product_name) with its click_count and rank within the area."""
    return rank_by_larger_count(counts, "area", "click_count").select(
        "area", "product_name", "click_count", "rank")


def area_city_share(enriched: DataFrame) -> DataFrame:
    """Per non-NULL area: total clicks and the city-share remark."""
    return (city_share_remark(enriched.where(F.col("area").isNotNull()), ["area"])
            .select("area", F.col("total").alias("clicks"), "city_remark"))


def top_products_by_area(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Products ranked by clicks in each area, ranks 1..n kept (ties may add
    rows), with each product's city-share remark.

    ``rank() <= n`` is planned as a window group limit, which keeps only the
    top rows of each area inside every map task before the shuffle on area.
    """
    per_city = clicks_per_city(enriched, ["area", "product_name"])
    groups = (per_city.groupBy("area", "product_name")
              .agg(F.sum(F.when(F.col("area").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
                   .alias("click_count"),
                   remark_from_counts(F.collect_list(F.struct(F.col("city_name").alias("city"),
                                                               F.col("n").alias("clicks"))))
                   .alias("city_remark")))
    w = Window.partitionBy("area").orderBy(F.col("click_count").desc())
    return (groups.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
            .select("area", "product_name", "click_count", "city_remark", "rank"))
