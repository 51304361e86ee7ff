"""Dimension tables from headerless tab-separated text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.text import read_delimited

CITY_COLUMNS = [("city_id", "bigint"), ("city_name", "string"), ("area", "string")]
PRODUCT_COLUMNS = [("product_id", "bigint"), ("product_name", "string"), ("seller_type", "string")]


def load_tab_dimensions(spark: SparkSession, city_path: str, product_path: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``kind, id, name, attr`` from the city and product files, and
    the rejected lines (``kind, line``) so callers can count them."""
    cities, bad_cities = read_delimited(spark, city_path, "\t", CITY_COLUMNS, ("city_id",))
    products, bad_products = read_delimited(spark, product_path, "\t", PRODUCT_COLUMNS, ("product_id",))
    rows = (products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                            F.col("product_name").alias("name"), F.col("seller_type").alias("attr"))
            .unionByName(cities.select(F.lit("city").alias("kind"), F.col("city_id").alias("id"),
                                       F.col("city_name").alias("name"), F.col("area").alias("attr"))))
    rejected = (bad_products.select(F.lit("product").alias("kind"), "line")
                .unionByName(bad_cities.select(F.lit("city").alias("kind"), "line")))
    return rows, rejected


LOAD_TAB_DIMENSIONS_DUCKDB_SQL = """
SELECT 'product' AS kind, product_id AS id, nullif(product_name, '') AS name, nullif(seller_type, '') AS attr
FROM product_info
UNION ALL
SELECT 'city', city_id, nullif(city_name, ''), nullif(area, '') FROM city_info
"""
