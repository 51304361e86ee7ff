"""Click-analytics jobs over ``user_visit_action``, ``product_info`` and ``city_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import first_code_unit_bucket
from sluice.operators import clicks as ops
from sluice.session import run_dir
from sluice.sources.catalog import register_parquet_tables, sql_in_database
from sluice.sources.tables import load_table, table_path

CLICK_TABLES = ("user_visit_action", "product_info", "city_info")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.enrich_clicks(load_table(spark, data_dir, "user_visit_action"),
                             load_table(spark, data_dir, "product_info"),
                             load_table(spark, data_dir, "city_info"))


def register_click_catalog(spark: SparkSession, data_dir: str, database: str = "shop") -> str:
    """Register the three click tables under ``database`` in the session catalog."""
    register_parquet_tables(
        spark, database, {t: table_path(data_dir, t) for t in CLICK_TABLES},
        database_location=f"{run_dir(spark, 'catalog')}/{database}.db")
    return database


# The top-products report as SQL over catalog tables.  Clicks are counted per
# (area, product, city) first, so the remark collects one entry per city.
TOP_PRODUCTS_SQL = """
WITH clicks AS (
  SELECT c.area, p.product_name, c.city_name
  FROM user_visit_action v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info c ON v.city_id = c.city_id
  WHERE v.click_product_id <> -1
),
per_city AS (
  SELECT area, product_name, city_name, count(*) AS n
  FROM clicks GROUP BY area, product_name, city_name
),
per_product AS (
  SELECT area, product_name,
         CAST(sum(CASE WHEN area IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS click_count,
         city_remark(collect_list(named_struct('city', city_name, 'clicks', n))) AS city_remark
  FROM per_city GROUP BY area, product_name
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank FROM per_product
)
SELECT area, product_name, click_count, city_remark, rank FROM ranked WHERE rank <= {n}
"""

# Reference result of the top-products report, written for DuckDB.
TOP_PRODUCTS_BY_AREA_DUCKDB_SQL = """
WITH clicks AS (
  SELECT c.area, p.product_name, c.city_name FROM user_visit_action v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info c ON v.city_id = c.city_id),
pc AS (SELECT area, product_name, city_name, count(*) AS n FROM clicks GROUP BY area, product_name, city_name),
rc AS (SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY n DESC, city_name) AS rn,
              sum(n) OVER (PARTITION BY area, product_name) AS total,
              count(*) OVER (PARTITION BY area, product_name) AS ncity FROM pc),
g AS (SELECT area, product_name,
        CAST(sum(CASE WHEN area IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS click_count,
        string_agg(city_name || ' ' || CAST(n * 100 // total AS VARCHAR) || '%', ',' ORDER BY rn)
          FILTER (WHERE rn <= 2)
        || CASE WHEN max(ncity) > 2
                THEN ',其他' || CAST(100 - sum(n * 100 // total) FILTER (WHERE rn <= 2) AS VARCHAR) || '%'
                ELSE '' END AS city_remark
      FROM rc GROUP BY area, product_name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM g)
SELECT area, product_name, click_count, city_remark, rank FROM r WHERE rank <= 3
"""

AREA_PRODUCT_CLICKS_DUCKDB_SQL = """
SELECT c.area, p.product_name, CAST(count(c.area) AS BIGINT) AS click_count
FROM user_visit_action v
JOIN product_info p ON v.click_product_id = p.product_id
JOIN city_info c ON v.city_id = c.city_id
GROUP BY c.area, p.product_name
"""

ENRICH_CLICKS_DUCKDB_SQL = """
SELECT c.city_id, c.city_name, c.area, p.product_name, v.click_product_id
FROM user_visit_action v
JOIN product_info p ON v.click_product_id = p.product_id
JOIN city_info c ON v.city_id = c.city_id
"""

RANK_AREA_PRODUCTS_DUCKDB_SQL = f"""
WITH g AS ({AREA_PRODUCT_CLICKS_DUCKDB_SQL})
SELECT area, product_name, click_count,
       CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank FROM g
"""

def _city_remark_duckdb(area_filter: str, columns: str) -> str:
    """DuckDB reference for per-area city-share remarks."""
    return f"""
WITH clicks AS (
  SELECT c.area, c.city_name FROM user_visit_action v
  JOIN product_info p ON v.click_product_id = p.product_id
  JOIN city_info c ON v.city_id = c.city_id {area_filter}),
pc AS (SELECT area, city_name, count(*) AS n FROM clicks GROUP BY area, city_name),
rc AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY n DESC, city_name) AS rn,
              sum(n) OVER (PARTITION BY area) AS total, count(*) OVER (PARTITION BY area) AS ncity FROM pc),
g AS (SELECT area, CAST(max(total) AS BIGINT) AS clicks,
       string_agg(city_name || ' ' || CAST(n * 100 // total AS VARCHAR) || '%', ',' ORDER BY rn)
         FILTER (WHERE rn <= 2)
       || CASE WHEN max(ncity) > 2
               THEN ',其他' || CAST(100 - sum(n * 100 // total) FILTER (WHERE rn <= 2) AS VARCHAR) || '%'
               ELSE '' END AS city_remark
      FROM rc GROUP BY area)
SELECT {columns} FROM g
"""


AREA_CITY_SHARE_DUCKDB_SQL = _city_remark_duckdb("WHERE c.area IS NOT NULL", "area, clicks, city_remark")

CITY_REMARK_SQL_FUNCTION_DUCKDB_SQL = _city_remark_duckdb("", "area, city_remark")

PREVIEW_ROWS_DUCKDB_SQL = "SELECT * FROM product_info ORDER BY product_id LIMIT 20"

# First UTF-16 code unit of the name, modulo 3 (empty name: 0).
_FIRST_UNIT_DUCKDB = """
CASE WHEN length(product_name) = 0 THEN 0
     WHEN unicode(product_name) >= 65536 THEN (55296 + ((unicode(product_name) - 65536) >> 10)) % 3
     ELSE unicode(product_name) % 3 END
"""

PARTITION_BY_FIRST_CHAR_DUCKDB_SQL = f"""
SELECT product_id, product_name, CAST({_FIRST_UNIT_DUCKDB} AS INTEGER) AS partition FROM product_info
"""

PARTITION_CONTENTS_DUCKDB_SQL = f"""
WITH p AS (SELECT CAST({_FIRST_UNIT_DUCKDB} AS INTEGER) AS partition, product_name FROM product_info),
ids AS (SELECT CAST(range AS INTEGER) AS partition FROM range(3))
SELECT ids.partition, CAST(count(p.product_name) AS BIGINT) AS items,
       min(p.product_name) AS first_item, max(p.product_name) AS last_item
FROM ids LEFT JOIN p ON ids.partition = p.partition GROUP BY ids.partition
"""


def top_products_by_area(spark: SparkSession, data_dir: str, n: int = 3,
                         database: str = "shop") -> DataFrame:
    """Flagship report: top-``n`` product names per area with city shares.

    Registers the inputs as catalog tables and the ``city_remark`` SQL
    function, then runs one SQL statement that Catalyst plans as scan, join,
    two-phase aggregate and a window group limit.
    """
    register_click_catalog(spark, data_dir, database)
    ops.register_city_remark(spark)
    return sql_in_database(spark, database, TOP_PRODUCTS_SQL.format(n=int(n)))


def top_products_by_area_frame(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The same report through the DataFrame API, without a catalog."""
    ops.register_city_remark(spark)
    return ops.top_products_by_area(_enriched(spark, data_dir), n)


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.area_product_clicks(_enriched(spark, data_dir))


def enrich_clicks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the enriched clicks as a Parquet table and return the written table."""
    out_path = out_path or f"{run_dir(spark, 'enriched_clicks')}/enriched_clicks"
    _enriched(spark, data_dir).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


CATALOG_AREA_CLICKS_SQL = """
SELECT c.area, p.product_name, count(c.area) AS click_count
FROM user_visit_action v
JOIN product_info p ON v.click_product_id = p.product_id
JOIN city_info c ON v.city_id = c.city_id
WHERE v.click_product_id <> -1
GROUP BY c.area, p.product_name
"""


def catalog_area_clicks(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    """Clicks per area and product name by SQL over a named catalog database."""
    register_click_catalog(spark, data_dir, database)
    return sql_in_database(spark, database, CATALOG_AREA_CLICKS_SQL)


CITY_REMARK_PER_AREA_SQL = """
SELECT area, city_remark(collect_list(named_struct('city', city_name, 'clicks', n))) AS city_remark
FROM (SELECT c.area, c.city_name, count(*) AS n
      FROM user_visit_action v
      JOIN product_info p ON v.click_product_id = p.product_id
      JOIN city_info c ON v.city_id = c.city_id
      WHERE v.click_product_id <> -1
      GROUP BY c.area, c.city_name)
GROUP BY area
"""


def city_remark_sql_function(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    """The city-share remark per area, called by name from SQL."""
    register_click_catalog(spark, data_dir, database)
    ops.register_city_remark(spark)
    return sql_in_database(spark, database, CITY_REMARK_PER_AREA_SQL)


def rank_area_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rank_area_products(ops.area_product_clicks(_enriched(spark, data_dir)))


def area_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    ops.register_city_remark(spark)
    return ops.area_city_share(_enriched(spark, data_dir))


def approx_distinct_users_by_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clicking users per area (HyperLogLog++, mergeable
    sketches, so a hot area is combined map-side like any aggregate)."""
    actions = load_table(spark, data_dir, "user_visit_action")
    visits = actions.where(F.col("click_product_id") != -1).select("click_product_id", "city_id", "user_id")
    prod = load_table(spark, data_dir, "product_info").select(F.col("product_id").alias("click_product_id"))
    city = load_table(spark, data_dir, "city_info").select("city_id", "area")
    return (visits.join(prod, "click_product_id").join(city, "city_id")
            .groupBy("area").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the smallest ids (a top-n, not a full sort)."""
    return load_table(spark, data_dir, "product_info").orderBy("product_id").limit(n)


def partition_by_first_char(spark: SparkSession, data_dir: str, n: int = 3, path: str | None = None) -> DataFrame:
    """Products stored in partition ``first UTF-16 unit of the name mod n`` of the new table at ``path``.

    A reader that asks for one partition opens only that partition's folder.
    """
    path = path or f"{run_dir(spark, 'products_by_first_char')}/products"
    products = load_table(spark, data_dir, "product_info").select("product_id", "product_name")
    bucket = first_code_unit_bucket("product_name", n)
    products.withColumn("partition", bucket).write.partitionBy("partition").parquet(path)
    return spark.read.schema("product_id bigint, product_name string, partition int").parquet(path)


def partition_contents(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per partition 0..n-1: item count and smallest and largest name."""
    products = load_table(spark, data_dir, "product_info")
    per = (products.groupBy(first_code_unit_bucket("product_name", n).alias("partition"))
           .agg(F.count(F.lit(1)).alias("items"), F.min("product_name").alias("first_item"),
                F.max("product_name").alias("last_item")))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return (ids.join(per, "partition", "left")
            .select("partition", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    "first_item", "last_item"))
