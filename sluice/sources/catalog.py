"""Catalog databases and tables over Parquet data.

Works with the default in-memory catalog and with a Hive metastore alike:
tables are external (``LOCATION``), so dropping one never deletes its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_parquet_tables(spark: SparkSession, database: str, tables: dict[str, str],
                            database_location: str | None = None) -> None:
    """Create ``database`` if needed and (re)point each table at its Parquet path.

    Only external tables are ever replaced; a managed table of the same name
    (whose data a drop would delete) is left alone and reported.
    """
    location = f" LOCATION {_literal(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{location}")
    for name, path in tables.items():
        qualified = f"{_ident(database)}.{_ident(name)}"
        if spark.catalog.tableExists(f"{database}.{name}"):
            kind = spark.catalog.getTable(f"{database}.{name}").tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{database}.{name} is a {kind.lower()} table; not replacing it")
            # Dropping an external table removes only its catalog entry.
            spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {_literal(path)}")


def sql_in_database(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Run ``statement`` with ``database`` as the current database.

    Table names are resolved when the statement is analysed, so the caller's
    current database is restored right after and the session is left as it was.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Scan ``database.name`` from the session catalog."""
    return spark.table(f"{_ident(database)}.{_ident(name)}")
