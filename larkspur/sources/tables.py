"""Read the landed and stored tables of a directory with declared schemas.

A directory holds one Parquet dataset per table, named ``<table>.parquet``.  Reads
never infer a schema; selecting the declared columns lets Parquet prune the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "order_pages": schemas.ORDER_PAGES,
    "staged_orders": schemas.ORDERS,
    "load_runs": schemas.LOAD_RUNS,
    "order_changes": schemas.ORDER_CHANGES,
    "stored_products": schemas.STORED_PRODUCTS,
    "product_feed": schemas.PRODUCT_FEED,
    "events": schemas.EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def order_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_pages")


def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_orders")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_changes")


def stored_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_products")


def product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_feed")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")
