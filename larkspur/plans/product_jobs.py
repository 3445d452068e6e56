"""Product jobs over a directory holding ``stored_products`` and ``product_feed``.

The product job creates the typed table when absent, checks every fetch against the
table's rules, applies passing fetches in ``fetch_id`` order, publishes the result
atomically and reads it back in id order with positions and the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import products as ops
from ..operators import quality
from ..operators.ordering import with_positions
from ..runtime import new_work_dir, persist
from ..sinks.keyed_table import KeyedTable
from ..sinks.publish import quoted, table_exists, unique_table_name
from ..sources import tables

PRODUCT_DDL = (
    "id BIGINT NOT NULL COMMENT 'key', title STRING NOT NULL, "
    "price DECIMAL(10,2), fetched_at TIMESTAMP NOT NULL"
)


def create_table_if_absent(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the typed product table at ``location`` unless ``name`` already exists.

    An existing table is left exactly as it is.  Returns the table's rows.
    """
    if not table_exists(spark, name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({PRODUCT_DDL}) USING parquet "
            f"LOCATION {quoted(location)} TBLPROPERTIES ('primary_key' = 'id')"
        )
    return spark.table(name).select(*ops.PRODUCT_COLUMNS)


def register_stored_products(spark: SparkSession, tables_dir: str) -> str:
    """Expose the directory's stored product table under a fresh catalog name."""
    name = unique_table_name("stored_products")
    path = tables.table_path(tables_dir, "stored_products")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quoted(path)}")
    return name


def create_table_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product table exists, so creating it if absent changes nothing."""
    name = register_stored_products(spark, tables_dir)
    return create_table_if_absent(spark, name, tables.table_path(tables_dir, "stored_products"))


def products_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four named columns of the stored table, as stored."""
    return tables.stored_products(spark, tables_dir).select(*ops.PRODUCT_COLUMNS)


def products_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products in ascending id with 1-based positions."""
    return with_positions(products_scan(spark, tables_dir), "id")


def typed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.typed_products(tables.product_feed(spark, tables_dir))


def product_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_contract(ops.typed_products(tables.product_feed(spark, tables_dir)))


class ProductLoad:
    """Typed fetches, their verdicts and the upserted table, computed once."""

    def __init__(self, stored: DataFrame, feed: DataFrame):
        self.stored = stored
        self.typed = persist(ops.typed_products(feed, keep_sent_id=True))
        self.verdicts = persist(ops.product_contract(self.typed))
        self.passing = ops.passing_rows(self.typed, self.verdicts)
        self.table = ops.upsert_products(stored, self.passing)


def _load(spark: SparkSession, tables_dir: str) -> ProductLoad:
    return ProductLoad(tables.stored_products(spark, tables_dir), tables.product_feed(spark, tables_dir))


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).table


def product_load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return ops.load_metrics(load.stored, load.typed, load.verdicts)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return ops.price_history(load.stored, load.passing)


def row_count_idempotency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the fetches once, then again to the written result, and compare."""
    feed = tables.product_feed(spark, tables_dir)
    once = ProductLoad(tables.stored_products(spark, tables_dir), feed).table
    first_dir = new_work_dir(spark, "products-once")
    once.write.parquet(first_dir)
    first = spark.read.parquet(first_dir)
    second = ProductLoad(first, feed).table
    a, b = first.alias("a"), second.alias("b")
    differs = F.lit(False)
    for c in ops.PRODUCT_COLUMNS[1:]:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    missing = F.col("a.id").isNull() | F.col("b.id").isNull()
    return a.join(b, F.col("a.id") == F.col("b.id"), "full_outer").agg(
        F.count(F.col("a.id")).cast("long").alias("rows_once"),
        F.count(F.col("b.id")).cast("long").alias("rows_twice"),
        F.count_if(missing | differs).cast("long").alias("changed"),
    )


def product_upsert_load(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """The product job end to end; returns the published table in id order.

    With ``table`` and ``root``, a lasting table goes on from what it holds, and only the buckets of
    fetched products are rewritten.
    """
    root = root or new_work_dir(spark, "product-load")
    store = KeyedTable(spark, table or unique_table_name("products"), root, "id", schemas.STORED_PRODUCTS, ["id", "title", "fetched_at"])
    feed = tables.product_feed(spark, tables_dir)
    if store.exists():
        rows = ProductLoad(store.read(), feed).passing
        touched = store.touched(rows)
        published = store.replace(ops.upsert_products(store.read(touched), rows), touched)
    else:
        current = create_table_if_absent(spark, register_stored_products(spark, tables_dir), root + "/initial")
        published = store.replace(ProductLoad(current, feed).table)
    positioned = persist(with_positions(published, "id"))
    total = positioned.count()
    return positioned.withColumn("total", F.lit(total).cast("long"))


def products_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.products_audit(tables.stored_products(spark, tables_dir))
