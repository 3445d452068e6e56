"""Positions in a total order without funnelling rows through one task.

A window ``row_number()`` with no partition puts every row in one task.  Instead the
rows are range-partitioned on the sort key, each range counts its rows, the few range
counts become offsets, and a row's position is its range's offset plus its number
within the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..runtime import stored


def with_positions(df: DataFrame, key: str, name: str = "rn") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``key`` (unique key)."""
    # Range boundaries are drawn from a sample, so the ranges are fixed once and then read twice.
    ranged = stored(df.repartitionByRange(key).withColumn("_part", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = Window.partitionBy("_part").orderBy(key)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(offsets, "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_off")
        .orderBy(key)
    )


# Reference SQL (DuckDB) of the stored products in id order with positions, for tests.
PRODUCTS_SORTED_SQL = """
SELECT id, title, price, fetched_at, row_number() OVER (ORDER BY id) AS rn
FROM stored_products ORDER BY id
"""
