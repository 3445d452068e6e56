"""The item lines that feeds send inside order records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.coerce import with_whole_number
from .merge import load_order


def sent_items(rec: Column) -> Column:
    """A record's ``items`` as a list of variants; NULL unless it is a JSON list."""
    return F.try_variant_get(rec, "$.items", "array<variant>")


def order_item_lines(records: DataFrame) -> DataFrame:
    """One row per line of each order's last list of items.

    ``records`` are valid typed records with ``items`` (see ``sent_items``).  Lists replace each
    other as a whole, an empty one too; records without a list leave the earlier one standing.
    """
    last = (
        records.filter(F.col("items").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(F.struct("day", "items"), load_order()).alias("last"))
    )
    lines = last.select("order_id", F.col("last.day").alias("day"), F.posexplode("last.items").alias("line", "item"))
    lines = lines.withColumn("_sku", F.try_variant_get("item", "$.sku", "variant"))
    lines = with_whole_number(lines, F.try_variant_get("item", "$.qty", "variant"), "qty")
    sku = F.when(F.schema_of_variant("_sku") == "STRING", F.try_variant_get("_sku", "$", "string"))
    return lines.select("order_id", F.col("line").cast("int"), sku.alias("sku"), "qty", "day")
