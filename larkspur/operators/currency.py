"""The currency of orders, which feeds send beside the five order fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .merge import load_order


def sent_currency(rec: Column) -> Column:
    """A record's own ``currency`` if it is text, exactly as sent."""
    value = F.try_variant_get(rec, "$.currency", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def with_currency(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``currency`` to orders, from the last of their loaded ``records`` that names one; none is guessed."""
    named = records.filter(F.col("currency").isNotNull())
    last = named.groupBy("order_id").agg(F.max_by("currency", load_order()).alias("currency"))
    return orders.join(last, "order_id", "left").select(*orders.columns, "currency")
