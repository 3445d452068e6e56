"""Models over the loaded order table: daily facts, customer summaries, top spenders, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timecols import utc_date


def daily_order_facts(orders: DataFrame) -> DataFrame:
    """Per UTC order date: orders, distinct customers and exact revenue."""
    return orders.groupBy(utc_date(F.col("ordered_at")).alias("order_date")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, exact spend, first and last order times.

    A customer with a large share of all orders is combined map-side like any other.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
    )


def top_customers_by_spend(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers of greatest spend, ties to the smaller id, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only ``k`` rows
    per partition move; the final ranking runs on at most ``k`` rows.
    """
    top = summary.orderBy(F.desc("total_amount"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_amount", "orders"
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and later month: returning customers, their orders and revenue.

    Orders are first added up by customer and month, so a customer with a large share of all
    orders is a few rows by the time customers are looked at one by one.
    """
    monthly = orders.groupBy("customer_id", F.trunc(utc_date(F.col("ordered_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue",
    )
