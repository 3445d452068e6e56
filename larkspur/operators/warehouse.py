"""The models of the warehouse, and the tests that they must pass together."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from . import item_lines, order_models

# The key of each model, and its column of money.
MODELS = {
    "daily_order_facts": (["order_date"], "revenue"),
    "customer_order_summary": (["customer_id"], "total_amount"),
    "customer_cohort_retention": (["cohort_month", "months_since"], "revenue"),
    "order_item_lines": (["order_id", "line"], None),
}


def build_models(orders: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """All models of one order table; ``records`` are the feed's valid ones, with their ``items``."""
    return {
        "daily_order_facts": order_models.daily_order_facts(orders),
        "customer_order_summary": order_models.customer_order_summary(orders),
        "customer_cohort_retention": order_models.customer_cohort_retention(orders),
        "order_item_lines": item_lines.order_item_lines(records),
    }


def model_totals(model: str, rows: DataFrame) -> DataFrame:
    """One row: the model's rows, orders and revenue, and its ``failures``, rows whose key is null or not unique."""
    key, money = MODELS[model]
    if money is None:
        sums, orders, revenue = [], F.count_distinct("order_id"), F.lit(None)
    else:
        sums = [F.sum("orders").alias("_orders"), F.sum(F.col(money).cast("decimal(38,2)")).alias("_revenue")]
        orders, revenue = F.coalesce(F.sum("_orders"), F.lit(0)), F.coalesce(F.sum("_revenue"), F.lit(0))
    by_key = rows.groupBy(*key).agg(F.count("*").alias("_n"), *sums)
    bad = reduce(or_, (F.col(c).isNull() for c in key), F.col("_n") > 1)
    return by_key.agg(
        F.lit(model).alias("model"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        orders.cast("long").alias("orders"),
        revenue.cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("failures"),
    )


def fit_to_publish(totals: list[Row]) -> bool:
    """Whether no key fails and the models of the order table agree on its orders and revenue."""
    agreed = {(t["orders"], t["revenue"]) for t in totals if MODELS[t["model"]][1] is not None}
    return len(agreed) == 1 and not any(t["failures"] for t in totals)
