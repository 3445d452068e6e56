"""Data-quality checks on stored tables: key unique and present, required columns set.

Each check yields ``(check, failures, passed)``.  Null checks share one pass; the
uniqueness check is one keyed count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rows(df: DataFrame, checks: Sequence[tuple[str, F.Column]]) -> DataFrame:
    """Turn one row of named counts into one row per check."""
    one = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("failures")) for name, _ in checks])
    )
    return one.select(stacked.alias("c")).select(
        F.col("c.check").alias("check"), F.col("c.failures").cast("long").alias("failures")
    )


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: rows whose key appears on more than one row (NULL keys not counted)."""
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("failures")
    )


def quality_checks(
    df: DataFrame,
    key: str,
    not_null: Sequence[str],
    extra: Sequence[tuple[str, F.Column]] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    checks = [(f"{c}_not_null", F.col(c).isNull()) for c in not_null] + list(extra)
    nulls = _rows(df, checks)
    unique = duplicate_key_rows(df, key).select(F.lit(f"{key}_unique").alias("check"), "failures")
    out = unique.unionByName(nulls).select("check", "failures", (F.col("failures") == 0).alias("passed"))
    return out


def staged_orders_audit(orders: DataFrame) -> DataFrame:
    """The order table's eight checks."""
    required = ["order_id", "customer_id", "status", "amount", "ordered_at", "loaded_at"]
    return quality_checks(
        orders, "order_id", required, extra=[("amount_non_negative", F.col("amount") < 0)]
    )


def products_audit(products: DataFrame) -> DataFrame:
    """The product table's four checks; prices may be negative or NULL."""
    return quality_checks(products, "id", ["id", "title", "fetched_at"])


# Reference SQL (DuckDB) of the two audits, for tests.
STAGED_ORDERS_AUDIT_SQL = """
SELECT "check", failures, failures = 0 AS passed FROM (
SELECT 'order_id_unique' AS "check",
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM staged_orders WHERE order_id IS NOT NULL
                               GROUP BY order_id HAVING count(*) > 1)), 0) AS failures
UNION ALL SELECT 'order_id_not_null', count(*) FILTER (WHERE order_id IS NULL) FROM staged_orders
UNION ALL SELECT 'customer_id_not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM staged_orders
UNION ALL SELECT 'status_not_null', count(*) FILTER (WHERE status IS NULL) FROM staged_orders
UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM staged_orders
UNION ALL SELECT 'ordered_at_not_null', count(*) FILTER (WHERE ordered_at IS NULL) FROM staged_orders
UNION ALL SELECT 'loaded_at_not_null', count(*) FILTER (WHERE loaded_at IS NULL) FROM staged_orders
UNION ALL SELECT 'amount_non_negative', count(*) FILTER (WHERE amount < 0) FROM staged_orders
)
"""

PRODUCTS_AUDIT_SQL = """
SELECT "check", failures, failures = 0 AS passed FROM (
SELECT 'id_unique' AS "check",
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM stored_products WHERE id IS NOT NULL
                               GROUP BY id HAVING count(*) > 1)), 0) AS failures
UNION ALL SELECT 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM stored_products
UNION ALL SELECT 'title_not_null', count(*) FILTER (WHERE title IS NULL) FROM stored_products
UNION ALL SELECT 'fetched_at_not_null', count(*) FILTER (WHERE fetched_at IS NULL) FROM stored_products
)
"""
