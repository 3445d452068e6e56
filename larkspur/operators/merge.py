"""Key collapse and upserts, as row-by-row ``INSERT ... ON CONFLICT`` would leave them.

Arrival order decides every conflict, never time stamps or values.  Each incoming order
record carries ``seq = (stamp, day, feed_id, page, pos)``, the load order: that of its run, then
that within it.  A repeated key ends
with the customer of its first record and the other values of its last.  Merging into a
stored table keeps the stored customer and replaces everything else.

Collapse and merge are one aggregation keyed by ``order_id`` over the union of stored
rows and incoming records: stored rows sort before every record, so ``min_by`` of the
customer picks the stored one when present and ``max_by`` of the values picks the last
record.  That is a single shuffle on the key, with map-side partial aggregation, instead
of a collapse shuffle followed by a join shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

ORDER_COLUMNS = ["order_id", "customer_id", "status", "amount", "ordered_at", "loaded_at"]
VALUE_FIELDS = ["status", "amount", "ordered_at"]


def load_order(run_ts: Column | None = None) -> Column:
    """The sort key of a record; stored rows have source 0 and come first.  Records of one run need no stamp."""
    return F.struct(
        F.lit(1).alias("src"),
        (F.lit(None).cast("timestamp") if run_ts is None else run_ts).alias("run"),
        F.col("day"),
        F.col("feed_id"),
        F.col("page"),
        F.col("pos"),
    )


def _stored_rows(target: DataFrame) -> DataFrame:
    return target.select(
        "order_id",
        "customer_id",
        *VALUE_FIELDS,
        "loaded_at",
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("run"),
            F.lit(None).cast("date").alias("day"),
            F.lit(None).cast("long").alias("feed_id"),
            F.lit(None).cast("int").alias("page"),
            F.lit(None).cast("int").alias("pos"),
        ).alias("seq"),
    )


def _incoming_rows(records: DataFrame, run_ts: Column) -> DataFrame:
    return records.select(
        "order_id",
        "customer_id",
        *[F.col(c) for c in VALUE_FIELDS],
        run_ts.alias("loaded_at"),
        load_order(run_ts).alias("seq"),
    )


def _merge(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*VALUE_FIELDS, "loaded_at"), F.col("seq"))
    return rows.groupBy("order_id").agg(
        F.min_by("customer_id", F.col("seq")).alias("customer_id"),
        last.alias("_last"),
        F.count_if(F.col("seq.src") == 1).alias("sent"),
        F.max(F.col("seq.src") == 0).alias("_stored"),
    )


def collapse_duplicate_keys(records: DataFrame) -> DataFrame:
    """One row per order_id from valid typed records in load order.

    ``customer_id`` of the first record; status, amount and ordered_at of the last;
    ``sent`` the number of records.
    """
    merged = _merge(_incoming_rows(records, F.lit(None).cast("timestamp")))
    return merged.select(
        "order_id",
        "customer_id",
        *[F.col("_last")[c].alias(c) for c in VALUE_FIELDS],
        F.col("sent").cast("long"),
    )


def upsert_orders_detail(target: DataFrame, records: DataFrame, run_ts: Column) -> DataFrame:
    """The merged order table with two flags per row.

    ``stamped``: the run inserted or updated the row (it has records);
    ``was_stored``: the key was in the target before the run.
    """
    rows = _stored_rows(target).unionByName(_incoming_rows(records, run_ts))
    merged = _merge(rows)
    return merged.select(
        "order_id",
        "customer_id",
        *[F.col("_last")[c].alias(c) for c in VALUE_FIELDS],
        F.col("_last")["loaded_at"].alias("loaded_at"),
        (F.col("sent") > 0).alias("stamped"),
        F.coalesce(F.col("_stored"), F.lit(False)).alias("was_stored"),
    )


def upsert_orders(target: DataFrame, records: DataFrame, run_ts: Column) -> DataFrame:
    """Merge valid typed records into the stored order table under one stamp ``run_ts``."""
    return as_order_table(upsert_orders_detail(target, records, run_ts))


def as_order_table(df: DataFrame) -> DataFrame:
    """Project to the stored order table's columns and types."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ORDERS.fields]
    )
