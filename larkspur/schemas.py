"""Declared schemas of the tables the jobs read and write.

Landed and stored tables are always read with these schemas, never inferred, so a
drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)
PRICE = DecimalType(10, 2)

# One row per HTTP attempt to fetch one page of one feed's listing for one day.
ORDER_PAGES = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("day", DateType()),
        StructField("page", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# The stored order table, key order_id.
ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("status", StringType()),
        StructField("amount", AMOUNT),
        StructField("ordered_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The load run log, key run_id.
LOAD_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feed_id", LongType()),
        StructField("day", DateType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("outcome", StringType()),
    ]
)

# Change events from the upstream order database's log.
ORDER_CHANGES = StructType(
    [
        StructField("lsn", LongType()),
        StructField("op", StringType()),
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("status", StringType()),
        StructField("amount", AMOUNT),
        StructField("ordered_at", TimestampType()),
        StructField("committed_at", TimestampType()),
    ]
)

# The stored product table as landed: id is wider than the typed table's key.
STORED_PRODUCTS = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("price", PRICE),
        StructField("fetched_at", TimestampType()),
    ]
)

# Products as fetched from the product API; each fetch_id is one load.
PRODUCT_FEED = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("price", DoubleType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# The event stream; ``ts`` is UTC.
EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

# A rejected record as it was sent, with its error codes.
DEAD_LETTER = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("day", DateType()),
        StructField("row", StringType()),
        StructField("error", StringType()),
    ]
)
