"""Visits of users: events that follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_SECOND, utc_hour

GAP_MINUTES = 30


def _numbered(rows: DataFrame, key: list[str], starts: str, ended: Column, gap: int) -> DataFrame:
    """Add ``visit``: rows of a key share it until one starts more than ``gap`` after all before it have ended."""
    in_time = Window.partitionBy(*key).orderBy(starts)
    pause = F.unix_micros(starts) - F.unix_micros(F.max(ended).over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.withColumn("pause", pause).withColumn("visit", F.count_if(F.col("pause") > gap).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))


def visitor_sessions(events: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per visit: ``user_id``, ``started_at``, ``ended_at``, ``events``, ``purchases`` and ``purchase_value``.

    A visit goes on as long as each event comes at most ``gap_minutes`` after the one before.
    Equal rows count once; events without a user or time belong to no visit.  Events are
    joined within each hour first, so a user with very many is spread over tasks, and then hour by hour.
    """
    gap = round(gap_minutes * 60 * MICROS_PER_SECOND)
    known = events.distinct().filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("hour", utc_hour(F.col("ts")))
    bought = F.col("event_type") == "purchase"
    parts = _numbered(known, ["user_id", "hour"], "ts", F.col("ts"), gap).groupBy("user_id", "hour", "visit").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("events"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.col("value"))).alias("purchase_value"),
    )
    whole = _numbered(parts.drop("visit"), ["user_id"], "started_at", F.col("ended_at"), gap).groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("purchase_value"),
    )
    return whole.drop("visit")
