"""How many orders stood in each status at the end of every day, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import utc_date
from .cdc import DELETE


def daily_order_backlog(changes: DataFrame) -> DataFrame:
    """Per UTC date and status: ``orders`` that are in it at the day's end, and their ``amount``.

    An order's state is its event with the greatest ``lsn`` so far.  Each order is first reduced to
    the days on which its state changes; what enters and leaves a status on a day is added up over
    all orders, and only these sums are carried from day to day.
    """
    day = utc_date(F.col("committed_at"))
    by_day = changes.groupBy("order_id", day.alias("day")).agg(F.max(F.struct("lsn", "op", "status", "amount")).alias("e"))
    in_time = Window.partitionBy("order_id").orderBy("day")
    before = F.max("e.lsn").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    turns = by_day.withColumn("before", before).filter(F.col("before").isNull() | (F.col("e.lsn") > F.col("before")))
    turns = turns.withColumn("until", F.lead("day").over(in_time)).filter(F.col("e.op") != DELETE)
    amount = F.coalesce(F.col("e.amount"), F.lit(0)).cast("decimal(28,2)")
    enters = F.struct(F.col("day"), F.lit(1).alias("orders"), amount.alias("amount"))
    leaves = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders"), (-amount).alias("amount")))
    moves = turns.select(F.col("e.status").alias("status"), F.explode(F.array_compact(F.array(enters, leaves))).alias("m"))
    sums = moves.groupBy("status", "m.day").agg(F.sum("m.orders").alias("orders"), F.sum("m.amount").alias("amount"))

    of_status = Window.partitionBy("status").orderBy("day")
    last = changes.agg(F.max(day)).scalar()
    held = sums.select(
        "status", F.col("day").alias("first"), F.coalesce(F.date_sub(F.lead("day").over(of_status), 1), last).alias("last"),
        F.sum("orders").over(of_status).alias("orders"), F.sum("amount").over(of_status).alias("amount"),
    ).filter("orders > 0")
    return held.select(F.explode(F.sequence("first", "last")).alias("day"), "status", "orders", F.col("amount").cast("decimal(28,2)").alias("amount"))
