"""How orders move between statuses, from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND
from ..runtime import persist
from .cdc import DELETE

PAIR = ["from_status", "to_status"]


def status_moves(changes: DataFrame) -> DataFrame:
    """One row per move: both statuses and ``length``, the microseconds spent in the first.

    ``length`` is NULL when nobody knows when that stay began: the log opens with the order in
    it, or the order came back after a delete by something else than an insert.  A delivery
    repeated repeats its status too, so copies need no removal.
    """
    by_lsn = Window.partitionBy("order_id").orderBy("lsn")
    deleted = F.col("op") == DELETE
    events = changes.filter(deleted | F.col("status").isNotNull()).select(
        "order_id", "lsn", "committed_at", "op", F.when(~deleted, F.col("status")).alias("to_status")
    )
    events = events.withColumn("from_status", F.lag("to_status").over(by_lsn))
    turns = events.filter(deleted | ~F.col("to_status").eqNullSafe(F.col("from_status")))
    is_move = F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
    known_start = F.when(is_move | (F.col("op") == "c"), F.unix_micros("committed_at"))
    turns = turns.withColumn("_start", F.lag(known_start).over(by_lsn))
    return turns.filter(is_move).select(*PAIR, (F.unix_micros("committed_at") - F.col("_start")).alias("length"))


def lower_medians(moves: DataFrame) -> DataFrame:
    """The exact median ``length`` of each pair of statuses, of an even number the lower middle one.

    A pair may hold most moves, so its lengths are never sorted in one place: counts by the
    hour tell which hour holds the median, and only lengths within that hour are ranked.
    """
    timed = moves.filter(F.col("length").isNotNull()).withColumn("hour", F.floor(F.col("length") / MICROS_PER_HOUR))
    pair = Window.partitionBy(*PAIR)

    def up_to(column: str):
        return F.sum("n").over(pair.orderBy(column).rowsBetween(Window.unboundedPreceding, 0))

    hours = timed.groupBy(*PAIR, "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select("*", up_to("hour").alias("upto"), F.ceil(F.sum("n").over(pair) / 2).alias("middle"))
    hours = hours.filter("middle <= upto and middle > upto - n").selectExpr(*PAIR, "hour", "middle - (upto - n) as place")
    lengths = timed.join(hours, [*PAIR, "hour"]).groupBy(*PAIR, "place", "length").agg(F.count(F.lit(1)).alias("n"))
    ranked = lengths.withColumn("upto", up_to("length"))
    return ranked.filter("place <= upto and place > upto - n").select(*PAIR, F.col("length").alias("median"))


def order_status_flow(changes: DataFrame) -> DataFrame:
    """Per pair of statuses: moves, those of known duration, and their mean and median seconds."""
    moves = persist(status_moves(changes))
    totals = moves.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count("length").alias("timed"),
        (F.avg("length") / MICROS_PER_SECOND).alias("mean_seconds"),
    )
    return totals.join(lower_medians(moves), PAIR, "left").select(
        *totals.columns, (F.col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )
