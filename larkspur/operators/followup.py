"""What became of rejected order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pages import RECORD_KEY

LOAD_ORDER = ["day", "feed_id", "page", "pos"]


def dead_letter_followup(split: DataFrame, passing: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per rejected record, telling whether its order was loaded all the same.

    ``state`` is ``unidentified`` (no readable order id), ``resolved`` (a valid record of the
    order came later in load order, first on ``resolved_day``), ``outdated`` (only an earlier
    record or the stored table has the order) or ``absent``.
    """
    rejected = split.filter(~F.col("valid")).select(*RECORD_KEY, "order_id", "error")
    named = rejected.filter(F.col("order_id").isNotNull())
    # Few orders have rejects; only their records take part in the sort below.
    keys = named.select("order_id").distinct()
    loaded = passing.join(keys, "order_id", "left_semi").select(*RECORD_KEY, "order_id", F.col("day").alias("resolved_day"))
    rows = named.unionByName(loaded, allowMissingColumns=True)
    latest_first = Window.partitionBy("order_id").orderBy(*[F.desc(c) for c in LOAD_ORDER])
    next_loaded = F.last("resolved_day", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    followed = rows.withColumn("resolved_day", next_loaded).filter(F.col("error").isNotNull())
    held = stored.select("order_id").union(passing.select("order_id")).join(keys, "order_id", "left_semi")
    followed = followed.join(held.distinct().withColumn("held", F.lit(True)), "order_id", "left")
    every = followed.unionByName(rejected.filter(F.col("order_id").isNull()), allowMissingColumns=True)
    state = (
        F.when(F.col("order_id").isNull(), "unidentified")
        .when(F.col("resolved_day").isNotNull(), "resolved")
        .when(F.col("held"), "outdated")
        .otherwise("absent")
    )
    return every.select(*RECORD_KEY, "order_id", "error", state.alias("state"), "resolved_day")
