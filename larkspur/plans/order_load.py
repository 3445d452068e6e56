"""The daily order load: walk, validate, dead-letter, gate, upsert and publish.

``OrderLoad`` builds the whole dataflow once for a set of landed attempts and a stored
order table, and exposes each intermediate as a DataFrame; the job functions below
pick the outputs they need.  Many days load in one run: each feed day is walked and
gated alone, and the passing ones are upserted together under one stamp in load order
``(day, feed_id, page, pos)``, which equals running the days one at a time in day order.

Plan shape at scale: one shuffle groups page attempts by page (bodies move once), the
walk and the gate run on small per-page and per-day facts joined back by size-checked
broadcasts, and the upsert is one shuffle of typed rows keyed by ``order_id``.  The
validated records are persisted because the counts, the dead letters and the upsert
all read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timecols import timestamp_literal
from ..operators.corrections import with_corrections
from ..operators.merge import as_order_table, upsert_orders_detail
from ..operators.pages import COMPLETE, FeedWalk
from ..operators.validate import (
    passing_valid,
    reject_ratio_gate,
    split_valid,
    typed_orders,
    validation_counts,
)
from ..runtime import persist
from ..sinks.dead_letters import append_dead_letters
from ..sinks.keyed_table import KeyedTable

DEFAULT_RUN_TS = "2026-09-01T00:00:00Z"
ORDER_REQUIRED = ["order_id", "customer_id", "status", "amount", "ordered_at", "loaded_at"]


LOAD_TOTALS = ", ".join(f"{name} long" for name in ("received", "valid", "rejected", "keys_written", "inserted", "updated"))


def order_store(spark: SparkSession, name: str, root: str) -> KeyedTable:
    """The lasting order table ``name`` with its files under ``root``."""
    return KeyedTable(spark, name, root, "order_id", schemas.ORDERS, ORDER_REQUIRED)


def restrict_days(attempts: DataFrame, days: Iterable[date | str] | None) -> DataFrame:
    """Keep the attempts of the requested days; the filter reaches the Parquet scan."""
    if days is None:
        return attempts
    wanted = [F.lit(d).cast("date") for d in days]
    return attempts.filter(F.col("day").isin(*wanted))


class OrderLoad:
    """One run of the order load over ``attempts`` onto ``stored``.

    Several runs are loaded at once if ``run`` names the columns that tell their attempts apart
    and ``run_ts`` is the column with their stamps: later stamps are then applied later.  ``columns``
    are kept with each record beside the order fields, ``corrections`` replace rejected records;
    they may be a function that makes them of the rejected records (see ``validate.split_valid``).
    """

    def __init__(
        self,
        attempts: DataFrame,
        stored: DataFrame,
        run_ts: Column | str = DEFAULT_RUN_TS,
        reject_all_invalid: bool = False,
        run: tuple[str, ...] = (),
        columns: dict[str, Column] | None = None,
        corrections: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.run_ts = timestamp_literal(run_ts) if isinstance(run_ts, str) else run_ts
        self.feed = FeedWalk(attempts, run)
        self.judged = persist(split_valid(typed_orders(self.feed.records.withColumns(columns or {}))))
        if callable(corrections):
            corrections = corrections(self.judged.filter(~F.col("valid")))
        self.split = self.judged if corrections is None else with_corrections(self.judged, corrections)
        self.counts = validation_counts(self.split, self.feed.complete_days())
        self.verdicts = persist(reject_ratio_gate(self.counts, reject_all_invalid))
        self.passing = passing_valid(self.split, self.verdicts)
        self.stored = stored
        self.merged = upsert_orders_detail(stored, self.passing, self.run_ts)

    def release(self) -> None:
        """Free what the load keeps on executors, once its outputs are written."""
        for frame in (self.verdicts, self.judged, self.feed.walk, self.feed.pages):
            frame.unpersist()

    def order_table(self) -> DataFrame:
        return as_order_table(self.merged)

    def dead_letters(self, split: DataFrame | None = None) -> DataFrame:
        """Rejected records of every complete feed day, refused days included."""
        return (self.split if split is None else split).filter(~F.col("valid")).select(
            *self.feed.day_key, F.col("record").alias("row"), "error"
        )

    def report(self) -> DataFrame:
        """One row per landed feed day: outcome, counts and rows sent."""
        key = self.feed.day_key
        walk = self.feed.walk.select(*key, "status")
        joined = walk.join(self.counts, key, "left").join(self.verdicts.select(*key, "verdict"), key, "left")
        complete = F.col("status") == COMPLETE
        outcome = (
            F.when(~complete, F.lit("failed"))
            .when(F.col("verdict") == "refuse", F.lit("refused"))
            .otherwise(F.lit("loaded"))
        )
        counts = [F.when(complete, F.col(c)).cast("long").alias(c) for c in ("received", "valid", "rejected")]
        rows_sent = F.when(outcome == "loaded", F.col("valid")).otherwise(F.lit(0)).cast("long")
        return joined.select(*key, outcome.alias("outcome"), *counts, rows_sent.alias("rows_sent"))

    def metrics(self) -> DataFrame:
        """Whole-run totals as one row, from one aggregation over report and merge rows."""
        report = self.report().select(
            F.lit(False).alias("is_order"), "outcome", "received", "valid", "rejected",
            "rows_sent", F.lit(None).cast("boolean").alias("stamped"),
            F.lit(None).cast("boolean").alias("was_stored"),
        )
        orders = self.merged.select(
            F.lit(True).alias("is_order"), F.lit(None).cast("string").alias("outcome"),
            *[F.lit(None).cast("long").alias(c) for c in ("received", "valid", "rejected", "rows_sent")],
            "stamped", "was_stored",
        )
        is_day, is_order = ~F.col("is_order"), F.col("is_order")
        written = is_order & F.col("stamped")
        totals = report.unionByName(orders).agg(
            F.count_if(is_day).alias("feed_days"),
            F.count_if(is_day & (F.col("outcome") == "loaded")).alias("loaded"),
            F.count_if(is_day & (F.col("outcome") == "refused")).alias("refused"),
            F.count_if(is_day & (F.col("outcome") == "failed")).alias("failed"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "valid", "rejected", "rows_sent")],
            F.count_if(written).alias("keys_written"),
            F.count_if(written & ~F.col("was_stored")).alias("inserted"),
            F.count_if(written & F.col("was_stored")).alias("updated"),
            F.count_if(is_order).alias("final_rows"),
        )
        return totals.select(*[F.col(c).cast("long") for c in totals.columns])

    def upsert_into(self, table: KeyedTable) -> dict[str, int]:
        """Merge the passing records into ``table``, rewriting only the buckets of their orders.

        A table that doesn't exist yet starts with the stored rows.  Returns how many orders were
        written, inserted and updated, counted while they were written.
        """
        touched = table.touched(self.passing) if table.exists() else None
        if touched == []:
            return {"keys_written": 0, "inserted": 0, "updated": 0}
        merged = self.merged if touched is None else upsert_orders_detail(table.read(touched), self.passing, self.run_ts)
        written, sent, known = Observation(), F.col("stamped"), F.col("was_stored")
        counts = [F.count_if(sent).alias("keys_written"), F.count_if(sent & ~known).alias("inserted"), F.count_if(sent & known).alias("updated")]
        published = table.replace(as_order_table(merged.observe(written, *counts)), touched)
        if touched is None and published.isEmpty():  # plans over no rows are cut short and count nothing
            return {"keys_written": 0, "inserted": 0, "updated": 0}
        return written.get

    def run(self, table: KeyedTable, dead_letter_path: str | None) -> DataFrame:
        """Append dead letters, then write, audit and publish what changes in the order table.

        Returns the per-feed-day report; ``totals`` then has the whole run's numbers, which the
        writes have counted.  Nothing is published when the audit or any earlier step fails.
        """
        self.totals = {}
        if dead_letter_path is not None:
            read, valid = Observation(), F.col("valid")
            counts = [F.count("*").alias("received"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("rejected")]
            append_dead_letters(self.dead_letters(self.split.observe(read, *counts)), dead_letter_path)
            self.totals |= {"received": 0, "valid": 0, "rejected": 0} if self.judged.isEmpty() else read.get
        self.totals |= self.upsert_into(table)
        return self.report()
