"""Jobs over the order change log and the load run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..functions.timecols import timestamp_literal
from ..operators import backlog, cdc, runs, status_flow
from ..runtime import new_work_dir
from ..sinks.keyed_table import KeyedTable
from ..sinks.publish import unique_table_name
from ..sources import tables
from .order_load import DEFAULT_RUN_TS

DEFAULT_AS_OF = "2026-09-25T00:00:00Z"
DEFAULT_MAX_HOURS = 6.0


def cdc_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.latest_state(tables.order_changes(spark, tables_dir))


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.change_counts(tables.order_changes(spark, tables_dir))


def cdc_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.snapshot_drift(
        tables.staged_orders(spark, tables_dir), tables.order_changes(spark, tables_dir)
    )


def cdc_order_apply(
    spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, table: str | None = None, root: str | None = None
) -> DataFrame:
    """Apply the change log to the stored order table and publish the result atomically.

    Rows become exactly their last after-image, so the audit checks the key only: the
    log may carry NULL values, and they are applied as sent.  With ``table`` and ``root``, a
    lasting table goes on from what it holds, and only the buckets of changed orders are rewritten.
    """
    changes, stamp = tables.order_changes(spark, tables_dir), timestamp_literal(run_ts)
    store = KeyedTable(spark, table or unique_table_name("orders_cdc"), root or new_work_dir(spark, "cdc-apply"), "order_id", schemas.ORDERS, ["order_id"])
    if not store.exists():
        return store.replace(cdc.apply_changes(tables.staged_orders(spark, tables_dir), changes, stamp))
    touched = store.touched(changes)
    return store.replace(cdc.apply_changes(store.read(touched), changes, stamp), touched)


def order_status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_flow.order_status_flow(tables.order_changes(spark, tables_dir))


def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.daily_order_backlog(tables.order_changes(spark, tables_dir))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_summary(tables.load_runs(spark, tables_dir))


def stale_run_detection(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    max_hours: float = DEFAULT_MAX_HOURS,
) -> DataFrame:
    return runs.stale_runs(tables.load_runs(spark, tables_dir), timestamp_literal(as_of), max_hours)
