"""Removing customers from all stored order data on request."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ..operators.forget import forget_in_pages, forget_in_rows
from ..runtime import new_work_dir
from ..sinks.publish import unique_table_name
from ..sinks.table_set import TableSet
from ..sources import tables

RESELLER = 1000003


def forget_customers(
    spark: SparkSession, tables_dir: str, customers: Collection[int] = (RESELLER,), name: str | None = None, root: str | None = None
) -> DataFrame:
    """Publish the landed pages, the order table and the change log without ``customers``; return the pages.

    The three are tables ``name``_order_pages, ``name``_staged_orders and ``name``_order_changes, with their
    files under ``root``, and are switched together once all are written.  A later call with the same
    ``name`` goes on from them.  The files that were read, and those of earlier releases, still
    hold the customers: delete them once no reader needs them.
    """
    kept = TableSet(spark, name or unique_table_name("kept"), root or new_work_dir(spark, "forget"))
    forget = {"order_pages": forget_in_pages, "staged_orders": forget_in_rows, "order_changes": forget_in_rows}
    release, written = kept.new_release(), {}
    for member, change in forget.items():
        now = kept.read(member) if kept.exists() else tables.read_table(spark, tables_dir, member)
        written[member] = kept.write(release, member, change(now, customers) if customers else now)
    kept.publish(release, written)
    return kept.read("order_pages")
