"""The order load night after night onto one lasting table.

A run belongs to each UTC date on which pages were fetched, and its stamp is the midnight that ends
the date.  It takes every feed day with a page fetched on its date and sees what had been fetched by
its stamp.  Runs that are still to do are loaded together: the night is part of every key,
so each night resolves, walks and gates its feed days on its own, and the upsert applies records
night by night.  Hundreds of nights thus cost one pass, not hundreds of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timecols import MICROS_PER_DAY, utc_date
from ..operators.pages import DAY_KEY
from ..runtime import new_work_dir
from ..sinks.publish import unique_table_name
from ..sources import tables
from ..streaming.state import read_if_present
from .order_load import OrderLoad, order_store

NIGHT = "night"


def nightly_attempts(attempts: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """What each night's run sees, with its stamp ``night``; an attempt appears in every run that uses it.

    ``done`` holds the last night that was loaded; only later ones are returned.
    """
    ends = F.timestamp_micros((F.unix_date(utc_date(F.col("fetched_at"))).cast("long") + 1) * F.lit(MICROS_PER_DAY))
    dated = attempts.withColumn("_landed", ends)
    runs = dated.select(*DAY_KEY, F.col("_landed").alias(NIGHT)).distinct()
    last = done.first()[0] if done is not None else None
    if last is not None:
        runs = runs.filter(F.col(NIGHT) > F.lit(last))
    return dated.join(runs, DAY_KEY).filter(F.col("_landed") <= F.col(NIGHT)).drop("_landed")


def run_log(report: DataFrame) -> DataFrame:
    """One row of the load run log for each night and feed day."""
    place = F.row_number().over(Window.partitionBy(NIGHT).orderBy(*DAY_KEY))
    outcome = F.when(F.col("outcome") == "loaded", F.lit("success")).otherwise(F.col("outcome"))
    stamp = F.col(NIGHT)
    return report.select((F.unix_micros(stamp) + place).alias("run_id"), *DAY_KEY, stamp.alias("started_at"), stamp.alias("finished_at"), outcome.alias("outcome"))


def _put(rows: DataFrame, path: str, fmt: str, *partitions: str) -> None:
    """Write ``rows`` by run date; nights that an interrupted call has written already are replaced."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date", *partitions).format(fmt).save(path)


def nightly_order_loads(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Load every night that isn't in the run log yet; return the order table.

    ``table`` is the lasting order table.  ``root`` holds its files, ``dead_letters`` (JSON Lines by run
    date and day) and ``runs`` (the run log, with a row for each night and feed day); both
    are new by default.  When nothing has landed since the last call, nothing changes.  If a
    call fails, the table stays as it was and the next call does the same nights again.
    """
    root = root or new_work_dir(spark, "nightly")
    store = order_store(spark, table or unique_table_name("orders"), root)
    staged = tables.staged_orders(spark, tables_dir)
    log = read_if_present(spark, f"{root}/runs", schema=schemas.LOAD_RUNS)
    attempts = nightly_attempts(tables.order_pages(spark, tables_dir), None if log is None else log.agg(F.max("finished_at")))
    if attempts.isEmpty():
        return store.read() if store.exists() else store.replace(staged)
    load = OrderLoad(attempts, staged, F.col(NIGHT), run=(NIGHT,))
    run_date = F.date_sub(utc_date(F.col(NIGHT)), 1)
    _put(load.dead_letters().withColumn("run_date", run_date).drop(NIGHT), f"{root}/dead_letters", "json", "day")
    load.upsert_into(store)
    log = run_log(load.report()).withColumn("run_date", F.date_sub(utc_date(F.col("finished_at")), 1))
    _put(log.coalesce(1), f"{root}/runs", "parquet")
    load.release()
    return store.read()
