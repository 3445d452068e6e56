"""Order-feed jobs over a directory of tables.

Each function takes a session and the directory holding ``order_pages.parquet`` and
``staged_orders.parquet`` (and, for resumes, ``load_runs.parquet``) and returns a
DataFrame.  Jobs that write (dead letters, published tables) write under a fresh
folder inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import schemas
from ..functions.strict_json import strict_json
from ..functions.timecols import timestamp_literal
from ..operators import batches, currency, feed_reports, followup, item_lines, order_models, pages, quality, validate
from ..operators.merge import collapse_duplicate_keys
from ..operators.merge import upsert_orders as upsert_orders_into
from ..runtime import new_work_dir, persist, stored
from ..sinks.dead_letters import append_dead_letters, read_dead_letters
from ..sinks.keyed_table import KeyedTable
from ..sinks.publish import table_exists, unique_table_name
from ..sources import tables
from ..streaming.state import read_if_present
from .order_load import DEFAULT_RUN_TS, LOAD_TOTALS, ORDER_REQUIRED, OrderLoad, order_store, restrict_days

DEFAULT_DAY = "2026-08-14"


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_pages(spark, tables_dir)


def _load(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, **kw) -> OrderLoad:
    return OrderLoad(_attempts(spark, tables_dir), tables.staged_orders(spark, tables_dir), run_ts, **kw)


def _split(spark: SparkSession, tables_dir: str) -> tuple[pages.FeedWalk, DataFrame]:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    split = persist(validate.split_valid(validate.typed_orders(feed.records)))
    return feed, split


def _complete_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed records of complete feed days, gate not applied."""
    _, split = _split(spark, tables_dir)
    return split.filter("valid")


# --- pages -----------------------------------------------------------------------


def orders_api_scan(spark: SparkSession, tables_dir: str, landed: str | None = None) -> DataFrame:
    """One accepted body per page: the latest 200 attempt's.

    ``landed`` names a table that ``sources.landing`` has stored, which is read without a shuffle.
    """
    attempts = spark.table(landed) if landed else _attempts(spark, tables_dir)
    return pages.accepted_pages(pages.resolve_pages(attempts, clustered=landed is not None))


def page_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted page as strict JSON, NULL when it isn't one JSON value."""
    return orders_api_scan(spark, tables_dir).select(*pages.PAGE_KEY, strict_json("body").alias("body"))


def page_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of complete feed days in arrival order, as JSON text."""
    return pages.page_unnest(_attempts(spark, tables_dir))


def day_filter(spark: SparkSession, tables_dir: str, d: str | date = DEFAULT_DAY) -> DataFrame:
    """``page_unnest`` restricted to landed day ``d``; the filter is applied at the scan."""
    return pages.page_unnest(restrict_days(_attempts(spark, tables_dir), [d]))


def day_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.day_completeness(_attempts(spark, tables_dir))


def page_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_row_counts(_attempts(spark, tables_dir))


def fetch_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.fetch_retry_summary(_attempts(spark, tables_dir))


def conflicting_page_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.conflicting_page_landings(_attempts(spark, tables_dir))


# --- validation ------------------------------------------------------------------


def typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    typed = validate.typed_orders(feed.records)
    return typed.select(*pages.RECORD_KEY, *validate.ORDER_FIELDS, "errors")


def amount_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    return validate.amount_verdicts(feed.records)


def valid_reject_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, split = _split(spark, tables_dir)
    return split.select(*pages.RECORD_KEY, "valid", "error")


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed, split = _split(spark, tables_dir)
    return validate.validation_counts(split, feed.complete_days())


def reject_ratio_gate(
    spark: SparkSession, tables_dir: str, reject_all_invalid: bool = False
) -> DataFrame:
    feed, split = _split(spark, tables_dir)
    counts = validate.validation_counts(split, feed.complete_days())
    return validate.reject_ratio_gate(counts, reject_all_invalid)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, split = _split(spark, tables_dir)
    return validate.reject_reason_counts(split)


def reject_review_sample(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    _, split = _split(spark, tables_dir)
    return validate.reject_review_sample(split, k)


def dead_letter_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append the dead letters of every complete feed day; return the rows appended.

    With no ``path``, a fresh folder under the shared folder is used.
    """
    target = path or new_work_dir(spark, "dead-letters")
    run_dir = new_work_dir(spark, "dead-letter-run")
    load = _load(spark, tables_dir)
    # Stage this run's rows apart, then append them, so the rows added can be returned.
    append_dead_letters(load.dead_letters(), run_dir)
    staged = read_dead_letters(spark, run_dir)
    append_dead_letters(staged, target)
    return staged


# --- merge -----------------------------------------------------------------------


def collapse_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return collapse_duplicate_keys(load.passing)


def upsert_orders(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return _load(spark, tables_dir, run_ts).order_table()


def audit_stamp(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    merged = _load(spark, tables_dir, run_ts).merged
    return merged.select("order_id", "loaded_at", "stamped")


def batch_progress(spark: SparkSession, tables_dir: str, size: int = batches.DEFAULT_BATCH_SIZE) -> DataFrame:
    load = _load(spark, tables_dir)
    passing = load.verdicts.filter(F.col("verdict") == "pass").select(*pages.DAY_KEY, "valid")
    return batches.batch_progress(passing, size)


# --- the daily job ---------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str, table: str | None) -> DataFrame:
    """The lasting order table ``table`` once a load has published it, before that the staged one."""
    if table and table_exists(spark, table):
        return spark.table(table)
    return tables.staged_orders(spark, tables_dir)


def _run(
    load: OrderLoad, spark: SparkSession, label: str, table: str | None = None, root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run a load onto ``table``, with its files and dead letters under ``root``; new ones by default.

    Returns the report and the published table.  The run's totals are appended to ``root``/totals.
    """
    root = root or new_work_dir(spark, label)
    store = order_store(spark, table or unique_table_name("orders"), root)
    report = persist(load.run(store, f"{root}/dead_letters"))
    report.count()
    spark.createDataFrame([load.totals], LOAD_TOTALS).coalesce(1).write.mode("append").parquet(f"{root}/totals")
    return report, store.read()


def daily_order_load(
    spark: SparkSession,
    tables_dir: str,
    run_ts: str = DEFAULT_RUN_TS,
    days: list[str] | None = None,
    table: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the daily order job over ``days`` (default: every landed day); return the report.

    With ``table`` and ``root``, the job loads onto that catalog table night after night, and
    appends dead letters to ``root``/dead_letters.  A run that fails leaves the table as it was.
    """
    attempts = restrict_days(_attempts(spark, tables_dir), days)
    load = OrderLoad(attempts, _stored(spark, tables_dir, table), run_ts)
    report, _ = _run(load, spark, "daily-order-load", table, root)
    return report


def atomic_publish(
    spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, table: str | None = None, root: str | None = None
) -> DataFrame:
    """Run the daily job and return the order table it published.

    Readers of ``table`` are switched from the previous version in one step, or not at all.
    """
    load = OrderLoad(_attempts(spark, tables_dir), _stored(spark, tables_dir, table), run_ts)
    return _run(load, spark, "atomic-publish", table, root)[1]


def load_metrics(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return _load(spark, tables_dir, run_ts).metrics()


def order_rerun_idempotency(
    spark: SparkSession,
    tables_dir: str,
    t1: str = DEFAULT_RUN_TS,
    t2: str = "2026-09-02T00:00:00Z",
) -> DataFrame:
    """Run the job twice, the second time on the first's published result, and compare."""
    attempts = _attempts(spark, tables_dir)
    first = OrderLoad(attempts, tables.staged_orders(spark, tables_dir), t1)
    _, once = _run(first, spark, "rerun-first")
    _, twice = _run(OrderLoad(attempts, once, t2), spark, "rerun-second")
    a, b = once.alias("a"), twice.alias("b")
    values = ["customer_id", "status", "amount", "ordered_at"]
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    missing = F.col("a.order_id").isNull() | F.col("b.order_id").isNull()
    joined = a.join(b, F.col("a.order_id") == F.col("b.order_id"), "full_outer")
    return joined.agg(
        F.count(F.col("a.order_id")).cast("long").alias("rows_first"),
        F.count(F.col("b.order_id")).cast("long").alias("rows_second"),
        F.count_if(missing | differs).cast("long").alias("changed"),
        F.count_if(~F.col("a.loaded_at").eqNullSafe(F.col("b.loaded_at"))).cast("long").alias("restamped"),
    )


def order_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str | None = None,
    last: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
    table: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Reload days ``first``..``last`` (default: all landed days) onto the stored table as successive daily runs would.

    Successive runs apply days in day order, and within a run the load order is
    ``(day, feed_id, page, pos)``; so one run over the range, keyed by that order, leaves
    the same table.  Dead letters are appended partitioned by day; the table is
    published once at the end.
    """
    attempts = _attempts(spark, tables_dir)
    if first:
        attempts = attempts.filter(F.col("day") >= F.lit(first).cast("date"))
    if last:
        attempts = attempts.filter(F.col("day") <= F.lit(last).cast("date"))
    load = OrderLoad(attempts, _stored(spark, tables_dir, table), run_ts)
    return _run(load, spark, "order-backfill", table, root)[1]


def dead_letter_reload(
    spark: SparkSession,
    tables_dir: str,
    corrections: DataFrame | Callable[[DataFrame], DataFrame],
    run_ts: str = DEFAULT_RUN_TS,
    table: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load every landed day again with rejected records corrected; return the published order table.

    ``corrections`` (``feed_id, day, page, pos, record``) replace the records at their places, if those
    were rejected, and feed days are gated anew.  A function instead gets the rejected records and returns
    their corrections, so the feed is read once.  Landed pages and earlier dead letters stay; what is
    still rejected is appended to them.
    """
    load = OrderLoad(_attempts(spark, tables_dir), _stored(spark, tables_dir, table), run_ts, corrections=corrections)
    return _run(load, spark, "dead-letter-reload", table, root)[1]


def pending_days(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed feed days whose load never settled, with the reason."""
    landed = attempts.select(*pages.DAY_KEY).distinct()
    latest = runs.groupBy(*pages.DAY_KEY).agg(
        F.max_by(F.struct("finished_at", "outcome"), F.struct("started_at", "run_id")).alias("last")
    )
    reason = (
        F.when(F.col("last").isNull(), F.lit("never_run"))
        .when(F.col("last.finished_at").isNull(), F.lit("unfinished"))
        .when(F.col("last.outcome") == "failed", F.lit("failed"))
    )
    return (
        landed.join(latest, pages.DAY_KEY, "left")
        .select(*pages.DAY_KEY, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def resume_pending_days(
    spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, table: str | None = None, root: str | None = None
) -> DataFrame:
    """Find unsettled feed days, load exactly those, and log one run per feed day that settled.

    The log lies in ``root``/runs and counts, with the table ``load_runs``, in the next resume.
    """
    root = root or new_work_dir(spark, "resume")
    attempts, runs = _attempts(spark, tables_dir), tables.load_runs(spark, tables_dir)
    own_runs = read_if_present(spark, f"{root}/runs")
    if own_runs is not None:
        runs = runs.unionByName(own_runs)
    pending = stored(pending_days(attempts, runs), "pending-days")
    todo = attempts.join(pending.select(*pages.DAY_KEY), pages.DAY_KEY, "left_semi")
    load = OrderLoad(todo, _stored(spark, tables_dir, table), run_ts)
    report, _ = _run(load, spark, "resume", table, root)
    ts = timestamp_literal(run_ts)
    settled = report.filter(F.col("outcome") != "failed")
    run_log = settled.select(
        (F.unix_micros(ts) + F.row_number().over(Window.orderBy(*pages.DAY_KEY))).alias("run_id"),
        *pages.DAY_KEY,
        ts.alias("started_at"),
        ts.alias("finished_at"),
        F.when(F.col("outcome") == "loaded", F.lit("success")).otherwise(F.col("outcome")).alias("outcome"),
    )
    run_log.write.mode("append").parquet(f"{root}/runs")
    return pending


# --- reports over the validated feed -----------------------------------------------


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed, split = _split(spark, tables_dir)
    return feed_reports.late_arrival_report(split.filter("valid"), feed.complete_days())


def arrival_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.arrival_lag_percentiles(_complete_valid(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.approx_distinct_customers(_complete_valid(spark, tables_dir))


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.approx_distinct_orders(_complete_valid(spark, tables_dir))


def customer_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.customer_heavy_hitters(_complete_valid(spark, tables_dir))


def status_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.status_spelling_report(_complete_valid(spark, tables_dir))


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    return feed_reports.record_field_profile(feed.pages, feed.walk)


def extra_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    return feed_reports.extra_keys_report(feed.records)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.order_status_history(_load(spark, tables_dir).passing)


def stale_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.stale_overwrites(_load(spark, tables_dir).passing)


def customer_change_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    kept = load.merged.filter("stamped").select("order_id", "customer_id")
    return feed_reports.customer_change_conflicts(load.passing, kept)


def feed_volume_check(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Feed days with far fewer or more records than usual; counts pages, so no record is typed."""
    return feed_reports.feed_volume_check(pages.received_counts(pages.FeedWalk(_attempts(spark, tables_dir), bodies=False)), factor)


def dead_letter_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _load(spark, tables_dir)
    return followup.dead_letter_followup(load.split, load.passing, load.stored)


def order_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    records = feed.records.withColumn("items", item_lines.sent_items(F.col("rec")))
    split = persist(validate.split_valid(validate.typed_orders(records)))
    verdicts = validate.reject_ratio_gate(validate.validation_counts(split, feed.complete_days()))
    return item_lines.order_item_lines(validate.passing_valid(split, verdicts))


def order_currency_backfill(
    spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, table: str | None = None, root: str | None = None
) -> DataFrame:
    """Publish the order table with the column ``currency``, filled from the feed for past orders too.

    With ``table`` and ``root``, the lasting order table gets the column and keeps its other values.
    """
    feed = pages.FeedWalk(_attempts(spark, tables_dir))
    records = feed.records.withColumn("currency", currency.sent_currency(F.col("rec")))
    split = persist(validate.split_valid(validate.typed_orders(records)))
    passing = validate.passing_valid(split, validate.reject_ratio_gate(validate.validation_counts(split, feed.complete_days())))
    schema = StructType([*schemas.ORDERS, StructField("currency", StringType())])
    name, folder = table or unique_table_name("orders"), root or new_work_dir(spark, "order-currency")
    store = KeyedTable(spark, name, folder, "order_id", schema, ORDER_REQUIRED)
    if store.exists():
        orders = store.read().select(*schemas.ORDERS.fieldNames())
    else:
        orders = upsert_orders_into(tables.staged_orders(spark, tables_dir), passing, timestamp_literal(run_ts))
    return store.replace(currency.with_currency(orders, passing))


# --- models over the loaded table ---------------------------------------------------


def _loaded_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir).order_table()


def daily_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_models.daily_order_facts(_loaded_orders(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_models.customer_order_summary(_loaded_orders(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    summary = order_models.customer_order_summary(_loaded_orders(spark, tables_dir))
    return order_models.top_customers_by_spend(summary, k)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_models.customer_cohort_retention(_loaded_orders(spark, tables_dir))


def staged_orders_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staged_orders_audit(tables.staged_orders(spark, tables_dir))

