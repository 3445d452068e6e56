"""Reports over the validated order feed: lateness, lags, cardinalities, spellings,
field types, extra keys, order histories and customer conflicts.

All of them are aggregations with map-side partial aggregation or windows keyed by
``order_id``; none gathers a day or a customer into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.json_values import INTEGRAL_TYPES
from ..functions.timecols import seconds_between, utc_date
from ..runtime import persist
from .merge import load_order
from .pages import DAY_KEY, emitted_pages, page_data
from .validate import ORDER_FIELDS

JSON_TYPES = ("absent", "null", "string", "integer", "fraction", "boolean", "array", "object")


def late_arrival_report(valid: DataFrame, complete_days: DataFrame) -> DataFrame:
    """Per complete feed day: valid records, those more than a day late, the most late."""
    lateness = F.datediff(F.col("day"), utc_date(F.col("ordered_at")))
    per_day = valid.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(lateness > 1).alias("late"),
        F.max(lateness).alias("max_lateness_days"),
    )
    return complete_days.join(per_day, DAY_KEY, "left").select(
        *DAY_KEY,
        F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        F.col("max_lateness_days").cast("int"),
    )


def arrival_lag_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: record count and approximate p50/p90/p99 of landing minus order time.

    ``percentile_approx`` returns values that occur in the data with a rank error of at
    most ``n / accuracy``; its summaries merge map-side, so a hot day is cheap.
    """
    lag = seconds_between(F.col("fetched_at"), F.col("ordered_at"))
    qs = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("day").agg(F.count(F.lit(1)).alias("records"), qs.alias("q")).select(
        "day",
        F.col("records").cast("long"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def _distinct_estimate(col: str, lg_k: int):
    # A HyperLogLog sketch with 2**lg_k buckets: relative standard error about
    # 1.04 / sqrt(2**lg_k).  Sketches are binary buffers merged map-side.
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_customers(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact record count and an estimate of distinct customers (error ~0.8%)."""
    return valid.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        _distinct_estimate("customer_id", lg_k).alias("customers"),
    )


def approx_distinct_orders(valid: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per feed: exact record count and an estimate of distinct order ids (error ~0.4%)."""
    return valid.groupBy("feed_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        _distinct_estimate("order_id", lg_k).alias("orders"),
    )


def customer_heavy_hitters(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers with at least ``min_share`` of all valid records, with their share.

    Counts are exact: a keyed count with map-side combining handles a customer holding
    a large share without skew.  Records are read once, and only the counts are kept for the total.
    """
    per_customer = persist(valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    total = per_customer.agg(F.sum("n")).first()[0]
    if not total:
        return valid.sparkSession.createDataFrame([], "customer_id bigint, est_share double")
    return per_customer.filter(F.col("n") >= F.lit(min_share * total)).select(
        "customer_id", (F.col("n") / F.lit(float(total))).alias("est_share")
    )


def status_spelling_report(valid: DataFrame) -> DataFrame:
    """Statuses grouped by trimmed, lower-cased form, with records and raw spellings."""
    norm = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", ""))
    return valid.groupBy(norm.alias("status_norm")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("status").cast("int").alias("spellings"),
    )


def _json_type(t, raw):
    """JSON type name from a variant type name and the value's raw text."""
    written_whole = ~raw.rlike("[.eE]")
    return (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.isin(*INTEGRAL_TYPES), F.lit("integer"))
        .when(t.rlike(r"^DECIMAL\(\d+,0\)$") & written_whole, F.lit("integer"))
        .otherwise(F.lit("fraction"))
    )


def record_field_profile(pages: DataFrame, walk: DataFrame) -> DataFrame:
    """Per day, field and JSON type: how many records of complete days have it.

    A variant keeps the JSON type but writes ``12.0`` as ``12``; the raw element text
    (from the JSON reader) tells a number written with a fraction or exponent apart.
    """
    emitted = emitted_pages(pages, walk)
    raw_texts = F.from_json(F.col("body"), "struct<data: array<string>>")["data"]
    zipped = F.arrays_zip(page_data(F.col("body")).alias("v"), raw_texts.alias("raw"))
    recs = emitted.select(*DAY_KEY, F.explode(zipped).alias("e")).select(
        *DAY_KEY, F.col("e.v").alias("rec"), F.col("e.raw").alias("raw")
    )
    fields_schema = "struct<" + ", ".join(f"{f}: variant" for f in ORDER_FIELDS) + ">"
    raw_schema = "struct<" + ", ".join(f"{f}: string" for f in ORDER_FIELDS) + ">"
    typed = recs.select(
        "day",
        F.schema_of_variant("rec").alias("rt"),
        F.coalesce("raw", F.lit("null")).alias("raw"),
        F.try_variant_get("rec", "$", fields_schema).alias("f"),
    ).withColumn("r", F.from_json("raw", raw_schema))
    is_object = F.col("rt").startswith("OBJECT")
    per_field = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                _json_type(F.schema_of_variant(F.col("f")[f]), F.coalesce(F.col("r")[f], F.lit(""))).alias("json_type"),
            )
            for f in ORDER_FIELDS
        ]
    )
    whole = F.array(F.struct(F.lit("_record").alias("field"), _json_type(F.col("rt"), F.col("raw")).alias("json_type")))
    exploded = typed.select("day", F.explode(F.when(is_object, per_field).otherwise(whole)).alias("x"))
    return exploded.groupBy("day", F.col("x.field").alias("field"), F.col("x.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )


def extra_keys_report(records: DataFrame) -> DataFrame:
    """Per day and top-level key beyond the five order fields: records holding it."""
    keys = F.map_keys(F.try_variant_get("rec", "$", "map<string, variant>"))
    return (
        records.select("day", F.explode(keys).alias("key"))
        .filter(~F.col("key").isin(*ORDER_FIELDS))
        .groupBy("day", "key")
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
    )


def order_status_history(passing: DataFrame) -> DataFrame:
    """Every valid record of passing days as a version of its order, with validity days."""
    w = Window.partitionBy("order_id").orderBy(load_order())
    return passing.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("version"),
        "status",
        "amount",
        "ordered_at",
        F.col("day").alias("valid_from"),
        F.lead("day").over(w).alias("valid_to"),
    )


def stale_overwrites(passing: DataFrame) -> DataFrame:
    """Orders whose last record carries an older order time than an earlier record."""
    per_order = passing.groupBy("order_id").agg(
        F.max_by("ordered_at", load_order()).alias("final_ordered_at"),
        F.max("ordered_at").alias("latest_ordered_at"),
    )
    return per_order.filter(F.col("final_ordered_at") < F.col("latest_ordered_at"))


def customer_change_conflicts(passing: DataFrame, kept: DataFrame) -> DataFrame:
    """Records sending a customer other than the kept one, per (order, sent customer).

    ``kept`` has ``order_id, customer_id`` after the merge (stored customer, else the
    first record's).
    """
    k = kept.select("order_id", F.col("customer_id").alias("kept_customer_id"))
    return (
        passing.select("order_id", F.col("customer_id").alias("sent_customer_id"), "day")
        .join(k, "order_id")
        .filter(F.col("sent_customer_id") != F.col("kept_customer_id"))
        .groupBy("order_id", "sent_customer_id")
        .agg(
            F.max("kept_customer_id").alias("kept_customer_id"),
            F.count(F.lit(1)).cast("long").alias("records"),
            F.min("day").alias("first_day"),
        )
    )



def feed_volume_check(received: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each complete feed day's records with the same weekday of the four weeks before.

    ``received`` has ``feed_id``, ``day`` and ``received``.  ``usual`` is the median of those of
    the four days that are complete, NULL below three; only more than ``factor`` is flagged.
    """
    weeks = F.explode(F.array(*[F.date_add("day", 7 * week) for week in (1, 2, 3, 4)]))
    past = received.select("feed_id", weeks.alias("day"), "received").groupBy("feed_id", "day")
    usual = past.agg(F.when(F.count(F.lit(1)) >= 3, F.median("received")).alias("usual"))
    verdict = (
        F.when(F.col("usual").isNull(), "unknown")
        .when(F.col("received") * F.lit(factor) < F.col("usual"), "low")
        .when(F.col("received") > F.col("usual") * F.lit(factor), "high")
        .otherwise("normal")
    )
    return received.join(usual, ["feed_id", "day"], "left").select("feed_id", "day", "received", "usual", verdict.alias("verdict"))
