"""Typing, validation and the reject gate for raw order records.

Records arrive as variants (see ``operators.pages``).  ``typed_orders`` coerces the five
order fields with built-in expressions and lists error codes ``field:reason`` in field
order; a record that is not a JSON object gets only ``record:invalid``.  A record is
valid when it has no code.  Counting and gating are per feed day and run on the typed
rows with map-side partial aggregation, so a hot day costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.coerce import amount_is_non_negative, coerce_fields
from .pages import DAY_KEY, RECORD_KEY

ORDER_FIELDS = ("order_id", "customer_id", "status", "amount", "ordered_at")
FIELDS_STRUCT = "struct<" + ", ".join(f"{f}: variant" for f in ORDER_FIELDS) + ">"
# A feed day is refused when rejected * 100 > received (more than 1% rejected).
REJECT_PERCENT = 1


def record_fields(rec: Column) -> Column:
    """The five order fields of a record as variants; NULL when it is not an object."""
    return F.try_variant_get(rec, "$", FIELDS_STRUCT)


def typed_orders(records: DataFrame) -> DataFrame:
    """Coerce each record to typed order fields plus ``errors`` (array of codes).

    ``records`` has ``rec`` (variant) and any other columns, which are kept.
    """
    keep = [c for c in records.columns if c != "rec"]
    staged = records.withColumn("_f", record_fields(F.col("rec")))
    coerced = coerce_fields(staged, F.col("_f"), ORDER_FIELDS)
    is_object = F.col("_f").isNotNull()
    codes = F.array_compact(
        F.array(*[F.concat(F.lit(f + ":"), F.col(f"{f}__error")) for f in ORDER_FIELDS])
    )
    # Nearly all records are right, so lists of codes are put together only for the others.
    right = F.coalesce(*[F.col(f"{f}__error") for f in ORDER_FIELDS]).isNull()
    codes = F.when(right, F.array().cast("array<string>")).otherwise(codes)
    errors = F.when(is_object, codes).otherwise(F.array(F.lit("record:invalid")))
    typed = [F.when(is_object, F.col(f)).alias(f) for f in ORDER_FIELDS]
    return coerced.select(*keep, F.col("rec"), *typed, errors.alias("errors"))


def split_valid(typed: DataFrame) -> DataFrame:
    """Add ``valid``, ``error`` (codes joined by ", ", NULL when valid) and ``record``.

    ``record`` is the JSON text of a rejected record (NULL for valid ones, which are
    kept typed); the raw variant is dropped.
    """
    valid = F.size("errors") == 0
    return (
        typed.withColumn("valid", valid)
        .withColumn("error", F.when(~valid, F.array_join("errors", ", ")))
        .withColumn("record", F.when(~valid, F.to_json("rec")))
        .drop("rec")
    )


def amount_verdicts(records: DataFrame) -> DataFrame:
    """``non_negative`` for records whose amount is a finite number or numeric string."""
    amount = record_fields(F.col("rec"))["amount"]
    judged = amount_is_non_negative(records.select(*RECORD_KEY, "rec"), amount)
    return judged.select(*RECORD_KEY, "non_negative").filter(F.col("non_negative").isNotNull())


def validation_counts(split: DataFrame, complete_days: DataFrame) -> DataFrame:
    """Received, valid and rejected records per complete feed day (zeros for empty days).

    Feed days are told apart by the columns of ``complete_days``.
    """
    key = complete_days.columns
    counts = split.groupBy(*key).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"),
    )
    return complete_days.join(counts, key, "left").select(
        *key,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("received", "valid", "rejected")],
    )


def gate_verdict(valid: Column, rejected: Column, reject_all_invalid: bool = False) -> Column:
    """'refuse' when more than 1% of a day's records are rejected and some are valid.

    Exactly 1% passes.  A day with no valid records passes (loading nothing) unless
    ``reject_all_invalid`` is set and it has rejects.
    """
    too_many = (rejected * F.lit(100) > (valid + rejected) * F.lit(REJECT_PERCENT)) & (valid > 0)
    if reject_all_invalid:
        too_many = too_many | ((valid == 0) & (rejected > 0))
    return F.when(too_many, F.lit("refuse")).otherwise(F.lit("pass"))


def reject_ratio_gate(counts: DataFrame, reject_all_invalid: bool = False) -> DataFrame:
    """One verdict per complete feed day from its validation counts."""
    key = [c for c in counts.columns if c not in ("received", "valid", "rejected")]
    return counts.select(
        *key,
        "valid",
        "rejected",
        gate_verdict(F.col("valid"), F.col("rejected"), reject_all_invalid).alias("verdict"),
    )


def passing_valid(split: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Valid records of feed days that pass the gate."""
    passing = verdicts.filter(F.col("verdict") == "pass").drop("valid", "rejected", "verdict")
    return split.filter("valid").join(passing, passing.columns, "left_semi")


def reject_reason_counts(split: DataFrame) -> DataFrame:
    """Rejected records per feed day and error code; a record counts under each code."""
    return (
        split.filter(~F.col("valid"))
        .select(*DAY_KEY, F.explode("errors").alias("code"))
        .groupBy(*DAY_KEY, "code")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def reject_review_sample(split: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` rejected records per error code.

    Each record gets a pseudo-random rank from a hash of its key, and a code keeps the
    records of lowest rank.  The window is partitioned by code *and* a hash bucket so
    a common code never lands in one task: each bucket keeps its own ``k`` best, then
    the few survivors per code are ranked again.
    """
    buckets = 64
    by_code = split.filter(~F.col("valid")).select(
        *RECORD_KEY, "record", F.explode("errors").alias("code")
    )
    ranked = by_code.withColumn("_h", F.xxhash64(*RECORD_KEY)).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets))
    )
    per_bucket = Window.partitionBy("code", "_b").orderBy("_h", *RECORD_KEY)
    survivors = ranked.withColumn("_r", F.row_number().over(per_bucket)).filter(F.col("_r") <= k)
    per_code = Window.partitionBy("code").orderBy("_h", *RECORD_KEY)
    return (
        survivors.withColumn("_r", F.row_number().over(per_code))
        .filter(F.col("_r") <= k)
        .select("code", *RECORD_KEY, "record")
    )
