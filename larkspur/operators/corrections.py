"""Corrected records in the place of rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .pages import RECORD_KEY
from .validate import ORDER_FIELDS, split_valid, typed_orders


def with_corrections(split: DataFrame, corrections: DataFrame) -> DataFrame:
    """``split`` (see ``validate.split_valid``) as if the feed had sent the corrected records.

    ``corrections`` has the place of a record and ``record``, its JSON text, which is judged like
    any other; text that isn't JSON is an invalid record.  Only rejected records are replaced.  Of
    several corrections for one place the greatest text counts.
    """
    single = corrections.groupBy(*RECORD_KEY).agg(F.max(F.coalesce("record", F.lit(""))).alias("_sent"))
    judged = {*ORDER_FIELDS, "errors", "valid", "error", "record"}
    rejected = split.filter(~F.col("valid"))
    places = rejected.select(*(c for c in split.columns if c not in judged)).join(single, RECORD_KEY)
    rec = F.explode(F.array(F.try_parse_json("_sent"))).alias("rec")  # parsed once, not in each of the rules
    # Written, so that later plans hold the verdicts and not the rules behind them.
    again = stored(split_valid(typed_orders(places.select("*", rec).drop("_sent"))), "corrected")
    left = rejected.join(single, RECORD_KEY, "left_anti")
    return split.filter("valid").unionByName(left).unionByName(again)
