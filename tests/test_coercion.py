"""Coercion rules on small hand-made records, odd values included."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.operators import pages, validate

BASE = {"order_id": 1, "customer_id": 7, "status": "paid", "amount": "19.99",
        "ordered_at": "2026-08-16T10:00:00Z"}


def _typed(spark, records):
    rows = [(i, json.dumps(r) if not isinstance(r, str) else r) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "pos int, txt string").select(
        "pos", F.parse_json("txt").alias("rec")
    )
    return {r.pos: r for r in validate.typed_orders(df).collect()}


def _with(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


CASES = [
    (BASE, "order_id", 1, []),
    (_with(extra="x"), "order_id", 1, []),
    (_with(order_id="12"), "order_id", 12, []),
    (_with(order_id=12.0), "order_id", 12, []),
    (_with(order_id=12.5), "order_id", None, ["order_id:invalid"]),
    (_with(order_id=True), "order_id", None, ["order_id:invalid"]),
    (_with(order_id=9223372036854775808), "order_id", None, ["order_id:invalid"]),
    (_with(order_id="x12"), "order_id", None, ["order_id:invalid"]),
    (_with(customer_id=...), "customer_id", None, ["customer_id:missing"]),
    (_with(customer_id=None), "customer_id", None, ["customer_id:missing"]),
    (_with(status=7), "status", None, ["status:invalid"]),
    (_with(status=""), "status", "", []),
    (_with(status="  New "), "status", "  New ", []),
    (_with(amount=0), "amount", Decimal("0.00"), []),
    (_with(amount="1.005"), "amount", Decimal("1.01"), []),
    (_with(amount=1.005), "amount", Decimal("1.01"), []),
    (_with(amount="-0.001"), "amount", None, ["amount:negative"]),
    (_with(amount="NaN"), "amount", None, ["amount:invalid"]),
    (_with(amount="n/a"), "amount", None, ["amount:invalid"]),
    (_with(amount="1e30"), "amount", None, ["amount:invalid"]),
    (_with(amount="-1e30"), "amount", None, ["amount:negative"]),
    (_with(ordered_at="2026-08-16T10:00:00+02:00"), "ordered_at", datetime(2026, 8, 16, 8), []),
    (_with(ordered_at="2026-08-16"), "ordered_at", datetime(2026, 8, 16), []),
    (_with(ordered_at="2026-08-16T10:00:00"), "ordered_at", datetime(2026, 8, 16, 10), []),
    (_with(ordered_at="2026-08-16T10:00:00.123Z"), "ordered_at", datetime(2026, 8, 16, 10, 0, 0, 123000), []),
    (_with(ordered_at=1786874400), "ordered_at", datetime(2026, 8, 16, 10), []),
    (_with(ordered_at=1786874400000), "ordered_at", datetime(2026, 8, 16, 10), []),
    (_with(ordered_at="10:00:00"), "ordered_at", None, ["ordered_at:invalid"]),
    (_with(ordered_at="2026-02-30"), "ordered_at", None, ["ordered_at:invalid"]),
    (_with(ordered_at="not-a-date"), "ordered_at", None, ["ordered_at:invalid"]),
    (_with(ordered_at="2026-08-16T10:00+02:30"), "ordered_at", datetime(2026, 8, 16, 7, 30), []),
    (_with(ordered_at="2026-08-16 10:00:59.1234567-01:00"), "ordered_at", datetime(2026, 8, 16, 11, 0, 59, 123456), []),
    (_with(ordered_at="2026-08-16T10:00:00.5Z"), "ordered_at", datetime(2026, 8, 16, 10, 0, 0, 500000), []),
    (_with(ordered_at="2026-08-16T10:60Z"), "ordered_at", None, ["ordered_at:invalid"]),
    (_with(ordered_at="0000-12-31T23:00:00-02:00"), "ordered_at", None, ["ordered_at:invalid"]),
    (_with(amount=12.5), "amount", Decimal("12.50"), []),
    (_with(amount=" 7.25 "), "amount", Decimal("7.25"), []),
    (_with(amount="9999999999999999.99"), "amount", Decimal("9999999999999999.99"), []),
    (_with(amount="99999999999999999"), "amount", None, ["amount:invalid"]),
    (_with(status=7, amount=-1), "status", None, ["status:invalid", "amount:negative"]),
]


@pytest.mark.parametrize("record,field,value,errors", CASES)
def test_field_rules(spark, record, field, value, errors):
    row = _typed(spark, [record])[0]
    assert row[field] == value
    assert list(row.errors) == errors


def test_only_numbers_are_read_as_numbers(spark):
    """Each text that is read as a number, and isn't one, raises an error inside, which is slow."""
    records = spark.createDataFrame([(0, json.dumps(BASE))], "pos int, t string").select("pos", F.parse_json("t").alias("rec"))
    plan = validate.typed_orders(records)._jdf.queryExecution().optimizedPlan().toString()
    reading = r"try_variant_get\([^ ]+, \$, (DecimalType|DoubleType|LongType)"
    assert re.search(f"THEN {reading}", plan) and not re.search(f", {reading}", plan)


def test_typing_runs_in_methods_that_java_compiles(spark):
    """Beyond 8000 bytes Java leaves a method to its interpreter, which is slow."""
    pages.FeedWalk(spark.createDataFrame([], schemas.ORDER_PAGES))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_pages_are_parsed_once(spark):
    plan = spark.createDataFrame([("{}",)], "body string").select(pages.page_data(F.col("body")).alias("data"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("parse_json(") == 2  # as sent, and with bare NaN as text if that fails


def test_non_objects_are_one_reject(spark):
    rows = _typed(spark, ["5", "null", "[1,2]", '"order"'])
    for r in rows.values():
        assert list(r.errors) == ["record:invalid"]
        assert r.order_id is None


def test_split_joins_codes(spark):
    df = spark.createDataFrame([(0, json.dumps(_with(status=7, amount=-1)))], "pos int, t string")
    split = validate.split_valid(validate.typed_orders(df.select("pos", F.parse_json("t").alias("rec"))))
    r = split.first()
    assert r.valid is False and r.error == "status:invalid, amount:negative"
    assert json.loads(r.record)["amount"] == -1
