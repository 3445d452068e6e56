"""Loads that go on from earlier ones: replayed batches, corrected landings, lasting tables."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.operators.ordering import with_positions
from larkspur.operators.pages import FeedWalk, page_unnest
from larkspur.operators.validate import typed_orders
from larkspur.plans import order_jobs
from larkspur.sinks.publish import AuditError, publish_table

DAY = date(2025, 3, 1)


def record(order, amount=5, customer=1):
    return {"order_id": order, "customer_id": customer, "status": "new", "amount": amount, "ordered_at": "2025-03-01"}


def landing(spark, *pages, day=DAY, hour=1):
    """Attempts made up for the tests: one page each, as text or as (records, has_more)."""
    rows = []
    for number, page in enumerate(pages, 1):
        body = page if isinstance(page, str) else json.dumps({"data": page[0], "has_more": page[1]})
        rows.append((1, day, number, datetime(2025, 3, 2, hour, number), 200, body))
    return spark.createDataFrame(rows, schemas.ORDER_PAGES)


@pytest.fixture
def staged(spark):
    rows = [(50, 9, "old", 1, datetime(2025, 1, 1), datetime(2025, 1, 2))]
    return spark.createDataFrame(rows, "order_id long, customer_id long, status string, amount int, ordered_at timestamp, loaded_at timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.ORDERS]
    )


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_positions_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_positions(spark.range(0, 1_200_000, 3, 7).select((F.col("id") * 7919 % 1_200_007).alias("id")), "id")
        before = F.lag("id").over(order_jobs.Window.orderBy("rn"))
        wrong = numbered.select("rn", "id", before.alias("before")).agg(
            F.count_if(F.col("before") >= F.col("id")), F.min("rn"), F.max("rn"), F.count_distinct("rn")
        )
        assert tuple(wrong.first()) == (0, 1, 400_000, 400_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("body, status, records", [
    ('{"data": [{"a": 1, "a": 2}], "has_more": false}', "complete", 1),
    ('{"data": [{"a": NaN}, 1], "has_more": false}', "complete", 2),
    ('{"data": [{"a": NaN, "note": "was 5, NaN, then \\\\"7, -Infinity]"}, -Infinity], "has_more": false}'.replace("\\\\", "\\"), "complete", 2),
    ('{"data": [{"note": ", NaN, "}], "has_more": false}', "complete", 1),
    ('{"data": [NaN5], "has_more": false}', "not_json", 0),
    ('{"data": [1], "has_more": false} <html>', "not_json", 0),
    ('{"data": [1], "has_more": false}, {}', "not_json", 0),
    ("[1]", "not_json", 0),
])
def test_page_decoding(spark, body, status, records):
    pages = landing(spark, body)
    assert FeedWalk(pages).walk.first()["status"] == status
    found = page_unnest(pages).collect()
    assert len(found) == records
    if '"a": 2' in body:
        assert json.loads(found[0]["record"])["a"] == 2


@pytest.mark.parametrize("field, value, expected", [
    ("ordered_at", "2025-03-01\n", None),
    ("ordered_at", 200000000000000, datetime(1970, 1, 1) + timedelta(seconds=200_000_000_000)),
    ("order_id", "12.0000000000000000001", None),
    ("order_id", "12.0000000000000000000", 12),
    ("amount", "0.0049999999999999999999", 0),
    ("amount", "0.005", 0.01),
    ("amount", "-1e-400", None),
    ("amount", "-0.00e5", 0),
])
def test_typing_edges(spark, field, value, expected):
    row = typed_orders(FeedWalk(landing(spark, ([record(1) | {field: value}], False))).records).first()
    found = row[field]
    assert (float(found) if isinstance(expected, (int, float)) else found) == expected
    assert bool(row["errors"]) == (expected is None)


def test_nightly_loads_go_on_from_each_other(spark, staged, tmp_path):
    folder, root, table = str(tmp_path / "in"), str(tmp_path / "out"), f"nightly_{tmp_path.name}".replace("-", "_")
    staged.write.parquet(f"{folder}/staged_orders.parquet")
    spark.createDataFrame([], schemas.LOAD_RUNS).write.parquet(f"{folder}/load_runs.parquet")
    good = [record(i) for i in range(1, 200)]
    landing(spark, ([*good, record(999, amount=-1)], False)).write.parquet(f"{folder}/order_pages.parquet")
    pending = order_jobs.resume_pending_days(spark, folder, table=table, root=root)
    assert [r["reason"] for r in pending.collect()] == ["never_run"]
    assert spark.table(table).count() == 199  # order 50 was there before
    assert order_jobs.resume_pending_days(spark, folder, "2026-09-02T00:00:00Z", table, root).count() == 0
    landing(spark, ([record(500, customer=3), record(1, customer=8)], False), day=date(2025, 3, 2)).write.mode("append").parquet(f"{folder}/order_pages.parquet")
    report = order_jobs.daily_order_load(spark, folder, days=["2025-03-02"], table=table, root=root)
    assert [r["outcome"] for r in report.collect()] == ["loaded"]
    assert {r["order_id"]: r["customer_id"] for r in spark.table(table).filter("order_id in (1, 50, 500)").collect()} == {1: 1, 50: 9, 500: 3}
    order_jobs.daily_order_load(spark, folder, days=["2025-03-01"], table=table, root=root)
    assert spark.read.json(f"{root}/dead_letters").count() == 2  # one from each run over that day
    assert order_jobs.order_backfill(spark, folder).count() == 200
    with pytest.raises(AuditError):
        publish_table(spark.table(table).union(staged), table, root, ["order_id"], ["order_id"])
    assert spark.table(table).count() == 200
    spark.sql(f"DROP VIEW {table}")


def test_plans_are_built_without_running_jobs(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    order_jobs.upsert_orders(spark, small_dir)
    assert not tracker.getJobIdsForGroup("plan-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
