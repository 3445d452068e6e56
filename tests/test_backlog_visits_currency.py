"""Daily backlogs, visits and order currencies against plain versions."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.operators.visits import visitor_sessions
from larkspur.plans import change_jobs, order_jobs
from larkspur.sinks.publish import unique_table_name


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backlog_of_every_day(spark, folder, request):
    path = request.getfixturevalue(folder)
    events = {e["lsn"]: e for e in brute.load(f"{path}/order_changes.parquet")}
    by_day = defaultdict(list)
    for e in events.values():
        by_day[e["committed_at"].astimezone(timezone.utc).date()].append(e)
    state, expected, day = {}, {}, min(by_day)
    while day <= max(by_day):
        for e in by_day[day]:
            if e["order_id"] not in state or state[e["order_id"]]["lsn"] < e["lsn"]:
                state[e["order_id"]] = e
        orders, amounts = Counter(), defaultdict(Decimal)
        for e in state.values():
            if e["op"] != "d":
                orders[e["status"]] += 1
                amounts[e["status"]] += e["amount"] or 0
        expected |= {(day, status): (n, amounts[status]) for status, n in orders.items()}
        day += timedelta(days=1)
    found = change_jobs.daily_order_backlog(spark, path).collect()
    assert len(found) == len(expected) and {(r["day"], r["status"]): (r["orders"], r["amount"]) for r in found} == expected


def test_visits(spark):
    rng, start = random.Random(3), datetime(2025, 3, 1, 20)
    rows = [(i, start + timedelta(minutes=rng.randrange(0, 3000) if user else i * 11), user, rng.choice(["purchase", "view", None]), rng.choice([1.5, None]), None) for i in range(300) for user in [rng.choice([0, 0, 1, 2, None])]]
    rows += rows[:40] + [(999, None, 1, "purchase", 1.0, None), (1000, start, 7, "purchase", None, ""), (1001, start + timedelta(minutes=30), 7, "purchase", 2.0, ""), (1002, start + timedelta(minutes=60, microseconds=1), 7, "Purchase", 2.0, "")]
    events = spark.createDataFrame([(i, t, u, k, v, p) for i, t, u, k, v, p in rows], schemas.EVENTS)
    expected = []
    for user in (0, 1, 2, 7):
        visit = None
        for _, ts, _, kind, value, _ in sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]):
            if visit is None or ts - visit[2] > timedelta(minutes=30):
                visit = [user, ts, ts, 0, 0, 0.0]
                expected.append(visit)
            visit[2] = ts
            visit[3] += 1
            visit[4] += kind == "purchase"
            visit[5] += (value or 0) if kind == "purchase" else 0
    assert sorted(map(tuple, visitor_sessions(events.repartition(5)).collect())) == sorted(map(tuple, expected))
    assert len(expected) > 20


def test_currency_of_orders(spark, small_dir, tmp_path):
    """Records with currencies of all kinds are made up for the test."""
    sent = [(1, "EUR"), (2, "usd "), (2, None), (3, 5), (3, "GBP"), (3, {"a": 1}), (4, None), (5, "")]
    records = [{"order_id": o, "customer_id": 1, "status": "new", "amount": 1, "ordered_at": "2025-03-01", "Currency": "no"} | ({"currency": c} if c is not None or o == 4 else {}) for o, c in sent]
    folder, table, root = str(tmp_path / "in"), unique_table_name("orders"), str(tmp_path / "out")
    spark.createDataFrame([(1, date(2025, 3, 1), 1, datetime(2025, 3, 2), 200, json.dumps({"data": records}))], schemas.ORDER_PAGES).write.parquet(f"{folder}/order_pages.parquet")
    old = datetime(2025, 1, 1)
    spark.createDataFrame([(9, 9, "old", Decimal(1), old, old)], schemas.ORDERS).write.parquet(f"{folder}/staged_orders.parquet")
    order_jobs.daily_order_load(spark, folder, table=table, root=root)
    before = spark.table(table).exceptAll(spark.table(table).limit(0)).collect()
    for _ in range(2):
        found = order_jobs.order_currency_backfill(spark, folder, "2027-01-01T00:00:00Z", table, root)
        assert {r["order_id"]: r["currency"] for r in found.collect()} == {1: "EUR", 2: "usd ", 3: "GBP", 4: None, 5: "", 9: None}
        assert sorted(found.drop("currency").collect()) == sorted(before)
    order_jobs.daily_order_load(spark, folder, table=table, root=root)  # a later load keeps the column
    assert {r["order_id"]: r["currency"] for r in spark.table(table).collect()} == {1: "EUR", 2: "usd ", 3: "GBP", 4: None, 5: "", 9: None}
    whole = order_jobs.order_currency_backfill(spark, small_dir)
    assert whole.drop("currency").exceptAll(order_jobs.upsert_orders(spark, small_dir)).isEmpty() and whole.filter(F.col("currency").isNotNull()).count()
