"""Gate boundaries, listing walks and key-collapse merges on hand-made rows."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larkspur.functions.timecols import timestamp_literal
from larkspur.operators import merge, pages, validate
from larkspur.operators.batches import batch_progress
from larkspur import schemas

GATE = [
    (0, 0, "pass", "pass"), (100, 0, "pass", "pass"), (99, 1, "pass", "pass"),
    (98, 1, "refuse", "refuse"), (990, 10, "pass", "pass"), (989, 11, "refuse", "refuse"),
    (0, 5, "pass", "refuse"),
]


@pytest.mark.parametrize("ok,bad,default,strict", GATE)
def test_gate_boundaries(spark, ok, bad, default, strict):
    df = spark.createDataFrame([(1, date(2026, 8, 1), ok, bad)], "feed_id long, day date, valid long, rejected long")
    assert validate.reject_ratio_gate(df).first().verdict == default
    assert validate.reject_ratio_gate(df, reject_all_invalid=True).first().verdict == strict


def _page(n, has_more="absent", start=0):
    body = {"data": [{"i": start + i} for i in range(n)]}
    if has_more != "absent":
        body["has_more"] = has_more
    return json.dumps(body)


def _attempts(spark, bodies, status=None):
    rows = []
    for page, body in enumerate(bodies, start=1):
        if body is None:
            continue
        st = 200 if status is None else status.get(page, 200)
        rows.append((1, date(2026, 8, 1), page, datetime(2026, 8, 2, 0, page), st, body))
    return spark.createDataFrame(rows, schemas.ORDER_PAGES)


WALKS = [
    ([_page(2, True), _page(1, False), _page(2, True, 10)], "complete", 2, 3),
    ([_page(2, True), _page(0, True), _page(1, False)], "complete", 2, 2),
    ([_page(1), _page(1, False)], "complete", 1, 1),
    ([_page(0, False)], "complete", 1, 0),
    ([_page(2, "false"), _page(1, 0)], "complete", 2, 3),
    ([_page(2, True), None, _page(1, False)], "missing_page", None, 0),
    ([_page(2, True), '{"data": [1, 2', _page(1, False)], "not_json", None, 0),
    ([_page(2, True), "[1, 2]"], "not_json", None, 0),
    ([_page(2, True), _page(2, True)], "missing_page", None, 0),
    ([_page(1, [0]), _page(1, {}), _page(5)], "complete", 2, 2),
    ([json.dumps({"has_more": True}), _page(1)], "complete", 1, 0),
    ([json.dumps({"data": {"a": 1}, "has_more": True})], "complete", 1, 0),
]


@pytest.mark.parametrize("bodies,status,stop,rows", WALKS)
def test_listing_walk(spark, bodies, status, stop, rows):
    feed = pages.FeedWalk(_attempts(spark, bodies))
    w = feed.walk.first()
    assert (w.status, w.stop_page) == (status, stop)
    assert feed.records.count() == rows


def test_gave_up_page_and_latest_success(spark):
    rows = [
        (1, date(2026, 8, 1), 1, datetime(2026, 8, 2, 0, 0), 500, "oops"),
        (1, date(2026, 8, 1), 1, datetime(2026, 8, 2, 0, 1), 200, _page(1, True)),
        (1, date(2026, 8, 1), 1, datetime(2026, 8, 2, 5, 0), 200, _page(3, False)),
        (1, date(2026, 8, 1), 1, datetime(2026, 8, 2, 5, 0), 200, _page(3, False)),
        (1, date(2026, 8, 1), 2, datetime(2026, 8, 2, 0, 2), None, None),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_PAGES)
    resolved = {r.page: r for r in pages.resolve_pages(df).collect()}
    assert resolved[1].attempts == 3 and resolved[1].failed == 1
    assert json.loads(resolved[1].body)["has_more"] is False
    assert resolved[2].has_ok is False
    w = pages.FeedWalk(df)
    assert w.walk.first().status == "complete"
    assert w.records.count() == 3


def _records(spark, rows):
    schema = "order_id long, customer_id long, status string, amount decimal(18,2), ordered_at timestamp, day date, feed_id long, page int, pos int"
    return spark.createDataFrame(rows, schema)


def test_upsert_keeps_stored_customer_and_last_values(spark):
    t0, ts = datetime(2026, 8, 1), datetime(2026, 8, 15)
    stored = spark.createDataFrame(
        [(1, 10, "new", Decimal("5.00"), ts, t0), (2, 20, "new", Decimal("6.00"), ts, t0)], schemas.ORDERS
    )
    d = date(2026, 8, 16)
    incoming = _records(spark, [
        (1, 99, "paid", Decimal("7.00"), datetime(2026, 8, 14), d, 1, 1, 0),
        (3, 30, "new", Decimal("8.00"), datetime(2026, 8, 16), d, 1, 1, 1),
        (3, 31, "paid", Decimal("9.00"), datetime(2026, 8, 16), d, 1, 1, 2),
    ])
    run_ts = timestamp_literal("2026-09-01T00:00:00Z")
    got = {r.order_id: r for r in merge.upsert_orders(stored, incoming, run_ts).collect()}
    assert (got[1].customer_id, got[1].status, got[1].amount) == (10, "paid", Decimal("7.00"))
    assert got[1].ordered_at == datetime(2026, 8, 14) and got[1].loaded_at == datetime(2026, 9, 1)
    assert got[2].loaded_at == t0 and got[2].status == "new"
    assert (got[3].customer_id, got[3].status, got[3].amount) == (30, "paid", Decimal("9.00"))
    collapsed = {r.order_id: r for r in merge.collapse_duplicate_keys(incoming).collect()}
    assert collapsed[3].sent == 2 and collapsed[3].customer_id == 30


def test_load_order_beats_time(spark):
    # The later day wins although its order time is older.
    incoming = _records(spark, [
        (5, 1, "b", Decimal("2.00"), datetime(2026, 8, 1), date(2026, 8, 3), 1, 1, 0),
        (5, 2, "a", Decimal("1.00"), datetime(2026, 8, 9), date(2026, 8, 2), 2, 9, 9),
    ])
    r = merge.collapse_duplicate_keys(incoming).first()
    assert (r.customer_id, r.status, r.ordered_at) == (2, "b", datetime(2026, 8, 1))


def test_batches_from_counts(spark):
    counts = spark.createDataFrame(
        [(1, date(2026, 8, 1), 2500), (1, date(2026, 8, 2), 0), (2, date(2026, 8, 1), 1000)],
        "feed_id long, day date, valid long",
    )
    got = sorted((r.feed_id, r.batch, r.rows, r.running_total) for r in batch_progress(counts, 1000).collect())
    assert got == [(1, 1, 1000, 1000), (1, 2, 1000, 2000), (1, 3, 500, 2500), (2, 1, 1000, 1000)]


def test_copies_of_an_attempt_are_told_without_sorting_bodies(spark, capsys):
    day, at = date(2026, 8, 1), datetime(2026, 8, 2)
    # Attempts made up for this test: a copy, two bodies fetched at one time, and two failures, one without a status.
    sent = [(200, "a"), (200, "a"), (200, "b"), (500, None), (500, None), (None, "c")]
    rows = [(day, 1, at, status, 1, body) for status, body in sent]
    found = pages.resolve_pages(spark.createDataFrame(rows, "day date, feed_id long, fetched_at timestamp, http_status int, page int, body string"))
    assert [(r.attempts, r.failed, r.has_ok, r.body) for r in found.collect()] == [(4, 2, True, "b")]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
