"""The page walk and record typing against an independent plain-Python statement."""

from __future__ import annotations

import os

import brute
import pytest

from larkspur.operators import pages, validate
from larkspur.sources import tables


def _compare(spark, folder):
    attempts = brute.load(os.path.join(folder, "order_pages.parquet"))
    expected_walk = {k: (v[0], v[1], v[3]) for k, v in brute.walk(brute.resolve(attempts)).items()}
    feed = pages.FeedWalk(tables.order_pages(spark, folder))
    got_walk = {(r.feed_id, r.day): (r.status, r.stop_page, r.pages_landed) for r in feed.walk.collect()}
    assert got_walk == expected_walk

    expected = {}
    for r in brute.records(attempts):
        vals = r["values"] or {}
        ts = vals.get("ordered_at")
        expected[(r["feed_id"], r["day"], r["page"], r["pos"])] = (
            vals.get("order_id"), vals.get("customer_id"), vals.get("status"), vals.get("amount"),
            None if ts is None else ts.replace(tzinfo=None), r["errors"],
        )
    got = {}
    for r in validate.typed_orders(feed.records).collect():
        got[(r.feed_id, r.day, r.page, r.pos)] = (
            r.order_id, r.customer_id, r.status, r.amount, r.ordered_at, list(r.errors)
        )
    assert got.keys() == expected.keys()
    diffs = [k for k in got if got[k] != expected[k]]
    assert diffs == []


def test_walk_and_typing_small(spark, small_dir):
    _compare(spark, small_dir)


def test_walk_and_typing_odd(spark, odd_dir):
    _compare(spark, odd_dir)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_walk_and_typing_mid(spark, scale):
    from conftest import data_dir

    _compare(spark, data_dir(scale))


def test_record_text_is_the_sent_value(spark, small_dir):
    import json
    from decimal import Decimal

    attempts = brute.load(os.path.join(small_dir, "order_pages.parquet"))
    expected = {(r["feed_id"], r["day"], r["page"], r["pos"]): r["rec"] for r in brute.records(attempts)}
    got = {
        (r.feed_id, r.day, r.page, r.pos): json.loads(r.record, parse_float=Decimal)
        for r in pages.page_unnest(tables.order_pages(spark, small_dir)).collect()
    }
    assert got == expected
