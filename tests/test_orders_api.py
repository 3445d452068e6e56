"""The listing API as a source, against answers made up for the test."""

from __future__ import annotations

import json
import os
import sys
import uuid
from datetime import date

from pyspark import cloudpickle

from larkspur.operators.pages import accepted_pages, resolve_pages
from larkspur.plans.order_jobs import orders_api_scan
from larkspur.sources import orders_api, tables
from larkspur.sources.landing import land_pages
from larkspur.sources.orders_api import FeedDayPartition, OrdersApiDataSource, OrdersApiReader

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def two_pages(url, params, headers, timeout):
    """Answers each request with a page, and leaves a file in the folder that the address names."""
    folder = url.removesuffix("/orders")
    open(os.path.join(folder, uuid.uuid4().hex), "w").write(f"{params['feed']} {params['date']} {params['page']}")
    return 200, json.dumps({"data": [params["page"]], "has_more": params["page"] < 2})


class TwoPages(OrdersApiDataSource):
    def client(self):
        return two_pages


def test_only_filtered_days_are_requested(spark, tmp_path):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(TwoPages)
    source = spark.read.format("orders_api").options(base_url=str(tmp_path), feeds="1,2,3", days="2026-08-01,2026-08-02,2026-08-03")
    found = source.load().filter("day = '2026-08-02' and feed_id in (1, 3) and page > 1").collect()
    assert sorted((r["feed_id"], r["day"], r["page"]) for r in found) == [(1, date(2026, 8, 2), 2), (3, date(2026, 8, 2), 2)]
    requests = sorted(path.read_text() for path in tmp_path.iterdir())
    assert requests == [f"{feed} 2026-08-02 {page}" for feed in (1, 3) for page in (1, 2)]
    assert source.load().count() == 18


def attempts(monkeypatch, answers, **options):
    """Statuses of all attempts, waits between them, and what was asked for."""
    waits, asked, left = [], [], iter(answers)
    monkeypatch.setattr(orders_api.time, "sleep", waits.append)

    def get(url, params, headers, timeout):
        asked.append((url, params["page"], headers, timeout))
        return next(left)

    reader = OrdersApiReader({"feeds": "7", "days": "2026-08-01", "base_url": "https://api.example.com/", "token": "made-up", **options}, get)
    (part,) = reader.partitions()
    assert isinstance(part, FeedDayPartition)
    return [(r[2], r[4]) for r in reader.read(part)], waits, asked


def test_retries_and_giving_up(monkeypatch):
    more, last = json.dumps({"data": [1], "has_more": True}), json.dumps({"data": [2]})
    rows, waits, asked = attempts(monkeypatch, [(None, None), (503, "busy"), (200, more), (429, ""), (200, last)])
    assert rows == [(1, None), (1, 503), (1, 200), (2, 429), (2, 200)]
    assert waits == [1, 2, 1]
    assert asked[0] == ("https://api.example.com/orders", 1, {"Authorization": "Bearer made-up"}, 30)
    rows, waits, _ = attempts(monkeypatch, [(200, more), *[(500, "")] * 5])
    assert rows == [(1, 200)] + [(2, 500)] * 5 and waits == [1, 2, 4, 8]
    assert attempts(monkeypatch, [(404, "")] * 2, attempts="2", delay="0")[:2] == ([(1, 404)] * 2, [])
    for body in ("not json", "[1]", '{"data": []}', '{"has_more": true}', '{"data": [1], "has_more": 0}'):
        assert attempts(monkeypatch, [(200, body)])[0] == [(1, 200)]


def test_landed_pages_are_resolved_without_a_shuffle(spark, small_dir):
    pages, name = tables.order_pages(spark, small_dir), f"landed_{uuid.uuid4().hex}"
    land_pages(pages.filter("page % 2 = 0"), name, buckets=4)
    land_pages(pages.filter("page % 2 = 1"), name, buckets=4)
    found = orders_api_scan(spark, small_dir, landed=name)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    expected = accepted_pages(resolve_pages(pages))
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    spark.sql(f"DROP TABLE {name}")
