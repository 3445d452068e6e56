"""The order listing API as a Spark data source: fetch and land every page attempt.

Each (feed, day) is one input partition read on an executor.  The reader walks pages
1, 2, ... of ``{base_url}/orders?page=&date=``: each page is tried up to ``attempts``
times with exponential back-off on timeouts, connection errors and non-200 answers,
and every attempt is returned as a row ``(feed_id, day, page, fetched_at, http_status,
body)``; a timeout has a NULL status.  The walk stops where the listing ends (empty or
missing ``data``, or a falsy ``has_more``), after a page that never succeeded, or after
a body that is not a JSON object.  Landing the raw attempts, rather than the records,
keeps the load repeatable: everything downstream is computed from the landed table.

Usage::

    spark.dataSource.register(OrdersApiDataSource)
    attempts = (spark.read.format("orders_api")
                .option("base_url", "https://api.example.com")
                .option("feeds", "1001,1002").option("days", "2026-08-01,2026-08-02")
                .option("token", token).load())
    attempts.write.mode("append").partitionBy("day").parquet(landing_path)

With ``spark.sql.python.filterPushdown.enabled``, a filter on ``day`` or ``feed_id`` is applied before
anything is fetched, so ``.filter("day = '2026-08-01'")`` requests that day only.  Spark then keeps the filter with what
``load()`` returned, so call ``load()`` again for a query with another filter.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable
from datetime import date, datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from .. import schemas

DEFAULT_TIMEOUT_S = 30.0
DEFAULT_ATTEMPTS = 5
DEFAULT_DELAY_S = 1.0
DEFAULT_BACKOFF = 2.0


class FeedDayPartition(InputPartition):
    def __init__(self, feed_id: int, day: str):
        super().__init__((feed_id, day))
        self.feed_id = feed_id
        self.day = day


def http_get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int | None, str | None]:
    """One GET; returns (status, body), status None on a timeout or connection error."""
    full = url + "?" + urllib.parse.urlencode(params)
    request = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return None, f"request failed: {err}"


class OrdersApiReader(DataSourceReader):
    def __init__(self, options: dict, get: Callable = http_get):
        self.options = options
        self.get = get
        self.wanted = {
            "feed_id": [int(f) for f in options["feeds"].split(",") if f.strip()],
            "day": [date.fromisoformat(d.strip()) for d in options["days"].split(",") if d.strip()],
        }

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Fetch only the feeds and days that the query asks for; other conditions stay with Spark."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if name not in self.wanted:
                yield condition
                continue
            values = [condition.value] if isinstance(condition, EqualTo) else condition.value
            self.wanted[name] = [x for x in self.wanted[name] if x in values]

    def partitions(self):
        return [FeedDayPartition(f, d.isoformat()) for f in self.wanted["feed_id"] for d in self.wanted["day"]]

    def read(self, partition: FeedDayPartition):
        opts = self.options
        url = opts.get("base_url", "").rstrip("/") + "/orders"
        headers = {"Authorization": f"Bearer {opts['token']}"} if opts.get("token") else {}
        if opts.get("feed_header"):
            headers[opts["feed_header"]] = str(partition.feed_id)
        timeout = float(opts.get("timeout", DEFAULT_TIMEOUT_S))
        attempts = int(opts.get("attempts", DEFAULT_ATTEMPTS))
        delay = float(opts.get("delay", DEFAULT_DELAY_S))
        backoff = float(opts.get("backoff", DEFAULT_BACKOFF))
        day = date.fromisoformat(partition.day)
        page = 1
        while True:
            params = {"page": page, "date": partition.day, "feed": partition.feed_id}
            body_ok = None
            wait = delay
            for attempt in range(attempts):
                status, body = self.get(url, params, headers, timeout)
                yield (partition.feed_id, day, page, datetime.now(timezone.utc), status, body)
                if status == 200:
                    body_ok = body
                    break
                if attempt + 1 < attempts and wait > 0:
                    time.sleep(wait)
                    wait *= backoff
            if body_ok is None:
                return
            try:
                payload = json.loads(body_ok)
            except ValueError:
                return
            if not isinstance(payload, dict):
                return
            rows = payload.get("data")
            if not isinstance(rows, list) or not rows:
                return
            if not payload.get("has_more"):
                return
            page += 1


class OrdersApiDataSource(DataSource):
    """``spark.read.format("orders_api")``: landed attempts of the order listing API."""

    @classmethod
    def name(cls) -> str:
        return "orders_api"

    def schema(self):
        return schemas.ORDER_PAGES

    def reader(self, schema):
        return OrdersApiReader(self.options, self.client())

    def client(self) -> Callable:
        """The function that sends a request; it takes and returns what ``http_get`` does."""
        return http_get
