"""Models over orders, rejects and the event stream, against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.functions.strict_json import strict_json, strict_text
from larkspur.operators import followup, item_lines, order_models, status_flow
from larkspur.operators.feed_reports import feed_volume_check
from larkspur.plans import change_jobs, order_jobs
from larkspur.streaming.event_stream import EventWriter, read_events, run_event_stream

DAY = date(2025, 3, 1)
RECORD = "feed_id long, day date, page int, pos int, order_id long, valid boolean, error string"


def test_pages_are_decoded_in_small_batches(spark):
    """Arrow batches would hold thousands of pages at once."""
    plan = spark.createDataFrame([("{}",)], "body string").select(strict_json("body"))._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_pages_become_strict_json(spark):
    bodies = {
        '{"a": 1, "b": {"c": 1, "c": 2}, "\\u0061": 12345678901234567890123.450}': '{"a": 12345678901234567890123.450, "b": {"c": 2}}',
        ' [NaN, -Infinity, "NaN", 1e400, null] ': '["NaN", "-Infinity", "NaN", 1e400, null]',
        '{"a": 1} <html>': None, '{"a": [1, 2': None, "": None, "null": "null", "[" * 100_000: None,
    }
    frame = spark.createDataFrame([*((b,) for b in bodies), (None,)], "body string")
    got = {r.body: r.strict for r in frame.select("body", strict_json("body").alias("strict")).collect()}
    assert got == bodies | {None: None}
    assert all(strict_text(x) == x for x in bodies.values())


def _followed(rejected, loaded, stored):
    """The state of each reject, looking through all rows for each of them."""
    found = {}
    for feed, day, page, pos, order, _, _ in rejected:
        later = sorted((d, f, p, i) for f, d, p, i, o, *_ in loaded if o == order and (d, f, p, i) > (day, feed, page, pos))
        held = order in stored or any(order == x[4] for x in loaded)
        state = "unidentified" if order is None else "resolved" if later else "outdated" if held else "absent"
        found[feed, day, page, pos] = state, later[0][0] if later and order is not None else None
    return found


def test_rejects_are_followed_up(spark):
    day = [DAY + timedelta(days=n) for n in range(4)]
    rejected = [(1, day[1], 1, n, order, False, "amount:invalid") for n, order in enumerate([5, 6, 7, 8, None, 5])]
    loaded = [(1, day[0], 1, 0, 5, True, None), (1, day[3], 1, 0, 5, True, None), (1, day[2], 1, 0, 5, True, None),
              (1, day[1], 1, 9, 6, True, None), (0, day[1], 1, 9, 7, True, None)]
    frame = spark.createDataFrame(rejected + loaded, RECORD)
    stored = spark.createDataFrame([(8,), (9,)], "order_id long")
    got = followup.dead_letter_followup(frame, frame.filter("valid"), stored).collect()
    assert {(r.feed_id, r.day, r.page, r.pos): (r.state, r.resolved_day) for r in got} == _followed(rejected, loaded, {8})
    assert len(got) == len(rejected)


def test_every_reject_has_a_row(spark, odd_dir):
    got = order_jobs.dead_letter_followup(spark, odd_dir)
    split = order_jobs.valid_reject_split(spark, odd_dir).filter("not valid")
    key = ["feed_id", "day", "page", "pos", "error"]
    assert got.count() == split.count() and not got.select(key).exceptAll(split.select(key)).count()


def test_last_list_of_items_counts(spark, small_dir):
    bad = '{"sku": 7, "qty": "x"}'
    sent = [(1, 0, '{"items": [{"sku": "a", "qty": 1}]}'), (1, 1, '{"items": [{"sku": "b", "qty": "2.0"}, 3, ' + bad + "]}"),
            (1, 2, '{"items": null}'), (1, 3, '{"Items": []}'), (2, 4, '{"items": [{}]}'), (2, 5, '{"items": []}'), (3, 6, "{}")]
    rows = spark.createDataFrame([(1, DAY, 1, pos, order, text) for order, pos, text in sent], "feed_id long, day date, page int, pos int, order_id long, text string")
    lines = item_lines.order_item_lines(rows.withColumn("items", item_lines.sent_items(F.parse_json("text"))))
    assert sorted(map(tuple, lines.collect())) == [(1, 0, "b", 2, DAY), (1, 1, None, None, DAY), (1, 2, None, None, DAY)]
    loaded = order_jobs.order_item_lines(spark, small_dir)
    assert loaded.count() == loaded.select("order_id", "line").distinct().count() > 0


def test_feed_volume(spark):
    days = [(1, DAY + timedelta(days=7 * week), n) for week, n in enumerate([10, 20, 40, 10, 30, 7, 100])]
    got = feed_volume_check(spark.createDataFrame([*days, (2, DAY, 5)], "feed_id long, day date, received long")).orderBy("feed_id", "day")
    before = [[n for _, _, n in days[max(0, week - 4) : week]] for week in range(7)]
    usual = [float(median(x)) if len(x) > 2 else None for x in before]
    assert [r.usual for r in got.collect()] == [*usual, None]
    assert [r.verdict for r in got.collect()] == ["unknown"] * 3 + ["normal", "normal", "low", "high", "unknown"]


def test_received_needs_no_typing(spark, odd_dir):
    counts = order_jobs.validation_counts(spark, odd_dir).select("feed_id", "day", "received")
    got = order_jobs.feed_volume_check(spark, odd_dir).select("feed_id", "day", "received")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, counts.collect()))


def test_cohorts(spark):
    orders = [(n, customer, datetime(2024, month, 28, 23)) for n, (customer, month) in enumerate([(1, 11), (1, 11), (2, 11), (2, 12), (3, 12), (1, 12)])]
    orders.append((9, 1, datetime(2025, 2, 1)))
    frame = spark.createDataFrame([(n, c, "new", Decimal(n), t, t) for n, c, t in orders], schemas.ORDERS)
    got = [tuple(r) for r in order_models.customer_cohort_retention(frame).orderBy("cohort_month", "months_since").collect()]
    first, second = date(2024, 11, 1), date(2024, 12, 1)
    assert got == [(first, 0, 2, 2, 1.0, 3, 3), (first, 1, 2, 2, 1.0, 2, 8), (first, 3, 1, 2, 0.5, 1, 9), (second, 0, 1, 1, 1.0, 1, 4)]


def _flow(events):
    """Moves per pair of statuses, following each order's events one by one."""
    moves, state = defaultdict(list), {}
    for lsn, op, order, status, at in sorted(set(events)):
        if op == "d":
            state.pop(order, None)
        elif status is not None and state.get(order, (None,))[0] != status:
            if order in state:
                before, since = state[order]
                moves[before, status].append(since and (at - since).total_seconds())
            state[order] = status, at if op == "c" or order in state else None
    return moves


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_status_flow(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(folder, "order_changes.parquet")).to_pylist()
    expected = _flow([(r["lsn"], r["op"], r["order_id"], r["status"], r["committed_at"]) for r in rows])
    got = {(r.from_status, r.to_status): r for r in change_jobs.order_status_flow(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for pair, lengths in expected.items():
        timed = sorted(x for x in lengths if x is not None)
        assert (got[pair].moves, got[pair].timed) == (len(lengths), len(timed))
        assert got[pair].median_seconds == (timed[(len(timed) - 1) // 2] if timed else None)
        assert got[pair].mean_seconds == (pytest.approx(sum(timed) / len(timed)) if timed else None)


def test_median_within_one_hour(spark):
    lengths = [5, 5, 7, 9, -4, 3_600_000_001, None, 8]
    frame = spark.createDataFrame([("a", "b", x) for x in lengths], "from_status string, to_status string, length long")
    assert status_flow.lower_medians(frame).first()["median"] == 7


def test_events_are_stored_once(spark, tmp_path, small_dir):
    at = datetime(2025, 3, 1, 23, 59)
    rows = [(1, at, 1, "view", 0.5, "{}"), (1, at, 1, "view", 0.5, "{}"), (1, at, 1, "view", None, "{}"), (2, None, None, None, None, None)]
    write, path = EventWriter(str(tmp_path / "events")), str(tmp_path / "events")
    for batch_id, part in [(0, rows[:2]), (1, rows), (1, rows), (2, rows)]:
        write(spark.createDataFrame(part, schemas.EVENTS), batch_id)
        assert read_events(spark, path).count() == (1 if batch_id == 0 else 3)
    assert {r.event_date for r in read_events(spark, path).collect()} == {DAY, None}
    for _ in range(2):  # the second call finds nothing new
        stored = run_event_stream(spark, small_dir, str(tmp_path / "stream"), "events.parquet")
        sent = pq.read_table(os.path.join(small_dir, "events.parquet")).to_pylist()
        assert sorted((r.event_id, r.ts, r.props) for r in stored.collect()) == sorted({(r["event_id"], r["ts"], r["props"]) for r in sent})
