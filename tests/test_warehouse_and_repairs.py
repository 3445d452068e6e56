"""Models published together, corrected records, and forgotten customers."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

import brute
from larkspur import schemas
from larkspur.operators import warehouse
from larkspur.operators.forget import forget_in_body, forget_in_pages
from larkspur.operators.pages import RECORD_KEY, FeedWalk
from larkspur.operators.validate import split_valid, typed_orders, validation_counts
from larkspur.plans import order_jobs
from larkspur.plans.privacy import forget_customers
from larkspur.plans.warehouse import warehouse_build
from larkspur.sinks.publish import unique_table_name
from larkspur.sinks.table_set import TableSet


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_models_are_published_together(spark, small_dir, tmp_path, monkeypatch):
    table, name, root = unique_table_name("orders"), unique_table_name("warehouse"), str(tmp_path / "out")
    totals = {r["model"]: r for r in warehouse_build(spark, small_dir, table=table, root=root, name=name).collect()}
    assert set(totals) == set(warehouse.MODELS) and not any(r["failures"] for r in totals.values())
    jobs = {model: getattr(order_jobs, model)(spark, small_dir) for model in totals}
    models = {model: spark.table(f"{name}_{model}") for model in totals}
    assert all(same_rows(jobs[model], models[model]) for model in totals)
    orders = spark.table(table).agg(F.count("*"), F.sum("amount")).first()
    assert {(r["orders"], r["revenue"]) for m, r in totals.items() if m != "order_item_lines"} == {tuple(orders)}
    assert totals["order_item_lines"]["orders"] == jobs["order_item_lines"].select("order_id").distinct().count()
    first = spark.table(f"{name}_builds").collect()

    right = warehouse.build_models

    def twice(orders, records):  # a fault made up for the test: every customer is there twice
        models = right(orders, records)
        return models | {"customer_order_summary": models["customer_order_summary"].union(models["customer_order_summary"])}

    monkeypatch.setattr("larkspur.plans.warehouse.build_models", twice)
    failed = {r["model"]: r["failures"] for r in warehouse_build(spark, small_dir, table=table, root=root, name=name).collect()}
    assert failed["customer_order_summary"] == 2 * totals["customer_order_summary"]["rows"]
    assert spark.table(f"{name}_builds").collect() == first
    monkeypatch.undo()
    again = warehouse_build(spark, small_dir, table=table, root=root, name=name)
    assert sorted(again.collect()) == sorted(totals.values()) and spark.table(f"{name}_builds").collect() != first
    assert all(same_rows(jobs[model], spark.table(f"{name}_{model}")) for model in totals)


def test_totals_of_empty_and_null_keys(spark):
    facts = spark.createDataFrame([(None, 1, 1, 2), (date(2025, 3, 1), 2, 1, 3)], "order_date date, orders long, customers long, revenue int")
    assert tuple(warehouse.model_totals("daily_order_facts", facts).first())[1:] == (2, 3, 5, 1)
    assert tuple(warehouse.model_totals("daily_order_facts", facts.limit(0)).first())[1:] == (0, 0, 0, 0)


def test_a_release_is_seen_only_once_published(spark, tmp_path):
    tables = TableSet(spark, unique_table_name("set"), str(tmp_path))
    for n in (1, 2):
        release = tables.new_release()
        written = {member: tables.write(release, member, spark.range(n)) for member in ("a", "b")}
        assert n == 1 or [tables.read(m).count() for m in ("a", "b")] == [1, 1]
        tables.publish(release, written)
        assert [tables.read(m).count() for m in ("a", "b")] == [n, n]


def test_corrected_records_get_in(spark, tmp_path):
    """Feed days and corrections are made up for the test."""

    def order(key, **other):
        return {"order_id": key, "customer_id": 1, "status": "new", "amount": 1, "ordered_at": "2025-03-01"} | other

    days = [
        [order(1), order(2, amount=-1), "text"],  # both rejects are corrected
        [order(3, status=None)],
        [order(4), order(5, amount=-1), "text"],  # one reject of three is still too many
        [order(6), order(7, amount=-1), "text"],  # corrected with what is wrong too
        [order(8)],  # valid records are not replaced
    ]
    rows = [(1, date(2025, 3, i), 1, datetime(2025, 3, 9), 200, json.dumps({"data": data})) for i, data in enumerate(days, 1)]
    spark.createDataFrame(rows, schemas.ORDER_PAGES).write.parquet(f"{tmp_path}/order_pages.parquet")
    spark.createDataFrame([], schemas.ORDERS).write.parquet(f"{tmp_path}/staged_orders.parquet")
    sent = [(1, 1, order(2, status="mended")), (1, 2, order(12, status="mended")), (1, 9, order(19)), (2, 0, order(3, status="mended")), (3, 1, order(5)), (4, 1, None), (4, 2, "{"), (5, 0, order(18))]
    places = [(1, date(2025, 3, day), 1, pos, json.dumps(x) if isinstance(x, dict) else x) for day, pos, x in sent]
    corrections = spark.createDataFrame(places, "feed_id long, day date, page int, pos int, record string")
    for given, expected in ((corrections, {1: "new", 2: "mended", 12: "mended", 3: "mended", 8: "new"}), (corrections.limit(0), {8: "new"})):
        found = order_jobs.dead_letter_reload(spark, str(tmp_path), given)
        assert {r["order_id"]: r["status"] for r in found.collect()} == expected

    def mend(rejected):
        return rejected.filter("order_id = 3").select(*RECORD_KEY, F.lit(json.dumps(order(3, status="mended"))).alias("record"))

    found = order_jobs.dead_letter_reload(spark, str(tmp_path), mend)
    assert {r["order_id"]: r["status"] for r in found.collect()} == {3: "mended", 8: "new"}


def test_a_load_of_nothing(spark, tmp_path):
    for table, schema in (("order_pages", schemas.ORDER_PAGES), ("staged_orders", schemas.ORDERS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert order_jobs.daily_order_load(spark, str(tmp_path)).isEmpty()
    totals = warehouse_build(spark, str(tmp_path)).collect()
    assert len(totals) == 4 and not any(r["rows"] or r["orders"] or r["failures"] for r in totals)


def test_forgotten_customers_in_one_page():
    """The records are made up for the test."""
    named = ["7", '"7"', '" 7.0 "', "7.0", "0.7e1", '"+7"', "7." + "0" * 50]
    others = ["70", "true", '"7x"', "7.5", "null", "[7]", "7.00000000000001"]
    for value in named + others:
        body = '{"data": [{"customer_id": %s, "note": "Mr Seven", "amount": NaN, "id": 12345678901234567890123}, 7], "x": 7}' % value
        now = forget_in_body(body, {7})
        assert now == (body.replace(value, "0", 1).replace('"note": "Mr Seven", ', "") if value in named else body)
    assert forget_in_body('{"data": [{"customer_id": 7', {7}) is None
    for body in (None, "", "error 77", '{"data": [{"customer_id": 70', '{"data": {"customer_id": 7}}', "7", "[7]"):
        assert forget_in_body(body, {7}) == body


def test_pages_are_searched_in_small_batches(spark):
    """Arrow batches would hold thousands of pages at once."""
    plan = forget_in_pages(spark.createDataFrame([("{}",)], "body string"), {7})._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_customers_are_forgotten_everywhere(spark, folder, request):
    path, name = request.getfixturevalue(folder), unique_table_name("kept")
    found = forget_customers(spark, path, name=name)
    before = brute.load(f"{path}/order_pages.parquet")
    assert found.count() == len(before)
    left = [brute.parse_object(r["body"]) for r in found.select("body").collect()]
    sent = [x for page in left if page and isinstance(page.get("data"), list) for x in page["data"] if isinstance(x, dict)]
    assert sent and not any(brute._whole_int(x.get("customer_id")) == 1000003 for x in sent)
    for member, key in (("staged_orders", "order_id"), ("order_changes", "lsn")):
        now, old = spark.table(f"{name}_{member}"), brute.load(f"{path}/{member}.parquet")
        expected = sorted((r[key], 0 if r["customer_id"] == 1000003 else r["customer_id"] or -1) for r in old)
        assert sorted(now.select(key, F.coalesce("customer_id", F.lit(-1))).collect()) == expected
    counts = [validation_counts(split_valid(typed_orders(feed.records)), feed.complete_days()) for feed in map(FeedWalk, (spark.read.schema(schemas.ORDER_PAGES).parquet(f"{path}/order_pages.parquet"), found))]
    assert same_rows(*counts)
    kept = found.collect()
    assert sorted(map(str, forget_customers(spark, path, name=name).collect())) == sorted(map(str, kept))
