"""Tables that loads change by buckets, and the nightly loads onto them."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from larkspur import schemas
from larkspur.plans import change_jobs, order_jobs, product_jobs
from larkspur.plans.nightly import nightly_order_loads
from larkspur.plans.order_load import OrderLoad, order_store
from larkspur.sinks.keyed_table import KeyedTable
from larkspur.sinks.publish import AuditError, unique_table_name
from larkspur.sources import tables

ORDER = "order_id long, customer_id long, status string, amount decimal(18,2), ordered_at timestamp, loaded_at timestamp"
OLD = datetime(2025, 1, 1)


def record(order, customer=1, status="new", amount=5):
    return {"order_id": order, "customer_id": customer, "status": status, "amount": amount, "ordered_at": "2025-03-01"}


def attempt(day, records, fetched, page=1, more=False, feed=1, status=200):
    """One fetched page, made up for the test."""
    return (feed, date(2025, 3, day), page, fetched, status, json.dumps({"data": records, "has_more": more}))


def files(table):
    return {r[0] for r in table.select("_metadata.file_path").distinct().collect()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_small_load_leaves_other_buckets_alone(spark, tmp_path):
    staged = spark.createDataFrame([(i * 10_000, 9, "old", None, OLD, OLD) for i in range(1, 21)], ORDER).withColumn("amount", F.lit(1).cast("decimal(18,2)"))
    folder, root, table = str(tmp_path / "in"), str(tmp_path / "out"), unique_table_name("orders")
    staged.write.parquet(f"{folder}/staged_orders.parquet")
    pages = spark.createDataFrame([attempt(1, [record(10_000), record(10_007)], datetime(2025, 3, 2))], schemas.ORDER_PAGES)
    pages.write.parquet(f"{folder}/order_pages.parquet")
    first = order_jobs.atomic_publish(spark, folder, table=table, root=root)
    before, reader = files(spark.table(order_store(spark, table, root).version())), first
    spark.createDataFrame([attempt(2, [record(30_000, 5, "sent")], datetime(2025, 3, 3))], schemas.ORDER_PAGES).write.mode("append").parquet(f"{folder}/order_pages.parquet")
    order_jobs.daily_order_load(spark, folder, "2026-01-01T00:00:00Z", ["2025-03-02"], table, root)
    after = files(spark.table(order_store(spark, table, root).version()))
    assert len(before) == 20 and len(before & after) == 19 and len(after) == 20
    now = {r["order_id"]: r for r in spark.table(table).collect()}
    assert (now[30_000]["customer_id"], now[30_000]["status"], now[30_000]["loaded_at"]) == (9, "sent", datetime(2026, 1, 1))
    assert len(now) == 21 and now[40_000]["loaded_at"] == OLD and now[10_007]["customer_id"] == 1
    assert {r["status"] for r in reader.filter("order_id = 30000").collect()} == {"old"}  # who read before still reads the same


def test_failed_audit_publishes_nothing(spark, tmp_path):
    store = KeyedTable(spark, unique_table_name("keyed"), str(tmp_path), "id", spark.range(1).schema, ["id"], buckets=4, span=1)
    store.replace(spark.range(8))
    for bad in (spark.range(2).union(spark.range(2)), spark.createDataFrame([(None,)], "id long"), spark.range(6)):
        with pytest.raises(AuditError):
            store.replace(bad, [0, 1])
        assert store.read().count() == 8
    assert rows(store.replace(spark.range(0), [1])) == [(i,) for i in (0, 2, 3, 4, 6, 7)]  # nothing is left in bucket 1
    assert rows(store.replace(spark.range(9, 10), [1])) == [(i,) for i in (0, 2, 3, 4, 6, 7, 9)]


def test_lasting_tables_of_changes_and_products(spark, small_dir, tmp_path):
    """A second run over the same input, which rewrites buckets, leaves the same values."""
    for job, stamp in ((change_jobs.cdc_order_apply, ["loaded_at"]), (product_jobs.product_upsert_load, [])):
        table, root = unique_table_name("lasting"), str(tmp_path / job.__name__)
        once = rows(job(spark, small_dir, table=table, root=root).drop(*stamp))
        assert once == rows(job(spark, small_dir, table=table, root=root).drop(*stamp)) == rows(job(spark, small_dir).drop(*stamp))


def test_totals_are_counted_by_the_writes(spark, small_dir, tmp_path):
    table = unique_table_name("totals")
    metrics = []
    for _ in range(2):
        stored = spark.table(table) if metrics else tables.staged_orders(spark, small_dir)
        metrics.append(OrderLoad(tables.order_pages(spark, small_dir), stored).metrics().first().asDict())
        order_jobs.daily_order_load(spark, small_dir, table=table, root=str(tmp_path))
    totals = [r.asDict() for r in spark.read.parquet(f"{tmp_path}/totals").orderBy("updated").collect()]
    assert totals == [{k: m[k] for k in totals[0]} for m in metrics] and totals[0]["inserted"] and not totals[1]["inserted"]


def plain_nights(attempts, staged):
    """The order table, dead letters and outcomes after all nights, one at a time, in plain Python."""
    table = {o[0]: list(o) for o in staged}
    nights = sorted({a[3].date() for a in attempts})
    letters, outcomes = 0, []
    for night in nights:
        stamp = datetime.combine(date.fromordinal(night.toordinal() + 1), datetime.min.time())
        seen = [a for a in attempts if a[3] < stamp]
        for day, feed in sorted({(a[1], a[0]) for a in attempts if a[3].date() == night}):
            pages = {}
            for a in sorted((a for a in seen if (a[1], a[0]) == (day, feed) and a[4] == 200), key=lambda a: a[3]):
                pages[a[2]] = json.loads(a[5])
            found, page = [], 1
            while page in pages and pages[page]["data"]:
                found += pages[page]["data"]
                if not pages[page]["has_more"]:
                    break
                page += 1
            if page not in pages:
                outcomes.append((night, "failed"))
                continue
            good = [r for r in found if r["amount"] >= 0]
            letters += len(found) - len(good)
            if good and (len(found) - len(good)) * 100 > len(found):
                outcomes.append((night, "refused"))
                continue
            outcomes.append((night, "success"))
            for r in good:
                customer = table.get(r["order_id"], [None, r["customer_id"]])[1]
                table[r["order_id"]] = [r["order_id"], customer, r["status"], r["amount"], datetime(2025, 3, 1), stamp]
    return sorted(map(tuple, table.values())), letters, sorted(outcomes)


def test_nights_follow_each_other(spark, tmp_path):
    def at(day, hour=5):
        return datetime(2025, 3, day, hour)

    staged = [(50, 9, "old", 1, OLD, OLD), (51, 9, "old", 1, OLD, OLD)]
    early = [
        attempt(1, [record(1), record(50, 3)], at(2)), attempt(1, [record(2, 7)], at(3), page=2),  # page 2 is missing on the first night
        attempt(2, [record(1, 8, "sent")], at(3), feed=2), attempt(2, [record(3, amount=-1), record(4)], at(3)),
        attempt(3, [record(5, status="b")], at(4)), attempt(3, [record(5, 6, "a")], at(4, 6), feed=2), attempt(4, [], at(5), status=500),
    ]
    early[0] = (*early[0][:5], json.dumps({"data": [record(1), record(50, 3)], "has_more": True}))
    late = [attempt(2, [record(3), record(4)], at(6)), attempt(1, [record(1, 2, "again"), record(5, 2, "again")], at(7)), attempt(5, [record(n) for n in range(100, 250)] + [record(9, amount=-1)], at(7))]
    folder, root, table = str(tmp_path / "in"), str(tmp_path / "out"), unique_table_name("nightly")
    spark.createDataFrame(staged, ORDER.replace("decimal(18,2)", "int")).select(*(F.col(f.name).cast(f.dataType) for f in schemas.ORDERS)).write.parquet(f"{folder}/staged_orders.parquet")

    def state():
        log = spark.read.parquet(f"{root}/runs").select(F.to_date("run_date"), "outcome", "run_id")
        return rows(spark.table(table)), spark.read.json(f"{root}/dead_letters").count(), rows(log)

    landed = []
    for some in (early, late):
        landed += some
        spark.createDataFrame(some, schemas.ORDER_PAGES).write.mode("append").parquet(f"{folder}/order_pages.parquet")
        nightly_order_loads(spark, folder, table, root)
        expected, letters, outcomes = plain_nights(landed, staged)
        found = state()
        assert [(*r[:3], float(r[3]), *r[4:]) for r in sorted(found[0])] == expected
        assert found[1] == letters and sorted(r[:2] for r in found[2]) == outcomes
        assert len({r[2] for r in found[2]}) == len(found[2])
        nightly_order_loads(spark, folder, table, root)  # nothing new has landed
        assert state() == found
    assert rows(nightly_order_loads(spark, folder)) == found[0]  # all nights at once end the same


def test_nothing_landed(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], schemas.ORDERS).write.parquet(f"{folder}/staged_orders.parquet")
    spark.createDataFrame([], schemas.ORDER_PAGES).write.parquet(f"{folder}/order_pages.parquet")
    assert nightly_order_loads(spark, folder).count() == 0
