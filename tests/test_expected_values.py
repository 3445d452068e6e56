"""Results of small jobs against values worked out in plain Python."""

from __future__ import annotations

from collections import Counter

import brute

from larkspur.plans import order_jobs, product_jobs


def test_stored_products_are_read_as_they_are(spark, small_dir):
    columns = ["id", "title", "price", "fetched_at"]
    expected = sorted(tuple(r[c].replace(tzinfo=None) if c == "fetched_at" else r[c] for c in columns) for r in brute.load(f"{small_dir}/stored_products.parquet"))
    for job in (product_jobs.products_scan, product_jobs.create_table_if_absent_job):
        found = job(spark, small_dir)
        assert found.columns == columns and sorted(map(tuple, found.collect())) == expected


def test_counts_pages_and_dead_letters(spark, small_dir, tmp_path):
    attempts = brute.load(f"{small_dir}/order_pages.parquet")
    days = {key: status for key, (status, *_) in brute.walk(brute.resolve(attempts)).items()}
    received, bad, pages, errors = Counter(), Counter(), Counter(), Counter()
    for r in brute.records(attempts):
        key = (r["feed_id"], r["day"])
        received[key] += 1
        bad[key] += bool(r["errors"])
        pages[*key, r["page"]] += 1
        if r["errors"]:
            errors[*key, ", ".join(r["errors"])] += 1
    counts = {(r["feed_id"], r["day"]): tuple(r)[2:] for r in order_jobs.validation_counts(spark, small_dir).collect()}
    assert counts == {k: (received[k], received[k] - bad[k], bad[k]) for k, status in days.items() if status == "complete"}
    assert {tuple(r)[:3]: r["rows"] for r in order_jobs.page_row_counts(spark, small_dir).collect()} == pages
    letters = order_jobs.dead_letter_sink(spark, small_dir, str(tmp_path / "letters"))
    assert Counter((r["feed_id"], r["day"], r["error"]) for r in letters.collect()) == errors
    assert sum(len(path.read_text().splitlines()) for path in tmp_path.rglob("day=*/*.json")) == sum(errors.values())
