"""Pipeline stages decide row by row, also where ids are repeated or missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

# Invented texts; the second is a near copy of the first.
A, NEAR_A = "the ferry leaves the old harbour at seven", "The ferry leaves the old Harbour at seven"
B, C, D = "only one text of its kind is here", "rain fell on the hills all night long", "bread is baked before the sun comes up"


def kept(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in found.collect())


def test_exact_copies(spark):
    found = kept(spark, corpus_pipeline.remove_exact_copies, [(7, A), (7, B), (3, A), (3, A), (None, A), (None, C), (None, C), (None, D)])
    assert found == Counter([(7, B), (3, A), (None, C), (None, D)])


def test_near_copies(spark):
    found = kept(spark, corpus_pipeline.remove_near_copies, [(7, NEAR_A), (7, B), (3, A), (None, NEAR_A), (None, C), (None, D)])
    assert found == Counter([(7, B), (3, A), (None, C), (None, D)])


def test_mixing(spark):
    rows = [(None, f"{C} {i}") for i in range(20)] + [(5, f"{D} {i}") for i in range(20)]
    assert kept(spark, corpus_pipeline.mix, rows) == Counter(rows)
