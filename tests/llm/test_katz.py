"""Scores equal a plain statement of the back-off model."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larkspur.llm import katz
from larkspur.llm.katz import TRACE, discounts, score_texts

RELIABLE = 5


def plain_discounts(types):
    """Katz's shares of counts 1 to 5 from ``types``, how many sequences occur how often; higher counts keep all."""
    shares = {r: Fraction(1) for r in range(1, RELIABLE + 2)}
    many = Fraction((RELIABLE + 1) * types.get(RELIABLE + 1, 0), types[1]) if types.get(1) else 1
    for r in range(1, RELIABLE + 1):
        if types.get(r) and many < 1:
            turing = Fraction((r + 1) * types.get(r + 1, 0), types[r]) / r
            share = (turing - many) / (1 - many)
            shares[r] = share if 0 < share < 1 else Fraction(1, 2)
    return {r: float(x) for r, x in shares.items()}


def test_discounts_are_those_of_good_and_turing():
    real = {1: 1_577_239, 2: 203_410, 3: 68_200, 4: 33_100, 5: 19_400, 6: 12_800}
    assert discounts(real)[1:] == pytest.approx(list(plain_discounts(real).values()))
    assert discounts(real)[1] < 0.3
    for few in ({}, {1: 3}, {1: 1, 6: 9}, {2: 5, 3: 1}, {1: 5, 2: 9, 3: 1}):
        assert discounts(few)[1:] == pytest.approx(list(plain_discounts(few).values()))


def plain_model(texts):
    """The probability of the last of one, two or three words after the others; None is a text's start and end."""
    counts = {k: Counter() for k in (1, 2, 3)}
    for text in texts:
        line = [None, *text.split(), None]
        for k in counts:
            counts[k].update(tuple(line[i : i + k]) for i in range(k == 1, len(line) - k + 1))
    total, after = sum(counts[1].values()), defaultdict(list)
    for k in (2, 3):
        for words in counts[k]:
            after[words[:-1]].append(words)
    shares = {k: plain_discounts(Counter(counts[k].values())) for k in (2, 3)}

    def held(words):
        n = counts[len(words)][words]
        return shares[len(words)][min(n, RELIABLE + 1)] * n / sum(counts[len(words)][w] for w in after[words[:-1]])

    def p(words):
        if len(words) == 1:
            return (counts[1][words] + 1) / (total + len(counts[1]) + 1)
        if words in counts[len(words)]:
            return held(words)
        known = after.get(words[:-1], [])
        if not known:
            return p(words[1:])
        return max(1 - sum(map(held, known)), TRACE) / max(1 - sum(p(w[1:]) for w in known), TRACE) * p(words[1:])

    return p


def test_three_words_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(12))) for _ in range(80)]
    found = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") % 4 == 0).collect()
    p = plain_model([t for i, t in enumerate(texts) if i % 4])
    for r in found:
        line = [None, *texts[r["doc_id"]].split(), None]
        assert r["score"] == pytest.approx(sum(math.log10(p(tuple(line[max(0, i - 2) : i + 1]))) for i in range(1, len(line))), abs=1e-6)


def test_words_that_fill_several_parts(spark, monkeypatch):
    """The scores are the same when frequent words are spread over parts and few words are known to all tasks."""
    monkeypatch.setattr(katz, "PART_TOKENS", 20)
    monkeypatch.setattr(katz, "HOT_WORDS", 3)
    monkeypatch.setattr(katz, "HOT_PAIRS", 4)
    test_three_words_count(spark)
