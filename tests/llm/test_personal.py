"""Personal data: the rules against plain Python, and what the classifier adds.  All data is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from larkspur.llm.personal import find_personal_data


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
}


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, passes) in RULES.items() for m in re.finditer(rule, text or "") if passes(m.group())]


def card(rng):
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def check_base(found, texts):
    for r in found:
        expected = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[r["doc_id"]]
        assert [r[f"n_{kind}"] for kind in RULES] == [sum(s.startswith(kind) for s in expected) for kind in RULES]
        assert set(expected) <= set(r["spans"].split(",")) | {""}


def test_rules_over_random_texts(spark):
    rng = random.Random(4)
    parts = ["1", "22", "255", "256", "007", ".", ".", "-", " ", " ", "+", "(", ")", "@", "@", "a", "b.c", "é", "😀", "\n", "%", "_", "10.2.3.4", "+49 30 1234567", "x@y.de"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) + rng.choice(["", card(rng), card(rng)[:12] + " " + card(rng)[:4]]) for _ in range(1500)]
    texts += [None, "", "1 " * 700, "9" * 20_000, "a.b" * 20_000, "+1" * 5000, "1.2.3.4 " * 600, "a@b.c " * 700, "a@b" + ".c" * 9000, "1 22 " * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(8)
    check_base(find_personal_data(docs, [[-1.0] + [0.0] * 7] * 4).collect(), texts)


def test_classifier_adds_what_rules_swallow(spark):
    rng = random.Random(8)

    def phone():
        return f"+1 ({rng.randrange(200, 990)}) 555-{rng.randrange(1000, 9999)}"

    def address():
        return ".".join(str(rng.randrange(1, 220)) for _ in range(4))

    plain = [f"words here {make()} and more" for _ in range(80) for make in (phone, address, lambda: card(rng), lambda: f"b.{rng.randrange(99)}@mail.example.com")]
    joined = [f"or {phone()} {card(rng)} and" for _ in range(20)] + [f"or {phone()} {address()} and" for _ in range(20)]
    clean = ["Released under version 1.2.3 in 2021.", f'token = "ab{"7" * 14}ef"', "Room 555-1234, 12 34 56", "no data at all", "", None]
    texts = plain + joined + clean
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    check_base(found, texts)
    for r in found:
        text, spans = texts[r["doc_id"]], [s for s in r["spans"].split(",") if s]
        if text in joined:
            assert [s.split(":")[0] for s in spans] in (["card", "phone"], ["ip", "phone"]), (text, spans)
            first = spans[-1].split(":")
            assert re.fullmatch(r"\+1 \(\d{3}\) 555-\d{4}", text[int(first[1]) : int(first[2])])
        else:
            assert len(spans) == (text in plain), (text, spans)


def test_tables_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "nothing"), (1, None), (None, "")], "doc_id long, text string")
    assert {tuple(r)[1:5] + (r["spans"],) for r in find_personal_data(docs).collect()} == {(0, 0, 0, 0, "")}
    assert find_personal_data(docs.limit(0)).count() == 0
