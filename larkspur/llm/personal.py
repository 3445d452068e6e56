"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed rules find most of it.  They take the longest run of characters, so a phone number right before
a card number is one number to them, and too long.  Narrower patterns therefore propose further
places, and labelers vote on each: a rule on the number itself, lists of known prefixes and endings,
words nearby, what the place touches, and other personal data beside it.  Nobody marks true places
by hand; expectation-maximisation estimates from all votes how reliable each labeler is, and what
it believes about every proposal trains the classifier that decides.

All texts are worked on by built-in expressions.  Votes are counted before anything is learned
from them, so the tables that are learned from hold one row for each kind of proposal.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

NEAR = 40  # characters on either side that labelers look at
BLOCK = 256
ROUNDS = 50  # of expectation-maximisation, which ends earlier once nothing changes
VOTES = 5

# Top-level domains of nearly all addresses; two letters stand for any country.
DOMAINS = r"(?i)\.(com|org|net|edu|gov|mil|int|info|biz|name|pro|app|dev|shop|online|example|test|[a-z]{2})$"
# First digits that card issuers use: Visa, Mastercard, American Express, Discover, Diners Club, JCB, UnionPay, Maestro.
ISSUERS = r"^(4|5[0-8]|2[2-7]|3[47]|6011|64[4-9]|65|30[0-5]|3[689]|35|62|6[37])"
# Calling codes of the world's zones, by their first digits; 0 begins none.
CALLING = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689]|3[578]|42|5[09]|6[7-9]|8[058]|9[679])"
# IPv4 addresses that no host on the internet has: this network, loopback, multicast and reserved.
NO_HOST = r"^(0|127|22[4-9]|2[34][0-9]|25[0-5])\."
# Words that other numbers follow, in front of a number.
OTHER_NUMBERS = r"(?i)\b(version|release|section|chapter|isbn|order|invoice|ticket|serial|part|model|build|rev|page|token|hash|id)\W*(no|number|nr)?\W*$"


class Kind(NamedTuple):
    """How a kind of personal data is found; ``holds`` are marks that every text with a match has."""

    name: str
    holds: str
    rule: str
    passes: Callable[[Column], Column]
    proposal: str
    listed: Callable[[Column], Column]  # the vote of a list
    words: str


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _octets(text: Column) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(parts, lambda part: (F.char_length(part) < 3) | ((F.char_length(part) == 3) & (part <= "255")))


def _either(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(-1)


# A rule's match starts where a run of its characters does, or where the last match ended.  Saying
# so keeps long runs without a match from being read again from each of their characters.
KINDS = [
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda text: F.lit(True),
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[\[(] ?(?i:at) ?[\])] ?)[A-Za-z0-9-]++(?:(?:\.| ?[\[(] ?(?i:dot) ?[\])] ?)[A-Za-z0-9-]++)++",
        lambda text: _either(F.regexp_replace(text, r" ?[\[(] ?(?i:dot) ?[\])] ?", ".").rlike(DOMAINS)), "e-?mail|mail|contact|write|reach",
    ),
    Kind(
        "ip", ".",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets,
        r"(?<![0-9])(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])(?!\.[0-9])",
        lambda text: _either(~text.rlike(NO_HOST)), "ip|address|host|server|from|client|login",
    ),
    Kind(
        "card", "",
        r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", lambda text: F.call_function("luhn_check", _digits(text)),
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        lambda text: _either(text.rlike(ISSUERS)), "card|visa|mastercard|amex|credit|debit|payment|paid",
    ),
    Kind(
        "phone", "+",
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: F.char_length(_digits(text)).between(8, 15),
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        lambda text: _either(text.rlike(CALLING)), "tel|phone|call|mobile|cell|fax|contact|reach|ring",
    ),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _totals_before(lengths: Column) -> Column:
    """For each element the sum of those before it, by blocks: a text may have very many matches."""

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda a, b: a + b)

    def place(i: Column) -> Column:
        return F.floor(i / BLOCK).cast("int")

    def by_block(before: Column) -> Column:
        return F.transform(lengths, lambda _, i: before[place(i)] + total(F.slice(lengths, place(i) * BLOCK + 1, i % BLOCK)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int")), lambda b: total(F.slice(lengths, b * BLOCK + 1, BLOCK)))
    return _with(_with(blocks, lambda b: F.transform(b, lambda _, i: total(F.slice(b, 1, i)))), by_block)


def _matches(text: Column, pattern: str) -> Column:
    """Every match: ``start`` and ``end`` in characters, its text ``hit``, and what is ``before`` and ``after`` it."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))

    def place(found: Column) -> Column:
        lengths = F.transform(found.hits, lambda hit, i: F.char_length(hit) + F.char_length(found.gaps[i]))
        starts = _with(lengths, _totals_before)
        return _with(starts, lambda before: F.transform(found.hits, lambda hit, i: F.struct(
            (before[i] + F.char_length(found.gaps[i])).alias("start"),
            (before[i] + F.char_length(found.gaps[i]) + F.char_length(hit)).alias("end"),
            hit.alias("hit"), F.right(found.gaps[i], F.lit(NEAR)).alias("before"), F.left(found.gaps[i + 1], F.lit(NEAR)).alias("after"),
        )))

    return _with(parts, place)


NONE = "array<struct<start: int, end: int, hit: string, before: string, after: string>>"


def _found(text: Column, holds: Column, pattern: str) -> Column:
    return F.when(holds, _matches(text, pattern)).otherwise(F.array().cast(NONE))


def _holds(kind: Kind, text: Column) -> Column:
    number = text.rlike("[0-9]")
    return number & text.contains(kind.holds) if kind.holds and kind.name != "email" else text.contains("@") if kind.holds else number


def _ruled(text: Column, at: int) -> Column:
    """Spans of one kind that its rule finds, as ``kind``, ``start`` and ``end``."""
    kind = KINDS[at]
    passed = F.filter(_found(text, _holds(kind, text), kind.rule), lambda m: kind.passes(m.hit))
    return F.transform(passed, lambda m: F.struct(F.lit(at).alias("kind"), m.start.alias("start"), m.end.alias("end")))


def _proposals(text: Column, at: int) -> Column:
    kind = KINDS[at]
    holds = _holds(kind, text) | text.rlike(r"[\[(] ?(?i:at) ?[\])]") if kind.name == "email" else _holds(kind, text)
    return _found(text, holds, kind.proposal)


def _features(at: int, match: Column) -> list[Column]:
    """The labelers' votes, 1 for, -1 against, 0 for none, and the length and digits of the proposal."""
    kind, hit, before, after = KINDS[at], match.hit, match.before, match.after
    named = F.when(before.rlike(rf"(?i)\b({kind.words})\b[^\n]{{0,20}}$"), 1).when(before.rlike(OTHER_NUMBERS), -1).otherwise(0)
    apart = ~before.rlike(r"[\p{L}\p{N}_/=#-]$") & ~after.rlike(r"^[\p{L}\p{N}_/=#-]")
    beside = F.when(F.concat(before, F.lit("\n"), after).rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{13}|([0-9]+\.){3}[0-9]"), 1).otherwise(0)
    votes = [_either(kind.passes(hit)), kind.listed(hit), named, _either(apart), beside]
    return [*votes, F.least(F.char_length(hit), F.lit(40)), F.least(F.char_length(_digits(hit)), F.lit(20))]


def _numbers(values: list) -> Column:
    """Lists of lists of numbers, one for each kind, as an array."""
    return F.from_json(F.lit(json.dumps(values)), "array<array<double>>")


def _estimated(counts: DataFrame) -> DataFrame:
    """Add ``truth``, the probability that proposals with such votes are right, by expectation-maximisation.

    ``counts`` has one row for each kind and set of votes.  Every labeler has for each kind its own
    chances to vote for, against or not at all on right and on wrong proposals.  They start from
    the belief that a labeler is right four times as often as wrong, which keeps a weight of a
    quarter of all proposals, so that right and wrong can't change places.
    """
    right_belief, wrong_belief = (1 / 7, 2 / 7, 4 / 7), (4 / 7, 2 / 7, 1 / 7)  # votes against, none, for
    start = [math.log(a / b) for a, b in zip(right_belief, wrong_belief)]
    odds = [[0.0] + start * VOTES for _ in KINDS]  # a constant, then three numbers for each labeler
    votes = F.slice("features", 1, VOTES)
    for _ in range(ROUNDS):
        before = sum(odds, [])
        own = F.element_at(_numbers(odds), F.col("kind") + 1)
        sums = F.aggregate(F.transform(votes, lambda vote, i: own[3 * i + vote + 2]), own[0], lambda a, b: a + b)
        found = counts.withColumn("truth", 1 / (1 + F.exp(-sums)))
        cast = found.select("kind", "n", "truth", F.posexplode(F.concat(votes, F.array(F.lit(0)))).alias("labeler", "vote"))
        cast = cast.groupBy("kind", "labeler", "vote").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("truth")).alias("right"))
        share = {(r["kind"], r["labeler"], r["vote"]): (r["right"], r["n"] - r["right"]) for r in cast.collect()}
        for k in {k for k, _, _ in share}:
            right, wrong = share[k, VOTES, 0]
            weight = (right + wrong) / 4 + 1
            odds[k][0] = math.log((right + weight / 2) / (wrong + weight / 2))
            for i in range(VOTES):
                for v in range(3):
                    a, b = share.get((k, i, v - 1), (0, 0))
                    odds[k][1 + 3 * i + v] = math.log((a + weight * right_belief[v]) / (right + weight) * (wrong + weight) / (b + weight * wrong_belief[v]))
        if max(abs(a - b) for a, b in zip(before, sum(odds, []))) < 1e-3:
            break
    return found


def learn_spans(docs: DataFrame, text_col: str = "text") -> list[list[float]]:
    """For each kind the classifier's weights of a constant and all features; learned from all documents."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def judged(at: int) -> Column:
        return F.transform(_proposals(text, at), lambda m: F.struct(F.lit(at).alias("kind"), F.array(*_features(at, m)).alias("features")))

    proposed = F.concat(*map(judged, range(len(KINDS))))
    counts = docs.select(F.explode(proposed).alias("p")).groupBy("p.kind", "p.features").agg(F.count("*").alias("n"))
    counts = stored(counts.coalesce(1), "span-votes")  # few rows, read in one task many times
    size = 1 + VOTES + 2
    if counts.isEmpty():
        return [[-1.0] + [0.0] * (size - 1)] * len(KINDS)
    own = F.concat(F.array(F.lit(1.0)), F.transform("features", lambda x, i: x / F.when(i < VOTES, 1).otherwise(20)))
    spread = F.flatten(F.array(*(F.when(F.col("kind") == at, own).otherwise(F.array_repeat(F.lit(0.0), size)) for at in range(len(KINDS)))))
    known = _estimated(counts).select(array_to_vector(spread).alias("features"), "n", "truth")
    right = known.withColumns({"label": F.lit(1.0), "weight": F.col("n") * F.col("truth")})
    wrong = known.withColumns({"label": F.lit(0.0), "weight": F.col("n") * (1 - F.col("truth"))})
    model = LogisticRegression(weightCol="weight", regParam=1e-4, fitIntercept=False, standardization=False).fit(right.union(wrong).coalesce(1))
    weights = model.coefficients.toArray().tolist()
    return [weights[at * size : (at + 1) * size] for at in range(len(KINDS))]


def find_personal_data(docs: DataFrame, weights: list[list[float]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, numbers of spans that rules find, their digest, and all ``spans``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the rules find; ``base_sha256`` is the
    SHA-256 of these spans as ``kind:start:end``, by kind and start, with commas between.
    ``spans`` lists them likewise, with those that the classifier adds.  Places are in characters
    from 0, ends exclusive.  ``weights`` are those of ``learn_spans``, which is run on ``docs``
    unless they are given.  A null text is empty.  Rows that repeat an id are searched each.
    """
    weights = weights or learn_spans(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def accepted(at: int) -> Column:
        constant, *rest = weights[at]
        scale = [1.0] * VOTES + [20.0] * 2

        def right(match: Column) -> Column:
            return reduce(Column.__add__, [x * (w / s) for x, w, s in zip(_features(at, match), rest, scale)], F.lit(constant)) > 0

        chosen = F.filter(_proposals(F.col("text"), at), right)
        return F.transform(chosen, lambda m: F.struct(F.lit(at).alias("kind"), m.start.alias("start"), m.end.alias("end")))

    def written(spans: Column) -> Column:
        names = F.array(*(F.lit(kind.name) for kind in KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def count(at: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == at)).cast("long").alias(f"n_{KINDS[at].name}")

    every = range(len(KINDS))
    found = rows.select("id", F.concat(*(_ruled(F.col("text"), at) for at in every)).alias("base"), F.concat(*map(accepted, every)).alias("more"))
    # What the rules found too goes first; only the rest is compared with each span.
    more = F.filter(F.array_except("more", "base"), lambda m: ~F.exists("base", lambda b: (b.kind == m.kind) & (b.start < m.end) & (m.start < b.end)))
    return found.select(
        F.col("id").alias(id_col), *map(count, every), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.array_sort(F.concat("base", more))).alias("spans")
    )
