"""Mixing sources to target weights: which documents to take, and how often, so that each source
gives a wanted number of words.

Targets share all words by weight, but no source gives more than ``max_repeats`` times what it
has; what it cannot give goes to the others.  Within a source every document is taken as often
as the target holds the source in full.  The words still missing are fitted by length: documents
are counted by their exact length and a proportional number of each length is taken, from the longest
on, with what doesn't make a whole document left to the shorter ones.  So the words of two documents
remain at most, and a bounded-knapsack search over the documents left finds a set that fills them.  Which documents
of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import stored
from .text import WORD

HASH_PARTS = 1024  # parts that documents of one source and length are ranked in


def subset_sum(sizes: Sequence[int], counts: Sequence[int], budget: int) -> dict[int, int]:
    """How many pieces of each size to take so that they come as near ``budget`` as any set can."""
    steps: list[tuple[int, int, int]] = []  # size, pieces taken together, sums reachable before
    reach, limit = 1, (1 << (2 * budget + 1)) - 1
    for size, count in zip(sizes, counts):
        pieces = 1
        while count and size and size <= 2 * budget and not reach >> budget & 1:
            pieces = min(pieces, count)
            steps.append((size, pieces, reach))
            reach |= reach << size * pieces & limit
            count -= pieces
            pieces *= 2
    below = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> budget
    over = budget + (above & -above).bit_length() - 1 if above else 2 * budget + 1
    total = over if over - budget < budget - below else below
    taken: dict[int, int] = {}
    for size, pieces, before in reversed(steps):
        if not before >> total & 1:
            taken[size] = taken.get(size, 0) + pieces
            total -= size * pieces
    return taken


def fit_lengths(sizes: Sequence[int], counts: Sequence[int], target: float) -> list[tuple[int, int]]:
    """For each length: copies of every document, and how many documents get one copy more."""
    total = sum(s * n for s, n in zip(sizes, counts))
    if not total:
        return [(0, 0)] * len(sizes)
    copies = int(target // total)
    rest = round(target) - copies * total
    # The longest document's words are held back, so that the search has something to choose from.
    wanted, due, more, left = rest, -total * max(s for s, n in zip(sizes, counts) if n), {}, {}
    for size, n in sorted(zip(sizes, counts), reverse=True):
        due += size * n * wanted  # words times ``total``, which keeps them whole
        more[size] = max(0, min(n, due // (size * total))) if size else 0
        due -= size * more[size] * total
        rest -= size * more[size]
        if size:
            left[size] = n - more[size]
    order = sorted(left, reverse=True)
    for size, n in subset_sum(order, [left[s] for s in order], max(0, rest)).items():
        more[size] += n
    return [(copies, more[s]) for s in sizes]


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of ``source_key`` and ``source_size``; weights repeat in key order, null's key last."""
    by_key = Window.orderBy(F.col("source_key") == "", "source_key")
    at = (F.row_number().over(by_key) - 1) % len(weights) + 1
    full = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), at.cast("int")))
    full = full.withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    # Sources reach their limit in this order; the level is what one unit of weight gets
    # once those before have, and it is highest where the right number of them have.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = full.select(((words - before) / onward).alias("level")).agg(F.max("level")).first()[0]
    return full.select("source_key", "source_size", F.least(F.col("most"), F.col("weight") * F.lit(float(level or 0))).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    draw_col: str | None = None,
) -> DataFrame:
    """One row per document: the id, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` words.

    A null text has no words; a null source is a source of its own.  Documents without words
    are taken as often as every document of their source.  The same rows give the same mix;
    of rows that repeat an id, each is taken or left for itself.  ``draw_col``, the id unless given,
    is what the seeded hash is taken of.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(draw_col or id_col))
    rows = stored(docs.select(F.col(id_col).alias("id"), key.alias("source_key"), size.alias("size"), draw.alias("draw")), "mix-sizes")
    rows = rows.withColumn("part", F.pmod("draw", F.lit(HASH_PARTS)).cast("int"))

    group = ["source_key", "size"]
    parts = rows.groupBy(*group, "part").agg(F.count("*").alias("n"))
    lengths = parts.groupBy(*group).agg(F.sum("n").alias("n"))
    sources = stored(lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), "mix-sources")
    targets = source_targets(sources, weights, max_repeats)

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("size")
        plan = fit_lengths(found["size"].tolist(), found["n"].tolist(), found["target"].iloc[0])
        return found.assign(copies=[c for c, _ in plan], more=[m for _, m in plan])[[*group, "source_size", "target", "copies", "more"]]

    plan = lengths.join(targets, "source_key").groupBy("source_key").applyInPandas(
        fit, "source_key string, size long, source_size long, target double, copies long, more long"
    )
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(plan, group)
    place = F.row_number().over(Window.partitionBy(*group, "part").orderBy("draw", "id"))
    mixed = rows.withColumn("place", place).join(parts, [*group, "part"])
    copies = F.col("copies") + (F.col("earlier") + F.col("place") <= F.col("more")).cast("long")
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
