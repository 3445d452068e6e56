"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Two fingerprints at most ``2 * r`` bits apart have a value halfway, at most ``r`` bits from
either.  So every fingerprint stands for all values in a ball of radius ``r`` around it, and
those that share a value are exactly the ones to link; members of one value are linked to
its smallest member only, never in all pairs.

A ball of radius 2 has 2081 values.  They are shuffled by their leading bits, and a fingerprint
that has many values with the same leading bits is sent once for all of them; the task
that owns these bits lists the values.  The number of leading bits follows the number of
fingerprints, so that a task's share stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..runtime import stored
from .components import components
from .text import as_bytes, slices

SEED = 42
CELL_SIZE = 2000  # fingerprints for each value of the leading bits
PASS_VALUES = 1_000_000  # values compared at once, about 50 MB


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in more than half of the shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    total = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):  # bounds the memory of a very long text
        end = min(n, start + (1 << 16))
        parts = map(b" ".join, zip(*(words[start + k : end + k] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.dtype("<u8"), end - start)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        total += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``bits``, the fingerprint as a signed 64-bit number, of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.fromiter((fingerprint(x, shingle) for x in as_bytes(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(work, f"id {kind}, bits long")


def _masks(bits: int, most: int) -> list[int]:
    return [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)]


def _collisions(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Pairs (member, smallest member of the same value), once each."""
    order = np.argsort(values)
    values, members = values[order], members[order]
    same = values[1:] == values[:-1]
    if not same.any():
        return np.empty((0, 2), np.int64)
    group = np.concatenate(([0], np.cumsum(~same)))
    first = np.concatenate(([True], ~same))
    lowest = np.minimum.reduceat(members, np.flatnonzero(first))[group]
    pairs = np.stack((members, lowest), 1)[members != lowest]
    return np.unique(pairs, axis=0)


def near_links(found: DataFrame, max_distance: int, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints in ``bits`` up to ``max_distance`` (even) apart."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: the halfway value is as far from either side")
    radius = max_distance // 2
    distinct = stored(found.select("bits").distinct(), "fingerprints")
    lead = min(30, max(4, math.ceil(math.log2(max(1, distinct.count()) / cell_size + 1))))
    rest = 64 - lead

    def match(table: pa.Table) -> pa.Table:
        cell = np.uint64(table.column("cell")[0].as_py())
        bits = np.sort(table.column("bits").to_numpy()).view(np.uint64)
        apart = (bits >> np.uint64(rest)) ^ cell
        moved = bits ^ (apart << np.uint64(rest))
        spent = np.bitwise_count(apart)
        rings = [(np.flatnonzero(spent == k), np.array(_masks(rest, radius - k), np.uint64)) for k in range(radius + 1)]
        passes = sum(len(rows) * len(masks) for rows, masks in rings) // PASS_VALUES + 1
        pairs = []
        for one in range(passes):
            values, members = [], []
            for rows, masks in rings:
                step = max(1, PASS_VALUES // len(masks))
                for start in range(0, len(rows), step):
                    part = rows[start : start + step]
                    ball = (moved[part][:, None] ^ masks).ravel()
                    owner = np.repeat(part, len(masks))
                    if passes > 1:
                        mine = (ball * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(passes) == one
                        ball, owner = ball[mine], owner[mine]
                    values.append(ball)
                    members.append(owner)
            pairs.append(_collisions(np.concatenate(values), np.concatenate(members)))
        signed = bits.view(np.int64)[np.concatenate(pairs)]
        return pa.table({"a": signed[:, 0], "b": signed[:, 1]})

    flips = F.array(*(F.lit(m) for m in _masks(lead, radius)))
    own = F.shiftrightunsigned("bits", rest)
    sent = distinct.select("bits", F.explode(F.transform(flips, lambda m: own.bitwiseXOR(m.cast("long")))).alias("cell"))
    links = sent.groupBy("cell").applyInArrow(match, "a long, b long").distinct()
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Words are lower-cased in A-Z; a text with fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint zero and is linked like any other.  ``component_id``
    is the smallest id reachable over links; null ids are passed over, unless there is no other.
    Repeated rows stay repeated.
    """
    found = stored(fingerprints(docs, shingle, id_col, text_col), "simhash")
    roots = components(near_links(found, max_distance))
    lowest = found.groupBy("bits").agg(F.min("id").alias("low"))
    rooted = lowest.join(roots, lowest.bits == roots.node, "left").select("bits", "low", F.coalesce("root", "bits").alias("root"))
    rooted = stored(rooted, "simhash-roots")
    reach = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(reach, "root").select("bits", "component_id")
    return found.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
