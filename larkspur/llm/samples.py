"""Bounded training samples: the same rows every time, picked by a hash of their id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(ids: DataFrame, rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` different values of the first column ``id``, drawn by a seeded hash, with the other columns."""
    picked = ids.dropDuplicates(["id"]).orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(rows)
    return picked


def with_texts(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """The documents (``id``, ``text``) of a sample.  The sample's size is bounded by whoever drew it, so it is broadcast."""
    return docs.join(F.broadcast(picked), "id")
