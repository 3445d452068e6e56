"""Exact deduplication of texts that differ in white space at most.

Equal texts are combined in three steps, each of which compares full content, so a digest
collision never merges different texts:

1. within each task that reads them, so a text with millions of copies leaves one row per task;
2. among rows that share a digest, a text and a salt (the reading task's number modulo ``salts``);
3. among the winners of the salts.

No step gets more than one row per task for any text, however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .text import WHITE_SPACE

SALTS = 8


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest_bits: int = 256
) -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space.  Null counts as empty, and
    empty texts are equal to each other.  The row with the most code points in its original text
    stays, then the one with the smallest id; a null id comes last.  Rows that repeat the id
    that stays are all marked kept.  ``digest_bits`` is the length of the digest that rows are
    grouped and linked by; a short one costs time but changes nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("size"),
        F.regexp_replace(text, f"{WHITE_SPACE}+", "").alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    rows = rows.withColumn("digest", F.substring("text_sha256", 1, digest_bits // 4))

    best = F.min("best").alias("best")
    own = F.struct((-F.col("size")).alias("size"), F.col("id").isNull().alias("no_id"), "id").alias("best")
    read = rows.select("digest", "content", (F.spark_partition_id() % salts).alias("salt"), own)
    by_salt = read.groupBy("digest", "content", "salt").agg(best, F.count("*").alias("group_size"))
    groups = by_salt.groupBy("digest", "content").agg(best, F.sum("group_size").alias("group_size"))
    groups = groups.select("digest", "content", F.col("best.id").alias("keep_id"), "group_size")

    # Documents find their group by digest alone, unless two different texts share one.
    key = ["digest"]
    found = stored(groups.drop("content"), "exact-groups")
    if not found.groupBy("digest").count().filter("count > 1").isEmpty():
        key, found = ["digest", "content"], groups
    return rows.select("id", "text_sha256", *key).join(found, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
