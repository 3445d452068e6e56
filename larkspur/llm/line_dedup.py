"""Removal of passages that repeat across documents, found by windows of three lines or sentences.

Many texts hold whole paragraphs in one line, so lines are also cut at sentence ends.  Every
three consecutive pieces are hashed; a window found more than once in the corpus stays at
its first place, by document id and position, and its pieces are removed at all later ones.
Windows overlap, so a repeated passage of any length from three pieces is removed whole.
Only hashes and positions are shuffled, besides one join that brings documents their cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

PIECES = 3

# A sentence ends at a mark after two characters or more, so initials and "U.S." don't end one.
# Every piece but those after a full-width mark starts with the line break or blank that parts it from the one before.
# Looking for the break or blank first spares most places the other conditions.
CUT = r"""(?=[ \t\n])(?:(?=\n)|(?<=[.!?])(?<=[^\s.]{2}.)|(?<=["'”’)\]])(?<=[^\s.]{2}[.!?].))|(?<=[。！？])(?=[^\n」』”’）])"""


def _pieces(text: Column) -> Column:
    """The lines of a text, cut at sentence ends; together they are the text after a line break."""
    return F.split(F.concat(F.lit("\n"), text), CUT, -1)


def _windows(docs: DataFrame) -> DataFrame:
    """``id``, ``pos`` and a 96-bit hash of every window that isn't blank.

    Texts are cut once: the hashes of their pieces are stored, and windows combine three of them.
    """
    pieces = F.transform(_pieces(F.col("text")), lambda piece: F.xxhash64(F.trim(piece, F.lit(" \t\n"))))
    hashes = stored(docs.select("id", pieces.alias("a")).filter(F.size("a") >= PIECES), "piece-hashes")
    following = [F.slice("a", i + 1, F.size("a") - PIECES + 1).alias(name) for i, name in enumerate("abc")]
    windows = hashes.select("id", F.posexplode(F.arrays_zip(*following)).alias("at", "w"))
    blank = F.xxhash64(F.lit(""))
    windows = windows.filter((F.col("w.a") != blank) | (F.col("w.b") != blank) | (F.col("w.c") != blank))
    return windows.select("id", (F.col("at") + 1).alias("pos"), F.xxhash64("w.a", "w.b", "w.c").alias("h1"), F.hash("w.a", "w.b", "w.c").alias("h2"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, the text without repeated passages, ``n_lines`` and ``n_removed``.

    Both numbers count pieces: lines, cut at sentence ends.  Pieces are compared without blanks
    around them, and windows of blank ones only don't count.  A text of fewer than three pieces
    stays as it is, and so does null.  Where copies of a window overlap within a document, the
    pieces of the first one stay.  Ids tell documents apart:
    rows that repeat an id are cut alike.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = _windows(rows)
    first = F.min(F.struct("id", "pos")).alias("first")
    # Stored, so that the join can split a window with very many copies over tasks.
    repeated = stored(windows.groupBy("h1", "h2").agg(first, F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-windows")
    later = windows.join(repeated, ["h1", "h2"]).filter(~F.struct("id", "pos").eqNullSafe(F.col("first")))
    # A later copy that overlaps the first one begins after it.
    own = F.when(F.col("id").eqNullSafe(F.col("first.id")), F.col("first.pos") + PIECES).otherwise(0)
    cuts = later.select("id", F.greatest("pos", own).alias("start"), (F.col("pos") + PIECES).alias("end"))
    cuts = cuts.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    # Kept pieces lie between the end of one cut and the start of the next; overlapping cuts leave nothing between.
    ends = F.concat(F.array(F.lit(1)), F.col("cuts.end"))
    starts = F.concat(F.col("cuts.start"), F.array(F.size("pieces") + 1))
    between = F.zip_with(ends, starts, lambda end, start: F.slice("pieces", end, F.greatest(F.lit(0), start - end)))
    joined = rows.join(cuts.withColumnRenamed("id", "cut_id"), F.col("id").eqNullSafe(F.col("cut_id")), "left")
    cut = F.col("cuts").isNotNull()
    kept = joined.withColumn("pieces", F.when(cut, _pieces(F.col("text")))).withColumn("left", F.when(cut, F.flatten(between)))
    uncut = F.regexp_count(F.concat(F.lit("\n"), F.col("text")), F.lit(CUT))  # a piece starts at each place
    return kept.select(
        F.col("id").alias(id_col),
        F.when(cut, F.regexp_replace(F.array_join("left", ""), r"\A[ \t\n]", "")).otherwise(F.col("text")).alias(text_col),
        F.when(cut, F.size("pieces")).otherwise(F.coalesce(uncut, F.lit(0))).alias("n_lines"),
        F.when(cut, F.size("pieces") - F.size("left")).otherwise(0).alias("n_removed"),
    )
