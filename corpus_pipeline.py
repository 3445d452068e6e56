"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir) and returns a table, which
is stored before the next one reads it; all but the last return the columns of ``documents``.
Stages that choose among documents store a number with each row first and decide by it, so
rows that repeat a ``doc_id`` or have none are kept, dropped and repeated each for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import jobs
from larkspur.llm.exact_dedup import exact_duplicates
from larkspur.llm.mixing import mix_sources
from larkspur.llm.packing import pack, token_pieces
from larkspur.llm.simhash import near_duplicates
from larkspur.llm.toxicity import drop_toxic, fit_toxicity
from larkspur.runtime import stored, temporary_tables


ROW, KEY = "stage_row", "stage_key"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number for each row."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keyed(rows: DataFrame) -> DataFrame:
    """Numbered rows with a key of their own, in the order of ``doc_id``; rows without one come last."""
    return rows.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered ``rows`` whose key isn't in ``dropped``, as they were before they got a number."""
    return rows.join(dropped.select(f"{KEY}.{ROW}"), ROW, "left_anti").drop(ROW)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = fit_toxicity(docs, jobs.label_table(spark, sf_dir), learn=jobs.fold(5) != 0)
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = numbered(docs)
    return without(rows, exact_duplicates(keyed(rows), id_col=KEY).filter("not kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = numbered(docs)
    groups = near_duplicates(keyed(rows), shingle=4, max_distance=4, id_col=KEY)
    return without(rows, groups.filter(f"{KEY}.{ROW} != component_id.{ROW}"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    rows = numbered(docs)
    draw = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col(ROW)))  # the hash passes over what is null
    copies = mix_sources(rows.withColumn(KEY, draw), id_col=ROW, draw_col=KEY).filter("copies > 0").select(ROW, F.col("copies").alias("mix_copies"))
    taken = rows.join(copies, ROW)
    return taken.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    pieces = token_pieces(docs, jobs.vocabulary("word_bpe_49k.json"), end_id=1, length=jobs.SEQUENCE_LENGTH)
    return pack(stored(pieces, "pieces"), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables; only the result stays in the shared folder."""
    docs = jobs.documents(spark, sf_dir)
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}", keep=name == STAGES[-1][0])
    return docs
