"""Jobs over a folder of tables: each applies one operator, with its production settings, to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import new_work_dir, stored
from .alignment import align_tokens
from .exact_dedup import exact_duplicates
from .katz import score_texts
from .licenses import scan_licenses
from .line_dedup import dedup_lines
from .mixing import mix_sources
from .packing import pack, token_pieces
from .personal import find_personal_data
from .quality import judge_quality
from .simhash import near_duplicates
from .token_files import read_token_files, with_checksums, write_token_files
from .toxicity import fit_toxicity, score_toxicity
from .whitening import whiten

SEQUENCE_LENGTH = 4096


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def label_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer's file as text, which tasks get with their code; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def model_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's binary file, like ``vocabulary``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A document's part in a split of the corpus that depends on its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a model of the corpus; a seventh of the documents is held out."""
    return score_texts(documents(spark, sf_dir), held_out=fold(7) == 2)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    pieces = token_pieces(documents(spark, sf_dir), vocabulary("word_bpe_49k.json"), end_id=1, length=SEQUENCE_LENGTH)
    return pack(stored(pieces, "pieces"), SEQUENCE_LENGTH)


def line_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return dedup_lines(documents(spark, sf_dir))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return near_duplicates(documents(spark, sf_dir), shingle=4, max_distance=4)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, the copy of it that stays, and the number of copies."""
    return exact_duplicates(documents(spark, sf_dir))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and return where each one lies."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, sf_dir), path, vocabulary("byte_bpe_50k.json"), end_id=0, vocabulary_size=50_257)
    return with_checksums(read_token_files(spark, path))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics, and whether it is good enough to keep."""
    return judge_quality(documents(spark, sf_dir), label_table(spark, sf_dir))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license phrases and notices in every document."""
    return scan_licenses(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words to take from every document for the wanted mix of sources."""
    return mix_sources(documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs = documents(spark, sf_dir)
    model = fit_toxicity(docs, label_table(spark, sf_dir), learn=fold(5) != 0)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document's tokens of two tokenizers are linked."""
    return align_tokens(documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"), model_file("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their eight strongest components, each with variance one."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of personal data in every document."""
    return find_personal_data(documents(spark, sf_dir))
