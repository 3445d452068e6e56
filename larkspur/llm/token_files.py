"""Token ids of a corpus as compressed files, in ascending document order.

The files are Parquet tables of blocks.  A block holds whole documents of one stretch of the
order: their ids and lengths, the Huffman-coded bits of all their token ids, and the bit offset
of every 256th one.  Blocks are decoded independently of each other, and within a block the
stretches between offsets are decoded side by side.  The codes come from counts over the whole
corpus and are stored once, as one code length for each token id, beside the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import new_work_dir
from .huffman import Codec, code_lengths
from .text import as_bytes, slices
from .tokens import piece_encoder

BLOCKS, CODES = "blocks", "codes"
BLOCK_BYTES = 1 << 20  # plain token ids in a block


def _narrow(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, vocabulary_size: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text``, the token ids of the document and ``end_id`` as little-endian numbers."""
    kind = _narrow(vocabulary_size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, True)
        for batch in slices(batches):
            found = [np.append(ids, np.uint32(end_id)).astype(kind).tobytes() for ids in encoder.encode(as_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {docs.schema[id_col].dataType.simpleString()}, text binary")


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, vocabulary_size: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, null as an empty one, and write the files to the new folder ``path``.

    Documents come in ascending id, null first; rows that repeat an id stand next to each other.
    """
    spark, kind = docs.sparkSession, _narrow(vocabulary_size)
    plain = new_work_dir(spark, "token-ids")
    encode_documents(docs, vocabulary, end_id, vocabulary_size, id_col, text_col).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary_size, np.int64)
        for batch in slices(batches):
            total += np.bincount(np.frombuffer(b"".join(as_bytes(batch.column("text"))), kind), minlength=vocabulary_size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    counted = ids.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary_size, np.int64)  # one entry for each id of the vocabulary
    counts[counted["token"]] = counted["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary").write.parquet(f"{path}/{CODES}")
    lengths = lengths.astype(np.uint8)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, start = Codec(lengths), TaskContext.get().partitionId(), 0
        for batch in slices(batches, size=BLOCK_BYTES):
            texts = as_bytes(batch.column("text"))  # token ids, see encode_documents
            sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // np.dtype(kind).itemsize
            bits, offsets = codec.encode(np.frombuffer(b"".join(texts), kind))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part]), pa.array([start]), pa.array([int(sizes.sum())]), pa.array([batch.column("id").to_pylist()], pa.list_(batch.schema.field("id").type)),
                    pa.array([sizes]), pa.array([bits], pa.binary()), pa.array([offsets.astype("<u4").tobytes()], pa.binary()),
                ],
                ["part", "start", "n_ids", "doc_ids", "lengths", "bits", "offsets"],
            )
            start += int(sizes.sum())

    schema = (
        f"part long, start long, n_ids long, doc_ids array<{ids.schema['id'].dataType.simpleString()}>, lengths array<long>, bits binary, offsets binary"
    )
    ids.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, schema).write.parquet(f"{path}/{BLOCKS}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, little-endian 32-bit numbers."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/{CODES}").first()["lengths"], np.uint8)
    blocks = spark.read.parquet(f"{path}/{BLOCKS}")
    # One row for each task that wrote, so it is small enough to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = one["lengths"].values.to_numpy()
                ends = np.cumsum(sizes)
                found = codec.decode(one["bits"].as_py(), np.frombuffer(one["offsets"].as_py(), "<u4"), int(ends[-1])).astype("<u4")
                texts = [found[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(one["start"].as_py() + ends - sizes), pa.array([one["part"].as_py()] * len(texts)), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "part", "ids"],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    found = blocks.mapInArrow(unpack, f"doc_id {kind}, start long, part long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def with_checksums(found: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of decoded documents."""
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
