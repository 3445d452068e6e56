"""Texts inside Arrow tasks: bounded slices of a batch, as bytes, and word numbering.

The corpus tables hold texts from empty to very long, so every task works through its
batches in slices of a few megabytes.  Words are cut on ASCII white space (``bytes.split``)
and lower-cased in A-Z only (``bytes.lower``), which leaves all other characters alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# ASCII white space, as a character class for Spark's and Python's regular expressions.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice take about ``size`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts in UTF-8; null is an empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


class Numbering(dict):
    """Numbers keys 0, 1, 2, ... in order of first sight; ``fresh`` lists keys not yet worked on."""

    def __init__(self) -> None:
        self.fresh: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        self.fresh.append(key)
        return number

    def of(self, keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
