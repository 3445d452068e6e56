"""Best-fit packing: documents into as few token sequences of a fixed length as possible.

Each document is encoded once, where it is read; only the small rows (document, piece,
length, checksum) are shuffled.  Pieces are dealt at random into groups of about
``group_pieces`` rows, and each group is packed on its own by bin completion:

* the fullest-first best fit gives a first solution (the incumbent);
* if it is above the lower bound, sequences are filled around the largest piece left,
  trying only undominated fillings, least waste first, and a branch is cut as soon as its
  waste exceeds what a solution with one sequence less could afford.

Groups are large, so that dividing the pieces costs at most about one sequence in thousands.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, slices
from .tokens import piece_encoder

GROUP_PIECES = 20_000
STEPS = 2_000  # times that the search of a group may go back or look further before the incumbent is kept
LOOK = 200  # partial fillings that are looked at before the best of them is tried


def token_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents and cut those longer than ``length`` ids; one row per piece.

    A null or empty text is the end id alone.  Columns: the id, ``piece`` from 0, ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, False)
        for batch in slices(batches):
            rows = []
            for row, ids in enumerate(encoder.encode(as_bytes(batch.column(1)))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, size, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(crc)],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    )
    return found.withColumnRenamed("id", id_col)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free room and bin, ascending
    for size in sizes:
        at = bisect_left(room, (size, -1))
        free, which = room.pop(at) if at < len(room) else (capacity, len(bins))
        if which == len(bins):
            bins.append([])
        bins[which].append(size)
        if free > size:
            insort(room, (free - size, which))
    return bins


def _fillings(left: list[int], counts: dict[int, int], room: int, waste: int, further: Callable[[], bool]) -> Iterator[list[int]]:
    """All undominated fillings of ``room`` that waste at most ``waste``, by and by.

    Those found in one look come least waste first; ``further`` says whether to look again.
    ``left`` has the sizes that remain, ascending, and ``counts`` how often.  A filling is
    dominated if one more piece fits, or if one of its pieces can give way to a larger unused one.
    """
    stack = [([], room, room)]
    while stack:
        found: list[tuple[int, list[int]]] = []
        for _ in range(LOOK):
            if not stack:
                break
            chosen, free, top = stack.pop()
            at = bisect_right(left, min(free, top)) - 1
            while at >= 0 and counts[left[at]] <= chosen.count(left[at]):
                at -= 1
            if at >= 0:
                size = left[at]
                if at:
                    stack.append((chosen, free, size - 1))  # without this size, tried later
                stack.append(([*chosen, size], free - size, size))
            elif free <= waste and not any(_larger(left, counts, chosen, size, free) for size in set(chosen)) and not _fits(left, counts, chosen, free):
                found.append((free, chosen))
                if not free:
                    break
        yield from (chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1]))))
        if not further():
            return


def _fits(left: list[int], counts: dict[int, int], chosen: list[int], free: int, above: int = 0) -> bool:
    """Whether an unused piece has a size over ``above``, up to ``free``."""
    between = left[bisect_right(left, above) : bisect_right(left, free)]
    return any(counts[size] > chosen.count(size) for size in between)


def _larger(left: list[int], counts: dict[int, int], chosen: list[int], size: int, free: int) -> bool:
    return _fits(left, counts, chosen, size + free, above=size)


def bin_completion(sizes: list[int], capacity: int, steps: int = STEPS) -> list[list[int]]:
    """Pack ``sizes`` (1 to ``capacity``) into few bins; optimal where the search ends in time."""
    order = sorted(sizes, reverse=True)
    incumbent = best_fit(order, capacity)
    total = sum(order)
    while len(incumbent) > -(-total // capacity):
        better = _search(order, capacity, (len(incumbent) - 1) * capacity - total, steps)
        if better is None:
            break
        incumbent = better
    return incumbent


def _search(order: list[int], capacity: int, allowed: int, steps: int) -> list[list[int]] | None:
    """A packing that wastes at most ``allowed`` in all, by depth-first search, or None if there is none or ``steps`` run out."""
    counts = Counter(order)
    left = sorted(counts)

    def take(size: int) -> None:
        counts[size] -= 1
        if not counts[size]:
            left.pop(bisect_left(left, size))

    def put_back(size: int) -> None:
        counts[size] += 1
        if counts[size] == 1:
            insort(left, size)

    def further() -> bool:
        nonlocal steps
        steps -= 1
        return steps >= 0

    # One entry for each bin: its largest piece, the fillings still to try, the one in use.
    bins: list[tuple[int, Iterator[list[int]], list[int]]] = []
    while left:
        largest = left[-1]
        take(largest)
        options = _fillings(left, counts, capacity - largest, allowed, further)
        while (filling := next(options, None)) is None:  # go back to the last bin with a choice
            put_back(largest)
            if not bins or not further():
                return None
            largest, options, used = bins.pop()
            allowed += capacity - largest - sum(used)
            for size in used:
                put_back(size)
        for size in filling:
            take(size)
        allowed -= capacity - largest - sum(filling)
        bins.append((largest, options, filling))
    return [[largest, *filling] for largest, _, filling in bins]


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, gapless from 0) to pieces.

    ``pieces`` has the columns of ``token_pieces``.  Repeated rows are packed each for itself.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    names = pieces.columns

    def place(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        order = pc.sort_indices(table, [("length", "descending"), (id_col, "ascending"), ("piece", "ascending")])
        table = table.take(order)
        sizes = table.column("length").to_pylist()
        waiting: dict[int, list[tuple[int, int]]] = {}  # places for each size
        for number, one in enumerate(bin_completion(sizes, capacity)):
            offset = 0
            for size in one:
                waiting.setdefault(size, []).append((number, offset))
                offset += size
        placed = [waiting[size].pop() for size in sizes]
        sequence = pa.array([group + groups * number for number, _ in placed], pa.int64())
        return table.select(names).append_column("sequence_id", sequence).append_column("offset", pa.array([x for _, x in placed], pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, f"{schema}, sequence_id long, offset long")
