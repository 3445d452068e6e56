"""Canonical Huffman codes of limited length for token ids, with vectorised encoding and decoding."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16  # also the width of the decoding table; enough for 65,536 different ids
CHECKPOINT = 256  # ids between two bit offsets


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits for each id that minimise the total under ``limit``, by package merging; 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids need codes longer than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, merged = [], weights
    for _ in range(limit):
        if levels:
            pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
            merged = np.concatenate((weights, pairs))
            order = np.argsort(merged, kind="stable")
            merged, single = merged[order], order < len(weights)
        else:
            single = np.ones(len(weights), bool)
        levels.append(single)
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        alone = int(single[:take].sum())
        lengths[used[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


class Codec:
    """Codes in order of length, then id, so that the lengths alone define them."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[self.lengths[order] > 0]
        sizes = 1 << (MAX_BITS - self.lengths[order])
        starts = np.cumsum(sizes) - sizes
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts  # aligned left in MAX_BITS
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol[: int(sizes.sum())] = np.repeat(order, sizes)
        self.width = np.ones(1 << MAX_BITS, np.int64)
        self.width[: int(sizes.sum())] = np.repeat(self.lengths[order], sizes)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every ``CHECKPOINT``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        sizes = self.lengths[ids]
        offsets = np.cumsum(sizes) - sizes
        # A code lies in one 32-bit word or goes on in the next; both parts are added, as bits never meet.
        word, shift = offsets >> 5, (offsets & 31).astype(np.uint64)
        wide = self.codes[ids] << np.uint64(64 - MAX_BITS) >> shift
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[first]] = np.add.reduceat(wide >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
        used = (int(offsets[-1] + sizes[-1]) + 7) // 8
        return out.astype(">u4").tobytes()[:used], offsets[::CHECKPOINT].astype(np.uint32)

    def decode(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids; the stretches between bit offsets are decoded side by side."""
        data = np.frombuffer(bits + b"\0" * 4, np.uint8).astype(np.uint32)
        window = data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]  # 24 bits from each byte on
        out = np.empty((len(offsets), CHECKPOINT), np.uint32)
        at = offsets.astype(np.int64)
        last = 8 * (len(window) - 1)
        for k in range(CHECKPOINT if n >= CHECKPOINT else n):
            code = window[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
            out[:, k] = self.symbol[code]
            at = np.minimum(at + self.width[code], last)
        return out.ravel()[:n]
