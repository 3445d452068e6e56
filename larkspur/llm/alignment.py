"""Links between the tokens of two tokenizers over the same texts.

A token covers a range of bytes.  With one row for each token and one column for each byte, the
tokens of both vocabularies are sparse matrices A and B of zeros and ones, and A times B
transposed has an entry for each two tokens that share bytes.  Places where a token of either
kind ends cut the bytes into groups; the product of both group matrices has an entry for each two
tokens of one group.  Matrices are held by rows, and products are made row by row.

Neither vocabulary has a token that goes on from a word into the white space after it.  So texts
are cut there, each different piece is aligned once in a worker, and texts only add up their pieces.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..runtime import stored
from .text import Numbering, as_bytes, slices
from .tokens import BYTE_LETTERS

PIECE_LIMIT = 400_000  # pieces that a worker remembers
HOT_PAIRS = 1_000_000  # most pairs of ids that every task is sent; rarer ones are joined
LINE = b"\xfe"  # marks a piece that starts with a line break, not a blank; never part of UTF-8
LEAD = " a"  # stands before pieces that are encoded together

_RUN = re.compile(r"(?:\A|\s)[ \n]")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


class Rows(NamedTuple):
    """A sparse matrix of zeros and ones: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_sizes(cls, sizes: np.ndarray) -> Rows:
        """Each row has the ``sizes`` next columns."""
        ends = np.cumsum(sizes)
        return cls(np.concatenate(([0], ends)), np.arange(ends[-1] if len(ends) else 0), int(sizes.sum()))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.concatenate(([0], np.cumsum(sizes))), rows[order], len(self.starts) - 1)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of all entries of the product, in order.

        Each row of the product is the sum of those rows of ``other`` that this row's ones name.
        """
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.diff(other.starts)[self.columns]
        first = other.starts[self.columns] - (np.cumsum(sizes) - sizes)
        columns = other.columns[np.repeat(first, sizes) + np.arange(int(sizes.sum()))]
        entries, values = np.unique(np.repeat(rows, sizes) * other.width + columns, return_counts=True)
        return entries // max(1, other.width), entries % max(1, other.width), values


class Vocabulary:
    """The bytes of each token, and ids as text with what follows them."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.pool[np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))]


def _byte_level_tokens(vocabulary: str) -> list[bytes]:
    letters = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
    ids = json.loads(vocabulary)["model"]["vocab"]
    found = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        found[i] = bytes(letters.get(x) if x in letters else ord(x) for x in token)
    return found


def _piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]


def _spread(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of ``values``, of which each piece has the next ``sizes``."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class PairCounts(NamedTuple):
    """The most frequent pairs in ascending order, how many links they have, and whether that is the most of their second id."""

    pair: np.ndarray
    n: np.ndarray
    best: np.ndarray


class Aligner:
    """Aligns pieces of texts and remembers them.

    For the piece with number ``i``, ``stats[i]`` has its tokens of either kind, groups, links, links
    within groups, and 1 if a vocabulary doesn't give back its bytes; ``texts[i]`` lists its groups.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        self.first = Tokenizer.from_str(byte_vocabulary)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.vocabularies = Vocabulary(_byte_level_tokens(byte_vocabulary)), Vocabulary(_piece_tokens(self.second))
        most = max(len(v.sizes) for v in self.vocabularies)
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(most)]
        self.written_sizes = np.fromiter(map(len, self.written), np.int64, len(self.written))
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.texts: list[bytes] = []
        self._stats: list[np.ndarray] = []
        self._pairs: list[np.ndarray] = []
        self._hot: PairCounts | None = None

    @property
    def stats(self) -> np.ndarray:
        self._stats = [np.concatenate(self._stats)] if len(self._stats) > 1 else self._stats
        return self._stats[0]

    @property
    def pairs(self) -> np.ndarray:
        """First id times 2**32 plus second id of every link, piece after piece."""
        self._pairs = [np.concatenate(self._pairs)] if len(self._pairs) > 1 else self._pairs
        return self._pairs[0]

    def pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        """The numbers of the pieces of each text, which follows a blank; an empty text has none."""
        found = [self.numbers.of(self._cut(text)) if text else np.empty(0, np.int64) for text in texts]
        fresh, self.numbers.fresh = self.numbers.fresh, []
        for start in range(0, len(fresh), 20_000):
            self._learn(fresh[start : start + 20_000])
        return found

    @staticmethod
    def _cut(text: bytes) -> list[bytes]:
        string = text.decode()
        if _RUN.search(string):
            return [part[1:].encode() if part[0] == " " else LINE + part[1:].encode() for part in _CUT.split(" " + string)]
        return text.replace(b"\n", b" " + LINE).split(b" ")

    def _ids(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined, line = [], [LEAD]
        for string in strings:
            line.append(string)
            if len(line) > 200 or string[-1].isspace():  # white space at an end must not meet the next piece
                joined.append("".join(line))
                line = [LEAD]
        joined.append("".join(line))
        first = (x.ids[1:] for x in self.first.encode_batch_fast(joined, add_special_tokens=False))
        second = (x[1:] for x in self.second.encode([x[1:] for x in joined], num_threads=1))  # this one adds the first blank
        return tuple(np.fromiter(chain.from_iterable(x), np.int64) for x in (first, second))

    def _learn(self, keys: list[bytes]) -> None:
        strings = ["\n" + key[1:].decode() if key[:1] == LINE else " " + key.decode() for key in keys]
        parts = [string.encode() for string in strings]
        whole = np.frombuffer(b"".join(parts), np.uint8)
        ids = self._ids(strings)
        if not all(np.array_equal(v.bytes_of(x), whole) for v, x in zip(self.vocabularies, ids)):
            if len(keys) > 1:  # find the pieces that are not given back
                self._learn(keys[: len(keys) // 2])
                self._learn(keys[len(keys) // 2 :])
            else:
                self.texts.append(b"")
                self._stats.append(np.array([[0, 0, 0, 0, 0, 1]]))
            return
        first, second = (Rows.of_sizes(v.sizes[x]) for v, x in zip(self.vocabularies, ids))
        a, b, _ = first.times(second.transposed())

        ends = np.intersect1d(first.starts[1:], second.starts[1:], assume_unique=True)
        group = [np.searchsorted(ends, x.starts[1:]) for x in (first, second)]
        of_group = [Rows(np.arange(len(g) + 1), g, len(ends)) for g in group]
        near, _, _ = of_group[0].times(of_group[1].transposed())

        piece_ends = np.cumsum([len(part) for part in parts])
        piece = np.searchsorted(piece_ends, ends)
        counted = (piece[group[0]], piece[group[1]], piece, piece[group[0][a]], piece[group[0][near]])
        stats = np.stack([*(np.bincount(x, minlength=len(keys)) for x in counted), np.zeros(len(keys), np.int64)], 1)
        self._stats.append(stats)
        self._pairs.append(ids[0][a] << 32 | ids[1][b])

        # Groups as text: ids of the first kind, those of the second, with a mark after each id.
        side = np.concatenate((2 * group[0], 2 * group[1] + 1))
        order = np.argsort(side, kind="stable")
        last = np.diff(side[order], append=-1) != 0
        mark = np.where(last, 1 + side[order] % 2, 0)
        at = mark * (len(self.written) // 3) + np.concatenate(ids)[order]
        text = b"".join(map(self.written.__getitem__, at.tolist()))
        cuts = np.cumsum(np.bincount(piece[side[order] // 2], self.written_sizes[at], len(keys))).astype(np.int64).tolist()
        self.texts += [text[start : end - 1] for start, end in zip([0, *cuts], cuts)]


    def look_up(self, hot: PairCounts) -> tuple[np.ndarray, np.ndarray]:
        """For each piece its links of best pairs, its links' counts, and its links that ``hot`` lacks; where its pairs start."""
        if self._hot is not hot:
            self._hot, self._sums, self._links = hot, np.zeros((0, 3), np.int64), np.zeros(1, np.int64)
        known = len(self._sums)
        if known < len(self.texts):
            sizes = self.stats[:, 3]
            self._links = np.concatenate(([0], np.cumsum(sizes)))
            fresh = self.pairs[self._links[known] :] if self._links[-1] else np.empty(0, np.int64)
            held, best, n = np.zeros((3, len(fresh)), np.int64)
            if len(hot.pair):
                at = np.minimum(np.searchsorted(hot.pair, fresh), len(hot.pair) - 1)
                held = hot.pair[at] == fresh
                best, n = held * hot.best[at], held * hot.n[at]
            self._sums = np.concatenate((self._sums, np.stack([_spread(x, sizes[known:]) for x in (best, n, held == 0)], 1)))
        return self._sums, self._links


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(byte_vocabulary, piece_model)


def count_pairs(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """``pair``, ``n`` (links in all texts) and ``best`` for all pairs of ids that are linked anywhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        seen = np.zeros(0, np.int64)

        def found() -> pa.RecordBatch:
            stats = aligner.stats[: len(seen)]
            pair, at = np.unique(aligner.pairs[: stats[:, 3].sum()], return_inverse=True)
            n = np.bincount(at, np.repeat(seen, stats[:, 3]), len(pair)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pair[n > 0]), pa.array(n[n > 0])], ["pair", "n"])

        for batch in slices(batches):
            if len(aligner.numbers) > PIECE_LIMIT:
                if seen.any():
                    yield found()
                aligner.clear()
                seen = np.zeros(0, np.int64)
            texts = aligner.pieces(as_bytes(batch.column("text")))
            spoilt = len(aligner.texts) and aligner.stats[:, 5].any()
            texts = [x for x in texts if len(x) and not (spoilt and aligner.stats[x, 5].any())]
            if texts:
                now = np.bincount(np.concatenate(texts), minlength=len(aligner.numbers))
                now[: len(seen)] += seen
                seen = now
        if seen.any():
            yield found()

    pairs = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs, "token-pairs").withColumn("second", F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))
    return stored(pairs.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")


def _frequent(pairs: DataFrame, most: int) -> PairCounts:
    """The pairs with the highest counts, ``most`` at most; of one count all or none."""
    sizes = pairs.groupBy("n").count().orderBy(F.desc("n")).toPandas()  # one row for each different count
    fits = sizes[sizes["count"].cumsum() <= most]
    found = pairs.filter(F.col("n") >= int(fits["n"].min()) if len(fits) else F.lit(False)).toArrow()
    order = np.argsort(found.column("pair").to_numpy())
    return PairCounts(*(found.column(name).to_numpy()[order] for name in PairCounts._fields))


def align_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: how its tokens of a byte-level and of a sentence-piece vocabulary are linked.

    Both encode the text after a blank, with strings of special tokens as plain text.  Columns: the
    id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (two tokens that share bytes),
    ``n_best`` (links of a pair of ids that no other pair with the same second id exceeds in all
    texts), ``count_sum`` (over links, how many links their pair has in all texts), ``groups`` as a
    SHA-256 of ``a1,a2|b1;a3|b2,b3``, ``n_group_links`` (two tokens of one group).  Null and empty
    texts, and those of which a vocabulary loses bytes, have zeros and an empty digest.  Rows
    that repeat an id are aligned each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pairs = count_pairs(rows, byte_vocabulary, piece_model)
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(pairs, HOT_PAIRS))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, hot = _aligner(byte_vocabulary, piece_model), shared.value
        for batch in slices(batches):
            if len(aligner.numbers) > PIECE_LIMIT:
                aligner.clear()
            texts = aligner.pieces(as_bytes(batch.column("text")))
            sums, links = aligner.look_up(hot)
            found, digests, rare = np.zeros((len(texts), 7), np.int64), [], []
            for row, pieces in enumerate(texts):
                digests.append("")
                rare.append(None)
                if not len(pieces) or (stats := aligner.stats[pieces].sum(0))[5]:
                    continue
                best, n, unknown = sums[pieces].sum(0)
                found[row] = *stats[:4], best, n, stats[4]
                digests[row] = hashlib.sha256(b";".join(map(aligner.texts.__getitem__, pieces.tolist()))).hexdigest()
                if unknown:
                    some = pieces[sums[pieces, 2] > 0]
                    pair = np.concatenate([aligner.pairs[links[i] : links[i + 1]] for i in some.tolist()])
                    rare[row] = pair[~np.isin(pair, hot.pair)]
            numbers = map(pa.array, found.T)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *numbers, pa.array(digests), pa.array(rare, pa.list_(pa.int64()))], names)

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_group_links"]
    names = ["id", *numbers, "groups_sha256", "rare"]
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(align, f"id {kind}, {', '.join(f'{x} long' for x in numbers)}, groups_sha256 string, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "token-links")
    looked_up = found.select("row", F.explode("rare").alias("pair")).join(pairs, "pair")
    looked_up = looked_up.groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))
    more_best, more_count = (F.coalesce(x, F.lit(0)) for x in ("more_best", "more_count"))
    return found.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col), *numbers[:4], (F.col("n_best") + more_best).alias("n_best"), (F.col("count_sum") + more_count).alias("count_sum"),
        "groups_sha256", "n_group_links",
    )
