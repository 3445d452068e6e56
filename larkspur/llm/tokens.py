"""Token ids of whole texts, with a tokenizer's own vocabulary file.

Running a tokenizer over every occurrence of a word is what makes encoding slow.  Both kinds
of vocabulary used here treat the pieces between blanks independently, so each worker encodes
a piece once and looks it up afterwards.  The lookup table is bounded: when it is full, new
pieces are forgotten after the texts that need them, which costs time but never changes an id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from .text import Numbering

PIECE_LIMIT = 450_000  # pieces that a worker remembers, about 90 MB

# Marks a piece that has no white space before it; never part of UTF-8.
BARE = b"\xff"
LINE = b"\xfe"
STOPS = b'.,;:!?*#&%$@+-=_~^|/<>()[]{}"`'  # at the end of a word, a token apart
# Three white-space characters around a blank or line end, or two at the end: cutting there changes ids.
_RUN = re.compile(r"\s[ \n](?:\s|\Z)")
# A word of Latin letters that normalising keeps as they are, but for their case.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])|(?=[ \n]\S)")


# The letters that byte-level vocabularies use for bytes: visible ones stand for themselves, the rest follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class PieceEncoder:
    """Encodes texts by pieces; ``blanks_count`` says whether white space is part of tokens."""

    def __init__(self, vocabulary: str, blanks_count: bool) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.blanks_count = blanks_count
        # A plain word is one unit for the vocabulary's merges, so it needs no normalising or cutting first;
        # many go in at a time, with a full stop after each.
        cut = {"type": "Split", "pattern": {"String": "."}, "behavior": "Isolated", "invert": False}
        parts = json.loads(vocabulary) | {"normalizer": None, "pre_tokenizer": cut, "added_tokens": [], "post_processor": None}
        self.merges = Tokenizer.from_str(json.dumps(parts))
        (self.stop,) = self.merges.encode(".", add_special_tokens=False).ids
        self.numbers = Numbering()
        self.ids = np.empty(1 << 20, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 18, np.int64)
        self.sizes = np.zeros(1 << 18, np.int64)

    def _pieces(self, text: bytes) -> list[bytes]:
        if not self.blanks_count:
            return text.lower().split()
        string = text.decode()
        if _RUN.search(string):
            marks = {" ": b"", "\n": LINE}
            parts = [x for x in _SAFE_CUT.split(string) if x]
            return [marks[x[0]] + x[1:].encode() if x[0] in marks else BARE + x.encode() for x in parts]
        parts = text.replace(b"\n", b" " + LINE).split(b" ")
        parts[0] = BARE + parts[0]
        return parts

    def _string(self, piece: bytes) -> str:
        if not self.blanks_count:
            return piece.decode()
        if piece[:1] == BARE:
            return piece[1:].decode()
        return "\n" + piece[1:].decode() if piece[:1] == LINE else " " + piece.decode()

    def _store(self, numbers: list[int], sizes: np.ndarray, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, len(self.ids) * 3 // 2)
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[numbers] = self.used + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.used += len(ids)

    def _learn(self) -> list[bytes]:
        """Encode the pieces not seen before, and return them; a word and the stops after it count as two."""
        numbers, fresh, joined, plain, accented, others = self.numbers, self.numbers.fresh, [], [], [], []
        bare = BARE if self.blanks_count else b""
        for piece in fresh:  # grows meanwhile, by words seen only with stops so far
            if piece.isalpha():
                plain.append(piece)
                continue
            word = piece.rstrip(STOPS)
            if word and len(word) < len(piece) and word[-1] < 0xFE and (word[-1:].isalpha() or word.strip(BARE + LINE).decode()[-1].isalpha()):
                joined.append((numbers[piece], numbers[word], numbers[bare + piece[len(word) :]]))
            else:
                (accented if _WORD.fullmatch(self._string(piece)) else others).append(piece)
        while len(numbers) > len(self.starts):
            self.starts, self.sizes = (np.resize(x, len(x) * 2) for x in (self.starts, self.sizes))
        gap = chr(BYTE_LETTERS[ord(" ")]) if self.blanks_count else ""
        self._encode_words(plain, lambda some: gap + b".".join(some).decode().replace(".", "." + gap) + ".")
        self._encode_words(accented, self._letters)
        for start in range(0, len(others), 5000):
            some = others[start : start + 5000]
            ids, sizes = self._ids(self.tokenizer, [self._string(x) for x in some])
            self._store(numbers.of(some), sizes, ids)
        if joined:
            own, *parts = np.array(joined).T
            parts = np.stack(parts, 1)
            self._store(own, self.sizes[parts].sum(1), self._gather(parts.ravel()))
        self.numbers.fresh = []
        return fresh

    @staticmethod
    def _ids(tokenizer: Tokenizer, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _letters(self, pieces: list[bytes]) -> str:
        line = ".".join(map(self._string, pieces)) + "."
        return (line if self.blanks_count else line.lower()).encode().decode("latin-1").translate(BYTE_LETTERS)

    def _encode_words(self, pieces: list[bytes], line: Callable[[list[bytes]], str]) -> None:
        """Encode plain words; ``line`` writes some of them in the vocabulary's letters, each with its full stop."""
        for start in range(0, len(pieces), 5000):
            some = pieces[start : start + 5000]
            ids, _ = self._ids(self.merges, [line(some[at : at + 50]) for at in range(0, len(some), 50)])
            stops = np.flatnonzero(ids == self.stop)
            self._store(self.numbers.of(some), np.diff(stops, prepend=-1) - 1, np.delete(ids, stops))

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[numbers] - before, sizes) + np.arange(int(sizes.sum()))]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """All ids of each text, unsigned 32-bit."""
        used = self.used
        numbers = [self.numbers.of(self._pieces(text)) for text in texts]
        learned = self._learn() if self.numbers.fresh else []
        found = [self._gather(x) for x in numbers]
        if len(self.numbers) > PIECE_LIMIT:
            for piece in learned:  # the latest numbers, which are given out again
                del self.numbers[piece]
            self.used = used
        return found


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str, blanks_count: bool) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    return PieceEncoder(vocabulary, blanks_count)
