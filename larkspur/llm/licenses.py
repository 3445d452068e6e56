"""License notices in texts: exact phrases, and short notices that may have been altered slightly.

A notice with at most ``k`` edits, cut into ``k + 1`` parts, has at least one part unaltered.
So the parts are searched exactly, which is fast, and only around a hit is the whole notice
matched with up to ``k`` edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, slices

# License phrases, and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short license notices in lower case without punctuation, the label of each, and the words that name the
# license.  Those must stand as they are: one letter more or less may name another license.
NOTICES = {
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", ""),
    "licensed under the apache license version 2 0": ("apache", "apache"),
    "licensed under the gnu general public license": ("gpl", "general public"),
    "redistribution and use in source and binary forms with or without modification": ("bsd", ""),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "by nc"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "by sa"),
    "licensed under a creative commons attribution": ("cc-by", "creative commons attribution"),
}
LETTERS_PER_EDIT = 10

# ASCII letters and digits and all other characters from 0x80 are part of words; capitals count as small.
_WORDS = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(128)) + bytes(range(128, 256))


class Notice:
    """One notice: its exact parts with their places, and the pattern that allows edits."""

    def __init__(self, text: str, label: str, name: str, letters_per_edit: int) -> None:
        self.text, self.label = text.encode(), label
        self.name = b" %s " % name.encode() if name else b""
        self.edits = len(text) // letters_per_edit
        cuts = [len(text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [(self.text[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?e)\b(?:" + regex.escape(self.text) + rb"){e<=%d}\b" % self.edits)

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the places in ``text`` where the notice stands."""
        windows = []
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = max(0, at - offset - self.edits - 1)
                windows.append((start, at - offset + len(self.text) + self.edits + 1))
                at = text.find(seed, at + 1)
        done = 0
        for start, end in sorted(windows):
            if end > done and (match := self.pattern.search(text, max(start, done), min(end, len(text)))):
                if self.name not in b" %s " % match.group():
                    continue
                done = match.end()
                yield match.start(), match.end(), sum(match.fuzzy_counts)


@lru_cache(maxsize=4)
def _notices(notices: tuple[tuple[str, tuple[str, str]], ...], letters_per_edit: int) -> list[Notice]:
    return [Notice(text, label, name, letters_per_edit) for text, (label, name) in notices]


def best_places(places: list[dict]) -> list[dict]:
    """Of places that overlap, the one with the fewest edits; of those as good, the first."""
    kept: list[dict] = []
    for place in sorted(places, key=lambda p: (p["first_word"], p["end_word"])):
        if kept and place["first_word"] < kept[-1]["end_word"]:
            if place["edits"] < kept[-1]["edits"]:
                kept[-1] = place
        else:
            kept.append(place)
    return kept


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def find_phrases(joined: bytes, phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """Offset and label of each place; ``joined`` is the words with single blanks, and a blank at either end."""
    found = []
    for phrase, label in phrases.items():
        needle = b" %s " % phrase.encode()
        at = joined.find(needle)
        while at >= 0:
            found.append((at, label))
            at = joined.find(needle, at + 1)
    return found


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, tuple[str, str]] = NOTICES,
    letters_per_edit: int = LETTERS_PER_EDIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: license phrases, altered notices with their spans, labels and a score.

    Columns: the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (of phrases, from 0, else null), ``base_labels``, ``labels`` (with those of notices),
    ``score`` (1 for a phrase or an unaltered notice, less by the share of edits, 0 for none) and
    ``notices``: for each notice its label, first word, end (the word after it) and edits.
    A null text is empty.
    """
    known, wanted = dict(phrases), tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _notices(wanted, letters_per_edit)
        for batch in slices(batches):
            rows = []
            for text in as_bytes(batch.column(1)):
                words = words_of(text)
                joined = b" %s " % b" ".join(words)
                base = find_phrases(joined, known)
                near = [(notice, *place) for notice in patterns for place in notice.find(joined)]
                blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20) if base or near else np.empty(0, np.int64)
                at = np.searchsorted(blanks, [offset for offset, _ in base]).tolist()
                places = []
                for notice, start, end, edits in near:
                    first, last = np.searchsorted(blanks, (start + 1, start + len(joined[start:end].rstrip()))).tolist()
                    places.append({"label": notice.label, "first_word": first - 1, "end_word": last, "edits": edits, "score": 1 - edits / len(notice.text)})
                places = best_places(places)
                score = max([float(bool(base)), *(place.pop("score") for place in places)])
                labels = {label for _, label in base}
                rows.append({
                    "n_words": len(words), "n_base": len(base), "first_word": min(at, default=None), "last_word": max(at, default=None),
                    "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | {p["label"] for p in places})), "score": score, "notices": places,
                })
            found = pa.RecordBatch.from_pylist(rows, schema=columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *columns.names])

    place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int64())])
    columns = pa.schema([
        *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(place)),
    ])
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label: string, first_word: long, end_word: long, edits: long>>"
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema).withColumnRenamed("id", id_col)
