"""Quality rules: statistics of a text, two fixed limits, and trees over the statistics.

The trees are fitted to labelled documents and can only grow more sceptical with more symbols,
repeated lines or repeated passages, whatever the sample says.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .samples import sample_ids, with_texts
from .text import as_bytes, slices

SAMPLE_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
CAPITALS = bytes(range(65, 91))
STOPS = b".,;:!?"

# Shares of the words, lines or characters of a text; more of these never helps a document.
MONOTONIC = {2: -1, 3: -1, 4: -1}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more, the first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered = np.zeros(len(words), bool)
    again = np.flatnonzero(np.fromiter((count[w] > 1 for w in windows), bool, len(windows)))
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS``, and the features that the trees see."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n = len(words)
    counts = [n, len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)]
    chars, some = max(1, counts[1]), max(1, n)
    share = lambda which: (len(text) - len(text.translate(None, which))) / chars
    features = [
        float(np.log1p(n)), chars / some, counts[2] / some, counts[3] / max(1, len(lines)), counts[4] / some,
        share(DIGITS), share(CAPITALS), share(STOPS), len(set(words)) / some, some / max(1, len(lines)),
    ]
    return counts, features


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for ``label`` (0 or 1) of ``labels`` over ``docs`` (``id``, ``text``), from at most ``rows`` of them."""
    sample = with_texts(docs, sample_ids(labels.dropna(), rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features = [statistics(x)[1] for x in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(features, pa.list_(pa.float64())), batch.column("label")], ["id", "features", "label"])

    kind = docs.schema["id"].dataType.simpleString()
    described = sample.select("id", "text", F.col("label").cast("double").alias("label")).mapInArrow(describe, f"id {kind}, features array<double>, label double")
    found = described.toPandas().sort_values("id")
    width = len(statistics(b"")[1])
    return fit_trees(np.array(found["features"].tolist()).reshape(-1, width), found["label"].to_numpy(float), MONOTONIC)


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.5
) -> DataFrame:
    """One row per document: the id, its counts, ``base_failed``, ``score`` and ``kept``.

    A text fails the fixed limits if it has under 50 words, or if over half of its words are in
    repeated three-word windows.  ``kept`` is false for these, and else whether the trees give
    ``threshold`` or more.  A null text has no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trees = fit_quality(rows, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = zip(*map(statistics, as_bytes(batch.column(1))))
            counts, score = np.array(counts), trees.score(np.array(features))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            columns = [*counts.T, failed, score, ~failed & (score >= threshold)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", *COUNTS, "base_failed", "score", "kept"])

    schema = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{c} long" for c in COUNTS), "base_failed boolean, score double, kept boolean"])
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
