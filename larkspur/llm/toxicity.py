"""Toxic documents, learned from confirmed toxic examples and unlabelled text.

Labelled negatives are not needed: ordinary documents stand for the whole corpus, of which a
known share (the class prior) is toxic too.  The classifier minimises the non-negative
positive-unlabelled risk: the loss of calling unlabelled text toxic, less the part that its toxic
share explains, which is never allowed below zero.

Features are words and five-byte pieces of words, so inflected forms count as well.  The few
hundred that tell toxic documents apart best are kept, and a worker scores each different word once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import stored
from .samples import sample_ids, with_texts
from .text import Numbering, as_bytes, slices

TOXIC_ROWS = 3000  # most confirmed toxic documents that are learned from
TEXT_ROWS = 9000  # most documents that stand for the corpus
FEATURES = 800
MIN_TOXIC = 4  # toxic documents that a feature must occur in
PIECE = 5
MOST = 3  # more words with one feature count as this many
WORD_LIMIT = 200_000  # words that a worker remembers

STRIPPED = b".,;:!?\"'()[]"


def word_features(word: bytes) -> set[bytes]:
    """The word in brackets, and its pieces of five bytes."""
    whole = b"<%s>" % word.strip(STRIPPED)
    return {whole, *(whole[i : i + PIECE] for i in range(len(whole) - PIECE + 1))}


def fit_nonnegative_pu(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic classifier, the last one constant, by gradient descent on the non-negative risk.

    Where the corrected risk of the unlabelled rows falls below zero, the step goes the other
    way on that part, which undoes overfitting.
    """
    rows = [np.hstack((x, np.ones((len(x), 1)))).astype(np.float32) for x in (toxic, mixed)]
    weights = np.zeros(rows[0].shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        f_toxic, f_mixed = (x @ weights for x in rows)
        p_toxic, p_mixed = (1 / (1 + np.exp(-f)) for f in (f_toxic, f_mixed))
        negative = np.logaddexp(0, f_mixed).mean() - prior * np.logaddexp(0, f_toxic).mean()
        as_toxic = prior * (p_toxic - 1) @ rows[0] / len(toxic)
        as_clean = p_mixed @ rows[1] / len(mixed) - prior * p_toxic @ rows[0] / len(toxic)
        slope = as_toxic + as_clean if negative >= 0 else -as_clean
        slope[:-1] += ridge * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    features: tuple[bytes, ...]
    weights: tuple[float, ...]
    constant: float

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        return _scorer(self)


class _Scorer:
    def __init__(self, features: tuple[bytes, ...]) -> None:
        self.places = {x: i for i, x in enumerate(features)}
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.numbers = Numbering()
        self.listed: dict[int, list[int]] = {}  # word number: its features; most words have none
        self.any = np.zeros(1 << 16, bool)

    def rows(self, texts: list[bytes]) -> np.ndarray:
        """For each text how many of its different words have each feature, ``MOST`` at most."""
        found = np.zeros((len(texts), len(self.places)), np.float32)
        for row, text in enumerate(texts):
            if len(self.numbers) > WORD_LIMIT:
                self._start_afresh()
            words = self.numbers.of(list(set(text.lower().split())))
            for word in self.numbers.fresh:
                if places := [self.places[x] for x in word_features(word) if x in self.places]:
                    number = self.numbers[word]
                    self.listed[number] = places
                    if number >= len(self.any):
                        self.any = np.concatenate((self.any, np.zeros(max(len(self.any), number), bool)))
                    self.any[number] = True
            self.numbers.fresh.clear()
            for number in words[self.any[np.minimum(words, len(self.any) - 1)]].tolist():
                found[row, self.listed.get(number, [])] += 1
        return np.minimum(found, MOST)


@lru_cache(maxsize=1)
def _counter(features: tuple[bytes, ...]) -> _Scorer:
    """The worker's table of words, kept between tasks."""
    return _Scorer(features)


def _scorer(model: ToxicityModel) -> Callable[[list[bytes]], np.ndarray]:
    weights = np.array(model.weights, np.float32)
    counter = _counter(model.features)
    return lambda texts: 1 / (1 + np.exp(-(counter.rows(texts) @ weights + model.constant).astype(float)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, prior: float | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from the documents for which ``learn``, a condition on the id column, holds.

    The sample has at most ``TOXIC_ROWS`` toxic documents and ``TEXT_ROWS`` of any kind; copies of
    a text count once.  ``prior`` defaults to the toxic share of the labelled rows.  Without a
    toxic example every text gets the prior, or a small score.
    """
    marked = labels.filter(learn).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    share, known = marked.agg(F.avg("toxic"), F.count("*")).first()
    prior = min(0.5, max(0.001, prior or share or 0.001))
    rows = docs.filter(learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    toxic = sample_ids(marked.filter("toxic = 1").select("id"), TOXIC_ROWS).withColumn("toxic", F.lit(1))
    mixed = sample_ids(rows.select("id").dropna(), TEXT_ROWS, seed=1).withColumn("toxic", F.lit(0))
    sample = stored(with_texts(rows, toxic.union(mixed)).dropna().dropDuplicates(["toxic", "text"]), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel((), (), float(np.log(prior / (1 - prior))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for text, label in zip(as_bytes(batch.column("text")), batch.column("toxic").to_pylist()):
                found = list(set().union(*map(word_features, set(text.lower().split()))))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([label] * len(found), pa.int32())], ["feature", "toxic"])

    used = sample.mapInArrow(features, "feature binary, toxic int").groupBy("feature").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    in_toxic, in_mixed = F.col("a") / sizes[1], (F.col("n") - F.col("a") + 1) / sizes[0]
    apart = (in_toxic - in_mixed) / F.sqrt(in_mixed)
    best = used.filter(F.col("a") >= MIN_TOXIC).filter(in_toxic > 2 * in_mixed).orderBy(apart.desc(), "feature").limit(FEATURES)
    names = tuple(sorted(bytes(row["feature"]) for row in best.select("feature").collect()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = _counter(names).rows(as_bytes(batch.column("text"))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), pa.array([x.tobytes() for x in table])], ["id", "toxic", "row"])

    kind = rows.schema["id"].dataType.simpleString()
    table = sample.mapInArrow(count, f"id {kind}, toxic int, row binary").toPandas().sort_values(["toxic", "id"])
    matrix = np.frombuffer(b"".join(table["row"]), np.uint8).reshape(len(table), len(names))
    is_toxic = table["toxic"].to_numpy() == 1
    *weights, constant = fit_nonnegative_pu(matrix[is_toxic], matrix[~is_toxic], prior).tolist()
    return ToxicityModel(names, tuple(weights), constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, 0 to 1, of every document; null counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scorer()(as_bytes(batch.column(1))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch.filter(pa.array(model.scorer()(as_bytes(batch.column(text_col))) < threshold))

    return docs.mapInArrow(keep, docs.schema)
