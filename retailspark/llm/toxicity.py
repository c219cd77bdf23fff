"""Toxicity scores from logistic regression over hashed words.

Features are the presence of words, word beginnings, pairs of neighbouring
words and pairs that skip a word, hashed to a fixed number of weights.
FTRL-proximal learning (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013) gives each weight its own rate and, by its L1 term, leaves
most at exactly zero, so the finished model is a small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch
from retailspark.llm.training import training_rows
from retailspark.llm.words import codes, mix, split_words

BITS = 20
BEGINNING = 4
# Learning reads at most so many labelled documents, this many times.
TRAIN_ROWS, PASSES = 20_000, 5
_ALWAYS = 1 << BITS


def hashed(text: str | None) -> np.ndarray:
    """The feature numbers of a text, repeats included; the last is in every text."""
    words = split_words(text)
    if not words:
        return np.array([_ALWAYS])
    whole = codes(words)
    begun = codes(list({w[:BEGINNING] for w in words})) ^ np.uint64(1 << 63)
    pairs = mix(whole[:-1] * np.uint64(3) + whole[1:])
    skips = mix(whole[:-2] * np.uint64(5) + whole[2:])
    found = np.concatenate([whole, begun, pairs, skips]) >> np.uint64(64 - BITS)
    return np.append(found.astype(np.int64), _ALWAYS)


def probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


class Ftrl:
    """FTRL-proximal learning of the hashed weights."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(_ALWAYS + 1)
        self.n = np.zeros(_ALWAYS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a document with the distinct features ``at``."""
        w, n = self.weights(at), self.n[at]
        error = probability(w.sum()) - label
        self.z[at] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error**2


def _learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [
        (np.unique(hashed(text)).astype(np.int32), label)
        for batch in batches
        for text, label in zip(*(c.to_pylist() for c in batch.columns))
    ]
    model = Ftrl()
    for _ in range(PASSES):
        for at, label in rows:
            model.learn(at, label)
    weights = model.weights()
    used = np.flatnonzero(weights)
    yield record_batch(feature=pa.array(used), weight=pa.array(weights[used]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights learned from documents labelled 0 or 1 in ``labels(doc_id, label_col)``.

    Without labelled texts all weights are 0, which scores every text 0.5.
    """
    rows = training_rows(docs, labels, F.col(label_col).cast("int"), max_rows)
    found = rows.mapInArrow(_learner, "feature long, weight double").collect()  # at most 2**BITS + 1 rows
    weights = np.zeros(_ALWAYS + 1)
    weights[[r["feature"] for r in found]] = [r["weight"] for r in found]
    return weights


def score(text: str | None, weights: np.ndarray) -> float:
    at = hashed(text)
    return probability(weights[np.unique(at[weights[at] != 0])].sum())


def toxicity_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``; higher is likelier toxic.

    Whole texts are read.  NULL, empty and blank texts get the score of a text
    without any known word; repeated rows give repeated results; other columns
    are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(t, sent.value) for t in batch.column(1).to_pylist()]
            yield record_batch(id=batch.column(0), score=pa.array(found, pa.float64()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scores, f"id {id_type}, score double").withColumnRenamed("id", id_col)
