"""Text quality grades by ordinal regression.

Ratings are grades 0, 1, 2 and so on.  A cumulative-link model has one set of
weights for all grades and an increasing row of thresholds: the chance of a
grade above k is sigmoid(weights . features - threshold k).  It gives the
expected grade of a text and, for selection, the chance of at least a grade.

Features are hashed from the text: how often each word shape occurs (letters,
digits and signs, runs made one), and how much of the text repeats itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch
from retailspark.llm.training import training_rows

BUCKETS = 1 << 14
# Learning reads at most so many rated documents, this many times.
TRAIN_ROWS, PASSES, RATE = 20_000, 5, 0.2


def _shape_of(byte: int) -> int:
    char = chr(byte)
    if byte >= 128 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_SHAPES = bytes(map(_shape_of, range(256)))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    n = len(words)
    found: Counter = Counter()
    if n:
        shape = np.frombuffer(raw.translate(_SHAPES), np.uint8)
        starts = np.append(True, shape[1:] != shape[:-1])
        for word, count in Counter(shape[starts].tobytes().split()).items():
            found[b"shape " + word] = (count / n) ** 0.5
        threes = len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2)
        same = sum(map(bytes.__eq__, words, words[1:])) / n
        found[b"distinct %d of %d" % (10 * len(set(words)) // n, n.bit_length())] = 1
        found[b"distinct threes %d" % (10 * threes)] = 1
        found[b"doubled %d" % (10 * same)] = 1
    found[b"length %d" % n.bit_length()] = 1
    at = np.array([xxhash.xxh3_64_intdigest(name) % BUCKETS for name in found])
    return at, np.array(list(found.values()), np.float64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class CumulativeLink:
    """Shared weights and ordered thresholds for ``len(steps) + 1`` grades.

    ``steps`` holds the first threshold and the logarithms of the gaps to the
    next ones, so the thresholds stay ordered whatever is learned.
    """

    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def blank(cls, grades: int) -> CumulativeLink:
        return cls(np.zeros(BUCKETS), np.array([0.0] + [0.5] * (grades - 2)))

    @property
    def thresholds(self) -> np.ndarray:
        return np.cumsum(np.append(self.steps[:1], np.exp(self.steps[1:])))

    def tails(self, text: str | None) -> np.ndarray:
        """The chance of at least grade 1, 2 and so on."""
        at, values = features(text)
        return _sigmoid(self.weights[at] @ values - self.thresholds)

    def learn(self, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> None:
        """Minimise the negative log-likelihood of the grades by AdaGrad steps."""
        seen, seen_steps = np.full(BUCKETS, 1e-3), np.full(len(self.steps), 1e-3)
        for _ in range(passes):
            for at, values, grade in rows:
                below = np.concatenate([[0.0], _sigmoid(self.thresholds - self.weights[at] @ values), [1.0]])
                low, high = below[grade], below[grade + 1]
                chance = max(high - low, 1e-9)
                slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
                by_threshold = np.zeros(len(self.steps) + 2)
                by_threshold[grade] += slope_low
                by_threshold[grade + 1] -= slope_high
                later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
                by_step = later * np.append(1.0, np.exp(self.steps[1:]))
                seen_steps += by_step**2
                self.steps -= RATE * by_step / np.sqrt(seen_steps)
                by_weight = (slope_high - slope_low) * values
                np.add.at(seen, at, by_weight**2)
                np.subtract.at(self.weights, at, RATE * by_weight / np.sqrt(seen[at]))


def fit_quality(docs: DataFrame, ratings: DataFrame, grade: Column, grades: int, max_rows: int = TRAIN_ROWS) -> CumulativeLink:
    """A model for ``grades`` grades from rated documents.

    ``ratings`` holds ``doc_id`` and what ``grade`` reads, an integer from 0 to
    ``grades - 1``; other values are left out.  Without rated texts the model
    gives every text a chance of one half for grade 1 or more.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (*features(text), rating)
            for batch in batches
            for text, rating in zip(*(c.to_pylist() for c in batch.columns))
        ]
        model = CumulativeLink.blank(grades)
        model.learn(rows)
        yield record_batch(weights=pa.array([model.weights.tolist()]), steps=pa.array([model.steps.tolist()]))

    valid = F.when(grade.between(0, grades - 1), grade.cast("int"))
    rows = training_rows(docs, ratings, valid, max_rows)
    found = rows.mapInArrow(learn, "weights array<double>, steps array<double>").first()
    return CumulativeLink(np.array(found["weights"]), np.array(found["steps"])) if found else CumulativeLink.blank(grades)


def quality_grades(docs: DataFrame, model: CumulativeLink, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, expected_grade, tails)`` for every row of ``docs``; ``tails``
    holds the chances of at least grade 1, 2 and so on.

    NULL, empty and blank texts are graded by their length of 0; repeated rows
    give repeated results; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    graded = with_tails(texts, model)
    expected = F.aggregate("tails", F.lit(0.0), lambda total, x: total + x)
    return graded.select(F.col("id").alias(id_col), expected.alias("expected_grade"), "tails")


def with_tails(docs: DataFrame, model: CumulativeLink, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``tails`` of each text; a column of that name is replaced."""
    return docs.withColumn("tails", text_tails(F.col(text_col), model))


def text_tails(text: Column, model: CumulativeLink) -> Column:
    """The chances that a text has at least grade 1, 2 and so on."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def grade(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.tails(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return grade(text)
