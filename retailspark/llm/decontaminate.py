"""Benchmark items that leaked into documents, exact or paraphrased.

Candidates come from latent semantic retrieval.  Words are weighted by their
inverse document frequency over all documents.  A randomised SVD (Halko et al.,
"Finding structure with randomness", 2011) of the benchmark's passages, whose
matrix products run as Spark tasks, gives the latent spaces.  Each space has as
many dimensions as items, so it keeps every item whole however large the
benchmark is, and stretches of every document are compared with the items in it.
A candidate counts as a leak if most of the item's words stand in the document
in the item's order, within about twice its length, with a lower share being
enough when the item's answer, its last words, is there as it was.  The words
must also carry part of the item's weight, so that common words alone are no leak.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.batches import record_batch
from retailspark.llm.keys import with_row_key
from retailspark.llm.words import codes, runs_of, split_words

BITS = 18
# Stretches of a document start at every step.
STEP = 16
_AT_ONCE = 1024 * STEP
EXTRA, ROUNDS = 8, 2
# The share of an item's squared word weights that must be there, without and with its answer.
MIN_REACH, MIN_REACH_WITH_ANSWER = 0.4, 0.2
MIN_SHARE, MIN_SHARE_WITH_ANSWER, ANSWER_WORDS = 0.8, 0.6, 3
# Items are searched for in groups of at most so many; each group reads the documents once.
GROUP_ITEMS = 10_000
# A latent space holds items of about so many words together, an item counting as LEAST_WORDS at least.
SPACE_WORDS, LEAST_WORDS = 1 << 15, 1 << 7


def _terms(word_codes: np.ndarray) -> np.ndarray:
    return (word_codes >> np.uint64(64 - BITS)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = np.zeros((1 << BITS) + 1, np.int64), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts[np.unique(_terms(codes(split_words(text))))] += 1
            docs += 1
    counts[-1] = docs
    used = np.flatnonzero(counts)
    yield record_batch(term=pa.array(used), docs=pa.array(counts[used]))


def inverse_document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The weight of each hashed term over all documents."""
    counted = docs.select(text_col).mapInArrow(_document_counts, "term long, docs long")
    found = counted.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()  # at most 2**BITS + 1 rows
    counts = np.zeros((1 << BITS) + 1)
    counts[found.column("term").to_numpy()] = found.column("docs").to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(0.01)


def latent_space(passages: DataFrame, weights: np.ndarray, used: np.ndarray, rank: int) -> np.ndarray:
    """Right singular vectors of the TF-IDF matrix of ``passages``, whose first
    column is a text: one row per term of ``used``, one column per dimension."""
    context = passages.sparkSession.sparkContext
    together = passages.coalesce(1)  # a space has few passages, and each task returns a whole matrix

    def times(basis: np.ndarray) -> np.ndarray:
        """A'A times the basis; a task sums over its passages."""
        sent = context.broadcast((used, weights[used], basis))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, weight, by_term = sent.value
            total = np.zeros_like(by_term)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    at, counts = np.unique(_terms(codes(split_words(text))), return_counts=True)
                    at = np.searchsorted(terms, at)
                    row = counts * weight[at]
                    row /= np.linalg.norm(row) or 1
                    total[at] += np.outer(row, row @ by_term[at])
            yield record_batch(total=pa.array([total.tobytes()], pa.binary()))

        parts = together.mapInArrow(multiply, "total binary").toLocalIterator()
        return sum(np.frombuffer(p["total"], np.float64).reshape(basis.shape) for p in parts)

    columns = min(rank + EXTRA, len(used))
    basis = np.random.default_rng(1).normal(size=(len(used), columns))
    for _ in range(ROUNDS):
        basis = np.linalg.qr(times(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ times(basis))
    return basis @ turn[:, ::-1][:, : min(rank, int((values > 1e-9).sum()))]


def common_subsequence(masks: dict[int, int], length: int, region: list[int]) -> int:
    """Length of the longest common subsequence of an item and a region; bit i
    of ``masks[word]`` says that the item's word i is that word."""
    row = full = (1 << length) - 1
    for word in region:
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


@dataclass
class Item:
    key: object
    words: list[int]
    masks: dict[int, int]

    @classmethod
    def of(cls, key: object, text: str) -> Item:
        words, masks = codes(split_words(text)).tolist(), {}
        for i, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << i
        return cls(key, words, masks)

    def share_in(self, region: list[int]) -> float:
        """The share of the item found in order, or 0 if it is no leak."""
        share = common_subsequence(self.masks, len(self.words), region) / len(self.words)
        if share >= MIN_SHARE or share < MIN_SHARE_WITH_ANSWER:
            return share if share >= MIN_SHARE else 0.0
        answer = self.words[-ANSWER_WORDS:]
        there = any(region[i : i + len(answer)] == answer for i in range(len(region)))
        return share if there else 0.0


class Space:
    """Items in a latent space that keeps each of them whole."""

    def __init__(self, first: int, items: list[Item], weights: np.ndarray, used: np.ndarray, space: np.ndarray):
        self.first = first
        self.slot = np.full(1 << BITS, len(used), np.int32)
        self.slot[used] = np.arange(len(used))
        self.loads = np.vstack([space * weights[used, None], np.zeros(space.shape[1])]).astype(np.float32)
        terms = [_terms(np.array(i.words, np.uint64)) for i in items]
        self.latent = np.array([self.loads[self.slot[t]].sum(axis=0) for t in terms])
        self.squares = np.array([(weights[t].astype(float) ** 2).sum() for t in terms])
        # Any part of a text of twice an item's length lies in one stretch of so many steps.
        self.steps = np.array([-(-2 * len(t) // STEP) + 1 for t in terms])

    def candidates(self, terms: np.ndarray, answered: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(item number, first word, end, cosine)`` of the stretches of a text
        that may hold an item; ``answered`` are the items whose answer is there."""
        slots = self.slot[terms]
        parts = []
        for at in range(0, len(slots), _AT_ONCE):
            loads = self.loads[slots[at : at + _AT_ONCE]]
            parts.append(np.add.reduceat(loads, np.arange(0, len(loads), STEP)))
        latent = np.concatenate(parts)
        # Rounding must not hide an item that is just there.
        least = np.where(answered, MIN_REACH_WITH_ANSWER, MIN_REACH) * self.squares * 0.999 - 1e-6
        reach = latent @ self.latent.T
        # Reaches are never negative, so only items that the whole text reaches can be in a stretch.
        near = np.flatnonzero(reach.sum(axis=0) >= least)
        for steps in np.unique(self.steps[near]):
            own = near[self.steps[near] == steps]
            sums = np.cumsum(reach[:, own], axis=0, dtype=float)
            count = min(steps, len(sums))
            sums = np.vstack([sums[count - 1 : count], sums[count:] - sums[:-count]])
            for start, n in zip(*np.nonzero(sums >= least[own])):
                item, whole = own[n], latent[start : start + count].sum(axis=0)
                lengths = np.linalg.norm(whole) * np.linalg.norm(self.latent[item])
                yield self.first + int(item), start * STEP, (start + count) * STEP, float(sums[start, n] / max(lengths, 1e-12))


class Search:
    """What tasks need to look for a group of items in a text."""

    def __init__(self, items: list[Item], spaces: list[Space]):
        self.items, self.spaces = items, spaces
        answers = [runs_of(np.array(i.words[-ANSWER_WORDS:], np.uint64), min(ANSWER_WORDS, len(i.words)))[0] for i in items]
        self.answers, self.answer_of = np.unique(np.array(answers, np.uint64), return_inverse=True)

    def leaks(self, text: str | None) -> dict[int, tuple[float, float]]:
        """``{item number: (cosine, share)}`` for the items found in a text."""
        words = codes(split_words(text))
        if not len(words):
            return {}
        answered = np.isin(self.answers, runs_of(words, ANSWER_WORDS))[self.answer_of]
        terms = _terms(words)
        found: dict[int, tuple[float, float]] = {}
        for space in self.spaces:
            there = answered[space.first : space.first + len(space.latent)]
            for item, start, end, cosine in space.candidates(terms, there):
                share = self.items[item].share_in(words[start:end].tolist())
                if share:
                    best = max((share, cosine), found.get(item, (0.0, 0.0))[::-1])
                    found[item] = best[::-1]
        return found


def _search(spark: SparkSession, questions: list[Row], weights: np.ndarray) -> Search:
    """The search for all items of ``questions``."""
    rows = sorted(((Item.of(r["item_id"], r["text"]), r["text"]) for r in questions), key=lambda r: len(r[0].words))
    items = [item for item, _ in rows]
    number = np.cumsum([max(LEAST_WORDS, len(i.words)) for i in items]) // SPACE_WORDS
    spaces = []
    for own in np.split(np.arange(len(items)), np.flatnonzero(np.diff(number)) + 1):
        members = [items[i] for i in own]
        used = np.unique(_terms(np.array([w for i in members for w in i.words], np.uint64)))
        texts = spark.createDataFrame([(rows[i][1],) for i in own], "text string")
        spaces.append(Space(int(own[0]), members, weights, used, latent_space(texts, weights, used, len(own))))
    return Search(items, spaces)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, item_id, cosine, share)``: one row per row of ``docs`` and
    benchmark item that it holds; ``share`` is how much of the item is there.

    ``benchmark`` has ``item_id`` and ``text``.  NULL, empty and blank texts on
    either side match nothing.  Repeated documents and repeated items give
    repeated rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = (s.simpleString() for s in (texts.schema["id"].dataType, benchmark.schema["item_id"].dataType))
    schema = f"id {id_type}, item_id {item_type}, cosine double, share double"
    questions = benchmark.select("text", "item_id").where(F.col("text").rlike(r"[^\x09-\x0D\x20]"))
    groups = -(-questions.count() // GROUP_ITEMS)
    weights = inverse_document_frequencies(texts) if groups else None
    result = docs.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        # Each group has about GROUP_ITEMS items, so what is sent to the tasks is bounded.
        own = questions.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(groups)) == group).collect()
        if not own:
            continue
        search = _search(docs.sparkSession, own, weights)
        result = result.unionByName(texts.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(search)), schema))
    return result.withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    keyed, key = with_row_key(docs)
    leaked = find_leaks(keyed, benchmark, id_col=key).select(key).distinct()
    return keyed.join(leaked, key, "left_anti").select(docs.columns)


def _finder(sent):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = sent.value
        item_type = pa.array([i.key for i in search.items]).type
        for batch in batches:
            rows = [(i, n, *s) for i, t in enumerate(batch.column(1).to_pylist()) for n, s in search.leaks(t).items()]
            at, items, cosines, shares = zip(*rows) if rows else ((), (), (), ())
            yield record_batch(
                id=batch.column(0).take(pa.array(at, pa.int64())),
                item_id=pa.array([search.items[n].key for n in items], item_type),
                cosine=pa.array(cosines, pa.float64()),
                share=pa.array(shares, pa.float64()),
            )

    return find
