"""Quality and toxicity models on held-out texts; all texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.llm import quality as Q
from retailspark.llm import toxicity as T

ODD = [None, "", " \n", "x" * 100_000, "!" * 50, "\x00"]


def _word(rng):
    return "".join(rng.choice(["ta", "re", "lo", "mi", "nu", "so", "ke"]) for _ in range(rng.randint(1, 4)))


def _prose(rng, n):
    return " ".join(_word(rng) for _ in range(n))


def _documents(rng, n):
    """Texts of three grades: 0 loops and shouts, 1 has many signs, 2 is prose."""
    for i in range(n):
        grade = i % 3
        text = _prose(rng, rng.randint(30, 200))
        if grade == 0:
            text = " ".join(w for w in text.upper().split()[:9] for _ in range(12))
        elif grade == 1:
            text = " ".join(w + rng.choice(["", "", " |", "%%"]) for w in text.split())
        yield i, text, grade


@pytest.fixture(scope="module")
def graded(spark):
    rows = list(_documents(random.Random(1), 900))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, tails string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 600] + [(3, None), (None, 1), (5, 99)], "doc_id long, grade int")
    return rows, docs, ratings


def test_grades_held_out_texts(graded):
    rows, docs, ratings = graded
    model = Q.fit_quality(docs, ratings, F.col("grade"), grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in Q.quality_grades(docs, model).collect()}
    held = [(found[i], g) for i, _, g in rows if i >= 600]
    assert np.mean([round(r.expected_grade) == g for r, g in held]) > 0.9
    assert all(r.tails[0] >= r.tails[1] for r, _ in held)


def test_gradient_is_that_of_the_likelihood():
    rng = np.random.default_rng(0)
    rows = [(np.array([0, 1]), rng.normal(size=2), int(rng.integers(3))) for _ in range(300)]

    def loss(model):
        total = 0.0
        for at, values, grade in rows:
            below = np.concatenate([[0], Q._sigmoid(model.thresholds - model.weights[at] @ values), [1]])
            total -= np.log(below[grade + 1] - below[grade])
        return total

    model = Q.CumulativeLink.blank(3)
    before = loss(model)
    model.learn(rows, passes=60)
    best = loss(model)
    assert best < before
    for i in range(2):
        for shift in (-0.3, 0.3):
            weights, steps = model.weights.copy(), model.steps.copy()
            weights[i] += shift
            steps[i] += shift
            assert loss(Q.CumulativeLink(weights, model.steps)) > best
            assert loss(Q.CumulativeLink(model.weights, steps)) > best


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1600):
        words = _prose(rng, rng.randint(5, 120)).split()
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["vile", "rotten", "grimmest"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1200] + [(None, 1), (4, None)], "doc_id long, toxic int")
    weights = T.fit_toxicity(docs, labels)
    assert 0 < (weights != 0).sum() < 5000
    found = {r.doc_id: r.score for r in T.toxicity_scores(docs, weights).collect()}
    right = [(found[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 1200]
    assert np.mean(right) > 0.97


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)) * 2, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = T.toxicity_scores(docs, T.fit_toxicity(docs, none)).collect()
    assert len(scores) == 2 * len(ODD) and {r.score for r in scores} == {0.5}
    model = Q.fit_quality(docs, none, F.col("toxic"), grades=3)
    assert {r.tails[0] for r in Q.quality_grades(docs, model).collect()} == {0.5}
    assert Q.quality_grades(docs.limit(0), model).collect() == []
    assert T.toxicity_scores(docs.limit(0), np.zeros(T._ALWAYS + 1)).collect() == []
