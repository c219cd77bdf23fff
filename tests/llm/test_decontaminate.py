"""Planted benchmark items, exact and paraphrased, are found; clean texts are not."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from retailspark.llm import decontaminate as D


def _slow_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=20), st.lists(st.integers(0, 5), max_size=30))
def test_common_subsequence(a, b):
    masks = {w: sum(1 << i for i, x in enumerate(a) if x == w) for w in a}
    assert D.common_subsequence(masks, len(a), b) == _slow_lcs(a, b)


def _prose(rng, n):
    common = ["the", "of", "and", "to", "in"]
    return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(20000)}" for _ in range(n)]


def test_finds_planted_items(spark):
    rng = random.Random(3)
    items = [_prose(rng, rng.randint(12, 60)) for _ in range(120)]
    docs, want = [], set()
    for i in range(400):
        words = _prose(rng, rng.choice([3, 40, 300, 900]))
        if i % 4 == 0:
            item = rng.randrange(len(items))
            planted = list(items[item])
            if i % 8 == 0:  # a paraphrase: some words changed, the answer kept
                for _ in range(len(planted) // 7):
                    planted[rng.randrange(len(planted) - 3)] = f"p{rng.randrange(99)}"
            at = rng.randrange(len(words))
            words[at:at] = planted
            want.add((i, item))
        docs.append((i, " ".join(words).upper() if i % 3 == 0 else "\n".join(words), i))
    docs += [(1000, None, 0), (1001, "", 0), (1002, " ", 0), (1003, " ".join(items[5]), 0), (1003, " ".join(items[5]), 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(900, None), (901, " ")], "item_id long, text string")
    found = D.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(1003, 5)}
    assert sum(r.doc_id == 1003 for r in found) == 2


def test_finds_short_items_and_paraphrases_of_a_large_benchmark(spark):
    rng = random.Random(8)
    items = [_prose(rng, rng.choice([12, 15, 20, 40])) for _ in range(2000)]
    docs, want = [], set()
    for i in range(600):
        planted = list(items[i])
        if i % 3:  # a paraphrase that keeps 60 to 70 percent of the words and the answer
            kept = -(-len(planted) * (6 + i % 2) // 10)
            for at in rng.sample(range(len(planted) - 3), len(planted) - kept):
                planted[at] = f"p{rng.randrange(9999)}"
        words = _prose(rng, 300)
        at = rng.randrange(len(words))
        docs.append((i, " ".join(words[:at] + planted + words[at:])))
        want.add((i, i))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in D.find_leaks(table, benchmark).collect()}
    assert want <= found
    # Short items of mostly common words can stand in a text by chance.
    assert len(found - want) <= 6


def test_latent_space_spans_the_largest_directions(spark):
    rng = random.Random(1)
    texts = [" ".join(f"t{rng.randrange(5) + 5 * (i % 4)}" for _ in range(20)) for i in range(60)]
    weights = np.ones(1 << D.BITS, np.float32)
    rows = [D._terms(D.codes(D.split_words(t))) for t in texts]
    used = np.unique(np.concatenate(rows))
    matrix = np.array([np.bincount(np.searchsorted(used, r), minlength=len(used)) for r in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    space = D.latent_space(spark.createDataFrame([(t,) for t in texts], "text string"), weights, used, rank=4)
    exact = np.linalg.svd(matrix)[2][:4].T
    assert np.linalg.norm(matrix @ space) > 0.999 * np.linalg.norm(matrix @ exact)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert D.find_leaks(docs, benchmark.limit(0)).collect() == []
    assert D.find_leaks(docs.limit(0), benchmark).collect() == []
    assert D.find_leaks(docs, benchmark).count() == 1
