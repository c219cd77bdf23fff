"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from retailspark.llm import near_duplicates as N


def _sets(texts, words):
    out = []
    for text in texts:
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        out.append({tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if found else set())
    return out


def _brute_force(rows, words, percent):
    sets = _sets([t for _, t in rows], words)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc), doc)
    return sorted((doc, len(s), least[g], doc == least[g]) for (doc, _), s, g in zip(rows, sets, group))


def _edited_copies(rng, base, n, edits):
    out = []
    for _ in range(n):
        words = base.split()
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up words; chains of edited copies, exact copies, and odd texts.
    rng = random.Random(5)
    texts = ["", None, " \n\t", "One", "one", "one two", "ONE  two\n", "éa b c d", "Éa b c d", "x " * 5000]
    for _ in range(12):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 120, 400])))
        texts += _edited_copies(rng, base, 12, 4) + [base.upper(), base]
    return [(i * 3 + 1, t) for i, t in enumerate(rng.sample(texts, len(texts)))]


@pytest.mark.parametrize(("words", "percent"), [(4, 80), (5, 80)])
def test_matches_brute_force(spark, rows, words, percent):
    docs = spark.createDataFrame([(d, t, "u", 1) for d, t in rows], "doc_id long, text string, node string, component long")
    found = N.near_duplicate_groups(docs, words, percent).drop("text_key")
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, words, percent)


def test_small_blocks_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_MEMBERS", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, N.near_duplicate_groups(docs, 4).drop("text_key").collect())) == _brute_force(rows, 4, 80)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicate_groups(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, N.near_duplicate_groups(odd).drop("text_key").collect()), key=str)
    assert found == sorted([(None, 1, 4, False)] * 2 + [(4, 1, 4, True)] * 2 + [(None, 0, None, True)], key=str)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[500:2500]
    one, two = N.signatures([a, b], 240)
    assert abs((one == two).mean() - 1500 / 2500) < 0.1
    few = N.signatures([pool[:1], pool[:1], pool[1:2]], 240)
    assert (few[0] == few[1]).all() and (few < np.iinfo(np.uint64).max).all()


def test_signature_of_a_long_set_is_the_least_of_its_parts(monkeypatch):
    pool = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    sets = [pool[:10], pool[10:11], pool[11:4000], pool[4000:]]
    whole = N.signatures(sets)
    monkeypatch.setattr(N, "_TOGETHER", 100)
    assert (N.signatures_in_parts(sets) == whole).all()
