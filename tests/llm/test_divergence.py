"""Divergences between sources against exact fractions worked out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retailspark.llm import divergence as D

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def _expected(rows, min_docs, top):
    langs: dict = {}
    for _, text, lang, source, _ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs, counts = langs.setdefault(lang or "", (Counter(), {}))
        docs.update(set(found))
        counts.setdefault(source or "", Counter()).update(found)
    out = []
    for lang, (docs, counts) in langs.items():
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {s: shares(c) for s, c in counts.items()}
        for s, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in by_source.items() if o != s]
            over = [(whole[t] - p[t], t) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(over, key=lambda x: (x[0], x[1].encode()))[:top])):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def _rows(n, seed=3):
    rng = random.Random(seed)
    # Made-up words, odd letters and a source without any.
    words = ["The", "the", "café", "ÉTÉ", "x9y", "\U0001f600", "￮", "don't", "a_b"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (i, " ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", "fr", None]), rng.choice("abc"), "t")
        for i in range(n)
    ]
    return rows + [(-1, None, "en", None, "t"), (-2, "123 456", "en", "digits", "t"), (-3, "rare", "de", "a", "t"), (-4, "", "de", "b", "t")]


@pytest.mark.parametrize("cells", [D.MAX_CELLS, 7])
def test_matches_exact_shares(spark, monkeypatch, cells):
    rows = _rows(200)
    monkeypatch.setattr(D, "MAX_CELLS", cells)
    got = D.source_divergences(spark.createDataFrame(rows, SCHEMA), min_docs=5, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, 5, 4)


def test_stripes_are_sent_on_in_parts():
    import pyarrow as pa

    batch = pa.record_batch([["en"] * 3, ["a"] * 3, ["b c", "c d", "c"]], names=["lang", "source", "text"])
    rows = [tuple(r.values()) for out in D._stripes(iter([batch])) for r in out.to_pylist()]
    assert sorted(rows) == [("en", "", "a", 3, 0), ("en", "b", "a", 1, 1), ("en", "c", "a", 3, 3), ("en", "d", "a", 1, 1)]


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    counts, totals = np.array([[10**15 - 7, 3, 10**15]]), np.array([3 * 10**15 + 1, 9 * 10**15, 10**15])
    assert D.shares(counts, totals).tolist() == [[1 + 10**9 * int(c) // int(t) for c, t in zip(counts[0], totals)]]


def test_no_documents(spark):
    assert D.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
