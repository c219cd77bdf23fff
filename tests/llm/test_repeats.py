"""Repeat removal against a dictionary of all windows, and suffix arrays against sorting."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from retailspark.llm import repeats as R
from retailspark.llm.suffixes import shares_prefix, suffix_array


@given(st.text("ab\x00z", max_size=60), st.integers(1, 9))
def test_suffix_array(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data, depth)
    raw = text.encode()
    cut = [raw[i : i + depth].ljust(depth, b"\0") for i in order]
    assert sorted(order.tolist()) == list(range(len(raw))) and cut == sorted(cut)
    counts = Counter(cut)
    assert shares_prefix(data, order, depth).tolist() == [counts[c] > 1 for c in cut]


def _brute_force(rows):
    n = R.LENGTH
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts with shared passages just below, at and above the limit.
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcde éß") for _ in range(n))
    shared = [prose(n) for n in (360, 380, 395, 400, 401, 460, 900, 2500)]
    texts = [None, "", "short", "x" * 399, "x" * 401, "x" * 1500, "ab" * 700, prose(500)]
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(60)
            parts += [prose(rng.randrange(500)), rng.choice([passage, passage[cut:], passage[:-cut or None]])]
        texts.append("".join(parts))
    texts += texts[20:24] + [texts[30][:700] + "!" + texts[30][700:]]
    return list(enumerate(texts))


@pytest.mark.parametrize("limit", [200, 4])
def test_matches_brute_force(spark, rows, monkeypatch, limit):
    monkeypatch.setattr(R, "SORTED_PIECES", limit)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    found = R.remove_repeats(docs).drop("kept")
    assert sorted(map(tuple, found.collect())) == _brute_force(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert R.remove_repeats(docs).collect() == []
    docs = spark.createDataFrame([(None, "é" * 300)] * 2 + [(None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in R.remove_repeats(docs).collect()) == [(0, 0), (600, 600), (600, 600)]
