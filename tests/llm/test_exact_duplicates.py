"""Groups of equal texts against a dictionary of the texts themselves."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from retailspark.llm.exact_duplicates import content_hash, duplicate_groups

# Made-up documents: copies, white space, nulls and a very long text.
ROWS = [
    (9, "one  two", "a"),
    (3, "one\n\ttwo", "b"),
    (5, "one two ", "c"),
    (7, None, "d"),
    (2, "", "e"),
    (8, " \r\n", "f"),
    (4, "x " * 300_000, "g"),
    (1, "x  " * 300_000, "h"),
    (6, "one two", None),
    (None, "one two", "i"),
    (11, "alone", "j"),
    (11, "alone", "j"),
]


def _expected(rows):
    groups: dict = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, first, len(ids), i == first, digest) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("hashed", [content_hash, lambda text: F.length(text) % 2])
def test_groups_hold_equal_texts(spark, hashed):
    # With the second hash nearly all texts collide.
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, hash string")
    got = duplicate_groups(docs, hashed=hashed)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(ROWS)


def test_no_documents(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
