"""The corpus pipeline over rows made up here: every stage's decisions take effect."""

import os
import random

import pytest

import corpus_pipeline
from retailspark.llm.near_duplicates import keep_one_per_group


def _prose(rng, n):
    return " ".join("".join(rng.choice(["ta", "re", "lo", "mi"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


def test_stages_and_run(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(7)
    clean = {i: _prose(rng, 60) for i in range(80)}
    junk = {100 + i: " ".join(w + "!!" for w in _prose(rng, 5).upper().split() * 12) for i in range(40)}
    item = _prose(rng, 25)
    others = {200: clean[3] + " more", 201: clean[4].upper(), 202: _prose(rng, 50) + " " + item, 203: _prose(rng, 50) + " password=abcdef123456"}
    rows = [(i, t, "en", "s", len(t)) for i, t in (clean | junk | others).items()] + [(5, clean[5], "en", "s", 1), (None, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*clean, *junk] if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, scratch).collect()}
    assert texts[203].endswith(" [SECRET]") and texts[1] == clean[1]

    found = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect() if r.doc_id is not None]
    assert sorted(found) == [*clean, 203]


def test_repeated_ids_with_other_texts_stay(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "other words stand here now"), (2, "other words stand here now"), (None, "x y"), (None, None)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_stages_return_columns_of_any_name_as_they_were(spark, scratch):
    names = ["_row", "_Row_", "_key", "_id", "_other", "id", "node", "tails", "text_key", "item_id"]
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "nobody asked that")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(i, f"some words of document {i} stand here", 35, *(f"{n} {i}" for n in names)) for i in range(3)]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        assert set(map(tuple, out.collect())) <= set(rows)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, scratch).collect() == []
