"""Balanced shards: equal bytes, order and gapless slots."""

import random
import zlib
from collections import defaultdict

from retailspark.llm.shards import balanced_shards


def test_contiguous_balanced_and_gapless(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(2000), "é" * rng.randrange(300), 5) for _ in range(3000)] + [(7, "same", 1)] * 1500
    rows += [(None, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = balanced_shards(docs, 9).collect()
    want = sorted((d if d is not None else -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in found) == want
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    target = sum(r.size for r in found) / 9
    assert sorted(by_shard) == list(range(9))
    last = -1
    for shard in range(9):
        inside = sorted(by_shard[shard], key=lambda r: r.slot)
        assert [r.slot for r in inside] == list(range(len(inside)))
        assert abs(sum(r.size for r in inside) - target) <= 616
        ids = [r.doc_id if r.doc_id is not None else -1 for r in inside]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]


def test_empty_table_and_one_huge_text(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(1, "x" * 10**6), (2, "a"), (3, "b")], "doc_id long, text string")
    shards = {r.doc_id: r.shard for r in balanced_shards(docs, 4).collect()}
    assert shards[1] == 1 and shards[2] == shards[3] == 3
