"""Near-duplicate documents by SuperMinHash signatures.

Each document becomes its set of distinct word shingles; equal sets are one
node from there on, so exact copies cost nothing further.  A SuperMinHash
signature (Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard
Similarity Estimation", 2017) gives every element a random permutation of the
slots with increasing ranks, and stops as soon as no later rank can lower a
slot.  Signatures are cut into bands; nodes that share a band are candidates.
Candidates are compared on their full sets, in blocks, and the confirmed links
are followed to connected components.

With 40 bands of 6 slots, a pair at similarity 0.8 shares no band with a
probability of about 5 in a million; the confirmation is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import by_tile, record_batch, sorted_runs, spanning_edges, with_tiles
from retailspark.llm.keys import row_key, with_row_key
from retailspark.llm.words import draw, mix, shingles
from retailspark.operators.graph import connected_components
from retailspark.session import ensure_checkpoint_dir

BANDS, BAND_SLOTS = 40, 6
# A task compares at most two blocks of about so many shingles or members.
BLOCK_SHINGLES, BLOCK_MEMBERS = 1 << 19, 1024
_RANK_BITS = np.uint64(52)
_TOGETHER = 1 << 16


def signatures(sets: list[np.ndarray], slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets of 64-bit elements, one row
    each.  A slot holds rank and random fraction of its least element."""
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    flat = best.reshape(-1)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for rank in range(slots):
        # Ranks from here on cannot lower any slot of a set whose slots are all below.
        active = (best.max(axis=1) >> _RANK_BITS >= rank)[owner]
        if not active.any():
            break
        if not active.all():
            elements, owner = elements[active], owner[active]
            order = order[active] if order is not None else None
        random = draw(elements, rank)
        pick = rank + (random % np.uint64(slots - rank)).astype(np.int64)
        rows = np.arange(len(elements))
        if rank == 0:
            target, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
                order[rows, first[active]] = 0
            target = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        value = (np.uint64(rank) << _RANK_BITS) | (random >> np.uint64(64) - _RANK_BITS)
        np.minimum.at(flat, owner * slots + target, value)
    return best


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band and row of ``signatures``."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def _groups_of(sizes: list[int]) -> Iterator[slice]:
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= _TOGETHER:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))


def signatures_in_parts(sets: list[np.ndarray], slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """``signatures`` in bounded memory: a slot's least element over a set is the
    least over the parts of the set."""
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    parts = [(i, s[at : at + _TOGETHER]) for i, s in enumerate(sets) for at in range(0, len(s), _TOGETHER)]
    for group in _groups_of([len(part) for _, part in parts]):
        owners, some = zip(*parts[group])
        for i, row in zip(owners, signatures(list(some), slots)):
            np.minimum(best[i], row, out=best[i])
    return best


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            nodes, keys = [None] * len(sets), [None] * len(sets)
            bands = band_keys(signatures_in_parts([sets[i] for i in full])).view(np.int64)
            for i, row in zip(full, bands):
                keys[i] = row
                nodes[i] = xxhash.xxh3_64_intdigest(sets[i].tobytes()) - (1 << 63)
            yield record_batch(
                id=batch.column(0),
                text_key=batch.column(2),
                n_shingles=pa.array([len(s) for s in sets], pa.int64()),
                node=pa.array(nodes, pa.int64()),
                bands=pa.array(keys, pa.list_(pa.int64())),
            )

    return sketch


def _set_maker(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sets, pa.binary())], names=[*batch.schema.names[1:], "shingles"]
            )

    return make


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted distinct sets."""
    n = len(sets)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n, dtype=np.int32), [len(s) for s in sets])
    shared = counts[column] > 1
    position = np.cumsum(counts > 1) - 1
    row, column = row[shared], position[column[shared]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    # Whole numbers below 2^24 are exact in single precision.
    out = np.zeros((n, n), np.float32)
    width = 1024
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        held[row[part], column[part] - start] = 1
        out += held @ held.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs have 100 x intersection >= ``percent`` x union."""
    both = shared_counts(sets)
    sizes = np.array([len(s) for s in sets])
    linked = np.zeros(both.shape, bool)
    for i, row in enumerate(both):
        shared = row.astype(np.int64)
        linked[i] = 100 * shared >= percent * (sizes[i] + sizes - shared)
    np.fill_diagonal(linked, False)
    return linked


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in sorted_runs(batches, 3):
            members = dict(zip(tile.column("node").to_pylist(), tile.column("shingles").to_pylist()))
            if len(members) < 2:
                continue
            nodes = np.array(list(members), np.int64)
            a, b = spanning_edges(linked_sets([np.frombuffer(s, np.uint64) for s in members.values()], percent))
            if len(a):
                yield record_batch(a=pa.array(nodes[a]), b=pa.array(nodes[b]))

    return compare


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept, text_key)`` for every row of
    ``docs``; ``text_key`` is the MD5 of the text.

    Documents are linked when 100 x intersection >= ``percent`` x union of
    their ``words``-word shingle sets; ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row that carries it.  A text with fewer
    words is one shingle.  NULL, empty and blank texts have no shingles, link
    with nothing and are kept.  Repeated rows are copies of each other and get
    equal results.  Rows with a NULL id take part; a group of only such rows
    has a NULL ``component_id`` and keeps them all.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.md5(F.col(text_col)).alias("text_key")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = texts.mapInArrow(
        _sketcher(words), f"id {id_type}, text_key string, n_shingles long, node long, bands array<long>"
    ).checkpoint()
    nodes = (
        sketched.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("id").alias("least_id"),
            F.min(F.struct("id", "text_key")).alias("row"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        )
        .checkpoint()
    )

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z")
    candidates = banded.join(shared, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    parts = connected_components(candidates).withColumnRenamed("component", "part")

    members = parts.join(nodes.select("node", "row", "n_shingles"), "node")
    load = members.groupBy("part").agg(
        F.ceil(
            F.greatest(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES), F.count("node") / F.lit(BLOCK_MEMBERS))
        ).alias("blocks")
    )
    wanted = members.join(load, "part").select(
        F.col("row.id").alias("row_id"), F.col("row.text_key").alias("row_key"), "part", "node", "blocks"
    )
    found = texts.join(wanted, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("text_key") == F.col("row_key")))
    sets = found.select("text", "part", "node", "blocks").mapInArrow(
        _set_maker(words), "part long, node long, blocks long, shingles binary"
    )
    tiles = with_tiles(sets, "node", F.col("blocks")).select("part", "tile_a", "tile_b", "node", "shingles")
    links = by_tile(tiles, "part").mapInArrow(_comparer(percent), "a long, b long")
    groups = connected_components(links)

    labelled = nodes.join(groups, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = labelled.join(least, "component").select("node", "component_id")
    return (
        sketched.select("id", "n_shingles", "node", "text_key")
        .join(ids, "node", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
            "text_key",
        )
        .select(
            id_col,
            "n_shingles",
            "component_id",
            F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"),
            "text_key",
        )
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group of ``near_duplicate_groups``
    the row with the smallest ``doc_id`` stays, and of repeated rows one.

    Rows without words stay.  In a group where every id is NULL, all different
    texts stay.
    """
    keyed, key = with_row_key(docs)
    groups = near_duplicate_groups(docs, words, percent)
    dropped = groups.where(~F.col("kept")).select(row_key("doc_id", "text_key").alias(key))
    # One key for both steps, so that whole documents are shuffled once.
    return keyed.join(dropped, key, "left_anti").dropDuplicates([key]).select(docs.columns)
