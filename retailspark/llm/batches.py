"""Helpers for jobs that exchange Arrow record batches with Python workers,
and for comparing the members of groups of any size in blocks.

A group that is too large for one task is cut into blocks by a hash of the
member; each pair of blocks is a tile, and every two members meet in exactly
one tile or, if they share a block, in each tile of it.  Tasks hold one tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Complete groups from batches sorted by their first ``keys`` columns."""
    current, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(i).to_pylist() for i in range(keys))))
        start = 0
        for i, key in enumerate(rows):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield current, pa.Table.from_batches(held)
                current, held, start = key, [], i
        held.append(batch.slice(start))
    if held:
        yield current, pa.Table.from_batches(held)


def with_tiles(members: DataFrame, member: str, blocks: Column) -> DataFrame:
    """One row per member and tile of its group: ``tile_a <= tile_b`` name the
    tile's blocks and ``own`` the member's.  ``blocks`` is the number of blocks
    of the member's group."""
    placed = members.withColumn("_n", F.greatest(blocks.cast("int"), F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    return (
        placed.withColumn("_other", other)
        .withColumn("tile_a", F.least("own", "_other"))
        .withColumn("tile_b", F.greatest("own", "_other"))
        .drop("_n", "_other")
    )


def by_tile(tiles: DataFrame, group: str) -> DataFrame:
    """Rows of a tile together and in sequence, tiles spread over all tasks."""
    keys = [group, "tile_a", "tile_b"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys)


def spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(root, member)`` that join what a symmetric link matrix joins:
    fewer than there are members, however many links the matrix has."""
    roots, members = [], []
    open_ = linked.any(axis=1)
    for root in range(len(linked)):
        if not open_[root]:
            continue
        open_[root] = False
        frontier = np.array([root])
        while len(frontier):
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & open_)
            open_[frontier] = False
            members.append(frontier)
            roots.append(np.full(len(frontier), root))
    return (np.concatenate(roots), np.concatenate(members)) if roots else (np.empty(0, int), np.empty(0, int))
