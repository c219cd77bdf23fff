"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Equal vectors become one node with a count.  Spherical k-means spreads the
nodes over cells.  Of two linked nodes on either side of a border, one lies
within half a link's length of it; so each node is also copied, as a guest,
into every cell whose border is that close, and the search loses no link.  Cells
of any size are compared in blocks; only link counts and the edges of a spanning
forest leave a block, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.batches import by_tile, record_batch, sorted_runs, spanning_edges, with_tiles
from retailspark.operators.graph import connected_components
from retailspark.session import ensure_checkpoint_dir

CELL_NODES, MAX_CELLS, BLOCK_NODES = 1000, 1024, 1024
# The centres are fitted on about so many nodes; every node is assigned and compared.
FIT_NODES = 200_000


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of double precision from a column of arrays of one length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaling first keeps squares of very large or small components in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            unit = _unit(_matrix(batch.column(0)))
            starts = np.arange(len(unit) + 1, dtype=np.int32) * unit.shape[1]
            yield record_batch(unit=pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(unit.ravel())))


def fit_centres(nodes: DataFrame, n_nodes: int, n_compared: int, dims: int, seed: int = 7) -> np.ndarray:
    """Unit centres of spherical k-means over the ``n_nodes`` nodes of ``dims``
    components, as many as the largest label, of ``n_compared`` nodes, needs."""
    same = nodes.where(F.size("vector") == dims)
    sample = same.sample(min(1.0, FIT_NODES / n_nodes), seed) if n_nodes > FIT_NODES else same
    cells = int(min(MAX_CELLS, max(1, n_compared // CELL_NODES)))
    if cells == 1:
        return np.zeros((1, dims))
    units = sample.select("vector").mapInArrow(_units, "unit array<double>")
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=seed).fit(
        units.select(array_to_vector("unit").alias("features"))
    )
    return _unit(np.array(model.clusterCenters()))


def _assigner(centres: np.ndarray, min_cosine: float):
    # Unit vectors with a cosine of at least min_cosine are at most this far apart.
    reach = np.sqrt(2 - 2 * min_cosine)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pc.equal(pc.list_value_length(batch.column(1)), centres.shape[1])
            for part, in_space in ((batch.filter(indexed), True), (batch.filter(pc.invert(indexed)), False)):
                if not part.num_rows:
                    continue
                # Vectors of another length are compared among themselves, in cell 0.
                home, near = np.zeros(part.num_rows, np.int64), np.ones((part.num_rows, 1), bool)
                if in_space:
                    scores = _unit(_matrix(part.column(1))) @ centres.T
                    home = scores.argmax(axis=1)
                    lead = scores.max(axis=1, keepdims=True) - scores
                    near = lead <= reach / 2 * apart[home] + 1e-9
                row, cell = np.nonzero(near)
                cells = pa.ListArray.from_arrays(
                    pa.array(np.append(0, near.sum(axis=1).cumsum()), pa.int32()), pa.array(cell, pa.int32())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.take(pa.array(row)).columns,
                        pa.array(cell, pa.int32()),
                        pa.array(home[row], pa.int32()),
                        cells.take(pa.array(row)),
                    ],
                    names=[*part.schema.names, "cell", "home", "cells"],
                )

    return assign


def _met_before(tile: pa.Table, cell: int, home: np.ndarray) -> np.ndarray:
    """Which pairs of a guest and a resident of ``cell`` also meet in the
    guest's home, if that has a smaller number."""
    cells = tile.column("cells").combine_chunks()
    present = np.zeros((len(home), max(int(home.max()), cell) + 1), bool)
    row, at = np.repeat(np.arange(len(home)), pc.list_value_length(cells)), cells.flatten().to_numpy()
    present[row[at < cell], at[at < cell]] = True
    met = present[:, home] & (home == cell)[:, None]
    return met | met.T


def _comparer(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, tile_a, tile_b), tile in sorted_runs(batches, 3):
            nodes, own, home, copies = (tile.column(c).to_numpy() for c in ("node", "own", "home", "copies"))
            cell = tile.column("cell")[0].as_py()
            unit = _unit(_matrix(tile.column("vector")))
            linked = unit @ unit.T >= min_cosine
            np.fill_diagonal(linked, False)
            if tile_a != tile_b:
                # Members of one block meet in the tile of that block alone.
                linked &= own[:, None] != own[None, :]
            resident = home == cell
            linked &= resident[:, None] | resident[None, :]
            if not linked.any():
                continue
            linked &= ~_met_before(tile, cell, home)
            links = linked @ copies
            found = np.flatnonzero(links)
            a, b = spanning_edges(linked)
            yield record_batch(
                node=pa.array(np.concatenate([nodes[found], nodes[a]])),
                links=pa.array(np.concatenate([links[found], np.zeros(len(a), np.int64)])),
                other=pa.array([None] * len(found) + nodes[b].tolist(), pa.int64()),
            )

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked when their labels are equal and not NULL, they have
    as many components, and their cosine is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach and ``kept`` marks the row that carries it.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing and are kept.  Repeated rows are vectors of their own.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    usable = (
        F.col(label_col).isNotNull()
        & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(usable, F.xxhash64(F.col(label_col), F.size(vector), vector)).alias("node"),
        F.xxhash64(F.col(label_col), F.size(vector)).alias("label"),
        vector.alias("vector"),
    )
    nodes = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count("node").alias("copies"), F.min("id").alias("least_id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    sizes = nodes.groupBy(F.size("vector").alias("dims"), "label").count().groupBy("dims")
    sizes = sizes.agg(F.sum("count").alias("nodes"), F.max("count").alias("compared")).orderBy(F.desc("nodes"), "dims").first()
    dims, n_nodes, n_compared = sizes or (1, 0, 0)
    centres = fit_centres(nodes, n_nodes, n_compared, dims)

    element = vectors.schema[vector_col].dataType.elementType.simpleString()
    placed = nodes.select("node", "vector", "label", "copies").mapInArrow(
        _assigner(centres, min_cosine),
        f"node long, vector array<{element}>, label long, copies long, cell int, home int, cells array<int>",
    )
    placed = placed.withColumn("part", F.xxhash64("label", "cell"))
    load = placed.groupBy("part").agg(F.ceil(F.count("node") / F.lit(BLOCK_NODES)).alias("blocks"))
    tiles = with_tiles(placed.join(load, "part"), "node", F.col("blocks")).select(
        "part", "tile_a", "tile_b", "own", "node", "cell", "home", "cells", "copies", "vector"
    )
    found = by_tile(tiles, "part").mapInArrow(_comparer(min_cosine), "node long, links long, other long").checkpoint()
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))

    counted = nodes.select("node", "copies", "least_id").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labelled = counted.join(groups, "node", "left").select(
        "node",
        "least_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = labelled.join(least, "component").select("node", "n_links", "component_id")
    return (
        rows.select("id", "node")
        .join(ids, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
