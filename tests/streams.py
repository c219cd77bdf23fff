"""Helpers that turn a table's order feed into an append-only file stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailspark.sources.tables import load_table


def feed_phases(spark, base_dir: str, phases: int = 2):
    """The order feed cut into ``phases`` slices of ascending modification time."""
    orders = load_table(spark, base_dir, "sales_orders")
    cuts = orders.agg(
        F.percentile_approx("modified_ts", [i / phases for i in range(1, phases)], 100000)
    ).collect()[0][0]
    bounds = [None, *cuts, None]
    slices = []
    for low, high in zip(bounds, bounds[1:]):
        part = orders
        if low is not None:
            part = part.where(F.col("modified_ts") >= F.lit(low))
        if high is not None:
            part = part.where(F.col("modified_ts") < F.lit(high))
        slices.append(part)
    return slices


def add_files(df, folder: str, files: int = 3) -> None:
    """Append ``df`` to the stream folder as ``files`` new Parquet files."""
    df.repartitionByRange(files, "modified_ts").write.mode("append").parquet(folder)
