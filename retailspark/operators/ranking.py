"""Exact global positions in a total order without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead
the rows are range-partitioned and sorted within partitions, each partition's
row count is taken (one small row per partition), and a row's position is its
partition's offset plus its index inside the partition.  The offsets table has
one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.session import ensure_checkpoint_dir


def with_global_position(
    df: DataFrame, order: Sequence[Column], position: str = "_position", partitions: int | None = None
) -> DataFrame:
    """``df`` with ``position``: the 0-based index of the row in ``order``.

    ``order`` must be a total order (end it with a unique key).  The sorted,
    tagged rows are checkpointed so the partition a row landed in is fixed
    before the offsets are computed; this also cuts the lineage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    # One row per partition: a window over it is a bounded, tiny computation.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first_id", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_row_id") - F.col("_first_id"))
        .drop("_part", "_row_id", "_first_id", "_offset")
    )


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """1-based group of a 0-based ``position`` when ``total`` ordered rows are
    cut into ``groups`` consecutive groups as equal as possible, earlier
    groups taking the extra rows (the rule of SQL ``ntile``)."""
    small = F.floor(total / groups)
    extra = total - small * groups
    big_rows = extra * (small + 1)
    in_big = F.floor(position / (small + 1))
    in_small = extra + F.floor((position - big_rows) / F.nullif(small, F.lit(0)))
    return (F.when(position < big_rows, in_big).otherwise(in_small) + 1).cast("int")
