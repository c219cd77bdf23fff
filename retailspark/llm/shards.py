"""Contiguous shards of nearly equal size, from global prefix sums of bytes.

Documents are put in order of id over range partitions.  The total of each
partition gives its offset, a running sum inside the partition gives every
document's place on one global byte line, and that line is cut at equal
targets.  No task sees more than its own partition; the tables of partition
offsets and shard starts have one row per partition and per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.session import ensure_checkpoint_dir

ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 16 bytes for its row.  A document
    goes to the shard in which its middle byte falls, so a shard's total is off
    its target by at most the halves of two documents, and a document larger
    than a target may leave a neighbouring shard empty.  ``slot`` counts a
    shard's rows from 0 without gaps.  NULL and empty texts count as no bytes
    and have checksum 0, NULL ids come first, repeated rows are rows of their
    own, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.coalesce(F.crc32(F.col(text_col)), F.lit(0)).cast("long").alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    # The row number lets rows with one id spread over several partitions.
    ordered = sizes.repartitionByRange("id", "row").withColumn("part", F.spark_partition_id()).checkpoint()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ordered.withColumn("end", F.sum("size").over(inside)).withColumn("nth", F.count("size").over(inside))
    placed = running.join(F.broadcast(offsets), "part").select(
        "id",
        "size",
        "text_crc32",
        F.expr(f"cast((2 * (bytes_before + end) - size) * {int(shards)} div (2 * all_bytes) as int)").alias("shard"),
        (F.col("rows_before") + F.col("nth")).alias("place"),
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
