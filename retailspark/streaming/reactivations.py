"""Lapsed customers who order again, kept right whatever order rows arrive in.

Time is cut into stretches as long as the lapse.  Two orders in one stretch never
lie further apart than that, so a customer's first and last order in each stretch
tell all reactivations.  A batch adds its own firsts and lasts and reads nothing
stored; readers take the earliest and latest of all batches.  A late order thus
changes or withdraws a reactivation as soon as its batch is written.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailspark.operators.customers import DEFAULT_DAYS
from retailspark.streaming.jobs import order_stream, start_query
from retailspark.streaming.tables import AppendTable

STRETCH_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("stretch", T.LongType()),
        T.StructField("first_order_ts", T.TimestampNTZType()),
        T.StructField("last_order_ts", T.TimestampNTZType()),
    ]
)


def merge_spells(starts: np.ndarray, ends: np.ndarray, lapse: int) -> tuple[np.ndarray, np.ndarray]:
    """Spells, in time order, from spells that may overlap or follow within ``lapse``."""
    order = np.argsort(starts, kind="stable")
    starts, latest = starts[order], np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] - latest[:-1] > lapse)
    return starts[np.append(0, gaps + 1)], latest[np.append(gaps, len(latest) - 1)]


def order_stretches_table(out_dir: str) -> AppendTable:
    """First and last order of each customer and stretch of ``days`` days, per batch."""
    return AppendTable(f"{out_dir}/order_stretches", STRETCH_SCHEMA)


def start_customer_reactivations(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    days: int = DEFAULT_DAYS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report each order that follows the customer's one before by more than
    ``days`` x 24 hours, and correct or withdraw reports that late orders disprove.

    ``days`` must stay the same for one ``out_dir``.
    """
    table = order_stretches_table(out_dir)
    stretch = F.floor(F.unix_date(F.col("order_ts").cast("date")) / days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ends = batch.groupBy("customer_id", F.lit(days).alias("days"), stretch.alias("stretch")).agg(
            F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts")
        )
        table.write(ends, batch_id)

    orders = order_stream(spark, source_dir, max_files_per_trigger).where("customer_id is not null and order_ts is not null")
    return start_query(orders, f"{checkpoint_dir}/customer_reactivations", sink, "append")


def read_customer_reactivations(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(customer_id, order_ts, previous_order_ts)`` as of the batches processed so far."""
    stretches = order_stretches_table(out_dir).read(spark).groupBy("customer_id", "days", "stretch").agg(
        F.min("first_order_ts").alias("order_ts"), F.max("last_order_ts").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("stretch"))
    return (
        stretches.withColumn("previous_order_ts", before)
        .where(F.col("order_ts") > F.col("previous_order_ts") + F.make_dt_interval("days"))
        .select("customer_id", "order_ts", "previous_order_ts")
    )
