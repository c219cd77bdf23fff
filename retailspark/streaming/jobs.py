"""Structured Streaming jobs over the order feed.

The feed is read as an append-only stream of Parquet files (``readStream``
with the declared schema).  Every job keeps its progress and state in a
checkpoint folder, so after a stop it resumes at the first unprocessed file
without losing or double-counting rows; its sinks are idempotent per batch id
(see ``retailspark.streaming.tables``).

Built-in streaming aggregation keeps per-key state for counts, sums and
maxima.  For exact distinct counts, the monthly jobs store the ids seen per
month and region.  A batch adds the ids that are new there, and its figures
are sums of such additions; no order row is read twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailspark.functions.columns import active_since, days_after, month_end, whole_amount
from retailspark.operators import orders as O
from retailspark.operators import sales as S
from retailspark.operators import tax as X
from retailspark.plans.reports import TAX_REPORT_COLUMNS
from retailspark.sources.tables import struct_of
from retailspark.streaming.tables import AppendTable, OverwriteTable, UpsertTable

ORDER_SCHEMA = struct_of("sales_orders")

CUSTOMER_SALES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_with_tax", T.DecimalType(38, 3)),
        T.StructField("last_order_ts", T.TimestampNTZType()),
    ]
)
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("customer_count", T.LongType()),
        T.StructField("salesperson_count", T.LongType()),
        T.StructField("total_with_tax", T.LongType()),
    ]
)
TAX_REPORT_SCHEMA = T.StructType(
    list(MONTHLY_SCHEMA.fields)
    + [
        T.StructField("cumulative_total", T.LongType()),
        T.StructField("country_sales_rank", T.LongType()),
        T.StructField("mean_tax_rate", T.DoubleType()),
        T.StructField("taxed_province_share", T.DoubleType()),
    ]
)
AS_OF_SCHEMA = T.StructType([T.StructField("as_of", T.TimestampNTZType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("revision_number", T.IntegerType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)
LAST_ORDER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("last_order_ts", T.TimestampNTZType())]
)
STATUS_SCHEMA = T.StructType(list(LAST_ORDER_SCHEMA.fields) + [T.StructField("customer_status", T.StringType())])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_lag_days", T.LongType()),
    ]
)
WINDOWED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("territory_id", T.LongType()),
        T.StructField("territory_name", T.StringType()),
        T.StructField("order_rows", T.LongType()),
        T.StructField("total_due", T.DecimalType(29, 4)),
    ]
)


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order feed as a stream of the Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_query(
    df: DataFrame,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# --- per-customer sales ------------------------------------------------------------


def customer_sales_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/customer_sales", CUSTOMER_SALES_SCHEMA, ["customer_id"])


def start_customer_sales(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Per-customer order count, total and last order time, upserting changed
    customers into the customer sales table.  The running sum stays exact in
    state and is rounded only on output."""
    state = order_stream(spark, source_dir, max_files_per_trigger).groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_due").alias("_total"),
        F.max("order_ts").alias("last_order_ts"),
    )
    table = customer_sales_table(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch.select(
                "customer_id",
                "order_count",
                F.round("_total", 3).cast("decimal(38,3)").alias("total_with_tax"),
                "last_order_ts",
            ),
            batch_id,
        )

    return start_query(state, f"{checkpoint_dir}/customer_sales", sink)


# --- newest order time --------------------------------------------------------------


def latest_order_table(out_dir: str) -> OverwriteTable:
    return OverwriteTable(f"{out_dir}/latest_order_date", AS_OF_SCHEMA)


def start_latest_order_date(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """The newest order time seen; a maximum in state, so it never decreases."""
    state = order_stream(spark, source_dir, max_files_per_trigger).agg(F.max("order_ts").alias("as_of"))
    table = latest_order_table(out_dir)
    return start_query(state, f"{checkpoint_dir}/latest_order_date", table.write, output_mode="complete")


# --- current orders and repeats ---------------------------------------------------------


def current_orders_table(out_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{out_dir}/current_orders", ORDER_SCHEMA, ["order_id"], [F.col("revision_number").desc()]
    )


def start_current_orders(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge each batch into the current orders table by order id; a lower
    revision arriving after a higher one never replaces it."""
    table = current_orders_table(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(O.current_orders(batch), batch_id)

    return start_query(
        order_stream(spark, source_dir, max_files_per_trigger), f"{checkpoint_dir}/current_orders", sink, "append"
    )


_ORDER_KEY = ("order_id", "revision_number")
_STRETCH_DAYS = 30


def deduped_orders_table(out_dir: str) -> AppendTable:
    """Every distinct order row, stored by 30-day stretches of its modification time."""
    stretch = T.StructField("stretch", T.LongType())
    return AppendTable(f"{out_dir}/distinct_orders", T.StructType([*ORDER_SCHEMA.fields, stretch]), ["stretch"])


def start_dedupe_orders(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Drop exact repeated rows before they reach downstream tables.

    Order id and revision number fix the whole row.  A repeat thus has the same
    modification day, so each batch is compared with the stored keys of its own
    days only, and a repeat is dropped however late it arrives.  Each distinct
    row is appended once; a replayed batch replaces its own rows.
    """
    table = deduped_orders_table(out_dir)
    # Rows without a modification time are kept with those of the first day.
    day = F.coalesce(F.unix_date(F.col("modified_ts").cast("date")), F.lit(0))

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = [r.day for r in batch.select(day.alias("day")).distinct().collect()]
        stored = table.read(batch.sparkSession, before=batch_id).where(
            F.col("stretch").isin(sorted({d // _STRETCH_DAYS for d in days})) & day.isin(days)
        )
        # One grouping finds repeats within the batch and of stored rows; NULL keys are equal.  A batch may be
        # a few large files, so its rows are spread before they are sorted into groups.
        rows = batch.select(*_ORDER_KEY, F.struct(*ORDER_SCHEMA.names).alias("row"))
        rows = rows.unionByName(stored.select(*_ORDER_KEY), allowMissingColumns=True).repartition(*_ORDER_KEY)
        distinct = rows.groupBy(*_ORDER_KEY).agg(
            F.first("row").alias("row"), F.bool_or(F.col("row").isNull()).alias("known")
        )
        table.write(distinct.where("not known").select("row.*").withColumn("stretch", F.floor(day / _STRETCH_DAYS)), batch_id)

    stream = order_stream(spark, source_dir, max_files_per_trigger)
    return start_query(stream, f"{checkpoint_dir}/distinct_orders", sink, "append")


def read_deduped_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return deduped_orders_table(out_dir).read(spark).select(*ORDER_SCHEMA.names)


# --- validation ------------------------------------------------------------------------


def clean_orders_table(out_dir: str) -> AppendTable:
    return AppendTable(f"{out_dir}/clean_orders", ORDER_SCHEMA)


def quarantine_table(out_dir: str) -> AppendTable:
    return AppendTable(f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def start_order_validation(
    spark: SparkSession,
    source_dir: str,
    accounts: DataFrame,
    territories: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate rows against the static accounts and territories; accepted
    rows go to the clean table, failing rows with reason to quarantine."""
    stream = order_stream(spark, source_dir, max_files_per_trigger)
    clean, quarantine = clean_orders_table(out_dir), quarantine_table(out_dir)

    def sink(arrived: DataFrame, batch_id: int) -> None:
        batch = O.classify_orders(arrived, accounts, territories).persist()
        try:
            clean.write(batch.where(F.col("reason").isNull()), batch_id)
            quarantine.write(batch.where(F.col("reason").isNotNull()), batch_id)
        finally:
            batch.unpersist()

    return start_query(stream, f"{checkpoint_dir}/order_validation", sink, "append")


# --- activity labels ------------------------------------------------------------------------


def last_order_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/last_orders", LAST_ORDER_SCHEMA, ["customer_id"])


def status_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/activity_status", STATUS_SCHEMA, ["customer_id"])


def start_activity_status(
    spark: SparkSession,
    source_dir: str,
    accounts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    days: int = 365,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep every account's Active or Inactive label current.

    State holds each customer's last order time.  After every batch the labels
    of all accounts are recomputed against the newest order time (so
    customers without new orders can lapse) and only changed labels are
    upserted into the status table.
    """
    # Orders without a customer match no account, but count for the newest order time.
    last = order_stream(spark, source_dir, max_files_per_trigger).groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts")
    )
    last_orders, statuses = last_order_table(out_dir), status_table(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        last_orders.upsert(batch, batch_id)
        known = last_orders.read(spark)
        as_of = known.agg(F.max("last_order_ts")).scalar()
        labels = accounts.select("customer_id").join(known, "customer_id", "left").select(
            "customer_id", "last_order_ts", active_since("last_order_ts", as_of, days).alias("customer_status")
        )
        stored = statuses.read(spark).select(
            "customer_id", F.col("last_order_ts").alias("_old_ts"), F.col("customer_status").alias("_old_status")
        )
        changed = labels.join(stored, "customer_id", "left").where(
            ~F.col("last_order_ts").eqNullSafe(F.col("_old_ts"))
            | ~F.col("customer_status").eqNullSafe(F.col("_old_status"))
        )
        statuses.upsert(changed.select(*STATUS_SCHEMA.fieldNames()), batch_id)

    return start_query(last, f"{checkpoint_dir}/activity_status", sink)


# --- late rows ------------------------------------------------------------------------------


def late_audit_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/late_order_audit", LATE_SCHEMA, ["month"])


def start_late_order_audit(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    days: int = 30,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rows modified more than ``days`` x 24 hours after their order time, per
    order month, with the largest whole-day lag."""
    stream = order_stream(spark, source_dir, max_files_per_trigger)
    state = (
        stream.where(F.col("modified_ts") > days_after("order_ts", days))
        .groupBy(month_end("order_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(F.timestamp_diff("DAY", F.col("order_ts"), F.col("modified_ts"))).cast("bigint").alias("max_lag_days"),
        )
    )
    table = late_audit_table(out_dir)
    return start_query(state, f"{checkpoint_dir}/late_order_audit", table.upsert)


# --- monthly sales and the tax report ------------------------------------------------------


# Columns whose distinct values are counted, and the counts they give.
_COUNTED = {"order_id": "order_count", "customer_id": "customer_count", "salesperson_id": "salesperson_count"}
_GROUP = ("month", "country_code", "region")
_SEEN_SCHEMA = "country_code string, region string, kind string, id long, month date, _batch long"


def monthly_ids_path(out_dir: str) -> str:
    return f"{out_dir}/monthly_ids"


def monthly_additions_table(out_dir: str) -> AppendTable:
    """What each batch added to each month and region."""
    counts = [T.StructField(c, T.LongType()) for c in _COUNTED.values()]
    total = T.StructField("total_due", T.DecimalType(38, 4))
    return AppendTable(f"{out_dir}/monthly_additions", T.StructType([*MONTHLY_SCHEMA.fields[:3], *counts, total]))


def _store_new_ids(rows: DataFrame, months: list, path: str, batch_id: int) -> DataFrame:
    """Store the ids of ``rows`` that no earlier batch had in their month and region; returns them."""
    spark = rows.sparkSession
    pairs = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in _COUNTED))
    ids = rows.select(*_GROUP, F.inline(pairs)).where("id is not null").distinct()
    if batch_id:
        stored = spark.read.schema(_SEEN_SCHEMA).parquet(path).where(F.col("month").isin(months) & (F.col("_batch") < batch_id))
        same = F.lit(True)
        for column in (*_GROUP, "kind", "id"):
            same &= F.col(f"new.{column}").eqNullSafe(F.col(f"stored.{column}"))
        ids = ids.alias("new").join(stored.alias("stored"), same, "left_anti")
    (
        ids.withColumn("_batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "_batch")
        .parquet(path)
    )
    return spark.read.schema(_SEEN_SCHEMA).parquet(path).where(F.col("month").isin(months) & (F.col("_batch") == batch_id))


def monthly_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/monthly_sales", MONTHLY_SCHEMA, ["month", "country_code", "region"])


def tax_report_table(out_dir: str) -> OverwriteTable:
    return OverwriteTable(f"{out_dir}/sales_tax_report", TAX_REPORT_SCHEMA)


def start_monthly_sales(
    spark: SparkSession,
    source_dir: str,
    territories: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    tax_rates: DataFrame | None = None,
    provinces: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the monthly sales per country and region exact as rows stream in.

    Each batch stores the order, customer and salesperson ids that are new in
    their month and region, and what it adds to the counts and totals.  The
    groups of the months it touched are then the sums of all additions; late
    rows count in their month, and a replayed batch replaces its own.  With ``tax_rates`` and ``provinces`` it also rewrites the sales
    tax report, whose windows run over all months received.
    """
    additions = monthly_additions_table(out_dir)
    monthly = monthly_table(out_dir)
    report = tax_report_table(out_dir)
    stats = X.country_tax_stats(tax_rates, provinces) if tax_rates is not None and provinces is not None else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = S.orders_with_region(batch, territories).select(month_end("order_ts").alias("month"), *_GROUP[1:], *_COUNTED, "total_due")
        rows.persist()
        touched = [r.month for r in rows.select("month").distinct().collect()]
        if touched:
            new = _store_new_ids(rows, touched, monthly_ids_path(out_dir), batch_id)
            counts = new.groupBy(*_GROUP).agg(*(F.count_if(F.col("kind") == c).alias(n) for c, n in _COUNTED.items()))
            totals = rows.groupBy(*_GROUP).agg(F.sum("total_due").cast("decimal(38,4)").alias("total_due"))
            additions.write(counts.unionByName(totals, allowMissingColumns=True), batch_id)
            sums = additions.read(spark).where(F.col("month").isin(touched)).groupBy(*_GROUP).agg(
                *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in _COUNTED.values()),
                whole_amount("total_due").alias("total_with_tax"),
            )
            monthly.upsert(sums, batch_id)
        rows.unpersist()
        if stats is not None:
            ranked = S.ranked_sales(monthly.read(spark))
            report.write(ranked.join(stats, "country_code", "left").select(*TAX_REPORT_COLUMNS), batch_id)

    stream = order_stream(spark, source_dir, max_files_per_trigger)
    return start_query(stream, f"{checkpoint_dir}/monthly_sales", sink, "append")


def read_tax_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return tax_report_table(out_dir).read(spark).orderBy(
        F.col("country_code").asc_nulls_first(), F.col("month").desc(), F.col("region").asc_nulls_first()
    )


# --- event-time windows ------------------------------------------------------------------------


def windowed_sales_path(out_dir: str) -> str:
    return f"{out_dir}/daily_territory_sales"


def _as_utc(ts: str) -> Column:
    """The instant at which clocks in UTC show the time of day of ``ts``."""
    parts = [part(ts) for part in (F.year, F.month, F.day, F.hour, F.minute)]
    return F.make_timestamp(*parts, F.date_part(F.lit("SECOND"), F.col(ts)), F.lit("UTC"))


def start_daily_territory_sales(
    spark: SparkSession,
    source_dir: str,
    territories: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "30 days",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily order rows and total due per territory in event-time windows.

    The watermark trails the newest order time by ``lateness``; a day's
    window is emitted once the watermark passes its end, and rows for a day
    already closed are dropped.  The Parquet file sink appends each closed
    window exactly once.
    """
    # Watermarks need instants, and windows of a day start at midnight in UTC.
    # Reading the stored times as UTC keeps days whole in any session time zone.
    first_day = F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int"))
    names = territories.select("territory_id", "territory_name")
    windows = (
        order_stream(spark, source_dir, max_files_per_trigger)
        .withColumn("_event_ts", _as_utc("order_ts"))
        .withWatermark("_event_ts", lateness)
        .groupBy(F.window("_event_ts", "1 day").alias("w"), "territory_id")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("total_due").alias("total_due"))
        .join(names, "territory_id", "left")
        .select(
            first_day.cast("timestamp_ntz").alias("window_start"),
            F.date_add(first_day, 1).cast("timestamp_ntz").alias("window_end"),
            "territory_id",
            "territory_name",
            "order_rows",
            "total_due",
        )
    )
    return (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", windowed_sales_path(out_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/daily_territory_sales")
        .trigger(availableNow=True)
        .start()
    )


def read_daily_territory_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(WINDOWED_SCHEMA).parquet(windowed_sales_path(out_dir))


def read_activity_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return status_table(out_dir).read(spark)


def read_customer_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return customer_sales_table(out_dir).read(spark)
