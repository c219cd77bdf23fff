"""Order feed hygiene: repeats, revisions, current state and validation.

The feed carries one row per order version.  ``order_id`` with
``revision_number`` fixes a row; a later revision supersedes earlier ones.
Everything here is keyed by ``order_id``, which is never hot (an order has a
handful of revisions), so the per-order windows stay small whatever the
customer skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import days_after, month_end

# Validation rules in the order they are tested; the first failure is the reason.
VALIDATION_RULES = ("null_customer", "unknown_customer", "null_total", "unknown_territory")


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per distinct order row, all columns compared, NULLs equal."""
    return orders.distinct()


def current_orders(orders: DataFrame) -> DataFrame:
    """The highest revision of each order id, values copied unchanged.

    Rows sharing order id and revision are copies, so the pick is unique.  The
    top-1 window is planned as a WindowGroupLimit before the shuffle.
    """
    newest = Window.partitionBy("order_id").orderBy(F.col("revision_number").desc())
    return (
        orders.withColumn("_pick", F.row_number().over(newest))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def upsert_orders(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply ``incoming`` to ``current`` by order id: new ids are inserted and a
    stored row is replaced only by a higher revision.

    Keeping the highest revision is associative and idempotent, so applying
    the same batch twice, or several batches at once, gives the same table.
    """
    return current_orders(current.unionByName(incoming))


def revision_changes(orders: DataFrame) -> DataFrame:
    """Orders with at least two distinct revisions: first and final amount
    and status, from the lowest and highest revision."""
    distinct_rows = orders.select("order_id", "revision_number", "total_due", "status").distinct()
    return (
        distinct_rows.groupBy("order_id")
        .agg(
            F.count_distinct("revision_number").alias("revisions"),
            F.min_by("total_due", "revision_number").alias("first_total_due"),
            F.max_by("total_due", "revision_number").alias("final_total_due"),
            F.min_by("status", "revision_number").alias("first_status"),
            F.max_by("status", "revision_number").alias("final_status"),
        )
        .where(F.col("revisions") >= 2)
        .select(
            "order_id",
            "revisions",
            "first_total_due",
            "final_total_due",
            (F.col("final_total_due") - F.col("first_total_due")).alias("total_change"),
            "first_status",
            "final_status",
        )
    )


def unknown_ids(orders: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct ids of the feed that ``parent`` lacks, flagged true."""
    ids = orders.select(key).where(F.col(key).isNotNull()).distinct()
    return ids.join(parent.select(key), key, "left_anti").withColumn(flag, F.lit(True))


def classify_orders(orders: DataFrame, accounts: DataFrame, territories: DataFrame) -> DataFrame:
    """Every order row with ``reason``: the first failed rule, NULL if none.

    The feed is joined with its few unknown ids, found from its distinct ids,
    so no join needs all accounts and no row is lost or repeated.
    """
    flagged = orders.join(unknown_ids(orders, accounts, "customer_id", "_unknown_customer"), "customer_id", "left").join(
        unknown_ids(orders, territories, "territory_id", "_unknown_territory"), "territory_id", "left"
    )
    reason: Column = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_unknown_customer"), F.lit("unknown_customer"))
        .when(F.col("total_due").isNull(), F.lit("null_total"))
        .when(F.col("_unknown_territory"), F.lit("unknown_territory"))
    )
    return flagged.withColumn("reason", reason).drop("_unknown_customer", "_unknown_territory")


def quarantined_orders(orders: DataFrame, accounts: DataFrame, territories: DataFrame) -> DataFrame:
    """Failing order rows, exact repeats included, with their first failed rule."""
    return (
        classify_orders(orders, accounts, territories)
        .where(F.col("reason").isNotNull())
        .select("order_id", "revision_number", "modified_ts", "reason")
    )


def accepted_orders(orders: DataFrame, accounts: DataFrame, territories: DataFrame) -> DataFrame:
    """Order rows that fail no rule, with the feed's columns."""
    return (
        classify_orders(orders, accounts, territories)
        .where(F.col("reason").isNull())
        .select(*orders.columns)
    )


def late_orders(orders: DataFrame, days: int = 30) -> DataFrame:
    """Rows modified more than ``days`` x 24 hours after their order time, per
    order month, with the largest whole-day lag."""
    lag_days = F.timestamp_diff("DAY", F.col("order_ts"), F.col("modified_ts"))
    return (
        orders.where(F.col("modified_ts") > days_after("order_ts", days))
        .groupBy(month_end("order_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max(lag_days).cast("bigint").alias("max_lag_days"))
    )


def amount_consistency(orders: DataFrame) -> DataFrame:
    """Per order month: rows whose four amounts are all present (checked),
    rows with a missing amount (unchecked), checked rows whose ``total_due``
    differs from ``subtotal + tax_amt + freight``, and the largest absolute
    difference (NULL when none differ).  Exact decimal arithmetic."""
    parts = ("subtotal", "tax_amt", "freight", "total_due")
    complete = F.lit(True)
    for c in parts:
        complete = complete & F.col(c).isNotNull()
    difference = F.abs(F.col("total_due") - (F.col("subtotal") + F.col("tax_amt") + F.col("freight")))
    return (
        orders.select(month_end("order_ts").alias("month"), complete.alias("_complete"), difference.alias("_diff"))
        .groupBy("month")
        .agg(
            F.count(F.when(F.col("_complete"), 1)).alias("checked_rows"),
            F.count(F.when(~F.col("_complete"), 1)).alias("unchecked_rows"),
            F.count(F.when(F.col("_diff") != 0, 1)).alias("mismatched_rows"),
            F.max(F.when(F.col("_diff") != 0, F.col("_diff"))).alias("max_abs_difference"),
        )
    )
