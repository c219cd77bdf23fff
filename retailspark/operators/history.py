"""Sales figures as they were known at the end of past months.

Rows reach the feed late and orders are revised, so a month's figures change
after it ends.  Each version of an order counts from the month in which it
became known until a higher revision replaced it.  Such spells are summed up as
a ledger, an entry where one starts and its reverse where it ends, and running
sums over the ledger give every past state without working it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import active_since, month_end

_MONEY = "decimal(38,4)"


def order_versions(orders: DataFrame) -> DataFrame:
    """The rows of ``orders`` that were the newest revision known of their order
    at some month end, with ``known_month`` and the ``until_month`` at whose end
    a higher revision had replaced them (NULL for current ones)."""
    by_month = Window.partitionBy("order_id").orderBy("known_month", F.col("revision_number").desc())
    highest = F.max("revision_number").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    # Repeats and lower revisions never rise above what was known before.
    return (
        orders.withColumn("known_month", month_end("modified_ts"))
        .withColumn("_highest", highest)
        .where(F.col("_highest").isNull() | (F.col("revision_number") > F.col("_highest")))
        .withColumn("until_month", F.lead("known_month").over(by_month))
        .drop("_highest")
    )


def monthly_sales_restatements(orders: DataFrame) -> DataFrame:
    """How the orders and total of each month changed as rows came in: one row
    per order month and month of knowledge at whose end either differs from the
    month end before."""
    versions = order_versions(orders).select(
        month_end("order_ts").alias("month"), "known_month", "until_month", F.coalesce("total_due", F.lit(0)).alias("total")
    )

    def entry(known: str, sign: int) -> Column:
        return F.struct(F.col(known).alias("known_month"), F.lit(sign).alias("n"), (F.col("total") * sign).alias("change"))

    ledger = versions.select("month", F.inline(F.array(entry("known_month", 1), entry("until_month", -1))))
    changes = (
        ledger.where(F.col("known_month").isNotNull())
        .groupBy("month", "known_month")
        .agg(F.sum("n").alias("n"), F.sum("change").cast(_MONEY).alias("change"))
        .where("n != 0 or change != 0")
    )
    so_far = Window.partitionBy("month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "month",
        "known_month",
        F.sum("n").over(so_far).alias("order_count"),
        F.sum("change").over(so_far).cast(_MONEY).alias("total_due"),
        "change",
    )


def _months(first: Column, last: Column) -> Column:
    """The first days of the months from ``first`` to ``last``."""
    return F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("interval 1 month"))


def customer_monthly_snapshots(orders: DataFrame, days: int = 365) -> DataFrame:
    """Orders, total, last order and activity of every customer at each month end,
    from the rows known by then.

    Months run from the first to the last order month of the feed.  A customer
    has a row for each month at whose end an order of theirs was known, new
    orders or not.
    """
    last_month = orders.agg(F.max(month_end("order_ts"))).scalar()
    versions = (
        order_versions(orders)
        .where("customer_id is not null")
        .select(
            "customer_id",
            F.greatest("known_month", month_end("order_ts")).alias("from_month"),
            "until_month",
            "order_ts",
            F.coalesce("total_due", F.lit(0)).alias("total"),
            F.col("total_due").isNotNull().cast("int").alias("known_total"),
        )
        .where(F.col("until_month").isNull() | (F.col("from_month") < F.col("until_month")))
    )
    none = F.lit(None).cast("timestamp_ntz")
    replaced = F.col("until_month").isNotNull()

    def entry(month: Column, sign: int, lasting: Column = none, passing: Column = none) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(sign).alias("n"),
            (F.col("total") * sign).alias("total"),
            (F.col("known_total") * sign).alias("totals"),
            lasting.alias("lasting"),
            passing.alias("passing"),
        )

    # Sums can be taken back, a latest time can't: while a version that was replaced
    # later is valid, it names its order time in each month anew.
    starts = entry(F.col("from_month"), 1, F.when(~replaced, F.col("order_ts")))
    ends = entry(F.col("until_month"), -1)
    months = _months(F.col("from_month"), F.add_months("until_month", -1))
    between = F.transform(months, lambda m: entry(F.last_day(m), 0, passing=F.col("order_ts")))
    entries = F.when(replaced, F.concat(F.array(starts, ends), between)).otherwise(F.array(starts))
    by_month = (
        versions.select("customer_id", F.inline(entries))
        .where(F.col("month") <= last_month)
        .groupBy("customer_id", "month")
        .agg(*(F.sum(c).alias(c) for c in ("n", "total", "totals")), F.max("lasting").alias("lasting"), F.max("passing").alias("passing"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = by_month.select(
        "customer_id",
        "month",
        F.lead("month").over(in_order).alias("next_month"),
        F.sum("n").over(so_far).alias("order_count"),
        F.when(F.sum("totals").over(so_far) > 0, F.sum("total").over(so_far)).cast(_MONEY).alias("total_due"),
        F.greatest(F.max("lasting").over(so_far), "passing").alias("last_order_ts"),
    ).where("order_count > 0")
    # A state lasts until the month before the customer's next entry.
    until = F.coalesce(F.add_months("next_month", -1), last_month)
    cut = F.date_add("month", 1).cast("timestamp_ntz")
    return states.withColumn("month", F.explode(_months(F.col("month"), until))).withColumn("month", F.last_day("month")).select(
        "month",
        "customer_id",
        "order_count",
        "total_due",
        "last_order_ts",
        active_since("last_order_ts", cut, days).alias("customer_status"),
    )
