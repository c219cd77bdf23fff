"""How customers and orders move over time: sales changes by cause, orders
waiting for shipment, and waiting times between orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.operators.orders import current_orders
from retailspark.operators.sales import orders_with_region
from retailspark.session import ensure_checkpoint_dir

_YEAR = 365 * 86_400_000_000  # microseconds


def sales_change_drivers(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Each country's sales of 365 days against those of the 365 days before, by cause.

    Periods count back from the newest order, which ends the last one.  Sales
    are summed up per country, customer and period first; each sum then counts
    once as this period's and once as the next one's previous, so periods are
    compared without a join.  ``previous_total`` and the six causes add up to
    ``total``.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    current = orders_with_region(current_orders(orders), territories)
    current = current.select("country_code", "customer_id", "order_ts", "total_due").checkpoint()
    newest, oldest = (current.select(f("order_ts")).scalar() for f in (F.max, F.min))
    # Period 0 is the newest; a period is complete if it starts no earlier than the oldest order.
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("order_ts"), newest) / F.lit(_YEAR).cast("decimal(20,0)"))
    complete = F.floor((F.timestamp_diff("MICROSECOND", oldest, newest) + 1) / F.lit(_YEAR).cast("decimal(20,0)"))

    sales = current.groupBy("country_code", "customer_id", age.cast("int").alias("age")).agg(
        F.sum(F.coalesce("total_due", F.lit(0))).cast("decimal(38,4)").alias("amount")
    )
    sales = sales.withColumn("first", F.max("age").over(Window.partitionBy("country_code", "customer_id")))
    none = F.lit(None).cast("decimal(38,4)")
    both = F.array(
        F.struct(F.col("age").alias("period"), F.col("amount").alias("now"), none.alias("before")),
        F.struct((F.col("age") - 1).alias("period"), none.alias("now"), F.col("amount").alias("before")),
    )
    compared = (
        sales.select("country_code", "customer_id", "first", F.inline(both))
        .where("period >= 0")
        .groupBy("country_code", "customer_id", "first", "period")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .where(F.col("period") <= complete - 2)
    )
    known, now, before = F.col("customer_id").isNotNull(), F.col("now"), F.col("before")
    change = F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))
    causes = {
        "previous_total": before,
        "won": F.when(known & (F.col("first") == F.col("period")), now),
        "returned": F.when(known & before.isNull() & (F.col("first") > F.col("period")), now),
        "lost": F.when(known & now.isNull(), -before),
        "increased": F.when(known & now.isNotNull() & before.isNotNull() & (change > 0), change),
        "decreased": F.when(known & now.isNotNull() & before.isNotNull() & (change < 0), change),
        "unassigned": F.when(~known, change),
        "total": now,
    }
    start = F.timestamp_add("MICROSECOND", 1 - (F.col("period") + 1).cast("long") * _YEAR, newest)
    return (
        compared.groupBy("period", "country_code")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(name) for name, c in causes.items()))
        .select(start.alias("period_start"), "country_code", *causes)
    )


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders waiting for shipment on each day, per territory.

    Only the days on which orders come and go are summed up, never a row per
    order and day.  An order date is the oldest one waiting from the day all
    earlier dates are done until its own last order is; these stretches name
    every day with a backlog once.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    placed = F.to_date("order_ts")
    closed = F.coalesce(F.to_date("ship_ts"), F.when(F.col("status").isin(5, 6), F.to_date("modified_ts")))
    waits = current_orders(orders).select(
        "territory_id", placed.alias("placed"), closed.alias("closed"), F.coalesce("total_due", F.lit(0)).alias("amount")
    )
    waits = waits.groupBy("territory_id", "placed", "closed").agg(F.count("amount").alias("n"), F.sum("amount").alias("amount"))
    waits = waits.checkpoint()
    after = F.date_add(waits.select(F.max("placed")).scalar(), 1)
    waits = waits.withColumn("closed", F.least(F.coalesce("closed", after), after)).where("closed > placed")

    moves = F.array(
        F.struct(F.col("placed").alias("day"), F.col("n").alias("n"), F.col("amount").alias("amount")),
        F.struct(F.col("closed").alias("day"), (-F.col("n")).alias("n"), (-F.col("amount")).alias("amount")),
    )
    by_date = Window.partitionBy("territory_id").orderBy("placed")
    earlier = F.max("done").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    oldest = (
        waits.groupBy("territory_id", "placed")
        .agg(F.max("closed").alias("done"))
        .withColumn("since", F.greatest("placed", earlier))
        .where("since < done")
        .select("territory_id", F.explode(F.sequence("since", F.date_sub("done", 1))).alias("day"), F.col("placed").alias("oldest"))
    )
    to_date = Window.partitionBy("territory_id").orderBy("day")
    return (
        waits.select("territory_id", F.inline(moves))
        .unionByName(oldest, allowMissingColumns=True)
        .groupBy("territory_id", "day")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("oldest").alias("oldest_order_date"))
        .select(
            "day",
            "territory_id",
            F.sum("n").over(to_date).alias("open_orders"),
            F.sum("amount").over(to_date).cast("decimal(38,4)").alias("open_total"),
            "oldest_order_date",
        )
        .where("oldest_order_date is not null")
    )


def reorder_waiting_times(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of customers still without another order after each number of days, per account type.

    A Kaplan-Meier estimate: waits that are still running count as long as they
    have lasted.  Several orders of one day count once.
    """
    newest = F.to_date(orders.select(F.max("order_ts")).scalar())
    days = orders.where("customer_id is not null").select("customer_id", F.to_date("order_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = (
        days.withColumn("next", following)
        .groupBy("customer_id", F.date_diff(F.coalesce("next", newest), "day").alias("waited_days"))
        .agg(F.count("day").alias("waits"), F.count("next").alias("ended"))
        .join(accounts.select("customer_id", "customer_type"), "customer_id", "left")
        .groupBy("customer_type", "waited_days")
        .agg(F.sum("waits").alias("waits"), F.sum("ended").alias("reordered"))
    )
    by_type = Window.partitionBy("customer_type")
    waits = waits.withColumn("at_risk", F.sum("waits").over(by_type.orderBy(F.col("waited_days").desc())))
    still = F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_type.orderBy("waited_days"))
    return waits.withColumn("still_waiting", still).where("reordered > 0").select(
        "customer_type", "waited_days", "at_risk", "reordered", "still_waiting"
    )
