"""Customer cohorts, retention, RFM scores and monthly activity counts.

The raw feed is first reduced to one row per customer and month, whose size is
bounded by customers times months whatever the skew of the feed; every
per-customer window then runs over at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import days_after, month_end
from retailspark.operators.customers import customer_sales
from retailspark.operators.ranking import equal_groups, with_global_position
from retailspark.session import ensure_checkpoint_dir

SCORE_GROUPS = 5


def _month_index(ts: Column) -> Column:
    """Months since year 0 of the timestamp's date."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_of_index(index: Column) -> Column:
    """Last day of the month with the given index."""
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def customer_months(orders: DataFrame) -> DataFrame:
    """One row per customer and month with orders: the month's total due and
    the customer's cohort (first order) month."""
    monthly = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_end("order_ts").alias("month"))
        .agg(F.sum("total_due").alias("month_total"))
    )
    per_customer = Window.partitionBy("customer_id")
    return monthly.withColumn("cohort_month", F.min("month").over(per_customer))


def first_order_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per month of their first order, and their spend in that month."""
    return _cohorts_of(customer_months(orders))


def _cohorts_of(months: DataFrame) -> DataFrame:
    return (
        months.where(F.col("month") == F.col("cohort_month"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("month_total").cast("decimal(38,4)").alias("first_month_total"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each cohort and later month, how many of its customers ordered."""
    months = customer_months(orders)
    since = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    sizes = _cohorts_of(months).select("cohort_month", F.col("customers").alias("_cohort_size"))
    return (
        months.groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            (F.col("active_customers") / F.col("_cohort_size")).alias("retention"),
        )
    )


def rfm_scores(orders: DataFrame, groups: int = SCORE_GROUPS) -> DataFrame:
    """Recency, frequency and monetary scores 1..``groups`` per customer.

    Each score sorts customers from worst to best (ties by customer id) and
    cuts the list into equal consecutive groups.  Positions come from a
    distributed range sort, never a single-partition window.
    """
    as_of = orders.agg(F.max("order_ts")).scalar()
    ensure_checkpoint_dir(orders.sparkSession)
    # One row per customer, written once: the count and the first ranking
    # both read it instead of aggregating the feed twice.
    sales = (
        customer_sales(orders.where(F.col("customer_id").isNotNull()))
        .withColumn("recency_days", F.timestamp_diff("DAY", F.col("last_order_ts"), as_of).cast("bigint"))
        .checkpoint()
    )
    customer = F.col("customer_id").asc()
    orders_by_score = {
        "r_score": [F.col("recency_days").desc_nulls_first(), customer],
        "f_score": [F.col("order_count").asc_nulls_first(), customer],
        "m_score": [F.col("total_with_tax").asc_nulls_first(), customer],
    }
    scored = sales.select("customer_id", "recency_days", "order_count", "total_with_tax")
    total = sales.agg(F.count(F.lit(1))).scalar()
    for score, order in orders_by_score.items():
        scored = with_global_position(scored, order, "_position").withColumn(
            score, equal_groups(F.col("_position"), total, groups)
        ).drop("_position")
    return scored.select(
        "customer_id", "recency_days", "order_count", "total_with_tax", "r_score", "f_score", "m_score"
    )


def monthly_active_counts(orders: DataFrame, days: int = 365) -> DataFrame:
    """Per month end: customers Active (an order in the ``days`` up to the end
    of the month) and lapsed (ordered before, but not in that period).

    An order at time t keeps its customer active for months
    ``[month(t), month(t + days) - 1]``.  Those intervals are merged per
    customer (at most one row per customer and month), turned into +1/-1
    changes per month, and summed with a running total over the months.
    """
    rows = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_ts")
    ensure_checkpoint_dir(orders.sparkSession)
    # At most one row per customer and month, written once: the intervals,
    # the first months and the month bounds all read it, so the feed is
    # scanned a single time.
    spans = (
        rows.groupBy("customer_id", _month_index(F.col("order_ts")).alias("start"))
        .agg((F.max(_month_index(days_after("order_ts", days))) - 1).alias("end"))
        .checkpoint()
    )
    per_customer = Window.partitionBy("customer_id").orderBy("start")
    reach_before = F.max("end").over(per_customer.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        spans.withColumn("_new", F.when(reach_before.isNull() | (F.col("start") > reach_before), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(per_customer.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("customer_id", "_island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    changes = (
        islands.select(F.col("start").alias("m"), F.lit(1).alias("d_active"), F.lit(0).alias("d_seen"))
        .unionByName(islands.select((F.col("end") + 1).alias("m"), F.lit(-1).alias("d_active"), F.lit(0).alias("d_seen")))
        .unionByName(
            spans.groupBy("customer_id").agg(F.min("start").alias("m")).select(
                "m", F.lit(0).alias("d_active"), F.lit(1).alias("d_seen")
            )
        )
        .groupBy("m")
        .agg(F.sum("d_active").alias("d_active"), F.sum("d_seen").alias("d_seen"))
    )
    bounds = spans.agg(F.min("start").alias("first"), F.max("start").alias("last"))
    months = bounds.select(F.explode(F.sequence("first", "last")).alias("m"))
    # One row per calendar month: this window's single partition is bounded by
    # the time span, not by the number of orders or customers.
    through = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.join(changes, "m", "left")
        .select(
            _month_of_index(F.col("m")).alias("month"),
            F.sum(F.coalesce("d_active", F.lit(0))).over(through).cast("bigint").alias("active"),
            F.sum(F.coalesce("d_seen", F.lit(0))).over(through).cast("bigint").alias("_seen"),
        )
        .select("month", "active", (F.col("_seen") - F.col("active")).alias("lapsed"))
    )
