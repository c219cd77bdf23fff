"""Deliveries of the order feed that are unlike the ones before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import days_after

# Each delivery is compared with so many earlier ones.
HISTORY = 28
# Logarithms of amounts count as spread by 1 until this many rows say otherwise.
PRIOR_ROWS = 10
# The median distance from the mean of a normal distribution, in standard deviations.
_MEDIAN_DISTANCE = 0.6745

_OPTIONAL = (
    "customer_id", "ship_ts", "territory_id", "salesperson_id", "purchase_order_number", "total_due", "comment",
)
_AMOUNTS = ("subtotal", "tax_amt", "freight", "total_due")


def _measures() -> Column:
    """What is compared of a delivery: one entry per suspect and kind of figure."""

    def measure(suspect: str, kind: str, size: Column, value: Column) -> Column:
        value = value.cast("double")
        return F.struct(
            F.lit(suspect).alias("suspect"),
            F.lit(kind).alias("kind"),
            F.sum(size.cast("double")).alias("n"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
            F.coalesce(F.sum(value * value), F.lit(0.0)).alias("squares"),
        )

    one = F.lit(1)
    shares = {name: F.col(name).isNull() for name in _OPTIONAL} | {
        "status": F.col("status") == 6,
        "online_order": F.col("online_order"),
        "revision_number": F.col("revision_number") > 1,
        "order_ts": F.col("modified_ts") > days_after("order_ts", 30),
    }
    measures = [measure("row_count", "count", one, one)]
    measures += [measure(name, "share", one, F.coalesce(hit, F.lit(False)).cast("int")) for name, hit in shares.items()]
    for name in _AMOUNTS:
        amount = F.col(name).cast("double")
        measures.append(measure(name, "mean", amount.isNotNull().cast("int"), F.signum(amount) * F.log1p(F.abs(amount))))
    return F.array(*measures)


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def order_feed_alarms(orders: DataFrame) -> DataFrame:
    """``(delivery_date, row_count, alarm_score, suspect)`` for each date on which
    rows of the feed were modified.

    Compared with the 28 deliveries before are the number of rows, how many lack
    each optional column, how many are cancelled, online, revised or late, and the
    mean amounts on a logarithmic scale.  Each difference counts in standard
    deviations of what chance explains, given the number of rows, so a small
    delivery isn't unusual for being uneven.  A figure that often strays further
    than that is given more room.  The score is the largest difference and
    ``suspect`` what it was found in; the first delivery has score 0.

    The feed is summed up in one pass; everything after that has a few rows a day.
    """
    daily = orders.groupBy(F.to_date("modified_ts").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("row_count"), _measures().alias("_measures")
    )
    figures = daily.select("delivery_date", "row_count", F.posexplode("_measures").alias("_no", "_m")).select(
        "delivery_date", "row_count", "_no", "_m.*"
    )
    earlier = Window.partitionBy("_no").orderBy("delivery_date").rowsBetween(-HISTORY, -1)
    figures = figures.select(
        "*",
        F.count("n").over(earlier).alias("_days"),
        *(F.sum(c).over(earlier).alias(f"_{c}") for c in ("n", "total", "squares")),
    )

    n, total, before = F.col("n"), F.col("total"), F.col("_n")
    usual_count = F.col("_total") / F.col("_days")
    by_count = 2 * (_surprise(total, usual_count) - total + usual_count) * F.col("_days") / (F.col("_days") + 1)
    usual_share = (F.col("_total") + 0.5) / (before + 1)
    by_share = (
        2 * (_surprise(total, n * usual_share) + _surprise(n - total, n * (1 - usual_share))) * before / (before + n)
    )
    mean = F.col("_total") / before
    variance = (F.col("_squares") - before * mean * mean + PRIOR_ROWS) / (before + PRIOR_ROWS)
    by_mean = F.pow(total / n - mean, 2) / (variance * (1 / n + 1 / before))
    squared = (
        F.when(F.col("_days") == 0, 0.0)
        .when(F.col("kind") == "count", by_count)
        .when(F.col("kind") == "share", by_share)
        .when((n > 0) & (before > 0), by_mean)
    )
    figures = figures.withColumn("_distance", F.sqrt(F.greatest(F.coalesce(squared, F.lit(0.0)), F.lit(0.0))))

    past = F.array_sort(F.collect_list("_distance").over(earlier))
    median = F.coalesce(F.get(past, (F.size(past) / 2).cast("int")), F.lit(0.0))
    score = F.col("_distance") / F.greatest(median / _MEDIAN_DISTANCE, F.lit(1.0))
    return (
        figures.select("delivery_date", "row_count", "suspect", "_no", score.alias("_score"))
        .groupBy("delivery_date", "row_count")
        .agg(F.max(F.struct("_score", -F.col("_no"), "suspect")).alias("_most"))
        .select("delivery_date", "row_count", F.col("_most._score").alias("alarm_score"), "_most.suspect")
    )
