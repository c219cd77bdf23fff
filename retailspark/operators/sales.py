"""Monthly sales building blocks: the month x country x region aggregate,
running totals and ranks.

The raw feed is reduced once by ``monthly_sales``; its size is bounded by the
number of months times the number of sales regions, not by the number of
orders.  All windows run on that reduced table, partitioned by country, so a
window partition never holds raw order rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import month_end, whole_amount

MONTHLY_COLUMNS = (
    "month",
    "country_code",
    "region",
    "order_count",
    "customer_count",
    "salesperson_count",
    "total_with_tax",
)


def orders_with_region(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Order rows with ``country_code``, ``region`` and ``territory_group`` of
    their sales territory; NULL for a NULL or unknown territory."""
    regions = territories.select(
        "territory_id",
        "country_code",
        F.col("territory_name").alias("region"),
        "territory_group",
    )
    return orders.join(regions, "territory_id", "left")


def monthly_sales(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Per month end, country and region: exact distinct orders, customers and
    salespeople, and the total due rounded to a whole number.

    Spark rewrites the three distinct counts into one ``Expand`` with partial
    aggregation on each side of the shuffle, so the counts stay exact without
    collecting any group in one task.
    """
    return (
        orders_with_region(orders, territories)
        .groupBy(month_end("order_ts").alias("month"), "country_code", "region")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("salesperson_id").alias("salesperson_count"),
            whole_amount("total_due").alias("total_with_tax"),
        )
    )


def running_total(
    partition_by: Sequence[str] = ("country_code",), order_by: str = "month", value: str = "total_with_tax"
):
    """Sum of ``value`` over the partition's rows whose ``order_by`` is on or
    before this row's (a RANGE frame: rows of the same month are included)."""
    frame = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_by).asc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(frame).cast("bigint")


def sales_rank(partition_by: Sequence[str] = ("country_code",), value: str = "total_with_tax"):
    """Rank by ``value`` descending within the partition; ties share a rank and
    leave a gap, NULL values rank last."""
    return F.rank().over(Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())).cast(
        "bigint"
    )


def cumulative_sales(monthly: DataFrame, by: Sequence[str] = ("country_code",)) -> DataFrame:
    """Monthly rows with ``cumulative_total`` per ``by`` through each month."""
    return monthly.withColumn("cumulative_total", running_total(by))


def ranked_sales(monthly: DataFrame, by: Sequence[str] = ("country_code",)) -> DataFrame:
    """Monthly rows with the per-country running total and sales rank.

    Both windows share one partitioning, so Spark plans one exchange and two
    sorts.
    """
    return monthly.select(
        *MONTHLY_COLUMNS,
        sales_rank(by).alias("country_sales_rank"),
        running_total(by).alias("cumulative_total"),
    )


_LEVELS = {"region": 3, "country": 2, "month": 1, "all": 0}


def _level_counts(sales: DataFrame, id_col: str, count: str) -> DataFrame:
    """Exact distinct ids per rollup level and group.

    Each id is grouped once, with the few groups it occurs in, and counted once
    in each of them; no row of the feed is repeated per level.
    """
    names = ("month", "country_code", "region")

    def group(level: str):
        fields = [F.lit(level).alias("level")]
        return lambda g: F.struct(
            *fields,
            *(
                (g[name] if i < _LEVELS[level] else F.lit(None).cast(kind)).alias(name)
                for i, (name, kind) in enumerate(zip(names, ("date", "string", "string")))
            ),
        )

    own = (
        sales.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.collect_set(F.struct(*names)).alias("_groups"))
    )
    levels = F.concat(*(F.array_distinct(F.transform("_groups", group(level))) for level in _LEVELS))
    return own.select(F.explode(levels).alias("_g")).select("_g.*").groupBy("level", *names).agg(F.count(F.lit(1)).alias(count))


def monthly_rollup(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Monthly sales at the region, country, month and grand-total levels.

    Totals are summed per region first and rolled up from there.  The grand
    total is one row even when the feed is empty.
    """
    names = ("month", "country_code", "region")
    sales = orders_with_region(orders, territories).withColumn("month", month_end("order_ts"))
    totals = sales.groupBy(*names).agg(F.sum("total_due").alias("total_due"))
    level = F.grouping_id(*names)
    rolled = (
        totals.rollup(*names)
        .agg(level.alias("_level"), whole_amount("total_due").alias("total_with_tax"))
        .where("_level < 7")
        .withColumn("level", F.when(F.col("_level") == 0, "region").when(F.col("_level") == 1, "country").otherwise("month"))
    )
    everything = totals.agg(whole_amount("total_due").alias("total_with_tax")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("country_code"),
        F.lit(None).cast("string").alias("region"),
        "total_with_tax",
    )
    result = rolled.select("level", *names, "total_with_tax").unionByName(everything)
    for id_col, count in (("order_id", "order_count"), ("customer_id", "customer_count")):
        counts = _level_counts(sales, id_col, count)
        counts = counts.select(*(F.col(c).alias(f"_{c}") for c in ("level", *names)), count)
        same = F.lit(True)
        for c in ("level", *names):
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        result = result.join(counts, same, "left").drop(*(f"_{c}" for c in ("level", *names)))
    return result.select(
        "level",
        *names,
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
        "total_with_tax",
    )


def salesperson_monthly(orders: DataFrame) -> DataFrame:
    """Per month and salesperson: distinct orders and customers, whole total,
    and the salesperson's rank within the month."""
    monthly = (
        orders.where(F.col("salesperson_id").isNotNull())
        .groupBy(month_end("order_ts").alias("month"), "salesperson_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            whole_amount("total_due").alias("total_with_tax"),
        )
    )
    return monthly.withColumn("month_rank", sales_rank(("month",)))


def territory_group_monthly(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Monthly sales per territory group with a running total per group."""
    monthly = (
        orders_with_region(orders, territories)
        .groupBy(month_end("order_ts").alias("month"), "territory_group")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            whole_amount("total_due").alias("total_with_tax"),
        )
    )
    return monthly.withColumn("cumulative_total", running_total(("territory_group",)))


def yearly_country_growth(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Calendar-year total due per country with the change on the year before."""
    yearly = (
        orders_with_region(orders, territories)
        .groupBy(F.year("order_ts").alias("year"), "country_code")
        .agg(F.sum("total_due").cast("decimal(38,4)").alias("total_due"))
    )
    prior = yearly.select(
        F.col("year").alias("_prior_year"),
        F.col("country_code").alias("_prior_country"),
        F.col("total_due").alias("prior_total_due"),
    )
    # The NULL country (no or unknown territory) is a group of its own, so the
    # previous year is matched null-safely.
    same_country_year_before = (F.col("_prior_year") == F.col("year") - 1) & F.col("_prior_country").eqNullSafe(
        F.col("country_code")
    )
    ratio = F.col("total_due").cast("double") / F.nullif(F.col("prior_total_due"), F.lit(0)).cast("double")
    return yearly.join(prior, same_country_year_before, "left").select(
        "year",
        "country_code",
        "total_due",
        "prior_total_due",
        (ratio - F.lit(1.0)).alias("growth"),
    )


def orders_without_territory(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Monthly audit of order rows that cannot be placed in a sales region."""
    known = territories.select("territory_id", F.lit(True).alias("_known"))
    flagged = orders.join(known, "territory_id", "left").select(
        month_end("order_ts").alias("month"),
        F.when(F.col("territory_id").isNull(), F.lit("null_territory"))
        .when(F.col("_known").isNull(), F.lit("unknown_territory"))
        .alias("reason"),
        "order_id",
        "total_due",
    )
    return (
        flagged.where(F.col("reason").isNotNull())
        .groupBy("month", "reason")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("total_due").cast("decimal(38,4)").alias("total_due"),
        )
    )


# Order status codes by group: 1-4 in progress, 5 shipped, 6 cancelled.
STATUS_GROUPS = {"in progress": (1, 2, 3, 4), "shipped": (5,), "cancelled": (6,)}


def status_group(status: str = "status"):
    """The group of an order status code; NULL for NULL or unknown codes."""
    expr = None
    for label, codes in STATUS_GROUPS.items():
        test = F.col(status).isin(*codes)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def status_monthly(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Per month end, country and status group: order rows, exact distinct
    orders and the whole-number total due, so cancellations sit next to the
    monthly sales figures."""
    return (
        orders_with_region(orders, territories)
        .groupBy(month_end("order_ts").alias("month"), "country_code", status_group().alias("status_group"))
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct("order_id").alias("order_count"),
            whole_amount("total_due").alias("total_with_tax"),
        )
    )


def channel_monthly(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Per month end, country and channel (``online_order``): exact distinct
    orders and customers, and the whole-number total due."""
    return (
        orders_with_region(orders, territories)
        .groupBy(month_end("order_ts").alias("month"), "country_code", "online_order")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            whole_amount("total_due").alias("total_with_tax"),
        )
    )


def salesperson_territory_coverage(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Per month, territory and salesperson (NULL: orders without one):
    distinct orders, whole total due, the share of the territory's monthly
    total (a 0-1 fraction of the exact sums), and how many territories the
    salesperson sold in over the whole feed.

    Both windows run on the month x territory x salesperson aggregate; the
    territory count collects at most one id per territory.
    """
    monthly = (
        orders.groupBy(month_end("order_ts").alias("month"), "territory_id", "salesperson_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("total_due").alias("_total"),
        )
    )
    in_territory = Window.partitionBy("month", "territory_id")
    per_salesperson = Window.partitionBy("salesperson_id")
    regions = territories.select("territory_id", "country_code", F.col("territory_name").alias("region"))
    return (
        monthly.select(
            "*",
            F.sum("_total").over(in_territory).alias("_territory_total"),
            F.size(F.collect_set("territory_id").over(per_salesperson)).alias("territories_served"),
        )
        .join(regions, "territory_id", "left")
        .select(
            "month",
            "territory_id",
            "country_code",
            "region",
            "salesperson_id",
            "order_count",
            F.round("_total", 0).cast("bigint").alias("total_with_tax"),
            (F.col("_total").cast("double") / F.nullif(F.col("_territory_total").cast("double"), F.lit(0.0))).alias(
                "territory_share"
            ),
            F.col("territories_served").cast("bigint").alias("territories_served"),
        )
    )
