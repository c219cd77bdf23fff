"""Approximate and sampled sales figures for dashboards and quick previews.

These use sketches with stated error bounds instead of exact distinct counts
or sorts: HyperLogLog++ for distinct customers, Greenwald-Khanna quantile
summaries for order values, and mergeable Misra-Gries summaries for the
heaviest customers.  Each sketch is built per partition and merged, so no
group is ever collected in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.columns import month_end
from retailspark.operators.sales import orders_with_region

# Relative standard deviation of the distinct-customer estimate.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Counters kept per partition by the heavy-hitter summary; the count error is
# at most N / (HEAVY_HITTER_COUNTERS + 1) over the whole feed.
HEAVY_HITTER_COUNTERS = 2_000


def approx_monthly_distinct_customers(orders: DataFrame, territories: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month and territory country: exact row count and a HyperLogLog++
    estimate of distinct customers."""
    return (
        orders_with_region(orders, territories)
        .groupBy(month_end("order_ts").alias("month"), "country_code")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        )
    )


def approx_order_value_quantiles(
    orders: DataFrame, territories: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total due per country."""
    quantiles = F.percentile_approx("total_due", list(QUANTILES), accuracy)
    return (
        orders_with_region(orders.where(F.col("total_due").isNotNull()), territories)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(
            "country_code",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def _misra_gries(counters: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["customer_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from every counter
                # and keep the largest ``counters`` (Agarwal et al., 2012).
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = (summary.nlargest(counters) - cut).clip(lower=0)
        yield pd.DataFrame({"customer_id": summary.index.astype("int64"), "count": summary.values.astype("int64")})

    return summarize


def approx_top_customers_by_orders(orders: DataFrame, k: int = 20, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The ``k`` customer ids with the most order rows, from one pass.

    Each partition keeps a Misra-Gries summary of at most ``counters``
    counters, built from vectorised per-batch counts; the summaries are summed
    by customer.  Estimates never exceed the true count and undercount by at
    most N / (counters + 1).
    """
    summaries = orders.select("customer_id").where(F.col("customer_id").isNotNull()).mapInPandas(
        _misra_gries(counters), "customer_id bigint, count bigint"
    )
    return (
        summaries.groupBy("customer_id")
        .agg(F.sum("count").alias("orders_estimate"))
        .orderBy(F.col("orders_estimate").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def sampled_monthly_sales_estimate(
    orders: DataFrame, territories: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Monthly sales per territory country estimated from a Bernoulli sample of
    ``fraction`` of the order rows, scaled up by ``1 / fraction``."""
    sample = orders.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = F.lit(1.0 / fraction)
    return (
        orders_with_region(sample, territories)
        .groupBy(month_end("order_ts").alias("month"), "country_code")
        .agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            F.sum("total_due").alias("_sampled_total"),
        )
        .select(
            "month",
            "country_code",
            "sampled_rows",
            (F.col("sampled_rows") * scale).alias("estimated_rows"),
            (F.col("_sampled_total").cast("double") * scale).alias("estimated_total_due"),
        )
    )
