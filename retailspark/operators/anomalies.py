"""Orders whose amount is unusual for their customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailspark.operators.orders import current_orders

# A customer's own figures weigh as much as the overall ones at this many orders.
PRIOR_ORDERS = 10
# The least spread of a customer, as a part of the overall one.
LEAST_SPREAD = 0.25
_ACCURACY = 1000


def _quartiles(amount: str) -> Column:
    return F.percentile_approx(amount, [0.25, 0.5, 0.75], _ACCURACY)


def order_anomaly_scores(orders: DataFrame) -> DataFrame:
    """``(order_id, customer_id, total_due, anomaly_score)`` for every current
    order with a total; the score lies from 0, usual, to below 1.

    It grows with the distance of the total from the customer's median on a
    logarithmic scale, in units of the customer's spread (the distance between
    quartiles).  Both lean on those of all orders, fully for orders without a
    customer and less the more orders a customer has.  Quartiles come from
    summaries that merge, so a customer with very many orders sends one per task.
    """
    size = F.log1p(F.abs("total_due").cast("double"))
    amounts = (
        current_orders(orders.select("order_id", "revision_number", "customer_id", "total_due"))
        .where("total_due is not null")
        .withColumn("_size", F.when(F.col("total_due") < 0, -size).otherwise(size))
    )
    own = (
        amounts.where("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), _quartiles("_size").alias("_own"))
    )
    general = amounts.agg(_quartiles("_size")).scalar()
    scored = amounts.join(own, "customer_id", "left").withColumn("_all", general)
    n = F.coalesce("_n", F.lit(0))

    def leaning(own_figure: Column, overall: Column) -> Column:
        return (n * F.coalesce(own_figure, F.lit(0.0)) + PRIOR_ORDERS * overall) / (n + PRIOR_ORDERS)

    middle = leaning(F.col("_own")[1], F.col("_all")[1])
    overall = F.col("_all")[2] - F.col("_all")[0]
    # Without any spread at all, distances count as they are.
    least = F.when(overall > 0, LEAST_SPREAD * overall).otherwise(1.0)
    spread = F.greatest(leaning(F.col("_own")[2] - F.col("_own")[0], overall), least)
    distance = F.abs(F.col("_size") - middle) / spread
    return scored.select("order_id", "customer_id", "total_due", (distance / (1 + distance)).alias("anomaly_score"))
