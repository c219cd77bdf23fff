"""The sales warehouse, as-of lookups and figures as known in the past."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from retailspark.operators import history as H
from retailspark.operators import orders as O
from retailspark.plans import jobs as J
from retailspark.sources.tables import load_tables
from tests.conftest import data_root


@pytest.fixture
def database(spark):
    name = "t_" + uuid.uuid4().hex[:10]
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_every_order_joins_all_dimensions_once(spark, database, dataset):
    tables = load_tables(spark, f"{data_root()}/{dataset}")
    for _ in range(2):  # the second run replaces the tables
        facts = J.sales_star_schema(tables, database)
        written = spark.table(f"{database}.fact_orders")
        joined = written
        for name, key in (("customer", "customer_id"), ("address", "address_id"), ("territory", "territory_id"), ("date", "order_date")):
            members = spark.table(f"{database}.dim_{name}")
            assert members.count() == members.select(key).distinct().count()
            joined = joined.join(members.select(key), key)
        orders = O.current_orders(tables.sales_orders)
        sums = [F.count(F.lit(1)), F.count_distinct("order_id"), F.sum("total_due")]
        assert joined.agg(*sums).first() == written.agg(*sums).first() == orders.agg(*sums).first()
        assert facts.where("customer_id < 0 or address_id < 0 or territory_id < 0").count() == 0
        assert spark.table(f"{database}.dim_customer").count() == tables.accounts.count() + 1


def test_changes_of_a_month_add_up_to_its_current_total(spark):
    orders = load_tables(spark, f"{data_root()}/odd", ("sales_orders",)).sales_orders
    month = F.last_day(F.col("order_ts").cast("date")).alias("month")
    totals = O.current_orders(orders).groupBy(month).agg(F.coalesce(F.sum("total_due"), F.lit(0)).alias("total"))
    changes = H.monthly_sales_restatements(orders.unionByName(orders)).groupBy("month").agg(F.sum("change").alias("total"))
    assert sorted(map(tuple, changes.collect())) == sorted(map(tuple, totals.collect()))


# Made-up versions of orders: (order, revision, customer, order time, total, modified).
VERSIONS = [
    (1, 1, 7, "2024-01-10", 10, "2024-01-10"),
    (1, 2, 7, "2024-01-05", 12, "2024-03-02"),  # earlier than first stated
    (2, 1, 7, "2024-02-20", None, "2024-02-20"),
    (2, 2, 8, "2024-02-20", 5, "2024-04-01"),  # moves to another customer
    (3, 1, 7, "2024-03-31", 3, "2024-02-01"),  # known before its time
    (3, 1, 7, "2024-03-31", 3, "2024-02-01"),
    (4, 2, 9, "2024-04-30", 1, "2024-05-01"),  # known only after the last month
]


def test_snapshots_show_what_was_known(spark):
    rows = [(o, r, c, dt.datetime.fromisoformat(t), total, dt.datetime.fromisoformat(m)) for o, r, c, t, total, m in VERSIONS]
    orders = spark.createDataFrame(
        rows, "order_id long, revision_number int, customer_id long, order_ts timestamp_ntz, total_due int, modified_ts timestamp_ntz"
    ).withColumn("total_due", F.col("total_due").cast("decimal(19,4)"))
    got = {
        (r.month.month, r.customer_id): (r.order_count, r.total_due and int(r.total_due), f"{r.last_order_ts:%m-%d}", r.customer_status)
        for r in H.customer_monthly_snapshots(orders, days=40).collect()
    }
    assert got == {
        (1, 7): (1, 10, "01-10", "Active"),
        (2, 7): (2, 10, "02-20", "Active"),
        (3, 7): (3, 15, "03-31", "Active"),
        (4, 7): (2, 15, "03-31", "Active"),
        (4, 8): (1, 5, "02-20", "Inactive"),
    }
