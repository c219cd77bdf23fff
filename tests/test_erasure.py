"""Removal of expired customers: what stays is complete, and nothing is left to remove."""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import functions as F

from retailspark.operators.erasure import without_expired
from retailspark.plans import jobs as J
from retailspark.plans import reports as R
from retailspark.sources.tables import load_tables
from tests.conftest import data_root


def test_second_run_deletes_nothing_and_sales_stay(spark):
    tables = load_tables(spark, f"{data_root()}/odd")
    database = "t_" + uuid.uuid4().hex[:10]
    log = J.erase_expired_customers(tables, database)
    assert {r.table_name for r in log.select("table_name").distinct().collect()} == {"accounts", "contacts", "addresses"}
    names = ("accounts", "contacts", "addresses", "account_contacts", "account_addresses", "sales_orders")
    left = dataclasses.replace(tables, **{name: spark.table(f"{database}.{name}") for name in names})
    for name in names[:3]:
        deleted = log.where(F.col("table_name") == name).count()
        assert getattr(left, name).count() + deleted == getattr(tables, name).count()
    assert left.sales_orders.columns == tables.sales_orders.columns
    assert without_expired(left)[1].isEmpty()
    assert R.monthly_sales_report(left).collect() == R.monthly_sales_report(tables).collect()
    expired = log.where("table_name = 'accounts'").select(F.col("record_id").alias("customer_id"))
    texts = left.sales_orders.join(expired, "customer_id").where("comment is not null or purchase_order_number is not null")
    assert texts.isEmpty()
    spark.sql(f"DROP DATABASE {database} CASCADE")
