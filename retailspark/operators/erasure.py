"""Removal of the personal data of customers who have been inactive for long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.columns import days_after
from retailspark.operators.contacts import persons
from retailspark.operators.customers import as_of_value
from retailspark.session import ensure_checkpoint_dir
from retailspark.sources.tables import Tables

RETENTION_DAYS = 1095
# Free text of an order, which can name its customer.
ORDER_TEXTS = ("purchase_order_number", "comment")


def accounts_by_expiry(accounts: DataFrame, orders: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Every account with ``expired``: whether its last order, or its own last change
    if it never ordered, is more than ``days`` x 24 hours before the newest order."""
    last = orders.groupBy("customer_id").agg(F.max("order_ts").alias("last"))
    expired = days_after(F.coalesce("last", "modified_ts"), days) < as_of_value(orders)
    return accounts.join(last, "customer_id", "left").select("customer_id", F.coalesce(expired, F.lit(False)).alias("expired"))


def without_expired(tables: Tables, days: int = RETENTION_DAYS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The customer tables and the order feed as they remain, and a log of the rows deleted.

    Expired accounts go with their links.  An address goes if only expired
    accounts use it, and so do all contacts of a person together.  Orders stay,
    without the texts that can name a customer, so sales reports don't change.
    """
    ensure_checkpoint_dir(tables.accounts.sparkSession)
    accounts = accounts_by_expiry(tables.accounts, tables.sales_orders, days).checkpoint()
    expired = accounts.where("expired").select("customer_id")

    def only_expired(links: DataFrame, key: str) -> DataFrame:
        return links.join(accounts, "customer_id").groupBy(key).agg(F.bool_and("expired").alias("_all")).where("_all").select(key)

    people = persons(tables.contacts)
    gone = {
        "accounts": expired,
        "contacts": people.join(
            only_expired(tables.account_contacts.join(people, "contact_id"), "person"), "person", "left_semi"
        ).select("contact_id"),
        "addresses": tables.addresses.select("address_id").join(only_expired(tables.account_addresses, "address_id"), "address_id", "left_semi"),
    }
    gone = {name: ids.checkpoint() for name, ids in gone.items()}
    remaining = {name: getattr(tables, name).join(ids, ids.columns[0], "left_anti") for name, ids in gone.items()}
    for name in ("account_contacts", "account_addresses"):
        remaining[name] = getattr(tables, name).join(expired, "customer_id", "left_anti")
    orders = tables.sales_orders
    marked = orders.join(expired.withColumn("_expired", F.lit(True)), "customer_id", "left")
    remaining["sales_orders"] = marked.select(
        *(F.when(F.col("_expired").isNull(), F.col(c)).alias(c) if c in ORDER_TEXTS else c for c in orders.columns)
    )
    logs = [ids.select(F.lit(name).alias("table_name"), F.col(ids.columns[0]).alias("record_id")) for name, ids in gone.items()]
    return remaining, logs[0].unionByName(logs[1]).unionByName(logs[2])
