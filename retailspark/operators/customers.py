"""Customer building blocks: profiles, addresses, order summaries, activity.

Every function is a lazy DataFrame transformation.  Joins are equi-joins on
the natural keys, so Spark co-partitions the customer-keyed inputs on
``customer_id`` and reuses that partitioning across the profile, address and
sales joins.  The small geography tables fall under Spark's size-checked
broadcast threshold; nothing here forces a broadcast of data that can grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import (
    ACTIVE,
    active_since,
    address_number,
    address_street,
    addressing_title,
    days_after,
    days_before,
    full_name,
    money_3,
    month_end,
)

IDENTITY_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "addressing_title",
    "email",
    "phone",
    "account_number",
    "customer_type",
)
ADDRESS_COLUMNS = ("customer_id", "address_id", "address_line1", "address_line2", "city", "state", "country")
SALES_COLUMNS = ("order_count", "total_with_tax", "last_order_ts")

# Default parameters of the customer reports.
DEFAULT_GROUP = "North America"
DEFAULT_DAYS = 365
DEFAULT_MIN_TOTAL = 2500
DEFAULT_MIN_ORDERS = 5
INDIVIDUAL = "I"


def customer_profile(accounts: DataFrame, account_contacts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Identity and contact details of every account linked to a person.

    Accounts without a link, or whose linked contact is missing, drop out.
    Text is kept exactly as stored.
    """
    links = account_contacts.select("customer_id", "contact_id")
    people = contacts.select("contact_id", "title", "first_name", "last_name", "email", "phone")
    return (
        accounts.select("customer_id", "account_number", "customer_type")
        .join(links, "customer_id")
        .join(people, "contact_id")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            full_name().alias("full_name"),
            addressing_title().alias("addressing_title"),
            "email",
            "phone",
            "account_number",
            "customer_type",
        )
    )


def address_candidates(
    account_addresses: DataFrame, addresses: DataFrame, provinces: DataFrame, countries: DataFrame
) -> DataFrame:
    """Account-address links whose address, province and country all exist,
    with the province name as ``state`` and the country name as ``country``."""
    return (
        account_addresses.select("customer_id", "address_id")
        .join(
            addresses.select("address_id", "address_line1", "address_line2", "city", "province_id"),
            "address_id",
        )
        .join(
            provinces.select("province_id", F.col("province_name").alias("state"), "country_code"),
            "province_id",
        )
        .join(countries.select("country_code", F.col("country_name").alias("country")), "country_code")
    )


def newest_per_customer(candidates: DataFrame, keep: tuple[str, ...] = ADDRESS_COLUMNS) -> DataFrame:
    """The candidate with the highest address id per customer.

    Top-1 per key: Spark plans this as a WindowGroupLimit on both sides of the
    shuffle, so a customer with very many links sends one row per map task.
    """
    newest = Window.partitionBy("customer_id").orderBy(F.col("address_id").desc())
    return (
        candidates.withColumn("_pick", F.row_number().over(newest))
        .where(F.col("_pick") == 1)
        .select(*keep)
    )


def latest_address(
    account_addresses: DataFrame, addresses: DataFrame, provinces: DataFrame, countries: DataFrame
) -> DataFrame:
    """Each customer's usable address with the highest address id.

    The geography joins run before the pick, so an address with an unknown
    province or country yields to an older usable one.
    """
    return newest_per_customer(address_candidates(account_addresses, addresses, provinces, countries))


def countries_in_group(territories: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Country codes served by at least one territory of ``group``."""
    return territories.where(F.col("territory_group") == F.lit(group)).select("country_code")


def latest_address_in_group(
    account_addresses: DataFrame,
    addresses: DataFrame,
    provinces: DataFrame,
    countries: DataFrame,
    territories: DataFrame,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Each customer's newest usable address in a country served by ``group``.

    The group test is a semi-join, so several territories in one country never
    repeat a candidate, and it runs before the pick: a customer who moved away
    keeps their newest in-group address.
    """
    candidates = address_candidates(account_addresses, addresses, provinces, countries).join(
        countries_in_group(territories, group), "country_code", "left_semi"
    )
    return newest_per_customer(candidates)


def customer_sales(orders: DataFrame) -> DataFrame:
    """Per customer id: order rows, lifetime total (3 places), last order time.

    Every row counts, repeats and revisions included; NULL customer ids form a
    group of their own.  Partial aggregation before the shuffle keeps a hot
    customer to one row per map task.
    """
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        money_3("total_due").alias("total_with_tax"),
        F.max("order_ts").alias("last_order_ts"),
    )


def latest_order_date(orders: DataFrame) -> DataFrame:
    """One row: ``as_of``, the newest order time in the feed (NULL if empty)."""
    return orders.agg(F.max("order_ts").alias("as_of"))


def as_of_value(orders: DataFrame) -> Column:
    """The newest order time as a scalar subquery column.

    Spark computes it once and uses the value in every row, with no join.
    """
    return latest_order_date(orders).scalar()


def lapsed_filter(last_order_ts: str | Column, as_of: Column, days: int = DEFAULT_DAYS) -> Column:
    """True when the last order plus ``days`` (time kept) is strictly before ``as_of``."""
    last = F.col(last_order_ts) if isinstance(last_order_ts, str) else last_order_ts
    return days_after(last, days) < as_of


def lapsed_customers(orders: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Customers whose last order is more than ``days`` before the newest order."""
    return (
        customer_sales(orders.where(F.col("customer_id").isNotNull()))
        .where(lapsed_filter("last_order_ts", as_of_value(orders), days))
    )


def customer_reactivations(orders: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Orders that follow the customer's one before by more than ``days`` x 24 hours,
    with the time of that one.

    ``days`` is at least 31, so no such gap lies within a month; a customer's
    first and last order of each month tell all of them.
    """
    if days < 31:
        raise ValueError("days must be at least 31")
    months = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_end("order_ts").alias("_month"))
        .agg(F.min("order_ts").alias("order_ts"), F.max("order_ts").alias("_last"))
    )
    before = F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_month"))
    return (
        months.withColumn("previous_order_ts", before)
        .where(days_after("previous_order_ts", days) < F.col("order_ts"))
        .select("customer_id", "order_ts", "previous_order_ts")
    )


def activity_status(accounts: DataFrame, orders: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every account labelled Active or Inactive against the newest order."""
    last = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_ts").alias("last_order_ts")
    )
    return (
        accounts.select("customer_id")
        .join(last, "customer_id", "left")
        .select(
            "customer_id",
            "last_order_ts",
            active_since("last_order_ts", as_of_value(orders), days).alias("customer_status"),
        )
    )


def valuable_filter(min_total: float = DEFAULT_MIN_TOTAL, min_orders: int = DEFAULT_MIN_ORDERS) -> Column:
    """Lifetime total (as rounded) at least ``min_total`` or at least
    ``min_orders`` order rows; a NULL total passes on the count only."""
    total_ok = F.coalesce(F.col("total_with_tax") >= F.lit(min_total), F.lit(False))
    count_ok = F.coalesce(F.col("order_count") >= F.lit(min_orders), F.lit(False))
    return total_ok | count_ok


def valuable_customers(
    orders: DataFrame, min_total: float = DEFAULT_MIN_TOTAL, min_orders: int = DEFAULT_MIN_ORDERS
) -> DataFrame:
    """Customer ids whose total reaches ``min_total`` or who placed at least
    ``min_orders`` order rows."""
    return (
        customer_sales(orders.where(F.col("customer_id").isNotNull()))
        .where(valuable_filter(min_total, min_orders))
        .select("customer_id", "order_count", "total_with_tax")
    )


def split_address(addresses: DataFrame) -> DataFrame:
    """Every address with line 1 split at its first space."""
    return addresses.select(
        "address_id",
        "address_line1",
        address_number("address_line1").alias("address_no"),
        address_street("address_line1").alias("address_street"),
    )


def customers_without_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts whose id matches no order row (an anti-join; NULL ids match nothing).

    The feed's ids are made distinct first, so a customer with very many orders
    crosses the shuffle once per task.
    """
    ids = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return accounts.join(ids, "customer_id", "left_anti").select("customer_id", "account_number", "customer_type", "territory_id")


def customers_without_address(
    accounts: DataFrame,
    account_addresses: DataFrame,
    addresses: DataFrame,
    provinces: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Accounts with no usable address, and how many address links they have."""
    usable = address_candidates(account_addresses, addresses, provinces, countries).select("customer_id")
    links = account_addresses.groupBy("customer_id").agg(F.count(F.lit(1)).alias("address_links"))
    return (
        accounts.select("customer_id", "account_number", "customer_type")
        .join(usable, "customer_id", "left_anti")
        .join(links, "customer_id", "left")
        .select(
            "customer_id",
            "account_number",
            "customer_type",
            F.coalesce("address_links", F.lit(0)).cast("bigint").alias("address_links"),
        )
    )


def active_label(as_of: Column, days: int = DEFAULT_DAYS) -> Column:
    return active_since("last_order_ts", as_of, days).alias("customer_status")


__all__ = [
    "ACTIVE",
    "ADDRESS_COLUMNS",
    "IDENTITY_COLUMNS",
    "SALES_COLUMNS",
    "activity_status",
    "active_label",
    "active_since_col",
    "address_candidates",
    "as_of_value",
    "countries_in_group",
    "customer_profile",
    "customer_reactivations",
    "customer_sales",
    "customers_without_address",
    "customers_without_orders",
    "lapsed_customers",
    "lapsed_filter",
    "latest_address",
    "latest_address_in_group",
    "latest_order_date",
    "newest_per_customer",
    "split_address",
    "valuable_customers",
    "valuable_filter",
]


def active_since_col(as_of: Column, days: int = DEFAULT_DAYS) -> Column:
    """True when ``last_order_ts`` is at or after ``as_of`` minus ``days``."""
    return F.col("last_order_ts") >= days_before(as_of, days)
