"""Query entry points: each takes a SparkSession and the folder holding the raw
tables (``<base_dir>/<table>.parquet``) and returns a DataFrame.  Reports and current-state
tables are written to the report database first; the result is what was written.

Only the tables a query reads are loaded; the rest of the bundle is empty.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import alarms as AL
from retailspark.operators import anomalies as Y
from retailspark.operators import approx as A
from retailspark.operators import behaviour as B
from retailspark.operators import cohorts as K
from retailspark.operators import customers as C
from retailspark.operators import graph as G
from retailspark.operators import history as H
from retailspark.operators import orders as O
from retailspark.operators import quality as DQ
from retailspark.operators import sales as S
from retailspark.operators import tax as X
from retailspark.plans import jobs as J
from retailspark.plans import reports as R
from retailspark.sources.tables import Tables, load_tables

_CUSTOMER_TABLES = (
    "accounts",
    "account_contacts",
    "contacts",
    "account_addresses",
    "addresses",
    "provinces",
    "countries",
    "sales_orders",
)
_GEOGRAPHY = ("account_addresses", "addresses", "provinces", "countries")


def _tables(spark: SparkSession, base_dir: str, *names: str) -> Tables:
    return load_tables(spark, base_dir, names)


# --- customer building blocks ----------------------------------------------------


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "accounts", "account_contacts", "contacts")
    return C.customer_profile(t.accounts, t.account_contacts, t.contacts)


def latest_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, *_GEOGRAPHY)
    return C.latest_address(t.account_addresses, t.addresses, t.provinces, t.countries)


def latest_address_in_group(spark: SparkSession, base_dir: str, group: str = C.DEFAULT_GROUP) -> DataFrame:
    t = _tables(spark, base_dir, *_GEOGRAPHY, "territories")
    return C.latest_address_in_group(
        t.account_addresses, t.addresses, t.provinces, t.countries, t.territories, group
    )


def customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.customer_sales(_tables(spark, base_dir, "sales_orders").sales_orders)


def latest_order_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_order_date(_tables(spark, base_dir, "sales_orders").sales_orders)


def lapsed_customers(spark: SparkSession, base_dir: str, days: int = C.DEFAULT_DAYS) -> DataFrame:
    return C.lapsed_customers(_tables(spark, base_dir, "sales_orders").sales_orders, days)


def customer_reactivations(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.customer_reactivations(_orders(spark, base_dir))


def activity_status(spark: SparkSession, base_dir: str, days: int = C.DEFAULT_DAYS) -> DataFrame:
    t = _tables(spark, base_dir, "accounts", "sales_orders")
    return C.activity_status(t.accounts, t.sales_orders, days)


def valuable_customers(
    spark: SparkSession,
    base_dir: str,
    min_total: float = C.DEFAULT_MIN_TOTAL,
    min_orders: int = C.DEFAULT_MIN_ORDERS,
) -> DataFrame:
    return C.valuable_customers(_tables(spark, base_dir, "sales_orders").sales_orders, min_total, min_orders)


def split_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.split_address(_tables(spark, base_dir, "addresses").addresses)


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "accounts", "sales_orders")
    return C.customers_without_orders(t.accounts, t.sales_orders)


def customers_without_address(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "accounts", *_GEOGRAPHY)
    return C.customers_without_address(t.accounts, t.account_addresses, t.addresses, t.provinces, t.countries)


def address_group_moves(spark: SparkSession, base_dir: str, group: str = C.DEFAULT_GROUP) -> DataFrame:
    return R.address_group_moves(_tables(spark, base_dir, *_GEOGRAPHY, "territories"), group)


# --- customer reports ------------------------------------------------------------


def top_customers(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    report = R.top_customers(_tables(spark, base_dir, *_CUSTOMER_TABLES), n)
    return J.published(report, "top_customers", *R.by_total_desc())


def top_lapsed_customers(spark: SparkSession, base_dir: str, days: int = C.DEFAULT_DAYS, n: int = 200) -> DataFrame:
    report = R.top_lapsed_customers(_tables(spark, base_dir, *_CUSTOMER_TABLES), days, n)
    return J.published(report, "top_lapsed_customers", *R.by_total_desc())


def customer_activity(spark: SparkSession, base_dir: str, days: int = C.DEFAULT_DAYS, n: int = 500) -> DataFrame:
    report = R.customer_activity(_tables(spark, base_dir, *_CUSTOMER_TABLES), days, n)
    return J.published(report, "customer_activity", F.col("customer_id").desc())


def valuable_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.valuable_active_customers(_tables(spark, base_dir, *_CUSTOMER_TABLES, "territories"))
    return J.published(report, "valuable_active_customers", *R.by_place_and_last_order())


def valuable_active_customers_in_group(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.valuable_active_customers(_tables(spark, base_dir, *_CUSTOMER_TABLES, "territories"), require_address=True)
    return J.published(report, "valuable_active_customers_in_group", *R.by_place_and_last_order())


def top_customers_per_country(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return R.top_customers_per_country(_tables(spark, base_dir, *_CUSTOMER_TABLES), n)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.customer_360(_tables(spark, base_dir, *_CUSTOMER_TABLES))
    return J.published(report, "customer_360")


def country_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.country_customer_summary(_tables(spark, base_dir, "accounts", *_GEOGRAPHY, "sales_orders"))


# --- monthly sales reports -------------------------------------------------------


def _sales_tables(spark: SparkSession, base_dir: str) -> Tables:
    return _tables(spark, base_dir, "sales_orders", "territories")


def monthly_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.monthly_sales_report(_sales_tables(spark, base_dir))
    return J.published(report, "monthly_sales_report", *R.countries_descending())


def cumulative_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.cumulative_sales_report(_sales_tables(spark, base_dir))
    return J.published(report, "cumulative_sales_report", *R.by_country_and_month(newest_first=False))


def cumulative_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cumulative_sales_by_region(_sales_tables(spark, base_dir))


def ranked_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.ranked_sales_report(_sales_tables(spark, base_dir))
    return J.published(report, "ranked_sales_report", *R.by_country_and_month(newest_first=True))


def ranked_sales_report_for_region(spark: SparkSession, base_dir: str, region: str = "Northwest") -> DataFrame:
    return R.ranked_sales_report_for_region(_sales_tables(spark, base_dir), region)


def sales_tax_report(spark: SparkSession, base_dir: str) -> DataFrame:
    report = R.sales_tax_report(_tables(spark, base_dir, "sales_orders", "territories", "tax_rates", "provinces"))
    return J.published(report, "sales_tax_report", *R.by_country_and_month(newest_first=True))


def sales_tax_report_for_country(spark: SparkSession, base_dir: str, country: str = "AN") -> DataFrame:
    return R.sales_tax_report_for_country(
        _tables(spark, base_dir, "sales_orders", "territories", "tax_rates", "provinces"), country
    )


def monthly_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.monthly_rollup(t.sales_orders, t.territories)


def salesperson_monthly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.salesperson_monthly(_tables(spark, base_dir, "sales_orders").sales_orders)


def salesperson_territory_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.salesperson_territory_coverage(t.sales_orders, t.territories)


def territory_group_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.territory_group_monthly(t.sales_orders, t.territories)


def yearly_country_sales_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.yearly_country_growth(t.sales_orders, t.territories)


def order_status_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.status_monthly(t.sales_orders, t.territories)


def online_channel_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.channel_monthly(t.sales_orders, t.territories)


def orders_without_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.orders_without_territory(t.sales_orders, t.territories)


# --- tax -------------------------------------------------------------------------


def province_max_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "tax_rates", "provinces")
    return X.province_max_tax(t.tax_rates, t.provinces)


def country_tax_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "tax_rates", "provinces")
    return X.country_tax_stats(t.tax_rates, t.provinces)


def provinces_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "provinces", "tax_rates", "countries")
    return X.provinces_per_country(t.provinces, t.tax_rates, t.countries)


# --- order feed ------------------------------------------------------------------


def _orders(spark: SparkSession, base_dir: str):
    return _tables(spark, base_dir, "sales_orders").sales_orders


def dedupe_sales_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    report = O.dedupe_orders(_orders(spark, base_dir))
    return J.published(report, "dedupe_sales_orders")


def current_sales_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into its orders table, which keeps orders from earlier runs."""
    return J.current_sales_orders(_orders(spark, base_dir), J.default_output(spark, "current_sales_orders", base_dir))


def order_revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.revision_changes(_orders(spark, base_dir))


def validate_sales_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "sales_orders", "accounts", "territories")
    return J.validated_orders(t)


def customer_sales_current(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = (J.default_output(spark, job, base_dir) for job in ("current_sales_orders", "customer_sales_current"))
    return J.customer_sales_current(_orders(spark, base_dir), *paths)


def monthly_sales_current(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return S.monthly_sales(O.current_orders(t.sales_orders), t.territories)


def order_amount_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.amount_consistency(_orders(spark, base_dir))


def late_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.late_orders(_orders(spark, base_dir))


# --- warehouse and history ---------------------------------------------------------


def sales_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.sales_star_schema(_tables(spark, base_dir, "sales_orders", "accounts", "territories", *_GEOGRAPHY))


def repair_order_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.repaired_order_feed(_tables(spark, base_dir, "sales_orders", "accounts", "territories", *_GEOGRAPHY))


def monthly_sales_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.monthly_sales_restatements(_orders(spark, base_dir))


def customer_monthly_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.customer_monthly_snapshots(_tables(spark, base_dir, "sales_orders"))


def order_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Y.order_anomaly_scores(_orders(spark, base_dir))


def order_feed_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.order_feed_alarms(_orders(spark, base_dir))


# --- customer and order behaviour ----------------------------------------------------


def sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return B.sales_change_drivers(t.sales_orders, t.territories)


def daily_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.daily_order_backlog(_orders(spark, base_dir))


def erase_expired_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("accounts", "contacts", "account_contacts", "addresses", "account_addresses", "sales_orders")
    return J.erase_expired_customers(_tables(spark, base_dir, *names))


def winback_mailing_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "contacts", "account_contacts", "sales_orders")
    return J.winback_mailing_list(t, J.default_output(spark, "winback_mailing_list", base_dir))


def reorder_waiting_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "sales_orders", "accounts")
    return B.reorder_waiting_times(t.sales_orders, t.accounts)


# --- data quality ----------------------------------------------------------------


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return DQ.referential_integrity(load_tables(spark, base_dir))


def contact_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir, "accounts", "account_contacts", "contacts")
    return DQ.contact_quality(t.accounts, t.account_contacts, t.contacts)


# --- cohorts and scores ------------------------------------------------------------


def first_order_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.first_order_cohorts(_orders(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.cohort_retention(_orders(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.rfm_scores(_orders(spark, base_dir))


def monthly_active_customer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.monthly_active_counts(_orders(spark, base_dir))


# --- models ------------------------------------------------------------------------


# --- linked records ----------------------------------------------------------------


def shared_address_households(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.households(_tables(spark, base_dir, "account_addresses").account_addresses)


def duplicate_contact_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.duplicate_contacts(_tables(spark, base_dir, "contacts").contacts)


def merge_duplicate_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.merge_duplicate_contacts(_tables(spark, base_dir, "contacts", "account_contacts"))


def pseudonymized_export(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """The export under ``key``, else under the one in RETAILSPARK_EXPORT_KEY, else
    under a new random key, whose tokens match no other run."""
    key = key or os.environ.get("RETAILSPARK_EXPORT_KEY", "").encode() or secrets.token_bytes(32)
    return J.pseudonymized_export(load_tables(spark, base_dir), key)


# --- approximate and sampled figures -------------------------------------------------


def approx_monthly_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return A.approx_monthly_distinct_customers(t.sales_orders, t.territories)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return A.approx_order_value_quantiles(t.sales_orders, t.territories)


def approx_top_customers_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_top_customers_by_orders(_orders(spark, base_dir))


def sampled_monthly_sales_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _sales_tables(spark, base_dir)
    return A.sampled_monthly_sales_estimate(t.sales_orders, t.territories)


# --- jobs that write ---------------------------------------------------------------


def load_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.load_raw_tables(spark, base_dir)


def report_suite_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.report_suite_run(spark, base_dir)


def monthly_sales_partitioned_export(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = J.default_output(spark, "monthly_sales_export", base_dir)
    return J.export_monthly_sales(spark, _sales_tables(spark, base_dir), out_dir)


def merge_order_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    state_dir = J.default_output(spark, "order_batches", base_dir)
    return J.merge_order_batches(spark, _tables(spark, base_dir, "sales_orders"), state_dir)
