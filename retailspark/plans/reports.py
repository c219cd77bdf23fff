"""The customer and sales reports, composed from the operators.

Each report takes the bundle of raw tables and returns a lazy, ordered
DataFrame.  Top-k reports end in ``orderBy(...).limit(n)``, which Spark runs as
a per-partition top-k followed by one small merge (no full sort).  Ties on the
sort key are broken by ``customer_id`` ascending so the kept rows are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.columns import ACTIVE, address_number, address_street
from retailspark.operators import customers as C
from retailspark.operators import sales as S
from retailspark.operators import tax as X
from retailspark.session import ensure_checkpoint_dir
from retailspark.sources.tables import Tables

_TOP_CUSTOMER_COLUMNS = (
    *C.IDENTITY_COLUMNS,
    "city",
    "address_line1",
    "address_line2",
    "state",
    "country",
    *C.SALES_COLUMNS,
)
_LAPSED_COLUMNS = (
    *C.IDENTITY_COLUMNS,
    "city",
    "state",
    "country",
    "address_line1",
    "address_line2",
    *C.SALES_COLUMNS,
)
_VALUABLE_COLUMNS = (
    *C.IDENTITY_COLUMNS,
    "city",
    "state",
    "country",
    "address_line1",
    "address_line2",
    "address_no",
    "address_street",
    "order_count",
    "total_with_tax",
    "customer_status",
    "last_order_ts",
)
TAX_REPORT_COLUMNS = (
    *S.MONTHLY_COLUMNS,
    "cumulative_total",
    "country_sales_rank",
    "mean_tax_rate",
    "taxed_province_share",
)


def with_totals(t: Tables) -> Tables:
    """``t`` with its sales totals per customer and per month, each worked out
    once and written to the checkpoint folder for all reports to read."""
    ensure_checkpoint_dir(t.sales_orders.sparkSession)
    return t.replace(
        customer_totals=C.customer_sales(t.sales_orders).checkpoint(),
        monthly_totals=S.monthly_sales(t.sales_orders, t.territories).checkpoint(),
    )


def _customer_sales(t: Tables) -> DataFrame:
    return C.customer_sales(t.sales_orders) if t.customer_totals is None else t.customer_totals


def _as_of(t: Tables) -> Column:
    """The newest order time of all rows; orders without a customer have a total too."""
    if t.customer_totals is None:
        return C.as_of_value(t.sales_orders)
    return C.as_of_value(t.customer_totals.withColumnRenamed("last_order_ts", "order_ts"))


def _accounts_of_type(t: Tables, customer_type: str | None) -> DataFrame:
    if customer_type is None:
        return t.accounts
    return t.accounts.where(F.col("customer_type") == F.lit(customer_type))


def _profile(t: Tables, customer_type: str | None) -> DataFrame:
    return C.customer_profile(_accounts_of_type(t, customer_type), t.account_contacts, t.contacts)


def _latest_address(t: Tables) -> DataFrame:
    return C.latest_address(t.account_addresses, t.addresses, t.provinces, t.countries).drop("address_id")


def by_total_desc():
    """Highest total first, ties by customer id."""
    return (F.col("total_with_tax").desc_nulls_last(), F.col("customer_id").asc())


def _kept(top: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A top-k result (at most k rows) written once to the checkpoint folder,
    so the ranking runs once although its rows are used more than once, and
    its ids as a broadcast table (at most k rows)."""
    ensure_checkpoint_dir(top.sparkSession)
    top = top.checkpoint()
    return top, F.broadcast(top.select("customer_id").distinct())


def _with_latest_address(t: Tables, top: DataFrame, ids: DataFrame) -> DataFrame:
    """``top`` with each row's latest address (NULL columns without one).

    The kept ``ids`` semi-join the address links first, so the address
    lookup and newest-address window run only over the kept customers instead
    of every customer.  The latest address is unique per customer, so the
    left join neither drops nor repeats rows.
    """
    links = t.account_addresses.join(ids, "customer_id", "left_semi")
    address = C.latest_address(links, t.addresses, t.provinces, t.countries).drop("address_id")
    return top.join(address, "customer_id", "left")


def top_customers(t: Tables, n: int = 200) -> DataFrame:
    """The ``n`` individual customers with the highest lifetime total.

    Customers without orders or without an address stay, with NULL figures.
    The ranking comes first; addresses are looked up for the kept rows only.
    """
    top, ids = _kept(rank_top_customers(t, n))
    return _with_latest_address(t, top, ids).orderBy(*by_total_desc()).limit(n).select(*_TOP_CUSTOMER_COLUMNS)


def rank_top_customers(t: Tables, n: int = 200) -> DataFrame:
    """The ranking step of ``top_customers``: the ``n`` individual customers
    with the highest lifetime total, with profile and sales, before the
    address lookup."""
    return (
        _profile(t, C.INDIVIDUAL)
        .join(_customer_sales(t), "customer_id", "left")
        .orderBy(*by_total_desc())
        .limit(n)
    )


def top_lapsed_customers(t: Tables, days: int = C.DEFAULT_DAYS, n: int = 200) -> DataFrame:
    """The ``n`` highest-spending linked customers of any type whose last order
    lies more than ``days`` before the newest order."""
    lapsed = _customer_sales(t).where(
        C.lapsed_filter("last_order_ts", _as_of(t), days)
    )
    top, ids = _kept(_profile(t, None).join(lapsed, "customer_id").orderBy(*by_total_desc()).limit(n))
    return _with_latest_address(t, top, ids).orderBy(*by_total_desc()).limit(n).select(*_LAPSED_COLUMNS)


def customer_activity(t: Tables, days: int = C.DEFAULT_DAYS, n: int = 500) -> DataFrame:
    """Individual customers labelled Active or Inactive; the ``n`` highest ids.

    The cut depends on ids only, so it is taken on the profiles first; the
    order feed is then semi-joined with the kept ids (at most ``n``) before
    the per-customer sales are aggregated and shuffled, and addresses are
    looked up for the kept customers only.  ``as_of`` still covers the whole
    feed.
    """
    newest_first = F.col("customer_id").desc()
    top, ids = _kept(_profile(t, C.INDIVIDUAL).orderBy(newest_first).limit(n))
    if t.customer_totals is None:
        sales = C.customer_sales(t.sales_orders.join(ids, "customer_id", "left_semi"))
    else:
        sales = t.customer_totals
    labelled = top.join(sales, "customer_id", "left").withColumn(
        "customer_status", C.active_label(_as_of(t), days)
    )
    return (
        _with_latest_address(t, labelled, ids)
        .orderBy(newest_first)
        .limit(n)
        .select(*_LAPSED_COLUMNS, "customer_status")
    )


def by_place_and_last_order():
    """Country and state, then newest order first."""
    return (
        F.col("country").asc_nulls_first(),
        F.col("state").asc_nulls_first(),
        F.col("last_order_ts").desc_nulls_last(),
        F.col("customer_id").asc(),
    )


def valuable_active_customers(
    t: Tables,
    group: str = C.DEFAULT_GROUP,
    min_total: float = C.DEFAULT_MIN_TOTAL,
    min_orders: int = C.DEFAULT_MIN_ORDERS,
    days: int = C.DEFAULT_DAYS,
    n: int = 500,
    require_address: bool = False,
) -> DataFrame:
    """Active individual customers meeting either spending threshold, with
    their newest address in ``group`` split into number and street.

    With ``require_address=False`` customers without an in-group address stay
    with NULL address columns; with ``True`` they are dropped before the cut.
    """
    in_group = C.latest_address_in_group(
        t.account_addresses, t.addresses, t.provinces, t.countries, t.territories, group
    ).drop("address_id")
    as_of = _as_of(t)
    qualifying = _customer_sales(t).where(
        C.valuable_filter(min_total, min_orders) & (C.active_since_col(as_of, days))
    )
    return (
        _profile(t, C.INDIVIDUAL)
        .join(qualifying, "customer_id")
        .join(in_group, "customer_id", "inner" if require_address else "left")
        .withColumn("address_no", address_number("address_line1"))
        .withColumn("address_street", address_street("address_line1"))
        .withColumn("customer_status", F.lit(ACTIVE))
        .orderBy(*by_place_and_last_order())
        .limit(n)
        .select(*_VALUABLE_COLUMNS)
    )


def top_customers_per_country(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` individual customers with the highest total per country of
    their latest address (no address: one NULL country group).

    ``row_number() <= n`` over a country window is planned as a
    WindowGroupLimit before the shuffle, so each map task sends at most ``n``
    rows per country even when one country holds most customers.
    """
    ranked = Window.partitionBy("country").orderBy(*by_total_desc())
    return (
        _profile(t, C.INDIVIDUAL)
        .join(_customer_sales(t).where(F.col("total_with_tax").isNotNull()), "customer_id")
        .join(_latest_address(t), "customer_id", "left")
        .withColumn("rank_in_country", F.row_number().over(ranked))
        .where(F.col("rank_in_country") <= n)
        .select("country", "rank_in_country", "customer_id", "full_name", "order_count", "total_with_tax")
    )


def customer_360(t: Tables, days: int = C.DEFAULT_DAYS) -> DataFrame:
    """One wide row per account: identity, latest address, lifetime sales and
    activity status; every account stays, missing parts are NULL."""
    person = t.account_contacts.select("customer_id", "contact_id").join(
        t.contacts.select("contact_id", "first_name", "last_name", "email"), "contact_id"
    )
    return (
        t.accounts.select("customer_id", "account_number", "customer_type")
        .join(person, "customer_id", "left")
        .join(_latest_address(t), "customer_id", "left")
        .join(_customer_sales(t), "customer_id", "left")
        .select(
            "customer_id",
            "account_number",
            "customer_type",
            F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
            "email",
            "city",
            "state",
            "country",
            "order_count",
            "total_with_tax",
            "last_order_ts",
            C.active_label(_as_of(t), days),
        )
    )


def country_customer_summary(t: Tables, days: int = C.DEFAULT_DAYS) -> DataFrame:
    """Per country of the latest address: accounts, active, lapsed, sales."""
    as_of = _as_of(t)
    per_customer = (
        t.accounts.select("customer_id")
        .join(_latest_address(t).select("customer_id", "country"), "customer_id", "left")
        .join(_customer_sales(t), "customer_id", "left")
    )
    return per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(C.active_since_col(as_of, days), F.lit(1))).alias("active"),
        F.count(F.when(C.lapsed_filter("last_order_ts", as_of, days), F.lit(1))).alias("lapsed"),
        F.sum("total_with_tax").cast("decimal(38,3)").alias("total_with_tax"),
    )


def address_group_moves(t: Tables, group: str = C.DEFAULT_GROUP) -> DataFrame:
    """Customers whose newest address lies outside ``group`` while they still
    hold an address inside it, with both countries."""
    candidates = C.address_candidates(t.account_addresses, t.addresses, t.provinces, t.countries)
    latest = C.newest_per_customer(candidates, ("customer_id", "address_id", "country_code", "country"))
    group_countries = C.countries_in_group(t.territories, group)
    in_group = C.newest_per_customer(
        candidates.join(group_countries, "country_code", "left_semi"), ("customer_id", "address_id", "country")
    )
    return (
        latest.join(group_countries, "country_code", "left_anti")
        .select(
            "customer_id",
            F.col("address_id").alias("latest_address_id"),
            F.col("country").alias("latest_country"),
        )
        .join(
            in_group.select(
                "customer_id",
                F.col("address_id").alias("in_group_address_id"),
                F.col("country").alias("in_group_country"),
            ),
            "customer_id",
        )
        .where(F.col("latest_address_id") != F.col("in_group_address_id"))
    )


# --- monthly sales reports -------------------------------------------------------


def _monthly(t: Tables, region: str | None = None, country: str | None = None) -> DataFrame:
    monthly = S.monthly_sales(t.sales_orders, t.territories) if t.monthly_totals is None else t.monthly_totals
    if region is not None:
        monthly = monthly.where(F.col("region") == F.lit(region))
    if country is not None:
        monthly = monthly.where(F.col("country_code") == F.lit(country))
    return monthly


def by_country_and_month(newest_first: bool):
    """Country, month in the given direction, region."""
    month = F.col("month").desc() if newest_first else F.col("month").asc()
    return F.col("country_code").asc_nulls_first(), month, F.col("region").asc_nulls_first()


def countries_descending():
    return F.col("country_code").desc_nulls_last(), F.col("month").asc(), F.col("region").asc_nulls_first()


def monthly_sales_report(t: Tables) -> DataFrame:
    """Orders, customers, salespeople and total per month, country and region,
    countries in descending order."""
    return _monthly(t).orderBy(*countries_descending())


def cumulative_sales_report(t: Tables) -> DataFrame:
    """Monthly sales with a running total per country through each month
    (every region of a month shows the country's value)."""
    return S.cumulative_sales(_monthly(t)).orderBy(*by_country_and_month(newest_first=False))


def cumulative_sales_by_region(t: Tables) -> DataFrame:
    """Monthly sales with a running total per country and region pair."""
    return S.cumulative_sales(_monthly(t), ("country_code", "region")).orderBy(
        F.col("country_code").asc_nulls_first(), F.col("region").asc_nulls_first(), F.col("month").asc()
    )


def ranked_sales_report(t: Tables, region: str | None = None) -> DataFrame:
    """Monthly sales with the per-country running total and sales rank.

    An optional ``region`` filter runs before the windows.
    """
    return S.ranked_sales(_monthly(t, region=region)).orderBy(*by_country_and_month(newest_first=True))


def ranked_sales_report_for_region(t: Tables, region: str = "Northwest") -> DataFrame:
    """The ranked report for one sales region, windows computed after the filter."""
    return S.ranked_sales(_monthly(t, region=region)).orderBy(
        F.col("month").desc(), F.col("country_code").asc_nulls_first()
    )


def sales_tax_report(t: Tables, country: str | None = None) -> DataFrame:
    """The ranked monthly report with each country's mean provincial top tax
    rate and the share of its provinces that have a rate.

    An optional ``country`` filter runs before the windows; as the windows are
    per country, the kept rows have the same values as without it.
    """
    ranked = S.ranked_sales(_monthly(t, country=country))
    stats = X.country_tax_stats(t.tax_rates, t.provinces)
    return (
        ranked.join(stats, "country_code", "left")
        .select(*TAX_REPORT_COLUMNS)
        .orderBy(*by_country_and_month(newest_first=True))
    )


def sales_tax_report_for_country(t: Tables, country: str = "AN") -> DataFrame:
    """The sales tax report for one country, ordered by month descending."""
    return sales_tax_report(t, country=country).orderBy(
        F.col("month").desc(), F.col("region").asc_nulls_first()
    )
