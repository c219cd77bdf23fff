"""The reports on the seven-customer dataset, against hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailspark.operators import customers as C
from retailspark.operators import tax as X
from retailspark.plans import reports as R
from tests.golden import day, golden_rows, golden_tables


def ids(df):
    return [r.customer_id for r in df.collect()]


def test_top_customers(spark):
    t = golden_tables(spark)
    rows = R.top_customers(t).collect()
    assert [r.customer_id for r in rows] == [3, 2, 1, 7, 4]
    first = {r.customer_id: r for r in rows}
    assert first[1].addressing_title == "Dr. Stone" and first[1].country == "France"
    assert first[4].addressing_title == "Dear Vale"
    assert first[4].full_name is None and first[4].city is None and first[4].total_with_tax is None


def test_top_lapsed_customers_has_no_type_filter(spark):
    rows = R.top_lapsed_customers(golden_tables(spark)).collect()
    assert [r.customer_id for r in rows] == [3, 5]
    assert rows[1].customer_type == "S"


def test_customer_activity_365_days_is_active(spark):
    rows = R.customer_activity(golden_tables(spark)).collect()
    assert [(r.customer_id, r.customer_status) for r in rows] == [
        (7, "Active"),
        (4, "Inactive"),
        (3, "Inactive"),
        (2, "Active"),
        (1, "Active"),
    ]


def test_valuable_active_customers_keeps_customers_without_group_address(spark):
    rows = R.valuable_active_customers(golden_tables(spark)).collect()
    assert [r.customer_id for r in rows] == [2, 7, 1]
    by_id = {r.customer_id: r for r in rows}
    assert by_id[2].address_line1 is None
    assert (by_id[7].address_no, by_id[7].address_street) == ("", "Depot")
    assert (by_id[1].address_no, by_id[1].address_street) == ("12", "Pine St")


def test_valuable_active_customers_requiring_address(spark):
    assert ids(R.valuable_active_customers(golden_tables(spark), require_address=True)) == [7, 1]


EXPECTED_TAX_REPORT = [
    (dt.date(2023, 12, 31), None, None, 1, 1, 0, 10, 10, 1, None, None),
    (dt.date(2022, 12, 31), "CA", "Canada", 1, 1, 0, 4000, 4000, 1, 14.3, 1.0),
    (dt.date(2022, 12, 31), "FR", "France", 1, 1, 0, 3001, 3001, 1, None, None),
    (dt.date(2023, 12, 31), "US", "Northwest", 1, 1, 1, 2500, 2621, 1, 8.2, 0.67),
    (dt.date(2023, 12, 31), "US", "Southwest", 5, 1, 0, 50, 2621, 2, 8.2, 0.67),
    (dt.date(2023, 2, 28), "US", "Northwest", 1, 1, 1, 21, 71, 4, 8.2, 0.67),
    (dt.date(2022, 6, 30), "US", "Southwest", 1, 1, 1, 50, 50, 2, 8.2, 0.67),
]


def test_sales_tax_report(spark):
    got = [tuple(r) for r in R.sales_tax_report(golden_tables(spark)).collect()]
    assert got == EXPECTED_TAX_REPORT


def test_monthly_reports_share_rows(spark):
    t = golden_tables(spark)
    keys = {(r[0], r[1], r[2]) for r in EXPECTED_TAX_REPORT}
    for report in (R.monthly_sales_report, R.cumulative_sales_report, R.ranked_sales_report):
        assert {(r.month, r.country_code, r.region) for r in report(t).collect()} == keys
    monthly = [r.country_code for r in R.monthly_sales_report(t).collect()]
    assert monthly == ["US", "US", "US", "US", "FR", "CA", None]


def test_ranked_report_order_and_ties(spark):
    # Two regions of one country with equal totals share a rank and leave a gap.
    rows = golden_rows()
    rows["sales_orders"] = [o for o in rows["sales_orders"] if o["order_id"] in (101, 106)]
    rows["sales_orders"].append(dict(rows["sales_orders"][0], order_id=999, territory_id=2))
    got = [(r.region, r.country_sales_rank) for r in R.ranked_sales_report(golden_tables(spark, rows)).collect()]
    assert sorted(got) == [("Northwest", 1), ("Northwest", 3), ("Southwest", 1)]


def test_lapsed_boundary_keeps_time_of_day(spark):
    # 365 days and one second before the newest order is lapsed and Inactive.
    rows = golden_rows()
    last = day("2023-12-31") - dt.timedelta(days=365, seconds=1)
    rows["sales_orders"] = [o for o in rows["sales_orders"] if o["customer_id"] in (6,)]
    rows["sales_orders"].append(dict(rows["sales_orders"][0], order_id=500, customer_id=1, order_ts=last))
    t = golden_tables(spark, rows)
    assert [r.customer_id for r in C.lapsed_customers(t.sales_orders).collect()] == [1]
    status = {r.customer_id: r.customer_status for r in C.activity_status(t.accounts, t.sales_orders).collect()}
    assert status[1] == "Inactive" and status[6] == "Active"


def test_leap_day_makes_366_days(spark):
    rows = golden_rows()
    base = rows["sales_orders"][0]
    rows["sales_orders"] = [
        dict(base, order_id=1, customer_id=1, order_ts=day("2023-03-01")),
        dict(base, order_id=2, customer_id=2, order_ts=day("2024-03-01")),
    ]
    t = golden_tables(spark, rows)
    status = {r.customer_id: r.customer_status for r in C.activity_status(t.accounts, t.sales_orders).collect()}
    assert status[1] == "Inactive"


def test_newest_address_with_unknown_province_yields(spark):
    rows = golden_rows()
    rows["addresses"].append({"address_id": 12, "address_line1": "1 Lost Rd", "city": "X", "province_id": 99, "postal_code": "0"})
    rows["account_addresses"].append({"customer_id": 1, "address_id": 12, "address_type": "Home"})
    t = golden_tables(spark, rows)
    got = {r.customer_id: r.address_id for r in C.latest_address(t.account_addresses, t.addresses, t.provinces, t.countries).collect()}
    assert got[1] == 11


def test_empty_title_and_po_box(spark):
    rows = golden_rows()
    rows["contacts"][0]["title"] = ""
    rows["addresses"][0]["address_line1"] = "PO Box 7"
    t = golden_tables(spark, rows)
    profile = {r.customer_id: r for r in C.customer_profile(t.accounts, t.account_contacts, t.contacts).collect()}
    assert profile[1].addressing_title == " Stone"
    split = {r.address_id: (r.address_no, r.address_street) for r in C.split_address(t.addresses).collect()}
    assert split[10] == ("PO", "Box 7")


def test_repeated_order_row_counts(spark):
    rows = golden_rows()
    rows["sales_orders"].append(dict(rows["sales_orders"][0]))
    t = golden_tables(spark, rows)
    sales = {r.customer_id: r for r in C.customer_sales(t.sales_orders).collect()}
    assert sales[1].order_count == 2 and sales[1].total_with_tax == Decimal("5000.000")
    monthly = R.monthly_sales_report(t).where(F.col("region") == "Northwest").where(F.col("month") == dt.date(2023, 12, 31))
    row = monthly.collect()[0]
    assert row.order_count == 1 and row.total_with_tax == 5000


def test_large_monthly_total_does_not_overflow(spark):
    rows = golden_rows()
    rows["sales_orders"] = [dict(rows["sales_orders"][0], total_due=Decimal("3000000000.50"))]
    got = R.monthly_sales_report(golden_tables(spark, rows)).collect()[0]
    assert got.total_with_tax == 3000000001


def test_share_rounds_half_up_in_decimals(spark):
    # 23 of 40 provinces with a rate: 0.575 rounds to 0.58.
    provinces = [{"province_id": i, "province_code": "P", "province_name": f"P{i}", "country_code": "US"} for i in range(40)]
    rates = [{"tax_rate_id": i, "province_id": i, "tax_type": 1, "tax_rate": Decimal("5.0000"), "rate_name": "r"} for i in range(23)]
    t = golden_tables(spark, {"provinces": provinces, "tax_rates": rates})
    got = X.country_tax_stats(t.tax_rates, t.provinces).collect()
    assert [(r.country_code, r.taxed_province_share) for r in got] == [("US", 0.58)]


def test_null_only_rate_is_covered_not_averaged(spark):
    rows = golden_rows()
    rows["tax_rates"].append({"tax_rate_id": 50, "province_id": 3, "tax_type": 1, "tax_rate": None, "rate_name": "r"})
    t = golden_tables(spark, rows)
    got = {r.country_code: (r.mean_tax_rate, r.taxed_province_share) for r in X.country_tax_stats(t.tax_rates, t.provinces).collect()}
    assert got["US"] == (8.2, 1.0)


def test_no_orders_at_all(spark):
    t = golden_tables(spark, {"sales_orders": []})
    assert C.latest_order_date(t.sales_orders).collect()[0].as_of is None
    assert len(R.top_customers(t).collect()) == 5
    assert len(R.customer_activity(t).collect()) == 5
    assert R.top_lapsed_customers(t).count() == 0
    assert R.sales_tax_report(t).count() == 0


def test_tie_on_total_keeps_lower_id(spark):
    rows = golden_rows()
    base = rows["sales_orders"][0]
    rows["sales_orders"] = [dict(base, order_id=i, customer_id=c) for i, c in enumerate((3, 2, 1))]
    got = ids(R.top_customers(golden_tables(spark, rows), n=2))
    assert got == [1, 2]
