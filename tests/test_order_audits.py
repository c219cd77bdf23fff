"""Status groups, channels and the amount check on hand-built order rows.

The orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailspark.operators import orders as O
from retailspark.operators import sales as S
from tests.golden import _frame

JAN, FEB = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 3)


def _dec(v):
    return None if v is None else Decimal(v)


def _row(order_id, ts, status, online, subtotal, tax, freight, total, revision=1):
    return {
        "order_id": order_id,
        "revision_number": revision,
        "customer_id": 1,
        "order_ts": ts,
        "status": status,
        "online_order": online,
        "territory_id": 1,
        "subtotal": _dec(subtotal),
        "tax_amt": _dec(tax),
        "freight": _dec(freight),
        "total_due": _dec(total),
        "modified_ts": ts,
    }


ROWS = [
    _row(1, JAN, 5, True, "10.00", "1.00", "0.50", "11.50"),
    _row(2, JAN, 6, False, "10.00", "1.00", "0.50", "11.49"),
    _row(2, JAN, 6, False, "10.00", "1.00", "0.50", "11.49"),
    _row(3, JAN, 2, None, "5.00", None, "0.00", "5.00"),
    _row(4, FEB, 9, True, "1.00", "0.00", "0.00", "3.25"),
    _row(5, FEB, None, True, "2.00", "0.00", "0.00", "2.00"),
]


def test_amount_consistency_counts_and_largest_difference(spark):
    got = {r.month: r for r in O.amount_consistency(_frame(spark, "sales_orders", ROWS)).collect()}
    jan, feb = got[dt.date(2024, 1, 31)], got[dt.date(2024, 2, 29)]
    assert (jan.checked_rows, jan.unchecked_rows, jan.mismatched_rows) == (3, 1, 2)
    assert jan.max_abs_difference == Decimal("0.01")
    assert (feb.checked_rows, feb.unchecked_rows, feb.mismatched_rows) == (2, 0, 1)
    assert feb.max_abs_difference == Decimal("2.25")


def test_status_groups_keep_unknown_codes_apart(spark):
    orders = _frame(spark, "sales_orders", ROWS)
    territories = _frame(spark, "territories", [{"territory_id": 1, "territory_name": "North", "country_code": "AA"}])
    got = {(r.month.month, r.status_group): (r.order_rows, r.order_count) for r in S.status_monthly(orders, territories).collect()}
    assert got == {
        (1, "shipped"): (1, 1),
        (1, "cancelled"): (2, 1),
        (1, "in progress"): (1, 1),
        (2, None): (2, 2),
    }


def test_channels_split_online_offline_and_unknown(spark):
    orders = _frame(spark, "sales_orders", ROWS)
    territories = _frame(spark, "territories", [{"territory_id": 1, "territory_name": "North", "country_code": "AA"}])
    got = {(r.month.month, r.online_order): (r.order_count, r.total_with_tax) for r in S.channel_monthly(orders, territories).collect()}
    assert got == {(1, True): (1, 12), (1, False): (1, 23), (1, None): (1, 5), (2, True): (2, 5)}
