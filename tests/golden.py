"""A seven-customer dataset with hand-worked report results.

All names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from retailspark.sources.tables import TABLE_NAMES, Tables, struct_of

TS = dt.datetime(2020, 1, 1)


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = struct_of(name)
    full = [tuple(row.get(f.name, TS if f.name == "modified_ts" else None) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


def day(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_rows() -> dict[str, list[dict]]:
    countries = [("US", "United States"), ("CA", "Canada"), ("FR", "France")]
    provinces = [(1, "Washington", "US"), (2, "Texas", "US"), (3, "Oregon", "US"), (4, "Ontario", "CA"), (5, "Nord", "FR")]
    territories = [
        (1, "Northwest", "US", "North America"),
        (2, "Southwest", "US", "North America"),
        (3, "Canada", "CA", "North America"),
        (4, "France", "FR", "Europe"),
    ]
    taxes = [(1, "8.80"), (2, "6.25"), (2, "7.50"), (4, "7.00"), (4, "14.25")]
    people = {
        1: ("I", "Dr.", "Ari", "Stone"),
        2: ("I", None, "Bo", "Marsh"),
        3: ("I", None, "Cam", "Reed"),
        4: ("I", None, None, "Vale"),
        5: ("S", None, "Eli", "Frost"),
    }
    addresses = {1: [(10, "12 Pine St", 1), (11, "3 Rue Haute", 5)], 2: [(20, "8 Rue Basse", 5)], 3: [(30, "5 King St", 4)], 7: [(70, "Depot", 2)]}
    orders = [
        (101, 1, "2023-12-05", "2500.00", 1, 900),
        (102, 2, "2022-12-31", "3000.50", 4, None),
        (103, 3, "2022-12-30", "4000.00", 3, None),
        (104, 5, "2022-06-15", "49.50", 2, 901),
        (105, 6, "2023-12-31", "10.49", None, None),
        (106, 6, "2023-02-10", "20.50", 1, 900),
        (107, 7, "2023-12-01", "10.00", 2, None),
        (108, 7, "2023-12-02", "10.00", 2, None),
        (109, 7, "2023-12-03", "10.00", 2, None),
        (110, 7, "2023-12-04", "10.00", 2, None),
        (111, 7, "2023-12-05", "10.00", 2, None),
    ]
    people[7] = ("I", None, "Gale", "Brook")
    accounts = [{"customer_id": c, "account_number": f"AW{c:08d}", "customer_type": "S" if c in (5, 6) else "I"} for c in range(1, 8)]
    return {
        "countries": [{"country_code": c, "country_name": n} for c, n in countries],
        "provinces": [{"province_id": i, "province_code": n[:2].upper(), "province_name": n, "country_code": c} for i, n, c in provinces],
        "territories": [
            {"territory_id": i, "territory_name": n, "country_code": c, "territory_group": g} for i, n, c, g in territories
        ],
        "tax_rates": [{"tax_rate_id": k, "province_id": p, "tax_type": 1, "tax_rate": Decimal(r), "rate_name": "rate"} for k, (p, r) in enumerate(taxes)],
        "accounts": accounts,
        "contacts": [
            {"contact_id": 100 + c, "title": t, "first_name": f, "last_name": last, "email": f"p{c}@example.com", "phone": f"555-010{c}"}
            for c, (_, t, f, last) in people.items()
        ],
        "account_contacts": [{"customer_id": c, "contact_id": 100 + c} for c in people],
        "addresses": [
            {"address_id": a, "address_line1": line, "city": "Town", "province_id": p, "postal_code": "00000"}
            for rows in addresses.values()
            for a, line, p in rows
        ],
        "account_addresses": [
            {"customer_id": c, "address_id": a, "address_type": "Home"} for c, rows in addresses.items() for a, _, _ in rows
        ],
        "sales_orders": [
            {
                "order_id": o,
                "revision_number": 1,
                "customer_id": c,
                "order_ts": day(ts),
                "status": 5,
                "online_order": False,
                "territory_id": t,
                "salesperson_id": sp,
                "subtotal": Decimal(total),
                "tax_amt": Decimal("0"),
                "freight": Decimal("0"),
                "total_due": Decimal(total),
                "modified_ts": day(ts),
            }
            for o, c, ts, total, t, sp in orders
        ],
    }


def golden_tables(spark: SparkSession, overrides: dict[str, list[dict]] | None = None) -> Tables:
    rows = golden_rows()
    rows.update(overrides or {})
    return Tables(**{name: _frame(spark, name, rows[name]) for name in TABLE_NAMES})
