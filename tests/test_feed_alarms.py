"""Faulty deliveries of the order feed stand out from sound ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailspark.operators.alarms import order_feed_alarms
from retailspark.sources.tables import load_table
from tests.conftest import data_root

AMOUNTS = ("subtotal", "tax_amt", "freight", "total_due")


@pytest.fixture(scope="module")
def orders(spark):
    return load_table(spark, f"{data_root()}/sf0.1", "sales_orders")


@pytest.fixture(scope="module")
def settled_days(orders):
    """Deliveries of at least 100 rows after 28 daily ones of at least 100."""
    sizes = dict(orders.groupBy(F.to_date("modified_ts")).count().collect())
    before = [dt.timedelta(days=d) for d in range(29)]
    return sorted(day for day in sizes if all(sizes.get(day - d, 0) >= 100 for d in before))


# Faults made up for the test, one delivery each.
FAULTS = {
    "row_count": lambda df, hit: df.where(~hit | (F.rand(7) < 0.1)),
    "customer_id": lambda df, hit: df.withColumn("customer_id", F.when(~hit, F.col("customer_id"))),
    "amounts": lambda df, hit: df.withColumns(
        {c: F.when(hit, F.col(c) * 100).otherwise(F.col(c)).cast("decimal(19,4)") for c in AMOUNTS}
    ),
}


@pytest.mark.parametrize("fault", FAULTS)
def test_faulty_deliveries_score_highest(orders, settled_days, fault):
    for day in settled_days[:: len(settled_days) // 3]:
        rows = order_feed_alarms(FAULTS[fault](orders, F.to_date("modified_ts") == F.lit(day))).collect()
        found = next(r for r in rows if r.delivery_date == day)
        assert sum(r.alarm_score >= found.alarm_score for r in rows) <= 0.05 * len(rows)
        assert found.suspect in (AMOUNTS if fault == "amounts" else (fault,))


def test_later_deliveries_change_no_score(orders, settled_days):
    cut = settled_days[len(settled_days) // 2]
    early = order_feed_alarms(orders.where(F.to_date("modified_ts") <= F.lit(cut))).collect()
    every = {r.delivery_date: r for r in order_feed_alarms(orders).collect()}
    assert sum(r.row_count for r in every.values()) == orders.count()
    for row in early:
        same = every[row.delivery_date]
        assert (row.row_count, row.suspect) == (same.row_count, same.suspect)
        assert row.alarm_score == pytest.approx(same.alarm_score, abs=1e-6)


def test_empty_and_single_deliveries(orders):
    assert order_feed_alarms(orders.limit(0)).collect() == []
    (row,) = order_feed_alarms(orders.where("order_id is not null").limit(1)).collect()
    assert (row.row_count, row.alarm_score, row.suspect) == (1, 0.0, "row_count")
