"""Keyed tables: merging, folding, reruns and rows that change hands."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailspark.operators import customers as C
from retailspark.operators import orders as O
from retailspark.plans import jobs as J
from retailspark.sources.keyed import KeyedTable
from retailspark.sources.tables import load_tables
from tests.conftest import data_root

SCHEMA = T.StructType().add("id", "long").add("revision", "integer").add("value", "string")


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("revision", ["revision", None])
def test_merges_equal_a_dictionary(spark, scratch, revision):
    rng = random.Random(5)
    table = KeyedTable(spark, scratch, SCHEMA, ("id",), revision, fold_at=0.5)
    expected, folders = {}, []
    assert table.read().collect() == []
    for size in (40, 3, 5, 30, 0, 8):
        ids = rng.sample([None, *range(60)], size)
        batch = [(i, rng.randrange(4), rng.choice(["a", "b", None])) for i in ids]
        changed = 0
        for row in batch:
            old = expected.get(row[0])
            if old is None or (row[1] > old[1] if revision else row != old):
                expected[row[0]] = row
                changed += 1
        frame = spark.createDataFrame(batch, SCHEMA)
        assert table.merge(frame) == changed
        assert table.merge(frame) == 0
        assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(map(repr, expected.values()))
        folders.append(len(table.parts()))
    assert folders[0] == 1 and max(folders) > 1 and 1 in folders[2:]


def test_an_unpublished_write_is_not_read(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ("id",), "revision")
    table.merge(spark.createDataFrame([(1, 1, "a")], SCHEMA))
    table._write(spark.createDataFrame([(1, 2, "b")], SCHEMA))  # as a stop before publishing leaves it
    assert [tuple(r) for r in table.read().collect()] == [(1, 1, "a")]


def test_feed_of_new_rows_keeps_stored_orders(spark, scratch):
    orders = load_tables(spark, f"{data_root()}/odd", ("sales_orders",)).sales_orders
    old, new = (orders.where(F.col("modified_ts") < "2024-06-01"), orders.where(F.col("modified_ts") >= "2024-06-01"))
    J.current_sales_orders(old, f"{scratch}/orders")
    assert _rows(J.current_sales_orders(new, f"{scratch}/orders")) == _rows(O.current_orders(orders))
    assert _rows(J.current_sales_orders(old, f"{scratch}/orders")) == _rows(O.current_orders(orders))


def test_customer_sales_follow_revisions(spark, scratch):
    orders = load_tables(spark, f"{data_root()}/sf0.001", ("sales_orders",)).sales_orders
    # Made up for the test: a later revision gives every order of one customer to another.
    donor = orders.where("customer_id is not null").agg(F.min("customer_id")).head()[0]
    moved = orders.where(F.col("customer_id") == donor).withColumns(
        {"revision_number": F.col("revision_number") + 90, "customer_id": F.lit(None).cast("long")}
    )
    for feed, seen in ((orders, orders), (moved.distinct(), orders.unionByName(moved)), (orders, orders.unionByName(moved))):
        sales = J.customer_sales_current(feed, f"{scratch}/orders", f"{scratch}/sales")
        expected = C.customer_sales(O.current_orders(seen))
        assert _rows(sales) == _rows(expected)
    assert sales.where(F.col("customer_id") == donor).isEmpty()
