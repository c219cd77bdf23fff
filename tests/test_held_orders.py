"""Streamed orders are released once their account has arrived, however late."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailspark.sources.tables import load_table
from retailspark.streaming import held_orders as HO
from retailspark.streaming import jobs as SJ
from tests.compare import diff_rows, duckdb_over
from tests.conftest import data_root


# Which halves of the orders (o) and accounts (a) arrive before each run.
ARRIVALS = [
    [("o", 0), ("a", 0), ("oa", 1)],
    [("a", 1), ("oa", 0), ("o", 1)],
    [("o", 0), ("o", 1), ("a", 0), ("a", 1)],
]


@pytest.mark.parametrize("arrival", ARRIVALS)
def test_every_order_of_arrival_releases_the_same_orders(spark, scratch, arrival):
    base = f"{data_root()}/odd"
    tables = {"o": load_table(spark, base, "sales_orders"), "a": load_table(spark, base, "accounts")}
    folders = {kind: f"{scratch}/{kind}" for kind in tables}
    for kind, rows in tables.items():
        rows.limit(0).write.parquet(folders[kind])
    out, read = f"{scratch}/out", 0
    for kinds, half in arrival:
        for kind in kinds:
            rows = tables[kind].where(F.pmod(F.xxhash64("customer_id", "modified_ts"), F.lit(2)) == half)
            rows.repartition(2).write.mode("append").parquet(folders[kind])
            read += rows.count() if kind == "o" else 0
        # Each run stops when it has caught up, and the next one resumes.
        SJ.run_until_caught_up(HO.start_held_orders(spark, folders["o"], folders["a"], out, f"{scratch}/ckpt", 1))
        released, quarantined = (t(out).read(spark) for t in (HO.released_orders_table, HO.quarantined_orders_table))
        held = HO.read_held_orders(spark, out)
        assert released.count() + quarantined.count() + held.count() == read
    assert quarantined.count() == tables["o"].where("customer_id is null").count() > 0
    assert held.join(tables["a"], "customer_id").count() == 0 < held.count()
    want = duckdb_over(base).execute(HO.RELEASED_ORDERS_SQL).fetchall()
    assert not diff_rows(released.collect(), want)


def test_a_batch_run_again_changes_nothing(spark, scratch):
    base = f"{data_root()}/sf0.001"
    orders, accounts = (load_table(spark, base, name) for name in ("sales_orders", "accounts"))
    orders.write.parquet(f"{scratch}/o")
    # Accounts delivered twice.
    accounts.unionByName(accounts).repartition(2).write.parquet(f"{scratch}/a")
    for attempt in ("first", "again"):
        # Without its progress, the job starts over and writes the same batches.
        SJ.run_until_caught_up(
            HO.start_held_orders(spark, f"{scratch}/o", f"{scratch}/a", f"{scratch}/out", f"{scratch}/{attempt}", 1)
        )
        released = HO.released_orders_table(f"{scratch}/out").read(spark)
        assert released.count() == orders.join(accounts, "customer_id").count()
