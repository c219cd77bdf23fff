"""Reactivations found as orders stream in, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.operators import customers as C
from retailspark.session import RECOMMENDED_CONF
from retailspark.sources.tables import load_table
from retailspark.streaming import jobs as SJ
from retailspark.streaming import reactivations as RA
from tests.conftest import data_root

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def test_spells_merge_within_the_lapse():
    starts, ends = RA.merge_spells(np.array([50, 0, 11, 20, 61]), np.array([50, 10, 12, 30, 61]), 10)
    assert starts.tolist() == [0, 50, 61] and ends.tolist() == [30, 50, 61]


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("days", [365, 40])
def test_late_orders_correct_what_was_reported(spark, scratch, days):
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    orders = load_table(spark, f"{data_root()}/sf0.001", "sales_orders")
    source, out, ckpt = (f"{scratch}/{name}" for name in ("feed", "out", "ckpt"))
    arrived, reported = None, []
    # The newest orders come first; each run stops and the next resumes.
    for part in (2, 0, 1):
        rows = orders.where(F.year("order_ts") % 3 == part)
        arrived = rows if arrived is None else arrived.unionByName(rows)
        rows.repartition(2).write.mode("append").parquet(source)
        SJ.run_until_caught_up(RA.start_customer_reactivations(spark, source, out, ckpt, days, 1))
        reported.append(_rows(RA.read_customer_reactivations(spark, out)))
        assert reported[-1] == _rows(C.customer_reactivations(arrived, days))
    assert set(reported[1]) - set(reported[2]), "no report was ever withdrawn"


def test_stored_orders_grow_with_stretches_not_with_orders(spark, scratch):
    start = dt.datetime(2020, 1, 1)
    # Made-up orders: two customers order every few hours, with pauses around the lapse of 40 days.
    rng = random.Random(3)
    orders = []
    for customer in (1, 2):
        at = start
        for _ in range(400):
            at += rng.choice([dt.timedelta(hours=5)] * 40 + [dt.timedelta(days=40), dt.timedelta(days=40, microseconds=1), dt.timedelta(days=130)])
            orders.append((customer, at))
    rng.shuffle(orders)
    source, out, ckpt = (f"{scratch}/{name}" for name in ("feed", "out", "ckpt"))
    spark.createDataFrame(orders, "customer_id long, order_ts timestamp_ntz").repartition(2).write.parquet(source)
    SJ.run_until_caught_up(RA.start_customer_reactivations(spark, source, out, ckpt, 40, 1))

    expected = []
    for customer in (1, 2):
        times = np.array([at for c, at in orders if c == customer], "datetime64[us]").astype(np.int64)
        starts, ends = RA.merge_spells(times, times, 40 * 24 * 3600 * 1_000_000)
        again, previous = (part.astype("datetime64[us]").tolist() for part in (starts[1:], ends[:-1]))
        expected += [(customer, *pair) for pair in zip(again, previous)]
    assert expected and _rows(RA.read_customer_reactivations(spark, out)) == sorted(expected)
    stretches = {(c, (at - dt.datetime(1970, 1, 1)).days // 40) for c, at in orders}
    assert RA.order_stretches_table(out).read(spark).count() <= 2 * len(stretches) < len(orders) / 2
