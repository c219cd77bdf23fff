"""Streaming jobs: stopped after part of the feed, resumed on the rest, and
compared with the batch queries over the whole feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailspark.operators import customers as C
from retailspark.operators import orders as O
from retailspark.plans import reports as R
from retailspark.sources.tables import load_tables
from retailspark.streaming import jobs as SJ
from tests.compare import diff_rows
from tests.conftest import data_root
from tests.golden import _frame, day
from tests.streams import add_files, feed_phases

BASE = "sf0.01"


@pytest.fixture
def feed(spark, scratch):
    base = f"{data_root()}/{BASE}"
    return base, feed_phases(spark, base, 2), f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"


def _run_in_two_phases(start, feed_parts, source, max_files=2):
    # Phase one, a stop, then phase two on the same checkpoint.
    for part in feed_parts:
        add_files(part, source)
        SJ.run_until_caught_up(start(max_files))


def test_customer_sales_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    _run_in_two_phases(lambda m: SJ.start_customer_sales(spark, source, out, ckpt, m), parts, source)
    want = C.customer_sales(load_tables(spark, base, ("sales_orders",)).sales_orders).collect()
    assert not diff_rows(SJ.read_customer_sales(spark, out).collect(), want)


def test_latest_order_date_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    seen = []
    for part in parts:
        add_files(part, source)
        SJ.run_until_caught_up(SJ.start_latest_order_date(spark, source, out, ckpt, 2))
        seen.append(SJ.latest_order_table(out).read(spark).collect()[0].as_of)
    want = C.latest_order_date(load_tables(spark, base, ("sales_orders",)).sales_orders).collect()[0].as_of
    assert seen[-1] == want and seen == sorted(seen)


def test_current_orders_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    # The second phase goes first so that stale revisions arrive late.
    _run_in_two_phases(lambda m: SJ.start_current_orders(spark, source, out, ckpt, m), parts[::-1], source)
    want = O.current_orders(load_tables(spark, base, ("sales_orders",)).sales_orders).collect()
    assert not diff_rows(SJ.current_orders_table(out).read(spark).collect(), want)


def test_dedupe_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    _run_in_two_phases(lambda m: SJ.start_dedupe_orders(spark, source, out, ckpt, m), parts, source)
    want = O.dedupe_orders(load_tables(spark, base, ("sales_orders",)).sales_orders).collect()
    assert not diff_rows(SJ.read_deduped_orders(spark, out).collect(), want)


def test_late_repeats_are_dropped_without_streaming_state(spark, scratch):
    # Order rows made up for the test; the second delivery only repeats, the third also adds one.
    days = {1: "2024-01-31", 2: "1969-12-31", 3: "2024-01-31"}
    a, b, c = ({"order_id": i, "revision_number": 1, "modified_ts": day(d)} for i, d in days.items())
    blank = {"modified_ts": None}
    for rows in ([a, b, b, blank], [b, a, blank, a], [c, b, blank, c]):
        _frame(spark, "sales_orders", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        query = SJ.start_dedupe_orders(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
        SJ.run_until_caught_up(query)
        # State would be loaded and saved in every batch, however few rows it has.
        assert not query.lastProgress.stateOperators
    want = _frame(spark, "sales_orders", [a, b, c, blank]).collect()
    assert not diff_rows(SJ.read_deduped_orders(spark, f"{scratch}/out").collect(), want)


def test_validation_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    t = load_tables(spark, base, ("sales_orders", "accounts", "territories"))
    _run_in_two_phases(
        lambda m: SJ.start_order_validation(spark, source, t.accounts, t.territories, out, ckpt, m), parts, source
    )
    quarantined = SJ.quarantine_table(out).read(spark)
    want = O.quarantined_orders(t.sales_orders, t.accounts, t.territories).collect()
    assert not diff_rows(quarantined.collect(), want)
    assert SJ.clean_orders_table(out).read(spark).count() + quarantined.count() == t.sales_orders.count()


def test_activity_status_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    t = load_tables(spark, base, ("sales_orders", "accounts"))
    _run_in_two_phases(lambda m: SJ.start_activity_status(spark, source, t.accounts, out, ckpt, 365, m), parts, source)
    want = C.activity_status(t.accounts, t.sales_orders).collect()
    assert not diff_rows(SJ.read_activity_status(spark, out).collect(), want)


def test_activity_is_judged_by_the_newest_order_of_all(spark, scratch):
    t = load_tables(spark, f"{data_root()}/sf0.001", ("sales_orders", "accounts"))
    # The newest order, made up for the test, comes a year and a half later and has no customer.
    newest = t.sales_orders.limit(1).withColumns(
        {"customer_id": F.lit(None).cast("long"), "order_ts": F.lit("2026-12-31").cast("timestamp_ntz")}
    )
    orders = t.sales_orders.unionByName(newest)
    orders.write.parquet(f"{scratch}/in")
    SJ.run_until_caught_up(SJ.start_activity_status(spark, f"{scratch}/in", t.accounts, f"{scratch}/out", f"{scratch}/ckpt"))
    want = C.activity_status(t.accounts, orders).collect()
    assert not diff_rows(SJ.read_activity_status(spark, f"{scratch}/out").collect(), want)


def test_late_order_audit_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    _run_in_two_phases(lambda m: SJ.start_late_order_audit(spark, source, out, ckpt, 30, m), parts, source)
    want = O.late_orders(load_tables(spark, base, ("sales_orders",)).sales_orders).collect()
    assert not diff_rows(SJ.late_audit_table(out).read(spark).collect(), want)


def test_monthly_sales_and_tax_report_stream(spark, feed):
    base, parts, source, out, ckpt = feed
    t = load_tables(spark, base, ("sales_orders", "territories", "tax_rates", "provinces"))
    _run_in_two_phases(
        lambda m: SJ.start_monthly_sales(spark, source, t.territories, out, ckpt, t.tax_rates, t.provinces, m),
        parts,
        source,
    )
    assert not diff_rows(SJ.monthly_table(out).read(spark).collect(), R.monthly_sales_report(t).collect())
    got = [tuple(r) for r in SJ.read_tax_report(spark, out).collect()]
    assert got == [tuple(r) for r in R.sales_tax_report(t).collect()]


def test_daily_windows_drop_rows_behind_the_watermark(spark, feed):
    base, parts, source, out, ckpt = feed
    territories = load_tables(spark, base, ("territories",)).territories
    _run_in_two_phases(
        lambda m: SJ.start_daily_territory_sales(spark, source, territories, out, ckpt, "30 days", m), parts, source
    )
    windows = SJ.read_daily_territory_sales(spark, out)
    orders = load_tables(spark, base, ("sales_orders",)).sales_orders
    assert windows.count() > 0
    # Every emitted window is one day long and counts no more rows than the feed holds for it.
    assert windows.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 DAY")).count() == 0
    exact = orders.groupBy(
        F.window("order_ts", "1 day").start.alias("_start"), F.col("territory_id").alias("_territory")
    ).agg(F.count(F.lit(1)).alias("n"))
    same_window = (F.col("window_start") == F.col("_start")) & F.col("territory_id").eqNullSafe(F.col("_territory"))
    over = windows.join(exact, same_window, "left").where(F.col("n").isNull() | (F.col("order_rows") > F.col("n")))
    assert over.count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_windows_count_late_rows_within_the_allowance(spark, scratch, zone):
    # Orders made up for the test; the allowance is 30 days.
    batches = [
        ["2024-03-01T00:00:00", "2024-03-01T23:59:59", "2024-04-10T12:00:00"],
        ["2024-03-20T12:00:00", "2024-03-05T12:00:00"],  # 21 days late, and 36 days late
        ["2024-06-30T12:00:00"],
    ]
    territories = _frame(spark, "territories", [{"territory_id": 1, "territory_name": "North", "country_code": "AA"}])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for number, times in enumerate(batches):
            rows = [{"order_id": 10 * number + i, "order_ts": day(t), "territory_id": 1} for i, t in enumerate(times)]
            _frame(spark, "sales_orders", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            SJ.run_until_caught_up(
                SJ.start_daily_territory_sales(spark, f"{scratch}/in", territories, f"{scratch}/out", f"{scratch}/ckpt")
            )
        got = SJ.read_daily_territory_sales(spark, f"{scratch}/out").orderBy("window_start").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(str(r.window_start), r.territory_name, r.order_rows) for r in got] == [
        ("2024-03-01 00:00:00", "North", 2),
        ("2024-03-20 00:00:00", "North", 1),
        ("2024-04-10 00:00:00", "North", 1),
    ]
