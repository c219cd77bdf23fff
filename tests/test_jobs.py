"""Jobs that write tables: checks before writing, reruns and resumption."""

from __future__ import annotations

import os
import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from retailspark.operators import orders as O
from retailspark.plans import jobs as J
from retailspark.plans.reports import with_totals
from retailspark.plans import reports as R
from retailspark.sources.tables import TABLE_NAMES, load_tables, struct_of
from tests.conftest import data_root


def _db() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def _copy_tables(src: str, dst: str, skip: tuple[str, ...] = ()) -> str:
    os.makedirs(dst, exist_ok=True)
    for name in TABLE_NAMES:
        if name not in skip:
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    return dst


def test_load_raw_tables_writes_and_reruns(spark, scratch):
    base = f"{data_root()}/sf0.001"
    db = _db()
    first = {r.table_name: r for r in J.load_raw_tables(spark, base, db, scratch).collect()}
    again = {r.table_name: r for r in J.load_raw_tables(spark, base, db, scratch).collect()}
    assert set(first) == set(TABLE_NAMES)
    assert first == again
    for name in TABLE_NAMES:
        assert spark.table(f"{db}.{name}").count() == first[name].row_count


def test_load_raw_tables_rejects_type_mismatch(spark, scratch):
    base = _copy_tables(f"{data_root()}/sf0.001", f"{scratch}/in", skip=("countries",))
    # A countries table whose modified_ts is stored as text, made up for the test.
    spark.createDataFrame([("AA", "Aland", "2020-01-01")], "country_code string, country_name string, modified_ts string") \
        .write.parquet(f"{base}/countries.parquet")
    db = _db()
    with pytest.raises(ValueError, match="modified_ts"):
        J.load_raw_tables(spark, base, db, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_load_raw_tables_rejects_missing_column(spark, scratch):
    base = _copy_tables(f"{data_root()}/sf0.001", f"{scratch}/in", skip=("territories",))
    spark.createDataFrame([(1, "North")], "territory_id long, territory_name string") \
        .write.parquet(f"{base}/territories.parquet")
    with pytest.raises(ValueError, match="missing column country_code"):
        J.load_raw_tables(spark, base, _db(), f"{scratch}/out")


def test_report_suite_counts_and_rerun(spark, scratch):
    base = f"{data_root()}/sf0.001"
    db = _db()
    counts = {r.report: r.row_count for r in J.report_suite_run(spark, base, db, scratch).collect()}
    tables = load_tables(spark, base)
    assert counts == {name: build(tables).count() for name, build in J.REPORTS.items()}
    rerun = {r.report: r.row_count for r in J.report_suite_run(spark, base, db, scratch).collect()}
    assert rerun == counts


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reports_from_shared_totals_are_the_same(spark, dataset):
    tables = load_tables(spark, f"{data_root()}/{dataset}")
    shared = with_totals(tables)
    for name, build in J.REPORTS.items():
        assert build(shared).collect() == build(tables).collect(), name


def test_report_suite_fails_before_writing_without_input(spark, scratch):
    base = _copy_tables(f"{data_root()}/sf0.001", f"{scratch}/in", skip=("tax_rates",))
    with pytest.raises(Exception):
        J.report_suite_run(spark, base, _db(), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_export_keeps_partitions_absent_from_the_run(spark, scratch):
    base = f"{data_root()}/sf0.001"
    out = f"{scratch}/export"
    # An older partition that this run does not produce, made up for the test.
    stale = spark.createDataFrame(
        [("1999-12-31", "Old", 1, 1, 1, 5)],
        "month string, region string, order_count long, customer_count long, salesperson_count long, total_with_tax long",
    ).withColumn("month", F.to_date("month"))
    stale.write.parquet(f"{out}/year=1999/country_code=ZZ")
    tables = load_tables(spark, base)
    back = J.export_monthly_sales(spark, tables, out)
    expected = R.monthly_sales_report(tables).count()
    assert back.count() == expected
    assert back.where(F.col("year") == 1999).count() == 0
    assert spark.read.parquet(out).where("year = 1999").count() == 1
    assert back.where(F.col("country_code").isNull()).count() > 0
    again = J.export_monthly_sales(spark, tables, out)
    assert again.count() == expected


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_merge_resumes_and_is_idempotent(spark, scratch):
    base = f"{data_root()}/sf0.001"
    orders = load_tables(spark, base, ("sales_orders",)).sales_orders
    state = f"{scratch}/merge"
    merge = J.OrderBatchMerge(spark, orders, state, days_per_job=40)
    days = merge.feed_days()
    applied = merge.run(max_jobs=2)
    assert applied == 80
    assert merge.committed_days() == days[:80]
    partial = _rows(merge.current())
    cutoff = days[79]
    assert partial == _rows(O.current_orders(orders.where(F.to_date("modified_ts") <= F.lit(cutoff))))
    resumed = J.OrderBatchMerge(spark, orders, state, days_per_job=40)
    assert resumed.run() == len(days) - 80
    final = _rows(resumed.current())
    assert final == _rows(O.current_orders(orders))
    resumed.apply(days[10:12])
    assert _rows(resumed.current()) == final


def test_order_merge_writes_one_snapshot_for_all_jobs(spark, scratch):
    # Made-up orders: ten a day for six days, and a revision of one order on each later day.
    rows = [(10 * day + n, 0, day) for day in range(6) for n in range(10)] + [(day, day, day) for day in range(1, 6)]
    orders = spark.createDataFrame(rows, "order_id long, revision_number int, day int").withColumn(
        "modified_ts", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")).cast("timestamp_ntz")
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in struct_of("sales_orders") if f.name not in orders.columns]
    orders = orders.select("*", *missing).select(*struct_of("sales_orders").names)
    merge = J.OrderBatchMerge(spark, orders, scratch, days_per_job=1)
    assert merge.run() == 6
    assert sorted(map(repr, merge.current().collect())) == sorted(map(repr, O.current_orders(orders).collect()))
    assert len(merge.table.parts()) == 1
    assert len(list(Path(scratch, "orders", "data").iterdir())) == 6 + 1


def test_order_merge_applies_late_and_replaced_rows(spark, scratch):
    orders = load_tables(spark, f"{data_root()}/sf0.001", ("sales_orders",)).sales_orders
    days = J.OrderBatchMerge(spark, orders, scratch).feed_days()
    early, last = F.to_date("modified_ts") <= F.lit(days[40]), F.to_date("modified_ts") >= F.lit(days[-40])
    odd = F.col("order_id") % 2 == 1
    deliveries = [
        orders.where(~((last | early) & odd)),  # parts of some days are missing
        orders.where(~(early & odd)),  # the last days are complete
        orders,  # and so are the early ones
        orders.where(~early).withColumn("status", F.lit(5)),  # other data under the same path
    ]
    for feed in deliveries:
        merge = J.OrderBatchMerge(spark, feed, scratch, days_per_job=2000)
        assert merge.run() > 0
        assert _rows(merge.current()) == _rows(O.current_orders(feed))
        assert merge.run() == 0


def test_tables_are_managed_and_rewritten(spark):
    db = _db()
    for n in (3, 5):
        name = J.write_table(spark.range(n), db, "numbers")
        assert spark.table(name).count() == n
    assert spark.catalog.getTable(f"{db}.numbers").tableType == "MANAGED"
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_validation_writes_every_row_once(spark):
    tables = load_tables(spark, f"{data_root()}/odd")
    db = _db()
    failed = J.validated_orders(tables, db).count()
    assert failed > 0
    assert spark.table(f"{db}.clean_orders").count() + failed == tables.sales_orders.count()
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_upsert_keeps_higher_revision(spark):
    schema = "order_id long, revision_number int, total_due int"
    current = spark.createDataFrame([(1, 2, 20), (2, 1, 10)], schema)
    incoming = spark.createDataFrame([(1, 1, 99), (2, 3, 30), (3, 1, 5)], schema)
    got = sorted(tuple(r) for r in O.upsert_orders(current, incoming).collect())
    assert got == [(1, 2, 20), (2, 3, 30), (3, 1, 5)]
