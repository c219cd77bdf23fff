"""Sketch results stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import duckdb
import pytest

from retailspark.plans import queries as Q
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_customers_within_five_percent(spark, dataset):
    base = f"{data_root()}/{dataset}"
    exact = {
        (m, c): (n, d)
        for m, c, n, d in duckdb.sql(
            f"""SELECT last_day(CAST(s.order_ts AS DATE)), t.country_code, count(*), count(DISTINCT s.customer_id)
                FROM read_parquet('{base}/sales_orders.parquet') s
                LEFT JOIN read_parquet('{base}/territories.parquet') t ON t.territory_id = s.territory_id
                GROUP BY 1, 2"""
        ).fetchall()
    }
    got = Q.approx_monthly_distinct_customers(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[(r.month, r.country_code)]
        assert r.row_count == rows
        if distinct == 0:
            assert r.customers_estimate == 0
        else:
            assert abs(r.customers_estimate - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_are_values_within_rank_error(spark, dataset):
    base = f"{data_root()}/{dataset}"
    values = {}
    for country, due in duckdb.sql(
        f"""SELECT t.country_code, s.total_due FROM read_parquet('{base}/sales_orders.parquet') s
            LEFT JOIN read_parquet('{base}/territories.parquet') t ON t.territory_id = s.territory_id
            WHERE s.total_due IS NOT NULL"""
    ).fetchall():
        values.setdefault(country, []).append(due)
    got = Q.approx_order_value_quantiles(spark, base).collect()
    assert {r.country_code for r in got} == set(values)
    for r in got:
        group = sorted(values[r.country_code])
        n = len(group)
        assert r.n == n
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert answer in group
            # Ranks held by the answer: from one past the values below it up
            # to the count of values at or below it.
            low = sum(1 for v in group if v < answer) + 1
            high = sum(1 for v in group if v <= answer)
            assert high >= q * n - 0.01 * n and low <= q * n + 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters_bounds(spark, dataset):
    base = f"{data_root()}/{dataset}"
    counts = dict(
        duckdb.sql(
            f"SELECT customer_id, count(*) FROM read_parquet('{base}/sales_orders.parquet') "
            "WHERE customer_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    got = Q.approx_top_customers_by_orders(spark, base).collect()
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    returned = {r.customer_id for r in got}
    for r in got:
        assert abs(r.orders_estimate - counts[r.customer_id]) <= 0.001 * total
        assert counts[r.customer_id] >= twentieth - 0.002 * total
    for customer, c in counts.items():
        if c > total / 20:
            assert customer in returned


def test_heavy_hitters_with_few_counters(spark):
    # Many distinct keys per partition force the counter decrements.
    rows = [(1,)] * 3000 + [(2,)] * 1500 + [(k,) for k in range(10, 6010)]
    df = spark.createDataFrame(rows, "customer_id long").repartition(4)
    from retailspark.operators.approx import approx_top_customers_by_orders

    got = {r.customer_id: r.orders_estimate for r in approx_top_customers_by_orders(df, k=5, counters=50).collect()}
    total = len(rows)
    assert len(got) == 5
    assert abs(got[1] - 3000) <= total / 51
    assert abs(got[2] - 1500) <= total / 51


@pytest.mark.parametrize("dataset", DATASETS)
def test_sampled_estimate_is_close_in_total(spark, dataset):
    base = f"{data_root()}/{dataset}"
    exact = duckdb.sql(f"SELECT count(*) FROM read_parquet('{base}/sales_orders.parquet')").fetchall()[0][0]
    rows = Q.sampled_monthly_sales_estimate(spark, base).collect()
    sampled = sum(r.sampled_rows for r in rows)
    estimated = sum(r.estimated_rows for r in rows)
    assert estimated == pytest.approx(sampled * 100)
    # A 1% Bernoulli sample of n rows has standard deviation sqrt(0.0099 n).
    assert abs(sampled - 0.01 * exact) <= 6 * (0.0099 * exact) ** 0.5
