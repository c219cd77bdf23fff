"""Physical plans keep the shape the jobs are designed for at scale."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from retailspark.plans import jobs as J
from retailspark.plans import queries as Q
from retailspark.plans import reports as R
from retailspark.sources.tables import load_tables
from tests.conftest import data_root

# Queries that write tables or run iterative jobs when called; their plans are
# covered by the job tests.
_ACTIONS = {
    "load_raw_tables",
    "report_suite_run",
    "monthly_sales_partitioned_export",
    "merge_order_batches",
    "rfm_scores",
    "shared_address_households",
    "duplicate_contact_clusters",
    "load_tables",
}
QUERY_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if not name.startswith("_") and name not in _ACTIONS and fn.__module__ == Q.__name__
)


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Plans of the reports themselves, not of reading the tables they are written to."""
    monkeypatch.setattr(J, "published", lambda df, table, *order, **_: df)


def plan_of(df) -> str:
    """The physical plan as printed by ``explain()``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_no_cartesian_or_nested_loop(spark, base, name):
    plan = plan_of(getattr(Q, name)(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", [n for n in QUERY_NAMES if n != "approx_top_customers_by_orders"])
def test_no_python_in_plan(spark, base, name):
    plan = plan_of(getattr(Q, name)(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize(
    "name", ["latest_address", "latest_address_in_group", "top_customers_per_country", "monthly_sales_current"]
)
def test_top_per_group_is_limited_before_the_shuffle(spark, base, name):
    plan = plan_of(getattr(Q, name)(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name", ["top_customers", "top_lapsed_customers", "customer_activity", "valuable_active_customers"]
)
def test_top_k_reports_avoid_a_full_sort(spark, base, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(Q, name)(spark, base))


def test_type_filter_reaches_the_scan(spark, base):
    # The accounts scan sits in the ranking step; the report reads its checkpoint.
    plan = plan_of(R.rank_top_customers(load_tables(spark, base), 200))
    assert "PushedFilters: [IsNotNull(customer_type), EqualTo(customer_type,I)" in plan


def test_top_customer_addresses_are_looked_up_for_kept_ids_only(spark, base):
    plan = plan_of(Q.top_customers(spark, base))
    assert "LeftSemi" in plan
    assert "Scan ExistingRDD" in plan


def test_monthly_scan_reads_only_needed_columns(spark, base):
    plan = plan_of(Q.monthly_sales_report(spark, base))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_ts:timestamp_ntz,territory_id:bigint," in plan
    assert "comment" not in plan


def test_windows_share_one_exchange(spark, base):
    plan = plan_of(Q.ranked_sales_report(spark, base))
    assert plan.count("hashpartitioning(country_code") == 1
