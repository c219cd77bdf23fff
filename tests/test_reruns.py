"""Jobs that write tables run again in a new session over the same warehouse."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

from tests.conftest import data_root

WRITING = (
    "top_customers",
    "top_lapsed_customers",
    "customer_activity",
    "valuable_active_customers",
    "valuable_active_customers_in_group",
    "monthly_sales_report",
    "cumulative_sales_report",
    "ranked_sales_report",
    "sales_tax_report",
    "customer_360",
    "dedupe_sales_orders",
    "current_sales_orders",
    "validate_sales_orders",
    "customer_sales_current",
    "report_suite_run",
    "load_raw_tables",
    "merge_order_batches",
    "winback_mailing_list",
    "erase_expired_customers",
)

# Each run is a process of its own, so its catalog starts empty.
_RUN = """
import json, sys
from retailspark.plans import queries as Q
from retailspark.session import build_session
base, warehouse, names = sys.argv[1], sys.argv[2], sys.argv[3].split(",")
spark = build_session("local[4]", **{
    "spark.sql.warehouse.dir": warehouse, "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
rows = {name: sorted(map(repr, getattr(Q, name)(spark, base).collect())) for name in names}
kinds = sorted({t.tableType for t in spark.catalog.listTables("retail_raw")})
print(json.dumps([rows, kinds]))
"""


def _run(base: str, warehouse: str) -> list:
    done = subprocess.run(
        [sys.executable, "-c", _RUN, base, warehouse, ",".join(WRITING)],
        cwd=Path(__file__).resolve().parent.parent,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.splitlines()[-1])


def test_second_session_replaces_the_tables(scratch):
    base = f"{data_root()}/sf0.001"
    first, second = (_run(base, f"{scratch}/warehouse") for _ in range(2))
    assert second == first
    assert first[1] == ["MANAGED"]
