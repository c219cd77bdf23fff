"""Every query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from retailspark.plans import queries as Q
from tests.compare import diff_rows, duckdb_over, oracle_names, oracle_text
from tests.conftest import data_root

DATASETS = ("sf0.01", "odd", "sf0.001")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", oracle_names())
def test_matches_oracle(spark, name, dataset):
    base = f"{data_root()}/{dataset}"
    df = getattr(Q, name)(spark, base)
    got = df.collect()
    con = duckdb_over(base)
    cursor = con.execute(oracle_text(name))
    want = cursor.fetchall()
    names = [d[0] for d in cursor.description]
    assert df.columns == names
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
