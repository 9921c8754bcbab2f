"""Each pipeline step run on its own returns the rows of its reference query."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, ordered_duckdb_rows
from tradepanel.plans import steps

JOBS = {name: getattr(steps, f"{name}_job") for name in steps.STEP_SQL}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_step_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = os.path.join(data_root, table_set)
    assert_same_rows(JOBS[name](spark, tables_dir), steps.STEP_SQL[name], tables_dir)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_sorted_rows_keep_their_order(spark, data_root, table_set):
    tables_dir = os.path.join(data_root, table_set)
    _, expected = ordered_duckdb_rows(steps.STEP_SQL["sort_rows"], tables_dir)
    rows = [tuple(row) for row in steps.sort_rows_job(spark, tables_dir).collect()]
    assert rows == expected != sorted(rows, key=repr)
