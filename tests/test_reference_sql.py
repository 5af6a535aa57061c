"""Each job with reference SQL returns exactly the rows the SQL states, in DuckDB."""

from __future__ import annotations

import pytest

from cadence.plans import sql as reference_sql
from cadence.plans.registry import JOBS
from compare import assert_same_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql.load(name))


def test_every_reference_sql_names_a_job():
    assert set(NAMES) <= set(JOBS)
