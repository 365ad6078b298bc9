"""Each job with an independent DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from support import assert_same_bag, data_dir, duck
from spendlens import jobs
from spendlens.plans.sql import available, load_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, name, tables):
    folder = data_dir(tables)
    df = getattr(jobs, name)(spark, folder)
    expected = duck(folder).execute(load_sql(name)).fetchall()
    assert_same_bag(df.collect(), expected, f"{name} on {tables}")
