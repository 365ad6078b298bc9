"""The tables of one refresh step are written side by side, and later steps read them as stored."""

from __future__ import annotations

import threading

import pytest

from spendlens.functions.periods import DayRange
from spendlens.operators.slices import new_scratch_path
from spendlens.pipeline import Pipeline
from spendlens.plans.refresh import write_together


def test_tables_are_written_side_by_side(spark):
    both, order = threading.Barrier(2, timeout=20), []
    write_together(spark, {"a": [both.wait, lambda: order.append(1), lambda: order.append(2)], "b": [both.wait]})
    assert order == [1, 2]


def test_a_failed_write_is_reported_after_the_others_ended(spark):
    done = []

    def fail():
        raise ValueError("no space")
    with pytest.raises(ValueError, match="no space"):
        write_together(spark, {"a": [fail], "b": [lambda: done.append("b")]})
    assert done == ["b"]


def test_later_jobs_read_what_the_run_stored(spark):
    out = new_scratch_path(spark, "test-stored")
    path = f"{out}/customer_sector_volumes"
    spark.createDataFrame([("C1", 202406)], "customer_id string, par_ym int").write.partitionBy("par_ym").parquet(path)
    p = Pipeline(spark, out, history=out, run=DayRange.of(20240601, 20240630))
    assert p.stored("customer_sector_volumes", "par_ym")[1] == set()
    rows = spark.read.parquet(path)
    p.stored_now("customer_sector_volumes", ("volumes", 202406, 202406), rows)
    assert p.stored("customer_sector_volumes", "par_ym")[1] == {202406}
    assert p.volumes(202406, 202406) is rows
