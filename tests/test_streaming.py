"""Sums that streams keep in their output tables."""

from __future__ import annotations

from decimal import Decimal
from spendlens.streaming import jobs as streams

KEYS = ["day", "store"]


def _stored(spark, path):
    return {(r.day, r.store): r.points for r in spark.read.parquet(path).collect()}


def test_a_replayed_batch_counts_once(spark, tmp_path):
    path, schema = str(tmp_path / "sums"), "day int, store string, points long"
    first = spark.createDataFrame([(1, "a", 5), (1, None, 2), (2, "a", None)], schema)
    second = spark.createDataFrame([(1, "a", 1), (1, None, 3), (2, "a", 4), (3, "b", 7)], schema)
    assert streams.add_by_key(first, path, "day", KEYS, "s-0") == [1, 2]
    # The second batch first stops after one of its days.
    streams.add_by_key(second.where("day = 1"), path, "day", KEYS, "s-1")
    for _ in range(2):
        assert streams.add_by_key(second, path, "day", KEYS, "s-1") == [1, 2, 3]
        assert _stored(spark, path) == {(1, "a"): 6, (1, None): 5, (2, "a"): 4, (3, "b"): 7}
