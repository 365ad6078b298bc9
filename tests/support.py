"""Table folders, DuckDB views and row comparison for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os


def data_dir(name: str) -> str:
    """Folder of one table set (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    """Multiset of normalised row tuples."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(got_rows, expected_rows, label: str = "") -> None:
    got, exp = bag(got_rows), bag(expected_rows)
    if got != exp:
        only_got = list((got - exp).items())[:5]
        only_exp = list((exp - got).items())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(exp.values())} expected;\n"
                             f"only in result: {only_got}\nonly expected: {only_exp}")
