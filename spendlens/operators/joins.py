"""Join helpers: size-checked broadcast and period-expansion joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_SIZE_CHECKS: dict[tuple, bool] = {}


def broadcast_checked(df: DataFrame, max_rows: int, cache_key: tuple | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows), so it is cheap for the small lookups it is meant for.  Larger
    inputs are returned unchanged and Spark plans a shuffle join; adaptive
    execution may still switch to a broadcast at run time from the real size.
    With ``cache_key`` (for example the table folder and the lookup's name)
    the outcome is remembered for the life of the process, so repeated jobs
    over the same tables check each lookup once.
    """
    if cache_key is not None and cache_key in _SIZE_CHECKS:
        small = _SIZE_CHECKS[cache_key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if cache_key is not None:
            _SIZE_CHECKS[cache_key] = small
    return F.broadcast(df) if small else df


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition where NULL keys match each other."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def month_lookback_pairs(report_months: DataFrame, months_back: int,
                         report_col: str = "par_ym", source_col: str = "src_ym") -> DataFrame:
    """Expand report months into (report, source) pairs covering ``months_back``..0 months earlier.

    Joining a monthly fact on ``source_col`` then assigns it to every report
    month whose lookback covers it: a range join rewritten as an equi-join on a
    small spine (13 rows per report month for a 12-month lookback).
    """
    as_date = F.to_date(F.concat(F.col(report_col).cast("string"), F.lit("01")), "yyyyMMdd")
    src = F.explode(F.sequence(F.add_months(as_date, -months_back), as_date, F.expr("interval 1 month")))
    return (report_months.select(report_col).distinct()
            .select(report_col, src.alias("_src"))
            .select(report_col, F.date_format("_src", "yyyyMM").cast("int").alias(source_col)))


def day_lookback_pairs(report_days: DataFrame, months_back: int,
                       report_col: str = "par_dt", source_col: str = "src_dt") -> DataFrame:
    """Expand report days into (report, source) day pairs for [day - months_back months, day]."""
    as_date = F.to_date(F.col(report_col).cast("string"), "yyyyMMdd")
    src = F.explode(F.sequence(F.add_months(as_date, -months_back), as_date))
    return (report_days.select(report_col).distinct()
            .select(report_col, src.alias("_src"))
            .select(report_col, F.date_format("_src", "yyyyMMdd").cast("int").alias(source_col)))


def left_join_spreading_null_keys(left: DataFrame, right: DataFrame, on: dict[str, str], nullable: str,
                                  extra: Column | None = None) -> DataFrame:
    """Left join on ``on`` (left column: right column) in which rows without ``nullable`` spread over all tasks.

    A NULL key never matches, yet a shuffle join sends every such row to the
    one task that owns the NULL hash.  Here a hash of the row stands in for the
    missing text key, and the condition still asks for a real one, so the left
    side is read and shuffled once and no task gets all of them.  Keys that are
    hot but not NULL are split by Spark's skew join, which may cut the left
    side of a left join.  ``extra`` is a further condition.
    """
    hashed = [left[c] for c, kind in left.dtypes if "map<" not in kind]
    cond = left[nullable].isNotNull()
    for mine, other in on.items():
        key = left[mine]
        if mine == nullable:
            key = F.coalesce(key, F.xxhash64(*hashed).cast("string"))
        cond = cond & (key == right[other])
    return left.join(right, cond if extra is None else cond & extra, "left")


def stored_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a plan's size, from file sizes and columns read; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_bounded(df: DataFrame, bound: DataFrame, max_bytes: int) -> DataFrame:
    """Broadcast ``df``, which has no more rows than ``bound``, if ``bound`` takes at most ``max_bytes``.

    Beyond that Spark plans the join from the sizes it meets.  Use it where
    ``df`` is costly to compute, since nothing is run to check its size.
    """
    return F.broadcast(df) if stored_bytes(bound) <= max_bytes else df
