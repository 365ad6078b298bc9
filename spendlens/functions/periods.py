"""Day and month keys, run ranges and lookbacks.

Partition keys are integers: ``par_dt`` is yyyyMMdd and ``par_ym`` is yyyyMM.
Range arithmetic on run parameters is done here in Python so that Spark only
ever sees literal bounds, which Catalyst folds and pushes down to the scan.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_to_date(day_key: int) -> dt.date:
    return dt.date(day_key // 10000, day_key // 100 % 100, day_key % 100)


def date_to_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def month_of(day_key: int) -> int:
    return day_key // 100


def add_months_date(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (2024-08-31 - 6 -> 2024-02-29)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def shift_day_key(day_key: int, months: int) -> int:
    return date_to_key(add_months_date(key_to_date(day_key), months))


def shift_month_key(month_key: int, months: int) -> int:
    index = (month_key // 100) * 12 + (month_key % 100 - 1) + months
    year, month = divmod(index, 12)
    return year * 100 + month + 1


def month_first_day(month_key: int) -> int:
    return month_key * 100 + 1


def month_last_day(month_key: int) -> int:
    year, month = divmod(month_key, 100)
    return month_key * 100 + calendar.monthrange(year, month)[1]


def months_between_keys(first: int, last: int) -> list[int]:
    """Every month key from ``first`` to ``last``, both included."""
    out, m = [], first
    while m <= last:
        out.append(m)
        m = shift_month_key(m, 1)
    return out


def days_between_keys(first: int, last: int) -> list[int]:
    start, end = key_to_date(first), key_to_date(last)
    return [date_to_key(start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]


@dataclass(frozen=True)
class DayRange:
    """Inclusive run range of day keys.

    A missing start, or a start after the end, becomes the end day; a day past
    the end of its month is clamped to the month's last day.
    """

    start: int
    end: int

    @staticmethod
    def of(start: int | None, end: int) -> "DayRange":
        end = _clamp_day(end)
        start = end if start is None else _clamp_day(start)
        if start > end:
            start = end
        return DayRange(start, end)

    @property
    def first_month(self) -> int:
        return month_of(self.start)

    @property
    def last_month(self) -> int:
        return month_of(self.end)

    def months(self) -> list[int]:
        return months_between_keys(self.first_month, self.last_month)

    def days(self) -> list[int]:
        return days_between_keys(self.start, self.end)

    def whole_months(self) -> "DayRange":
        return DayRange(month_first_day(self.first_month), month_last_day(self.last_month))

    def contains(self, day_col: Column) -> Column:
        return day_col.between(F.lit(self.start), F.lit(self.end))


def _clamp_day(day_key: int) -> int:
    year, month, day = day_key // 10000, day_key // 100 % 100, day_key % 100
    last = calendar.monthrange(year, month)[1]
    return year * 10000 + month * 100 + min(max(day, 1), last)


# Column-side conversions -------------------------------------------------

def month_key(day_col: Column) -> Column:
    """yyyyMM of a yyyyMMdd integer key."""
    return F.floor(day_col / 100).cast("int")


def key_date(day_col: Column) -> Column:
    """DateType of a yyyyMMdd integer key."""
    return F.to_date(day_col.cast("string"), "yyyyMMdd")


def date_key(date_col: Column) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    return F.date_format(date_col, "yyyyMMdd").cast("int")


def iso_date_key(text_col: Column) -> Column:
    """yyyyMMdd integer key of an ISO date string (NULL if unparseable)."""
    return date_key(F.try_to_timestamp(text_col, F.lit("yyyy-MM-dd")))


def day_spine(spark, rng: DayRange):
    """One row per day of the range (``par_dt``)."""
    return spark.createDataFrame([(d,) for d in rng.days()], "par_dt int")