"""Scalar column expressions used across the jobs (all JVM-side built-ins)."""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"


def age_band(age: Column) -> Column:
    """Age band by upper bound; ages under 18 fall in the first band, over 96 or NULL give NULL."""
    return (F.when(age <= 24, "18-24")
            .when(age <= 40, "25-40")
            .when(age <= 56, "41-56")
            .when(age <= 75, "57-75")
            .when(age <= 96, "76-96"))


def card_type(masked_card: Column, prefixes: Mapping[str, tuple[str, ...]]) -> Column:
    """Card product from the first four characters of a masked card number, else NULL."""
    head = F.substring(masked_card, 1, 4)
    expr = None
    for product, codes in prefixes.items():
        cond = head.isin(*codes)
        expr = F.when(cond, product) if expr is None else expr.when(cond, product)
    return expr if expr is not None else F.lit(None).cast("string")


def has_membership(array_col: Column, name: str) -> Column:
    """True when the array holds ``name`` exactly; never NULL."""
    return F.coalesce(F.array_contains(array_col, F.lit(name)), F.lit(False))


def or_default(col: Column, default: str) -> Column:
    """NULL or empty text becomes ``default``."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


def joined_labels(values: Column) -> Column:
    """Sorted, comma-joined non-NULL values of a group ('' when there are none)."""
    return F.array_join(F.array_sort(F.collect_list(values)), ",")


def map_or_null(col: Column, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a literal map; unmapped values give NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def strip_prefix(col: Column, prefix: str) -> Column:
    """Drop a leading ``prefix`` when present; other values are unchanged."""
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def rounded_ratio(part: Column, total: Column, digits: int = 2) -> Column:
    """round(part / total, digits), half up, of values with up to two decimals; NULL when total is 0 or NULL.

    Whole numbers are divided, so the exact quotient is rounded once.
    """
    part, total = part.cast("decimal(26,2)"), total.cast("decimal(26,2)")
    twice = (F.abs(part) * F.lit(2 * 10**digits) + F.abs(total)).cast("decimal(38,2)")
    size = F.call_function("div", twice, F.when(total != 0, F.abs(total) * 2)).cast("decimal(20,0)")
    return (F.when((part < 0) != (total < 0), -size).otherwise(size) * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(24,{digits})")


def percent_of(part: Column, total: Column, digits: int = 2) -> Column:
    """round(100 * part / total, digits), half up; NULL when total is 0 or NULL."""
    return rounded_ratio(part * F.lit(100), total, digits)


def double_ratio(part: Column, total: Column) -> Column:
    """part / total as a double; NULL when total is 0 or NULL."""
    return F.try_divide(part.cast("double"), total.cast("double"))


def strip_fences(text: Column) -> Column:
    """Remove a Markdown code fence wrapped around a text.

    A text that starts with a fence and has no line break is returned as is.
    Otherwise a leading fence line is dropped, and then, if the text ends with a
    fence, everything from its last line break on (or all of it, without one).
    """
    no_newline = ~text.contains("\n")
    head_cut = F.when(text.startswith(FENCE), F.regexp_replace(text, r"\A[^\n]*\n", "")).otherwise(text)
    tail_cut = (F.when(head_cut.endswith(FENCE),
                       F.when(head_cut.contains("\n"), F.regexp_replace(head_cut, r"\n[^\n]*\z", ""))
                       .otherwise(F.lit("")))
                .otherwise(head_cut))
    return F.when(text.startswith(FENCE) & no_newline, text).otherwise(tail_cut)
