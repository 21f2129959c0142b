"""Column expressions for summing and dividing areas the way the land model expects.

Areas may be null or not-a-number. Sums skip both and give 0.0 when nothing is left;
shares of a zero total are 0.0 rather than an error or infinity.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """Treat NaN like a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def area_sum(c: Column) -> Column:
    """Aggregate: sum ignoring null and NaN, 0.0 when no value remains."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def conditional_area_sum(cond: Column, c: Column) -> Column:
    """Aggregate: :func:`area_sum` over the rows where ``cond`` holds."""
    return F.coalesce(F.sum(F.when(cond, nan_to_null(c))), F.lit(0.0))


def share(part: Column, total: Column) -> Column:
    """``part / total``, or 0.0 when the total is zero."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(part, total))


def ratio_or_null(part: Column, total: Column) -> Column:
    """``part / total``, or null when the total is zero."""
    return F.when(total == 0, F.lit(None).cast("double")).otherwise(F.try_divide(part, total))


def add_all(cols: Iterable[Column]) -> Column:
    """Row-wise sum of several columns with ``+``."""
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out
