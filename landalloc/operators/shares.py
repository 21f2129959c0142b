"""Observed land-cover shares per subregion.

Each chosen class's share of the chosen classes' combined area, per (region, basin)
or (region, agro-ecological zone). Grid cells are reduced to one row per subregion
with a partial-then-final sum, so a region holding a large part of the cells only
sends one partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.measures import add_all, area_sum, share
from landalloc.sources.tables import quote


def check_classes(classes: Iterable[str]) -> list[str]:
    """Class names as a list; empty lists and names repeated (ignoring case) are errors."""
    cs = list(classes)
    if not cs:
        raise ValueError("the class list is empty")
    lowered = [c.lower() for c in cs]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"repeated classes in {cs} (names are compared ignoring case)")
    return cs


def sum_observed(observed: DataFrame, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD,
                 region: str = S.REGION_ID, prefix: str = "", count_rows: str | None = None) -> DataFrame:
    """Per (region, metric) with both ids present: the sum of each class column.

    Sums ignore null and NaN, count repeated rows each time and give 0.0 when no value
    remains. Output columns are named ``prefix + class``; ``count_rows`` adds a row count.
    """
    classes = check_classes(classes)
    aggs = [area_sum(F.col(quote(c))).alias(prefix + c) for c in classes]
    if count_rows:
        aggs = [F.count(F.lit(1)).alias(count_rows)] + aggs
    return (
        observed.where(F.col(quote(region)).isNotNull() & F.col(quote(metric)).isNotNull())
        .groupBy(quote(region), quote(metric))
        .agg(*aggs)
    )


def observed_shares(observed: DataFrame, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD,
                    region: str = S.REGION_ID, share_prefix: str = "frac_") -> DataFrame:
    """``(region, metric, frac_<class>...)``: each class sum over the sum of all chosen classes.

    Shares are relative to the chosen classes only; when their total is zero every
    share is 0.0 (never an error or infinity).
    """
    classes = check_classes(classes)
    sums = sum_observed(observed.select(quote(region), quote(metric), *[quote(c) for c in classes]),
                        classes, metric, region, prefix="_sum_")
    total = add_all([F.col(quote("_sum_" + c)) for c in classes])
    return sums.select(
        quote(region), quote(metric),
        *[share(F.col(quote("_sum_" + c)), total).alias(share_prefix + c) for c in classes],
    )


def share_totals(observed: DataFrame, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD,
                 region: str = S.REGION_ID) -> DataFrame:
    """``(region, metric, total)``: the summed area of the chosen classes per subregion."""
    classes = check_classes(classes)
    sums = sum_observed(observed.select(quote(region), quote(metric), *[quote(c) for c in classes]),
                        classes, metric, region, prefix="_sum_")
    return sums.select(quote(region), quote(metric),
                       add_all([F.col(quote("_sum_" + c)) for c in classes]).alias("total"))
