"""Compare model runs with each other and with observed cover, and move matrices from basins to zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.measures import add_all, area_sum, ratio_or_null
from landalloc.operators.allocation import matrix_keys, sum_area

#: Projected areas are in thousand square kilometres, observed ones in square kilometres.
KM2_PER_PROJECTED_UNIT = 1000


def pairs_with_rows(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` with two flags: whether ``run`` and ``base_run`` have any of the ``rows``."""
    runs = rows.select(S.ALLOC_SCENARIO).distinct()
    for name in ("run", "base_run"):
        pairs = pairs.join(runs.select(F.col(S.ALLOC_SCENARIO).alias(name), F.lit(True).alias(f"{name}_has_rows")), name, "left")
    return pairs.fillna(False, ["run_has_rows", "base_run_has_rows"])


def run_differences(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Area of ``run`` minus that of ``base_run`` per pair, matrix key and year.

    ``rows`` are decoded export rows with ids and ``scenario``. They are summed per run first, so
    a run that takes part in many pairs repeats its sums, not its rows. A key that only one of the
    runs has counts as 0.0 in the other.
    """
    keys = [*matrix_keys(), S.ALLOC_YEAR]
    areas = sum_area(rows, [S.ALLOC_SCENARIO, *keys])
    sides = F.array(F.struct(F.col("run").alias(S.ALLOC_SCENARIO), F.lit(True).alias("is_run")),
                    F.struct(F.col("base_run").alias(S.ALLOC_SCENARIO), F.lit(False).alias("is_run")))
    asked = pairs.select("pair_id", "run", "base_run", F.inline(sides))
    sums = areas.join(asked, S.ALLOC_SCENARIO).groupBy("pair_id", "run", "base_run", *keys).agg(
        area_sum(F.when(F.col("is_run"), F.col("area"))).alias("run_area"),
        area_sum(F.when(~F.col("is_run"), F.col("area"))).alias("base_area"),
    )
    return sums.withColumn("difference", F.col("run_area") - F.col("base_area"))


def observed_area(observed: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Summed area of all cover classes per ``keys``, over cells that have all of them."""
    sums = observed.dropna(subset=list(keys)).groupBy(*keys).agg(*[area_sum(F.col(c)).alias(c) for c in S.OBSERVED_CLASSES])
    return sums.select(*keys, add_all([F.col(c) for c in S.OBSERVED_CLASSES]).alias(name))


def zone_weights(observed: DataFrame) -> DataFrame:
    """``region_id``, ``basin_id``, ``aez_id`` and ``weight``: each zone's part of its basin's observed area.

    Basins without any observed area are left out.
    """
    areas = observed_area(observed, [S.REGION_ID, S.BASIN_ID_FIELD, S.AEZ_ID], "area")
    total = F.sum("area").over(Window.partitionBy(S.REGION_ID, S.BASIN_ID_FIELD))
    return areas.withColumn("total", total).where("total > 0").select(
        S.REGION_ID, S.BASIN_ID_FIELD, S.AEZ_ID, (F.col("area") / F.col("total")).alias("weight"))


def spread_over_zones(projected: DataFrame, weights: DataFrame, year_columns: Sequence[str]) -> DataFrame:
    """Basin-keyed matrices as zone-keyed ones: each row's areas times the weights of its basin's zones, summed."""
    known = weights.withColumnRenamed(S.BASIN_ID_FIELD, S.METRIC_ID)
    spread = projected.join(known, [S.REGION_ID, S.METRIC_ID])
    return spread.groupBy("scenario", S.REGION_ID, F.col(S.AEZ_ID).alias(S.METRIC_ID), S.LANDCLASS).agg(
        *[area_sum(F.col(c) * F.col("weight")).alias(c) for c in year_columns])


def rows_without_zones(projected: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows that :func:`spread_over_zones` cannot place, unchanged."""
    basins = weights.select(S.REGION_ID, F.col(S.BASIN_ID_FIELD).alias(S.METRIC_ID)).distinct()
    return projected.join(basins, [S.REGION_ID, S.METRIC_ID], "left_anti").select(*projected.columns)


def reconcile_with_observed(projected: DataFrame, observed: DataFrame, year_column: str) -> DataFrame:
    """Projected and observed land of every run in every region and basin that the run or the cells have.

    Every run is listed with every observed basin, also those that it lacks: the result is that grid.
    """
    cover = observed_area(observed, [S.REGION_ID, S.BASIN_ID_FIELD], "observed_km2")
    grid = projected.select("scenario").distinct().crossJoin(cover)
    areas = projected.dropna(subset=[S.REGION_ID, S.METRIC_ID]).groupBy(
        "scenario", S.REGION_ID, F.col(S.METRIC_ID).alias(S.BASIN_ID_FIELD)
    ).agg((area_sum(F.col(year_column)) * KM2_PER_PROJECTED_UNIT).alias("projected_km2"))
    # Each side has one row for each key, so the largest value is the only one.
    both = areas.unionByName(grid, allowMissingColumns=True).groupBy("scenario", S.REGION_ID, S.BASIN_ID_FIELD).agg(
        F.max("projected_km2").alias("projected_km2"), F.max("observed_km2").alias("observed_km2"))
    return both.select(
        "scenario", F.concat_ws("_", S.REGION_ID, S.BASIN_ID_FIELD).alias("reg_basin"), S.REGION_ID, S.BASIN_ID_FIELD,
        "projected_km2", "observed_km2", ratio_or_null(F.col("projected_km2"), F.col("observed_km2")).alias("ratio"),
    )
