"""Jobs that compare runs with each other or with observed cover, and that re-key matrices by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.operators import comparisons, ensembles
from landalloc.operators.allocation import decoded_rows, matrix_keys, pivot_years, present_years, sum_area, surviving_rows
from landalloc.operators.balancing import balance_base_year, unbalanced_runs
from landalloc.operators.cells import place_on_cells
from landalloc.plans.inputs import (
    COMPARED_ALLOC,
    RUN_PAIRS,
    TARGET_CLASS,
    TARGET_SPLIT,
    allocation_inputs,
    observed,
    output_path,
    projected,
    table_path,
)
from landalloc.plans.sql_fragments import surviving_rows_ctes
from landalloc.runtime import materialize, work_folder
from landalloc.sources.csv_files import write_csv

YEAR_COLUMNS = [S.year_column(y) for y in S.DEFAULT_YEARS]


def run_matrix_difference(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per matrix key and year, the area of one run minus another's, for every pair of runs asked for.

    Pairs that name a run without rows give none; they are written as CSV to ``path``, or a folder
    of the job, with flags telling which run is missing.
    """
    alloc, regions, basins = allocation_inputs(spark, data_dir, COMPARED_ALLOC)
    rows = surviving_rows(alloc, regions, basins, extra=[S.ALLOC_SCENARIO])
    # Summed once: both the runs that have rows and their differences come from the sums.
    areas = materialize(sum_area(rows, [S.ALLOC_SCENARIO, *matrix_keys(), S.ALLOC_YEAR], name=S.ALLOC_VALUE), "run-areas")
    asked = spark.read.parquet(table_path(data_dir, RUN_PAIRS)).select("pair_id", "run", "base_run")
    pairs = materialize(comparisons.pairs_with_rows(asked, areas), "run-pairs")
    complete = F.col("run_has_rows") & F.col("base_run_has_rows")
    write_csv(pairs.where(~complete), path or output_path(spark, data_dir, "run_pairs_without_rows"))
    return comparisons.run_differences(areas, pairs.where(complete))


def basin_matrix_to_zones(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Projected matrices keyed by agro-ecological zone, spread by each zone's observed land in the basin.

    Rows that cannot be placed are written as CSV to ``path``, or a folder of the job.
    """
    matrix = projected(spark, data_dir)
    weights = materialize(comparisons.zone_weights(observed(spark, data_dir)), "zone-weights")
    write_csv(comparisons.rows_without_zones(matrix, weights), path or output_path(spark, data_dir, "rows_without_zones"))
    return comparisons.spread_over_zones(matrix, weights, YEAR_COLUMNS)


def base_year_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's projected land in 2010 beside the observed land, per region and basin."""
    return comparisons.reconcile_with_observed(projected(spark, data_dir), observed(spark, data_dir), YEAR_COLUMNS[0])


def balanced_base_year(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each run's 2010 matrix scaled until regions hold their observed land and classes keep their shares.

    Runs that cannot be balanced are written as CSV to ``path``, or a folder of the job.
    """
    balanced = materialize(balance_base_year(projected(spark, data_dir), observed(spark, data_dir), YEAR_COLUMNS[0]), "balanced-base-year")
    write_csv(unbalanced_runs(balanced), path or output_path(spark, data_dir, "unbalanced_runs"))
    return balanced


def projected_cover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rock, ice and desert in km2 on the grid cells where snow and sparse cover are observed."""
    return place_on_cells(projected(spark, data_dir), observed(spark, data_dir), TARGET_CLASS, TARGET_SPLIT, YEAR_COLUMNS)


def representative_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model runs in an order in which the first few, however many, cover the range of all."""
    alloc, regions, basins = allocation_inputs(spark, data_dir, COMPARED_ALLOC)
    runs = ensembles.run_distances(surviving_rows(alloc, regions, basins, extra=[S.ALLOC_SCENARIO]))
    return spark.createDataFrame(ensembles.representative_order(*runs), "position int, scenario string, nearest_run string, distance double")


def ensemble_quantiles(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Median and outer quantiles of the projected area over all runs, per matrix key and year.

    ``run_folder`` holds a sketch for each key and year. A later call with the same one reads only runs that are new.
    """
    store = run_folder or work_folder(spark, "quantiles")
    alloc, regions, basins = allocation_inputs(spark, data_dir)
    new = alloc.where(F.col(S.ALLOC_SCENARIO).isNotNull()).join(ensembles.stored_runs(spark, store), S.ALLOC_SCENARIO, "left_anti")
    present = present_years(new, regions, basins, S.DEFAULT_YEARS)
    rows = decoded_rows(new, regions, basins, extra=[S.ALLOC_SCENARIO])
    matrix = materialize(pivot_years(rows, matrix_keys(by_scenario=True), S.DEFAULT_YEARS), "matrix-by-run")
    ensembles.add_runs(matrix, S.DEFAULT_YEARS, present, store)
    return ensembles.read_quantiles(spark, store)


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
RUN_MATRIX_DIFFERENCE_SQL = surviving_rows_ctes(source="compared_alloc") + """,
areas AS (
    SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year, coalesce(sum(value), 0.0) AS area
    FROM alloc_rows GROUP BY ALL
),
pairs AS (
    SELECT * FROM run_pairs
    WHERE run IN (SELECT scenario FROM areas) AND base_run IN (SELECT scenario FROM areas)
),
a AS (SELECT p.pair_id, p.run, p.base_run, r.* EXCLUDE (scenario) FROM pairs p JOIN areas r ON r.scenario = p.run),
b AS (SELECT p.pair_id, p.run, p.base_run, r.* EXCLUDE (scenario) FROM pairs p JOIN areas r ON r.scenario = p.base_run)
SELECT pair_id, run, base_run, gcam_region_name, glu_name, region_id, metric_id, landclass, year,
       coalesce(a.area, 0.0) AS run_area, coalesce(b.area, 0.0) AS base_area,
       coalesce(a.area, 0.0) - coalesce(b.area, 0.0) AS difference
FROM a FULL JOIN b USING (pair_id, run, base_run, gcam_region_name, glu_name, region_id, metric_id, landclass, year)"""

_CELL_AREA = " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END" for c in S.OBSERVED_CLASSES)

BASIN_MATRIX_TO_ZONES_SQL = f"""
WITH zones AS (
    SELECT region_id, basin_id, aez_id, sum({_CELL_AREA}) AS area
    FROM observed_cover WHERE region_id IS NOT NULL AND basin_id IS NOT NULL AND aez_id IS NOT NULL
    GROUP BY ALL
),
basins AS (SELECT region_id, basin_id, sum(area) AS total FROM zones GROUP BY ALL HAVING sum(area) > 0)
SELECT p.scenario, p.region_id, z.aez_id AS metric_id, p.landclass,
       {", ".join(f"coalesce(sum(p.{c} * z.area / b.total) FILTER (WHERE NOT isnan(p.{c})), 0.0) AS {c}" for c in YEAR_COLUMNS)}
FROM projected_land p
JOIN zones z ON z.region_id = p.region_id AND z.basin_id = p.metric_id
JOIN basins b ON b.region_id = p.region_id AND b.basin_id = p.metric_id
GROUP BY p.scenario, p.region_id, z.aez_id, p.landclass"""

BASE_YEAR_RECONCILIATION_SQL = f"""
WITH seen AS (
    SELECT region_id, basin_id, sum({_CELL_AREA}) AS observed_km2
    FROM observed_cover WHERE region_id IS NOT NULL AND basin_id IS NOT NULL GROUP BY ALL
),
runs AS (SELECT DISTINCT scenario FROM projected_land),
listed AS (
    SELECT scenario, region_id, metric_id AS basin_id,
           1000 * coalesce(sum(y2010) FILTER (WHERE NOT isnan(y2010)), 0.0) AS projected_km2
    FROM projected_land WHERE region_id IS NOT NULL AND metric_id IS NOT NULL GROUP BY ALL
)
SELECT scenario, region_id || '_' || basin_id AS reg_basin, region_id, basin_id, projected_km2, observed_km2,
       CASE WHEN observed_km2 <> 0 THEN projected_km2 / observed_km2 END AS ratio
FROM (SELECT * FROM runs CROSS JOIN seen) FULL JOIN listed USING (scenario, region_id, basin_id)"""

_SEEN = {c: f"CASE WHEN {c} > 0 AND NOT isnan({c}) THEN {c} ELSE 0 END" for c in TARGET_SPLIT}

PROJECTED_COVER_GRID_SQL = f"""
WITH per_run AS (
    SELECT region_id, metric_id, {", ".join(f"coalesce(sum({c}) FILTER (WHERE NOT isnan({c})), 0.0) AS {c}" for c in YEAR_COLUMNS)}
    FROM projected_land WHERE landclass = '{TARGET_CLASS}' AND region_id IS NOT NULL AND metric_id IS NOT NULL GROUP BY scenario, region_id, metric_id
),
areas AS (SELECT region_id, metric_id AS basin_id, {", ".join(f"1000 * avg({c}) AS {c}" for c in YEAR_COLUMNS)} FROM per_run GROUP BY ALL),
cells AS (
    SELECT cell_id, any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(region_id) AS region_id, any_value(basin_id) AS basin_id,
           {", ".join(f"any_value({_SEEN[c]}) AS {c}" for c in TARGET_SPLIT)}
    FROM observed_cover GROUP BY cell_id
),
totals AS (SELECT region_id, basin_id, sum({" + ".join(TARGET_SPLIT)}) AS total FROM cells GROUP BY ALL),
parts AS ({" UNION ALL ".join(f"SELECT *, '{c}' AS landclass, {c} AS cover FROM cells WHERE {c} > 0" for c in TARGET_SPLIT)})
SELECT cell_id, latitude, longitude, landclass, {", ".join(f"{c} * cover / total AS {c}" for c in YEAR_COLUMNS)}
FROM parts JOIN areas USING (region_id, basin_id) JOIN totals USING (region_id, basin_id)"""
