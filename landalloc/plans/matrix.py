"""Jobs over the allocation export: the matrix, its variants and its summaries.

Each job takes a session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landalloc import settings as S
from landalloc.operators import reports
from landalloc.operators.allocation import (
    DEFAULT_FIELDS,
    allocation_long as long_sums,
    allocation_matrix as build_matrix,
    matrix_keys,
    surviving_rows,
)
from landalloc.operators.ordering import with_position
from landalloc.plans.inputs import allocation_inputs, output_path
from landalloc.plans.sql_fragments import matrix_cte, surviving_rows_ctes
from landalloc.sources.csv_files import check_output_path, read_csv_back, write_csv


def matrix_schema(years: Iterable[int], by_scenario: bool = False) -> dict[str, T.DataType]:
    """Declared column types of a matrix with the given year columns."""
    cols: dict[str, T.DataType] = {}
    if by_scenario:
        cols[S.ALLOC_SCENARIO] = T.StringType()
    cols.update({
        S.REGION_NAME: T.StringType(), S.BASIN_NAME: T.StringType(),
        S.REGION_ID: T.LongType(), S.METRIC_ID: T.LongType(), S.LANDCLASS: T.StringType(),
    })
    cols.update({S.year_column(y): T.DoubleType() for y in sorted(years)})
    return cols


def run_allocation_matrix(spark: SparkSession, data_dir: str, years: Iterable[int] = S.DEFAULT_YEARS,
                          write: bool = False, path: str | None = None, **kw) -> DataFrame:
    """Build the matrix from the tables in ``data_dir``; with ``write``, also write it as CSV to ``path``.

    Asking to write without a path fails before any table is read.
    """
    if write:
        check_output_path(path)
    alloc, regions, basins = allocation_inputs(spark, data_dir)
    matrix = build_matrix(alloc, regions, basins, years, **kw)
    if write:
        write_csv(matrix, path, single_file=True, order_by=matrix_keys(DEFAULT_FIELDS, kw.get("by_scenario", False)))
    return matrix


def allocation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-by-basin-by-class matrix, one column per listed year that has data."""
    return run_allocation_matrix(spark, data_dir)


def allocation_matrix_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix built separately for every model run, written as one CSV folder per run."""
    matrix = run_allocation_matrix(spark, data_dir, by_scenario=True)
    write_csv(matrix, output_path(spark, data_dir, "allocation_matrix_by_scenario"), partition_by=[S.ALLOC_SCENARIO])
    return matrix


def allocation_matrix_all_listed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with a column for every listed year, zero where no row has that year."""
    return run_allocation_matrix(spark, data_dir, drop_absent_years=False)


def allocation_matrix_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with each row's position when rows ascend by their five keys."""
    matrix = run_allocation_matrix(spark, data_dir)
    return with_position(matrix, matrix_keys(DEFAULT_FIELDS))


def export_matrix_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix as one header CSV file for the downstream model; return the file read back."""
    path = output_path(spark, data_dir, "allocation_matrix_csv")
    matrix = run_allocation_matrix(spark, data_dir, write=True, path=path)
    return read_csv_back(spark, path, matrix_schema(matrix_years(matrix)), "matrix CSV")


def _rows(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    alloc, regions, basins = allocation_inputs(spark, data_dir)
    return surviving_rows(alloc, regions, basins, S.DEFAULT_YEARS, extra=list(extra))


def allocation_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed area per region, basin, class and year, in long form."""
    alloc, regions, basins = allocation_inputs(spark, data_dir)
    return long_sums(alloc, regions, basins)


def allocation_long_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed area per run, region, basin, class and year, in long form."""
    alloc, regions, basins = allocation_inputs(spark, data_dir)
    return long_sums(alloc, regions, basins, by_scenario=True)


def scenario_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total area of each class per run and year over all mapped regions and basins."""
    return reports.sum_by(_rows(spark, data_dir, [S.ALLOC_SCENARIO]), [S.ALLOC_SCENARIO, S.LANDCLASS, S.ALLOC_YEAR])


def region_class_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area per region, class and year, summed over basins."""
    return reports.sum_by(_rows(spark, data_dir), [S.REGION_NAME, S.REGION_ID, S.LANDCLASS, S.ALLOC_YEAR])


def region_land_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total land per run, region and year, and its change since the first listed year."""
    return reports.land_total_change(_rows(spark, data_dir, [S.ALLOC_SCENARIO]), S.DEFAULT_YEARS[0])


def irrigated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irrigated and rainfed area of each crop per region, basin and year, with the irrigated share."""
    return reports.irrigated_share(_rows(spark, data_dir))


def class_area_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every matrix row between the first and the last listed year."""
    return reports.class_area_change(_rows(spark, data_dir), S.DEFAULT_YEARS[0], S.DEFAULT_YEARS[-1])


def run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the runs disagree: per matrix key and year, run count and area range."""
    return reports.run_spread(_rows(spark, data_dir, [S.ALLOC_SCENARIO]))


def yearly_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of every run's region, basin and class in each single year, filled in between the model's steps."""
    return reports.yearly_areas(allocation_long_by_scenario(spark, data_dir), matrix_keys(DEFAULT_FIELDS, by_scenario=True))


def matrix_years(matrix: DataFrame, prefix: str = S.YEAR_PREFIX) -> list[int]:
    """The years of a matrix's year columns."""
    return [int(c[len(prefix):]) for c in matrix.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
ALLOCATION_MATRIX_SQL = surviving_rows_ctes() + matrix_cte() + "\nSELECT * FROM matrix"

ALLOCATION_MATRIX_BY_SCENARIO_SQL = surviving_rows_ctes() + matrix_cte(by_scenario=True) + "\nSELECT * FROM matrix"

ALLOCATION_MATRIX_ORDERED_SQL = surviving_rows_ctes() + matrix_cte() + """
SELECT *, row_number() OVER (ORDER BY gcam_region_name, glu_name, region_id, metric_id, landclass) AS position
FROM matrix"""

ALLOCATION_LONG_SQL = surviving_rows_ctes() + """
SELECT gcam_region_name, glu_name, region_id, metric_id, landclass, year, coalesce(sum(value), 0.0) AS area
FROM alloc_rows
GROUP BY gcam_region_name, glu_name, region_id, metric_id, landclass, year"""

ALLOCATION_LONG_BY_SCENARIO_SQL = surviving_rows_ctes() + """
SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year,
       coalesce(sum(value), 0.0) AS area
FROM alloc_rows
GROUP BY scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year"""

SCENARIO_CLASS_TOTALS_SQL = surviving_rows_ctes() + """
SELECT scenario, landclass, year, coalesce(sum(value), 0.0) AS area
FROM alloc_rows GROUP BY scenario, landclass, year"""

REGION_CLASS_AREA_SQL = surviving_rows_ctes() + """
SELECT gcam_region_name, region_id, landclass, year, coalesce(sum(value), 0.0) AS area
FROM alloc_rows GROUP BY gcam_region_name, region_id, landclass, year"""

REGION_LAND_TOTAL_SQL = surviving_rows_ctes() + """,
totals AS (
    SELECT scenario, gcam_region_name, region_id, year, coalesce(sum(value), 0.0) AS area
    FROM alloc_rows GROUP BY scenario, gcam_region_name, region_id, year
)
SELECT t.*, t.area - b.area AS change_vs_2010
FROM totals t
LEFT JOIN totals b
  ON b.year = 2010 AND b.gcam_region_name = t.gcam_region_name AND b.region_id = t.region_id
 AND b.scenario IS NOT DISTINCT FROM t.scenario"""

IRRIGATED_SHARE_SQL = surviving_rows_ctes() + """,
sums AS (
    SELECT gcam_region_name, glu_name, region_id, metric_id, base_class, year,
           coalesce(sum(value) FILTER (WHERE use_suffix = '_IRR'), 0.0) AS irr_area,
           coalesce(sum(value) FILTER (WHERE use_suffix = '_RFD'), 0.0) AS rfd_area
    FROM alloc_rows WHERE use_suffix IN ('_IRR', '_RFD')
    GROUP BY gcam_region_name, glu_name, region_id, metric_id, base_class, year
)
SELECT *, CASE WHEN irr_area + rfd_area = 0 THEN NULL ELSE irr_area / (irr_area + rfd_area) END AS irr_share
FROM sums"""

CLASS_AREA_CHANGE_SQL = surviving_rows_ctes() + """,
ends AS (
    SELECT gcam_region_name, glu_name, region_id, metric_id, landclass,
           coalesce(sum(value) FILTER (WHERE year = 2010), 0.0) AS area_2010,
           coalesce(sum(value) FILTER (WHERE year = 2100), 0.0) AS area_2100
    FROM alloc_rows GROUP BY gcam_region_name, glu_name, region_id, metric_id, landclass
)
SELECT *, area_2100 - area_2010 AS change,
       CASE WHEN area_2010 = 0 THEN NULL ELSE (area_2100 - area_2010) / area_2010 END AS rel_change
FROM ends"""

RUN_SPREAD_SQL = surviving_rows_ctes() + """,
per_run AS (
    SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year,
           coalesce(sum(value), 0.0) AS area
    FROM alloc_rows GROUP BY scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year
)
SELECT gcam_region_name, glu_name, region_id, metric_id, landclass, year, count(*) AS runs,
       min(area) AS min_area, max(area) AS max_area, max(area) - min(area) AS spread
FROM per_run GROUP BY gcam_region_name, glu_name, region_id, metric_id, landclass, year"""

YEARLY_ALLOCATION_SQL = surviving_rows_ctes() + """,
known AS (
    SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year, coalesce(sum(value), 0.0) AS area
    FROM alloc_rows GROUP BY ALL
),
keys AS (
    SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass,
           max(year) AS last, list({'year': year, 'area': area}) AS steps, unnest(generate_series(min(year), max(year))) AS year
    FROM known GROUP BY scenario, gcam_region_name, glu_name, region_id, metric_id, landclass
),
near AS (
    SELECT *, list_filter(steps, lambda s: s.year <= keys.year) AS before, list_filter(steps, lambda s: s.year >= keys.year) AS after FROM keys
),
ends AS (
    SELECT *, list_sort(before)[-1] AS a, list_sort(after)[1] AS b FROM near
)
SELECT scenario, gcam_region_name, glu_name, region_id, metric_id, landclass, year,
       CASE WHEN a.year = b.year THEN a.area ELSE (a.area * (b.year - year) + b.area * (year - a.year)) / (b.year - a.year) END AS area,
       a.year = b.year AS known
FROM ends"""
