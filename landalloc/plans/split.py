"""Jobs that split rock/ice/desert (and shrubland) in projected matrices by observed shares."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landalloc import settings as S
from landalloc.operators import reports
from landalloc.operators.ordering import with_position
from landalloc.operators.shares import share_totals
from landalloc.operators.split import BLOCK, attach_shares, check_split_inputs, prepare_shares, split_landclass as split
from landalloc.plans.inputs import (
    PROJECTED_LAND,
    PROJECTED_LAND_AEZ,
    SECOND_SPLIT,
    SECOND_TARGET_CLASS,
    TARGET_CLASS,
    TARGET_SPLIT,
    observed,
    output_path,
    projected,
    table_path,
)
from landalloc.plans.matrix import matrix_years, run_allocation_matrix
from landalloc.plans.sql_fragments import matrix_cte, projected_columns, shares_cte, split_select, surviving_rows_ctes
from landalloc.sources.csv_files import check_output_path, read_csv_back, write_csv
from landalloc.sources.tables import read_projected_in_file_order

SOURCE_ORDER = "_source_order"


def run_split(spark: SparkSession, data_dir: str, years: Iterable[int] = S.DEFAULT_YEARS,
              metric: str = S.BASIN_ID_FIELD, write: bool = False, path: str | None = None,
              single_file: bool = True, table: str = PROJECTED_LAND) -> DataFrame:
    """Split the rock/ice/desert rows of the projected matrices into snow and sparse.

    Listed years and classes are checked against the matrix header before any job;
    with ``write`` the result is also written as CSV (with header) to ``path``.
    """
    if write:
        check_output_path(path)
    prj = projected(spark, data_dir, table)
    check_split_inputs(prj, TARGET_SPLIT, years)
    out = split(prj, observed(spark, data_dir, TARGET_SPLIT, metric), TARGET_CLASS, TARGET_SPLIT, years, metric)
    if write:
        write_csv(out, path, single_file=single_file)
    return out


def split_landclass(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rock/ice/desert rows replaced by snow and sparse rows, scaled by basin shares.

    The result is also written as CSV part files with headers, to ``path`` or a folder of the job.
    """
    return run_split(spark, data_dir, write=True, path=path or output_path(spark, data_dir, "split_landclass"), single_file=False)


def split_landclass_aez(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The same split of zone-keyed matrices, with shares per region and agro-ecological zone."""
    return run_split(spark, data_dir, metric=S.AEZ_ID, write=True, path=path or output_path(spark, data_dir, "split_landclass_aez"),
                     single_file=False, table=PROJECTED_LAND_AEZ)


def split_landclass_listed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split scaling only 2010 to 2050; later year columns are copied unscaled."""
    return run_split(spark, data_dir, years=range(2010, 2055, 5))


def split_landclass_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rock/ice/desert into snow and sparse, then shrubland into shrub and grass."""
    first = run_split(spark, data_dir)
    check_split_inputs(first, SECOND_SPLIT, S.DEFAULT_YEARS)
    cover = observed(spark, data_dir, SECOND_SPLIT, S.BASIN_ID_FIELD)
    return split(first, cover, SECOND_TARGET_CLASS, SECOND_SPLIT, S.DEFAULT_YEARS)


def split_landclass_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split with each row's position in the classic output order.

    New rows come first, the last finer class first, then the untouched rows; within a
    block rows follow their source rows' storage order (file, then row in the file).
    """
    prj = read_projected_in_file_order(spark, table_path(data_dir, PROJECTED_LAND), SOURCE_ORDER)
    out = split(prj, observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD), TARGET_CLASS, TARGET_SPLIT,
                keep_block=True)
    placed = with_position(out, [F.col(BLOCK), F.col(SOURCE_ORDER)])
    return placed.drop(BLOCK, SOURCE_ORDER)


def projected_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every projected row with the snow and sparse shares of its subregion attached."""
    return attach_shares(projected(spark, data_dir), observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD),
                         TARGET_SPLIT)


def unobserved_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rock/ice/desert rows whose subregion has no observed cover, per subregion."""
    cover = observed(spark, data_dir, [], S.BASIN_ID_FIELD)
    return reports.unobserved_subregions(projected(spark, data_dir), cover, TARGET_CLASS)


def zero_total_subregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subregions where snow plus sparse is zero, so the split erases rock/ice/desert area."""
    totals = share_totals(observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD), TARGET_SPLIT)
    return reports.zero_total_subregions(projected(spark, data_dir), totals, TARGET_CLASS)


def split_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rock/ice/desert area per subregion and year before the split against snow plus sparse after it."""
    shares = prepare_shares(observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD), TARGET_SPLIT)
    year_cols = [S.year_column(y) for y in S.DEFAULT_YEARS]
    return reports.split_area_audit(projected(spark, data_dir), shares, TARGET_CLASS, TARGET_SPLIT, year_cols)


def split_target_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rows the split skips because their class is only a case or spacing variant of RockIceDesert."""
    return reports.target_near_misses(projected(spark, data_dir), TARGET_CLASS)


def projected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, repeats, null ids and classes, RockIceDesert rows and rows already snow or sparse."""
    return reports.projected_summary(projected(spark, data_dir), TARGET_CLASS, TARGET_SPLIT)


def _schema_of(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def export_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split as one header CSV file; return the file read back by header name."""
    path = output_path(spark, data_dir, "split_landclass_csv")
    out = run_split(spark, data_dir, write=True, path=path)
    return read_csv_back(spark, path, _schema_of(out), "split CSV")


def matrix_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix from the exports, then its rock/ice/desert rows split, with no file in between.

    The split result is written as CSV part files with headers and returned as read back.
    """
    path = output_path(spark, data_dir, "matrix_then_split_csv")
    check_output_path(path)
    matrix = run_allocation_matrix(spark, data_dir, write_result=False)
    cover = observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD)
    out = split(matrix, cover, TARGET_CLASS, TARGET_SPLIT, matrix_years(matrix))
    write_csv(out, path)
    return read_csv_back(spark, path, _schema_of(out), "split matrix CSV")


def matrix_then_split_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the matrix and its rock/ice/desert split, written partitioned by run.

    As in :func:`matrix_then_split`, the matrix goes to the split as a plan, not a file.
    """
    path = output_path(spark, data_dir, "matrix_then_split_by_scenario")
    check_output_path(path)
    matrix = run_allocation_matrix(spark, data_dir, by_scenario=True, write_result=False)
    cover = observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD)
    out = split(matrix, cover, TARGET_CLASS, TARGET_SPLIT, matrix_years(matrix))
    write_csv(out, path, partition_by=[S.ALLOC_SCENARIO])
    return read_csv_back(spark, path, _schema_of(out), "split matrices by scenario")


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
_COLUMNS = projected_columns()
_YEAR_COLUMNS = [S.year_column(y) for y in S.DEFAULT_YEARS]

SPLIT_LANDCLASS_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + "\n" + split_select(
    "projected_land", "shares", TARGET_CLASS, TARGET_SPLIT, _COLUMNS, _YEAR_COLUMNS)

SPLIT_LANDCLASS_AEZ_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT, S.AEZ_ID) + "\n" + split_select(
    "projected_land_aez", "shares", TARGET_CLASS, TARGET_SPLIT, _COLUMNS, _YEAR_COLUMNS, S.AEZ_ID)

SPLIT_LANDCLASS_LISTED_YEARS_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + "\n" + split_select(
    "projected_land", "shares", TARGET_CLASS, TARGET_SPLIT, _COLUMNS, [S.year_column(y) for y in range(2010, 2055, 5)])

SPLIT_LANDCLASS_CHAIN_SQL = (
    "WITH " + shares_cte("shares", TARGET_SPLIT) + ",\n" + shares_cte("shares2", SECOND_SPLIT)
    + ",\nfirst_split AS (\n"
    + split_select("projected_land", "shares", TARGET_CLASS, TARGET_SPLIT, _COLUMNS, _YEAR_COLUMNS)
    + "\n)\n"
    + split_select("first_split", "shares2", SECOND_TARGET_CLASS, SECOND_SPLIT, _COLUMNS, _YEAR_COLUMNS)
)

PROJECTED_WITH_SHARES_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + """
SELECT p.*, s.frac_snow, s.frac_sparse
FROM projected_land p LEFT JOIN shares s ON p.region_id = s.region_id AND p.metric_id = s.basin_id"""

UNOBSERVED_SUBREGIONS_SQL = """
WITH seen AS (
    SELECT DISTINCT region_id, basin_id FROM observed_cover WHERE region_id IS NOT NULL AND basin_id IS NOT NULL
)
SELECT p.region_id, p.metric_id, count(*) AS target_rows, coalesce(sum(p.y2010), 0.0) AS area_2010
FROM projected_land p
WHERE p.landclass = 'RockIceDesert'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.region_id = p.region_id AND s.basin_id = p.metric_id)
GROUP BY p.region_id, p.metric_id"""

ZERO_TOTAL_SUBREGIONS_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + """
SELECT s.region_id, s.basin_id, count(*) AS target_rows, coalesce(sum(p.y2010), 0.0) AS area_2010
FROM shares_sums s
JOIN projected_land p ON p.region_id = s.region_id AND p.metric_id = s.basin_id
WHERE s.s_snow + s.s_sparse = 0 AND p.landclass = 'RockIceDesert'
GROUP BY s.region_id, s.basin_id"""

MATRIX_THEN_SPLIT_SQL = surviving_rows_ctes() + matrix_cte() + ",\n" + shares_cte("shares", TARGET_SPLIT) + "\n" + (
    split_select("matrix", "shares", TARGET_CLASS, TARGET_SPLIT, projected_columns(scenario_last=False), _YEAR_COLUMNS))

MATRIX_THEN_SPLIT_BY_SCENARIO_SQL = (
    surviving_rows_ctes() + matrix_cte(by_scenario=True) + ",\n" + shares_cte("shares", TARGET_SPLIT) + "\n"
    + split_select("matrix", "shares", TARGET_CLASS, TARGET_SPLIT, ["scenario"] + projected_columns(scenario_last=False),
                   _YEAR_COLUMNS)
)

SPLIT_AREA_AUDIT_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + ",\n" + """target AS (
    SELECT * FROM projected_land WHERE landclass = 'RockIceDesert'
),
long AS (
    SELECT t.region_id, t.metric_id, u.year, u.v AS before,
           u.v * s.frac_snow + u.v * s.frac_sparse AS after, s.region_id IS NOT NULL AS observed
    FROM target t
    LEFT JOIN shares s ON t.region_id = s.region_id AND t.metric_id = s.basin_id
    CROSS JOIN LATERAL (VALUES """ + ", ".join(f"({y}, t.y{y})" for y in S.DEFAULT_YEARS) + """) AS u(year, v)
)
SELECT region_id, metric_id, year, count(*) AS target_rows, sum(before) AS before,
       CASE WHEN bool_or(observed) AND count(after) > 0 THEN sum(after) END AS after,
       sum(before) - CASE WHEN bool_or(observed) AND count(after) > 0 THEN sum(after) END AS lost
FROM long GROUP BY region_id, metric_id, year"""

SPLIT_TARGET_NEAR_MISSES_SQL = """
SELECT scenario, landclass, count(*) AS rows, coalesce(sum(y2010), 0.0) AS area_2010
FROM projected_land
WHERE lower(trim(landclass)) = 'rockicedesert' AND landclass <> 'RockIceDesert'
GROUP BY scenario, landclass"""

PROJECTED_SUMMARY_SQL = """
WITH copies AS (
    SELECT *, count(*) AS n FROM projected_land GROUP BY ALL
)
SELECT scenario, sum(n)::BIGINT AS row_count, (sum(n) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE region_id IS NULL OR metric_id IS NULL), 0)::BIGINT AS null_id_rows,
       coalesce(sum(n) FILTER (WHERE landclass IS NULL), 0)::BIGINT AS null_class_rows,
       coalesce(sum(n) FILTER (WHERE landclass = 'RockIceDesert'), 0)::BIGINT AS target_rows,
       coalesce(sum(n) FILTER (WHERE landclass IN ('snow', 'sparse')), 0)::BIGINT AS finer_class_rows
FROM copies GROUP BY scenario"""
