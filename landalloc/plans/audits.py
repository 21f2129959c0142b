"""Audit jobs: label decoding, lookups, dropped rows and input quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landalloc import settings as S
from landalloc.operators import reports, suggestions as closest
from landalloc.operators.lookups import latest_by_name, lookup_conflicts as conflicts
from landalloc.plans.inputs import (
    BASIN_REF,
    LAND_ALLOC,
    OBSERVED_COVER,
    REGION_REF,
    allocation_inputs,
    table_path,
)
from landalloc.plans.sql_fragments import surviving_rows_ctes
from landalloc.sources import tables

QUALITY_COLUMNS = (S.REGION_ID, S.BASIN_ID_FIELD, S.AEZ_ID, *S.OBSERVED_CLASSES)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label decoded, with undecodable ones flagged and counted."""
    return reports.decode_labels(tables.read_allocation(spark, table_path(data_dir, LAND_ALLOC)))


def unmapped_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in listed years that the matrix drops for lack of a region or basin id."""
    return reports.unmapped_allocation(*allocation_inputs(spark, data_dir))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats, missing values and year range of each model run."""
    return reports.scenario_summary(tables.read_allocation(spark, table_path(data_dir, LAND_ALLOC)))


def resolve_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One region id per region name, the last line winning."""
    regions = tables.read_region_lookup(spark, table_path(data_dir, REGION_REF))
    return latest_by_name(regions, S.REGION_NAME, S.REGION_ID_FIELD)


def resolve_basin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basin id per basin abbreviation, the last line winning."""
    basins = tables.read_basin_lookup(spark, table_path(data_dir, BASIN_REF))
    return latest_by_name(basins, S.BASIN_NAME, S.BASIN_ID_FIELD)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and basin names listed on several lines, with the id each resolution picks."""
    regions = tables.read_region_lookup(spark, table_path(data_dir, REGION_REF))
    basins = tables.read_basin_lookup(spark, table_path(data_dir, BASIN_REF))
    return conflicts(regions, S.REGION_NAME, S.REGION_ID_FIELD, "region").unionByName(
        conflicts(basins, S.BASIN_NAME, S.BASIN_ID_FIELD, "basin")
    )


def observed_cover_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and negative counts per id and class column of the observed cover."""
    observed = tables.read_observed(spark, table_path(data_dir, OBSERVED_COVER))
    return reports.observed_cover_quality(observed, QUALITY_COLUMNS)


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region or basin name in the exports without an id, the closest lookup name that has one."""
    return closest.suggest_names(*allocation_inputs(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
DECODE_LABELS_SQL = """
WITH labels AS (
    SELECT land_allocation AS label, count(*) AS row_count, string_split(land_allocation, '_') AS t
    FROM land_alloc WHERE land_allocation IS NOT NULL GROUP BY land_allocation
),
flags AS (
    SELECT *, coalesce(t[2] IN ('Tuber', 'grass', 'tree'), false) AS compound FROM labels
),
decoded AS (
    SELECT label, row_count, t, compound, len(t) >= 2 AND (NOT compound OR len(t) >= 3) AS decodable FROM flags
),
parts AS (
    SELECT label, decodable, row_count,
           CASE WHEN NOT decodable THEN NULL WHEN compound THEN t[1] || '_' || t[2] ELSE t[1] END AS base_class,
           CASE WHEN NOT decodable THEN NULL WHEN compound THEN t[3] ELSE t[2] END AS basin,
           CASE WHEN NOT decodable THEN NULL WHEN list_contains(t, 'IRR') THEN '_IRR'
                WHEN list_contains(t, 'RFD') THEN '_RFD' ELSE '' END AS use_suffix
    FROM decoded
)
SELECT label, decodable, base_class, basin, use_suffix, base_class || use_suffix AS landclass, row_count FROM parts"""

UNMAPPED_ALLOCATION_SQL = surviving_rows_ctes().replace(
    "alloc_rows AS (", "unused AS ("
) + """,
mapped AS (
    SELECT p.region, p.basin, p.value, r.region_id, b.metric_id
    FROM parts p
    LEFT JOIN region_ids r ON p.region = r.gcam_region_name
    LEFT JOIN basin_ids b ON p.basin = b.glu_name
)
SELECT region, basin, bool_or(region_id IS NOT NULL) AS region_mapped, bool_or(metric_id IS NOT NULL) AS basin_mapped,
       count(*) AS row_count, coalesce(sum(value), 0.0) AS area
FROM mapped WHERE region_id IS NULL OR metric_id IS NULL
GROUP BY region, basin"""

SCENARIO_SUMMARY_SQL = """
WITH copies AS (
    SELECT units, scenario, region, land_allocation, year, value, count(*) AS n
    FROM land_alloc GROUP BY units, scenario, region, land_allocation, year, value
)
SELECT scenario, sum(n)::BIGINT AS row_count, (sum(n) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE value IS NULL OR isnan(value)), 0)::BIGINT AS missing_values,
       min(year) AS first_year, max(year) AS last_year
FROM copies GROUP BY scenario"""

RESOLVE_REGION_LOOKUP_SQL = """
SELECT gcam_region_name, gcam_region_id FROM (
    SELECT gcam_region_name, gcam_region_id,
           row_number() OVER (PARTITION BY gcam_region_name ORDER BY line_no DESC) AS rn
    FROM region_ref WHERE gcam_region_name IS NOT NULL
) WHERE rn = 1"""

RESOLVE_BASIN_LOOKUP_SQL = """
SELECT glu_name, basin_id FROM (
    SELECT glu_name, basin_id, row_number() OVER (PARTITION BY glu_name ORDER BY line_no DESC) AS rn
    FROM basin_ref WHERE glu_name IS NOT NULL
) WHERE rn = 1"""

LOOKUP_CONFLICTS_SQL = """
WITH r AS (
    SELECT gcam_region_name AS name, gcam_region_id AS id, line_no,
           row_number() OVER (PARTITION BY gcam_region_name ORDER BY line_no DESC) AS rn,
           count(*) OVER (PARTITION BY gcam_region_name) AS line_count
    FROM region_ref WHERE gcam_region_name IS NOT NULL
),
b AS (
    SELECT glu_name AS name, basin_id AS id, line_no,
           row_number() OVER (PARTITION BY glu_name ORDER BY line_no DESC) AS rn,
           count(*) OVER (PARTITION BY glu_name) AS line_count
    FROM basin_ref WHERE glu_name IS NOT NULL
)
SELECT 'region' AS lookup, name, max(line_count) AS line_count, count(DISTINCT id) AS distinct_ids,
       max(id) FILTER (WHERE rn = 1) AS chosen_id
FROM r GROUP BY name HAVING max(line_count) >= 2
UNION ALL
SELECT 'basin' AS lookup, name, max(line_count) AS line_count, count(DISTINCT id) AS distinct_ids,
       max(id) FILTER (WHERE rn = 1) AS chosen_id
FROM b GROUP BY name HAVING max(line_count) >= 2"""


def _quality_sql(columns) -> str:
    parts = []
    for c in columns:
        is_id = c in (S.REGION_ID, S.BASIN_ID_FIELD, S.AEZ_ID)
        nan = "0" if is_id else f"count(*) FILTER (WHERE isnan({c}))"
        neg = f"count(*) FILTER (WHERE {c} < 0)" if is_id else f"count(*) FILTER (WHERE {c} < 0 AND NOT isnan({c}))"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"{nan}::BIGINT AS nan_count, {neg} AS negative_count FROM observed_cover"
        )
    return "\nUNION ALL\n".join(parts)


OBSERVED_COVER_QUALITY_SQL = _quality_sql(QUALITY_COLUMNS)

SUGGEST_NAMES_SQL = surviving_rows_ctes() + """,
names AS (
    SELECT 'region' AS lookup, region AS name, count(*) AS row_count FROM parts WHERE region NOT IN (SELECT gcam_region_name FROM region_ids) GROUP BY region
    UNION ALL
    SELECT 'basin', basin, count(*) FROM parts WHERE basin NOT IN (SELECT glu_name FROM basin_ids) GROUP BY basin
),
known AS (SELECT 'region' AS lookup, gcam_region_name AS suggestion FROM region_ids UNION ALL SELECT 'basin', glu_name FROM basin_ids),
compared AS (SELECT n.*, suggestion, levenshtein(lower(trim(name)), lower(trim(suggestion)))::INT AS edits FROM names n JOIN known USING (lookup))
SELECT lookup, name, row_count, suggestion, edits FROM compared
QUALIFY row_number() OVER (PARTITION BY lookup, name ORDER BY edits, suggestion) = 1"""
