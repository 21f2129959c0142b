"""Jobs over the observed land cover: class totals and shares per subregion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landalloc import settings as S
from landalloc.operators import reports
from landalloc.operators.cells import ID_COLUMNS, nearest_ids, with_nearest_ids
from landalloc.operators.shares import observed_shares
from landalloc.plans.inputs import OBSERVED_COVER, TARGET_SPLIT, observed, output_path, table_path
from landalloc.plans.sql_fragments import shares_cte
from landalloc.runtime import materialize


def observed_shares_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow and sparse shares of their combined area per region and basin."""
    cover = observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD)
    return observed_shares(cover, TARGET_SPLIT, S.BASIN_ID_FIELD)


def observed_shares_aez(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow and sparse shares of their combined area per region and agro-ecological zone."""
    cover = observed(spark, data_dir, TARGET_SPLIT, S.AEZ_ID)
    return observed_shares(cover, TARGET_SPLIT, S.AEZ_ID)


def observed_shares_all_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-cover composition per region and basin: each of the ten classes' share."""
    cover = observed(spark, data_dir, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)
    return observed_shares(cover, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)


def observed_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count and total area of every cover class per region and basin."""
    cover = observed(spark, data_dir, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)
    return reports.observed_class_totals(cover, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)


def observed_dominant_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cover class with the largest observed area in each region and basin."""
    cover = observed(spark, data_dir, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)
    totals = reports.observed_class_totals(cover, S.OBSERVED_CLASSES, S.BASIN_ID_FIELD)
    return reports.dominant_class(totals, S.OBSERVED_CLASSES)


def observed_cover_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed land by region, basin and zone, with the subtotals of every combination of them and the total."""
    return reports.cover_levels(observed(spark, data_dir), S.OBSERVED_CLASSES, ID_COLUMNS)


def fill_cell_ids(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """For each observed cell without a region, basin or zone, the id of the nearest cell that has one.

    The whole observed cover with these ids filled in is written as Parquet to ``path``, or a folder of the job.
    """
    cover = spark.read.parquet(table_path(data_dir, OBSERVED_COVER))
    nearest = materialize(nearest_ids(cover), "nearest-ids")
    with_nearest_ids(cover, nearest).write.mode("overwrite").parquet(path or output_path(spark, data_dir, "observed_cover_filled"))
    return nearest


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above.
OBSERVED_SHARES_BASIN_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT) + "\nSELECT * FROM shares"

OBSERVED_SHARES_AEZ_SQL = "WITH " + shares_cte("shares", TARGET_SPLIT, S.AEZ_ID) + "\nSELECT * FROM shares"

OBSERVED_SHARES_ALL_CLASSES_SQL = "WITH " + shares_cte("shares", S.OBSERVED_CLASSES) + "\nSELECT * FROM shares"

OBSERVED_CLASS_TOTALS_SQL = """
SELECT region_id, basin_id, count(*) AS cell_rows, """ + ", ".join(
    f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0) AS sum_{c}" for c in S.OBSERVED_CLASSES
) + """
FROM observed_cover WHERE region_id IS NOT NULL AND basin_id IS NOT NULL
GROUP BY region_id, basin_id"""

OBSERVED_DOMINANT_CLASS_SQL = """
WITH totals AS (""" + OBSERVED_CLASS_TOTALS_SQL + """
),
cands AS (
    SELECT region_id, basin_id, """ + " + ".join(f"sum_{c}" for c in S.OBSERVED_CLASSES) + """ AS total_area,
           UNNEST([""" + ", ".join(
    f"{{'name': '{c}', 'area': sum_{c}, 'pos': {i}}}" for i, c in enumerate(S.OBSERVED_CLASSES)) + """]) AS c
    FROM totals
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_id, basin_id ORDER BY c.area DESC, c.pos) AS rn FROM cands
)
SELECT region_id, basin_id,
       CASE WHEN c.area > 0 THEN c.name END AS dominant_class,
       CASE WHEN c.area > 0 THEN c.area END AS dominant_area,
       CASE WHEN c.area > 0 THEN CASE WHEN total_area = 0 THEN NULL ELSE c.area / total_area END END AS dominant_share,
       total_area
FROM ranked WHERE rn = 1"""

_FILLED = " UNION ALL ".join(f"SELECT cell_id, latitude, longitude, '{c}' AS id_name, {c} AS id FROM cells" for c in ID_COLUMNS)

FILL_CELL_IDS_SQL = f"""
WITH cells AS (
    SELECT DISTINCT ON (cell_id) * FROM observed_cover WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
ids AS ({_FILLED}),
pairs AS (
    SELECT a.cell_id, a.id_name, b.id AS filled_id, b.cell_id AS from_cell,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
    FROM ids a JOIN ids b ON a.id_name = b.id_name AND a.id IS NULL AND b.id IS NOT NULL
),
near AS (SELECT * FROM pairs QUALIFY distance_km < min(distance_km) OVER (PARTITION BY cell_id, id_name) + 1e-5)
SELECT * FROM near QUALIFY from_cell = min(from_cell) OVER (PARTITION BY cell_id, id_name)"""

_LEVELS = [[c for i, c in enumerate(ID_COLUMNS) if chosen >> i & 1] for chosen in range(1 << len(ID_COLUMNS))]

OBSERVED_COVER_LEVELS_SQL = " UNION ALL ".join(
    "SELECT " + ", ".join(c if c in level else f"NULL AS {c}" for c in ID_COLUMNS) + f", '{','.join(level)}' AS level, count(*) AS cell_rows, "
    + ", ".join(f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0) AS sum_{c}" for c in S.OBSERVED_CLASSES)
    + " FROM observed_cover" + (" GROUP BY " + ", ".join(level) if level else "")
    for level in _LEVELS
)
