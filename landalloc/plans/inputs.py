"""Where the jobs find their tables: one Parquet file or folder per table in a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from landalloc.runtime import work_path
from landalloc.sources import tables

LAND_ALLOC = "land_alloc"
REGION_REF = "region_ref"
BASIN_REF = "basin_ref"
OBSERVED_COVER = "observed_cover"
PROJECTED_LAND = "projected_land"
# Projected matrices keyed by agro-ecological zone.
PROJECTED_LAND_AEZ = "projected_land_aez"
# Exports of runs made to be compared, and the comparisons to make.
COMPARED_ALLOC = "compared_alloc"
RUN_PAIRS = "run_pairs"

# The split these jobs run: rock/ice/desert into observed snow and sparse cover.
TARGET_CLASS = "RockIceDesert"
TARGET_SPLIT = ("snow", "sparse")
# The second split of the chained job: shrubland into observed shrub and grass.
SECOND_TARGET_CLASS = "Shrubland"
SECOND_SPLIT = ("shrub", "grass")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def allocation_inputs(spark: SparkSession, data_dir: str, exports: str = LAND_ALLOC) -> tuple[DataFrame, DataFrame, DataFrame]:
    """An allocation export and the two lookups."""
    return (
        tables.read_allocation(spark, table_path(data_dir, exports)),
        tables.read_region_lookup(spark, table_path(data_dir, REGION_REF)),
        tables.read_basin_lookup(spark, table_path(data_dir, BASIN_REF)),
    )


def observed(spark: SparkSession, data_dir: str, classes=None, metric: str | None = None) -> DataFrame:
    """Observed cover, pruned to what the caller needs."""
    return tables.read_observed(spark, table_path(data_dir, OBSERVED_COVER), classes, metric)


def projected(spark: SparkSession, data_dir: str, table: str = PROJECTED_LAND) -> DataFrame:
    """The projected matrices of all runs."""
    return tables.read_projected(spark, table_path(data_dir, table))


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable output folder for ``name`` computed from ``data_dir``, so reruns replace it."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, f"exports/{name}-{digest}", unique=False)
