"""Streaming jobs run to completion over the files present now, returning their output.

Each call processes every file available with an ``availableNow`` trigger and returns the
output table as it stands. ``run_folder`` holds a run's checkpoint and table: a second call with
the same one resumes and processes only files that arrived since. Without it, each call is a
fresh run in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landalloc import settings as S
from landalloc.plans.inputs import (
    LAND_ALLOC,
    OBSERVED_COVER,
    PROJECTED_LAND,
    TARGET_CLASS,
    TARGET_SPLIT,
    allocation_inputs,
    observed,
    table_path,
)
from landalloc.runtime import work_folder
from landalloc.streaming import jobs


def stream_source(data_dir: str, table: str) -> str:
    """The files of ``table`` as a stream source: the table itself, and files that arrive beside it
    named after it with a number (``land_alloc_2.parquet``, ``land_alloc-0003.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}{{,[_-][0-9]*}}.parquet"


def allocation_matrix_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """The allocation matrix kept current by a stream over the export files."""
    _, regions, basins = allocation_inputs(spark, data_dir)
    run = run_folder or work_folder(spark, "streams/allocation-matrix")
    query = jobs.start_allocation_matrix_stream(
        spark, stream_source(data_dir, LAND_ALLOC), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return jobs.current_allocation_matrix(spark, f"{run}/table", regions, basins)


def observed_shares_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Snow and sparse shares per region and basin kept current by a stream over cover tiles."""
    schema = spark.read.parquet(table_path(data_dir, OBSERVED_COVER)).schema
    run = run_folder or work_folder(spark, "streams/observed-shares")
    query = jobs.start_shares_stream(spark, stream_source(data_dir, OBSERVED_COVER), schema, TARGET_SPLIT,
                                     f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return jobs.current_shares(spark, f"{run}/table", TARGET_SPLIT)


def split_landclass_stream(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """Rock/ice/desert split of projected matrices as they arrive, appended to an output table."""
    schema = spark.read.parquet(table_path(data_dir, PROJECTED_LAND)).schema
    run = run_folder or work_folder(spark, "streams/split-landclass")
    cover = observed(spark, data_dir, TARGET_SPLIT, S.BASIN_ID_FIELD)
    query = jobs.start_split_stream(spark, stream_source(data_dir, PROJECTED_LAND), schema, cover, TARGET_CLASS,
                                    TARGET_SPLIT, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/table")
