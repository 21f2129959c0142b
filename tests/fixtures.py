"""Small hand-built tables for the tests. Every row is invented for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from landalloc.sources.tables import allocation_schema

ALLOCATION_ROWS = [
    ("km2", "ref", "USA", "Corn_NelsonR_IRR_hi", 2010, 1.5),
    ("km2", "ref", "USA", "Corn_NelsonR_IRR_lo", 2010, 2.5),
    ("km2", "alt", "USA", "Corn_NelsonR_IRR_hi", 2010, 1.0),
    ("km2", "ref", "USA", "Corn_NelsonR_RFD_hi", 2015, 3.0),
    ("km2", "ref", "USA", "Root_Tuber_NelsonR_RFD_lo", 2010, 4.0),
    ("km2", "ref", "USA", "biomass_grass_Yukon_IRR_hi", 2015, 6.0),
    ("km2", "ref", "USA", "RockIceDesert_NelsonR", 2010, 100.0),
    ("km2", "ref", "USA", "RockIceDesert_NelsonR", 2015, 80.0),
    ("km2", "ref", "USA", "RockIceDesert_Yukon", 2010, 50.0),
    ("km2", "ref", "Canada", "RockIceDesert_Yukon", 2010, 30.0),
    ("km2", "ref", "Canada", "Forest_Yukon", 2015, None),
    ("km2", "ref", "USA", "Forest_Yukon", 2005, 9.0),
    ("km2", "ref", "Atlantis", "Forest_Yukon", 2020, 7.0),
    ("km2", "ref", "USA", "Forest_Nowhere", 2010, 8.0),
]

REGION_ROWS = [(1, 1, "USA"), (2, 8, "Canada")]
BASIN_ROWS = [(1, 99, "superseded", "NelsonR"), (2, 7, None, "Yukon"), (3, 23, None, "NelsonR")]

MATRIX_COLUMNS = ["gcam_region_name", "glu_name", "region_id", "metric_id", "landclass", "y2010", "y2015"]
EXPECTED_MATRIX = [
    ("Canada", "Yukon", 8, 7, "Forest", 0.0, 0.0),
    ("Canada", "Yukon", 8, 7, "RockIceDesert", 30.0, 0.0),
    ("USA", "NelsonR", 1, 23, "Corn_IRR", 5.0, 0.0),
    ("USA", "NelsonR", 1, 23, "Corn_RFD", 0.0, 3.0),
    ("USA", "NelsonR", 1, 23, "RockIceDesert", 100.0, 80.0),
    ("USA", "NelsonR", 1, 23, "Root_Tuber_RFD", 4.0, 0.0),
    ("USA", "Yukon", 1, 7, "RockIceDesert", 50.0, 0.0),
    ("USA", "Yukon", 1, 7, "biomass_grass_IRR", 0.0, 6.0),
]

OBSERVED_ROWS = [
    (1, 23, 1.0, 2.0, 5.0),
    (1, 23, None, 1.0, 5.0),
    (1, 7, 0.0, 0.0, 9.0),
    (2, 4, 3.0, 1.0, 0.0),
    (None, 23, 50.0, 50.0, 0.0),
]

EXPECTED_SHARES = [(1, 7, 0.0, 0.0), (1, 23, 0.25, 0.75), (2, 4, 0.75, 0.25)]

EXPECTED_SPLIT = [
    ("Canada", "Yukon", 8, 7, "sparse", None, None),
    ("USA", "NelsonR", 1, 23, "sparse", 75.0, 60.0),
    ("USA", "Yukon", 1, 7, "sparse", 0.0, 0.0),
    ("Canada", "Yukon", 8, 7, "snow", None, None),
    ("USA", "NelsonR", 1, 23, "snow", 25.0, 20.0),
    ("USA", "Yukon", 1, 7, "snow", 0.0, 0.0),
    ("Canada", "Yukon", 8, 7, "Forest", 0.0, 0.0),
    ("USA", "NelsonR", 1, 23, "Corn_IRR", 5.0, 0.0),
    ("USA", "NelsonR", 1, 23, "Corn_RFD", 0.0, 3.0),
    ("USA", "NelsonR", 1, 23, "Root_Tuber_RFD", 4.0, 0.0),
    ("USA", "Yukon", 1, 7, "biomass_grass_IRR", 0.0, 6.0),
]


def allocation(spark: SparkSession, rows=ALLOCATION_ROWS):
    return spark.createDataFrame(rows, allocation_schema())


def regions(spark: SparkSession, rows=REGION_ROWS):
    return spark.createDataFrame(rows, "line_no bigint, gcam_region_id bigint, gcam_region_name string")


def basins(spark: SparkSession, rows=BASIN_ROWS):
    return spark.createDataFrame(rows, "line_no bigint, basin_id bigint, note string, glu_name string")


def observed(spark: SparkSession, rows=OBSERVED_ROWS):
    return spark.createDataFrame(rows, "region_id bigint, basin_id bigint, snow double, sparse double, forest double")


def projected(spark: SparkSession, rows=EXPECTED_MATRIX):
    return spark.createDataFrame(
        rows,
        "gcam_region_name string, glu_name string, region_id bigint, metric_id bigint, landclass string, "
        "y2010 double, y2015 double",
    )
