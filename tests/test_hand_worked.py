"""Jobs over a folder of small tables, against values worked out by hand. Every row is invented for the tests."""

from __future__ import annotations

import pytest

import fixtures as fx
from landalloc import settings as S
from landalloc.plans import comparisons, matrix, observed, split

# region, basin, zone, snow, sparse, shrub, grass
CELLS = [(1, 23, 5, 1.0, 2.0, 1.0, 3.0), (1, 23, 6, None, 1.0, 0.0, float("nan")), (1, 7, 5, 0.0, 0.0, 2.0, 2.0), (None, 23, 5, 9.0, 9.0, 9.0, 9.0)]
# region name, basin name, region id, basin id, class, area in 2010
PROJECTED = [("USA", "NelsonR", 1, 23, "RockIceDesert", 100.0), ("USA", "Yukon", 1, 7, "RockIceDesert", 50.0),
             ("Canada", "Yukon", 8, 7, "RockIceDesert", 30.0), ("USA", "NelsonR", 1, 23, "Shrubland", 8.0),
             ("USA", "NelsonR", 1, 23, "rockicedesert ", 5.0), ("USA", "NelsonR", None, 23, None, 1.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    where = str(tmp_path_factory.mktemp("tables"))
    cells = spark.createDataFrame(CELLS, "region_id bigint, basin_id bigint, aez_id bigint, snow double, sparse double, shrub double, grass double")
    others = [c for c in S.OBSERVED_CLASSES if c not in cells.columns]
    years = [f"0D AS {S.year_column(y)}" for y in S.DEFAULT_YEARS[1:]]
    rows = spark.createDataFrame(PROJECTED, "gcam_region_name string, glu_name string, region_id bigint, metric_id bigint, landclass string, y2010 double")
    tables = {
        "land_alloc": fx.allocation(spark), "compared_alloc": fx.allocation(spark), "region_ref": fx.regions(spark), "basin_ref": fx.basins(spark),
        "observed_cover": cells.selectExpr("*", *[f"0D AS {c}" for c in others]), "projected_land": rows.selectExpr("*", *years, "'ref' AS scenario"),
        "run_pairs": spark.createDataFrame([(1, "ref", "alt"), (2, "alt", "ref"), (3, "ref", "none")], "pair_id bigint, run string, base_run string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{where}/{name}.parquet")
    return where


def found(df, *columns) -> set[tuple]:
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_land_totals(spark, folder):
    assert found(matrix.region_land_total(spark, folder), "scenario", "region_id", "year", "area", "change_vs_2010") == {
        ("ref", 1, 2010, 158.0, 0.0), ("alt", 1, 2010, 1.0, 0.0), ("ref", 1, 2015, 89.0, -69.0), ("ref", 8, 2010, 30.0, 0.0), ("ref", 8, 2015, 0.0, -30.0)}


def test_class_totals(spark, folder):
    assert found(matrix.scenario_class_totals(spark, folder), "scenario", "landclass", "year", "area") == {
        ("ref", "Corn_IRR", 2010, 4.0), ("alt", "Corn_IRR", 2010, 1.0), ("ref", "Corn_RFD", 2015, 3.0), ("ref", "Root_Tuber_RFD", 2010, 4.0),
        ("ref", "biomass_grass_IRR", 2015, 6.0), ("ref", "RockIceDesert", 2010, 180.0), ("ref", "RockIceDesert", 2015, 80.0), ("ref", "Forest", 2015, 0.0)}
    areas = found(matrix.region_class_area(spark, folder), "region_id", "landclass", "year", "area")
    assert {(1, "RockIceDesert", 2010, 150.0), (8, "RockIceDesert", 2010, 30.0), (1, "Corn_IRR", 2010, 5.0)} <= areas and len(areas) == 8


def test_irrigation(spark, folder):
    assert found(matrix.irrigated_share(spark, folder), "metric_id", "base_class", "year", "irr_area", "rfd_area", "irr_share") == {
        (23, "Corn", 2010, 5.0, 0.0, 1.0), (23, "Corn", 2015, 0.0, 3.0, 0.0), (23, "Root_Tuber", 2010, 0.0, 4.0, 0.0), (7, "biomass_grass", 2015, 6.0, 0.0, 1.0)}


def test_changes_and_spread(spark, folder):
    changes = found(matrix.class_area_change(spark, folder), "region_id", "metric_id", "landclass", "area_2010", "area_2100", "change", "rel_change")
    assert {(1, 23, "RockIceDesert", 100.0, 0.0, -100.0, -1.0), (1, 23, "Corn_RFD", 0.0, 0.0, 0.0, None)} <= changes and len(changes) == 8
    spread = found(matrix.run_spread(spark, folder), "landclass", "metric_id", "region_id", "year", "runs", "min_area", "max_area", "spread")
    assert ("Corn_IRR", 23, 1, 2010, 2, 1.0, 4.0, 3.0) in spread and sum(r[4] == 2 for r in spread) == 1


def test_differences_between_runs(spark, folder):
    rows = found(comparisons.run_matrix_difference(spark, folder), "pair_id", "landclass", "region_id", "metric_id", "year", "run_area", "base_area", "difference")
    assert {(1, "Corn_IRR", 1, 23, 2010, 4.0, 1.0, 3.0), (2, "Corn_IRR", 1, 23, 2010, 1.0, 4.0, -3.0), (1, "RockIceDesert", 8, 7, 2010, 30.0, 0.0, 30.0)} <= rows
    assert {r[0] for r in rows} == {1, 2}


def test_subregions_that_a_split_blanks_or_erases(spark, folder):
    assert found(split.unobserved_subregions(spark, folder), "region_id", "metric_id", "target_rows", "area_2010") == {(8, 7, 1, 30.0)}
    assert found(split.zero_total_subregions(spark, folder), "region_id", "basin_id", "target_rows", "area_2010") == {(1, 7, 1, 50.0)}
    assert found(split.split_target_near_misses(spark, folder), "landclass", "area_2010") == {("rockicedesert ", 5.0)}
    audit = split.split_area_audit(spark, folder).where("year = 2010")
    assert found(audit, "region_id", "metric_id", "before", "after", "lost") == {(1, 23, 100.0, 100.0, 0.0), (1, 7, 50.0, 0.0, 50.0), (8, 7, 30.0, None, None)}


def test_split_twice(spark, folder):
    assert found(split.split_landclass_chain(spark, folder), "region_id", "metric_id", "landclass", "y2010") == {
        (1, 23, "snow", 25.0), (1, 23, "sparse", 75.0), (1, 7, "snow", 0.0), (1, 7, "sparse", 0.0), (8, 7, "snow", None), (8, 7, "sparse", None),
        (1, 23, "shrub", 2.0), (1, 23, "grass", 6.0), (1, 23, "rockicedesert ", 5.0), (None, 23, None, 1.0)}
    with_shares = found(split.projected_with_shares(spark, folder), "region_id", "metric_id", "landclass", "frac_snow", "frac_sparse")
    assert {(1, 23, "Shrubland", 0.25, 0.75), (8, 7, "RockIceDesert", None, None), (None, 23, None, None, None)} <= with_shares


def test_observed_composition(spark, folder):
    assert found(observed.observed_class_totals(spark, folder), "region_id", "basin_id", "cell_rows",
                 "sum_snow", "sum_sparse", "sum_shrub", "sum_grass", "sum_water") == {
        (1, 23, 2, 1.0, 3.0, 1.0, 3.0, 0.0), (1, 7, 1, 0.0, 0.0, 2.0, 2.0, 0.0)}


def test_zones_keep_the_area_of_their_basins(spark, folder):
    # Basin 23 has 7 of its 8 square kilometres in zone 5; basin 7 lies in zone 5 alone.
    assert found(comparisons.basin_matrix_to_zones(spark, folder), "region_id", "metric_id", "landclass", "y2010") == {
        (1, 5, "RockIceDesert", 137.5), (1, 6, "RockIceDesert", 12.5), (1, 5, "Shrubland", 7.0), (1, 6, "Shrubland", 1.0),
        (1, 5, "rockicedesert ", 4.375), (1, 6, "rockicedesert ", 0.625)}


def test_base_year_against_observed_land(spark, folder):
    assert found(comparisons.base_year_reconciliation(spark, folder), "reg_basin", "projected_km2", "observed_km2", "ratio") == {
        ("1_23", 113000.0, 8.0, 14125.0), ("1_7", 50000.0, 4.0, 12500.0), ("8_7", 30000.0, None, None)}


def test_command_line_on_files(spark, folder, tmp_path, monkeypatch):
    from landalloc import __main__ as command
    from landalloc.sources.csv_files import write_csv

    monkeypatch.setattr(command, "remove_written", lambda spark: 0)  # the session is shared with other tests
    for name in ("land_alloc", "region_ref", "basin_ref", "observed_cover"):
        write_csv(spark.read.parquet(f"{folder}/{name}.parquet"), f"{tmp_path}/{name}")
    given = ["--exports", f"{tmp_path}/land_alloc", "--regions", f"{tmp_path}/region_ref", "--basins", f"{tmp_path}/basin_ref"]
    command.main(["split", f"{tmp_path}/out", *given, "--observed", f"{tmp_path}/observed_cover", "--target", "RockIceDesert", "--classes", "snow", "sparse",
                  "--years", "2010"])
    out = spark.read.csv(f"{tmp_path}/out", header=True)
    assert {("1", "23", "snow", "25.0"), ("1", "23", "sparse", "75.0"), ("1", "23", "Corn_IRR", "5.0")} <= found(out, "region_id", "metric_id", "landclass", "`2010`")
