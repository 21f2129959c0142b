"""Errors that must happen, and must happen before any work."""

from __future__ import annotations

import pytest

import fixtures as fx
from landalloc.operators.allocation import allocation_matrix
from landalloc.plans.matrix import run_allocation_matrix
from landalloc.sources.csv_files import write_csv
from landalloc.sources.tables import bind, read_allocation


def _with_label(spark, label, year):
    rows = fx.ALLOCATION_ROWS + [("km2", "ref", "USA", label, year, 1.0)]
    return fx.allocation(spark, rows)


@pytest.mark.parametrize("label", ["Forest", "biomass_grass", None])
def test_undecodable_label_in_listed_year_fails(spark, label):
    with pytest.raises(Exception, match="cannot decode land-allocation label"):
        allocation_matrix(_with_label(spark, label, 2010), fx.regions(spark), fx.basins(spark), years=[2010, 2015],
                          drop_absent_years=False).collect()


def test_undecodable_label_fails_even_when_region_is_unmapped(spark):
    rows = fx.ALLOCATION_ROWS + [("km2", "ref", "Atlantis", "Forest", 2010, 1.0)]
    with pytest.raises(Exception, match="cannot decode"):
        allocation_matrix(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), years=[2010],
                          drop_absent_years=False).collect()


def test_undecodable_label_fails_when_region_is_null(spark):
    rows = fx.ALLOCATION_ROWS + [("km2", "ref", None, "Forest", 2010, 1.0)]
    with pytest.raises(Exception, match="cannot decode"):
        allocation_matrix(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), years=[2010]).collect()


def test_undecodable_label_in_other_year_is_ignored(spark):
    m = allocation_matrix(_with_label(spark, "Forest", 2005), fx.regions(spark), fx.basins(spark), years=[2010, 2015],
                          order=True)
    assert [tuple(r) for r in m.collect()] == fx.EXPECTED_MATRIX


def test_write_without_path_fails_before_reading(spark):
    with pytest.raises(ValueError, match="output path"):
        run_allocation_matrix(spark, "/nonexistent/folder", write=True, path=None)


def test_writer_checks_path(spark):
    with pytest.raises(ValueError):
        write_csv(fx.regions(spark), "")


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("a", 1)], "region string, year int")
    with pytest.raises(ValueError, match="land_allocation"):
        bind(df, {"region": "string"}, ["region", "land_allocation"], "allocation export")


def test_reader_checks_columns_on_the_driver(spark, scratch):
    spark.createDataFrame([("a", 2010)], "region string, year int").write.parquet(f"{scratch}/a")
    with pytest.raises(ValueError, match="value"):
        read_allocation(spark, f"{scratch}/a")


def test_command_line_lists_jobs(capsys):
    from landalloc.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "allocation_matrix" in listed and "split_landclass_stream" in listed
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
