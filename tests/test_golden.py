"""The matrix, the shares and the split on small hand-worked tables."""

from __future__ import annotations

import pandas as pd
import pytest

import fixtures as fx
from frames import assert_same_rows
from landalloc.operators.allocation import allocation_matrix, allocation_long
from landalloc.operators.shares import observed_shares


def test_matrix_golden(spark):
    m = allocation_matrix(fx.allocation(spark), fx.regions(spark), fx.basins(spark), years=[2010, 2015, 2020], order=True)
    assert m.columns == fx.MATRIX_COLUMNS
    assert [tuple(r) for r in m.collect()] == fx.EXPECTED_MATRIX


def test_matrix_all_listed_years_keeps_empty_year(spark):
    m = allocation_matrix(fx.allocation(spark), fx.regions(spark), fx.basins(spark), years=[2010, 2015, 2020],
                          drop_absent_years=False, order=True)
    assert m.columns == fx.MATRIX_COLUMNS + ["y2020"]
    assert [tuple(r)[:-1] for r in m.collect()] == fx.EXPECTED_MATRIX
    assert all(r.y2020 == 0.0 for r in m.collect())


def test_matrix_by_scenario_sums_to_matrix(spark):
    m = allocation_matrix(fx.allocation(spark), fx.regions(spark), fx.basins(spark), years=[2010, 2015],
                          by_scenario=True).toPandas()
    assert set(m.scenario) == {"ref", "alt"}
    summed = m.drop(columns="scenario").groupby(fx.MATRIX_COLUMNS[:5], as_index=False).sum()
    assert_same_rows(summed[fx.MATRIX_COLUMNS], pd.DataFrame(fx.EXPECTED_MATRIX, columns=fx.MATRIX_COLUMNS))


def test_long_pivots_to_matrix(spark):
    long = allocation_long(fx.allocation(spark), fx.regions(spark), fx.basins(spark), years=[2010, 2015]).toPandas()
    wide = long.pivot_table(index=fx.MATRIX_COLUMNS[:5], columns="year", values="area", fill_value=0.0).reset_index()
    wide.columns = fx.MATRIX_COLUMNS
    assert_same_rows(wide, pd.DataFrame(fx.EXPECTED_MATRIX, columns=fx.MATRIX_COLUMNS))


def test_nan_values_are_ignored(spark):
    rows = fx.ALLOCATION_ROWS + [("km2", "ref", "USA", "Corn_NelsonR_IRR_hi", 2010, float("nan"))]
    m = allocation_matrix(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), years=[2010, 2015], order=True)
    assert [tuple(r) for r in m.collect()] == fx.EXPECTED_MATRIX


def test_null_id_on_last_lookup_line_drops_rows(spark):
    regions = fx.regions(spark, fx.REGION_ROWS + [(3, None, "Canada")])
    m = allocation_matrix(fx.allocation(spark), regions, fx.basins(spark), years=[2010, 2015], order=True)
    assert [tuple(r) for r in m.collect()] == [r for r in fx.EXPECTED_MATRIX if r[0] != "Canada"]


def test_shares_golden(spark):
    s = observed_shares(fx.observed(spark), ["snow", "sparse"]).orderBy("region_id", "basin_id")
    assert s.columns == ["region_id", "basin_id", "frac_snow", "frac_sparse"]
    assert [tuple(r) for r in s.collect()] == fx.EXPECTED_SHARES


def test_unmapped_rows_report(spark):
    from landalloc.operators.reports import unmapped_allocation

    rows = fx.ALLOCATION_ROWS + [("km2", "ref", None, "Corn_Yukon_IRR_hi", 2015, 2.0)]
    got = {(r.region, r.basin): (r.region_mapped, r.basin_mapped, r.row_count, r.area) for r in
           unmapped_allocation(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), [2010, 2015, 2020]).collect()}
    assert got == {("Atlantis", "Yukon"): (False, True, 1, 7.0), ("USA", "Nowhere"): (True, False, 1, 8.0),
                   (None, "Yukon"): (False, True, 1, 2.0)}
