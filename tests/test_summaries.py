"""Yearly areas and cover levels on a few rows whose results are worked out by hand."""

from __future__ import annotations

from landalloc.operators.reports import cover_levels, scenario_summary, yearly_areas


def test_years_between_known_ones_lie_on_a_line(spark):
    given = [(None, 2010, 10.0), (None, 2012, 20.0), (None, 2015, 5.0), ("b", 2020, 1.0)]
    found = yearly_areas(spark.createDataFrame(given, "k string, year int, area double"), ["k"]).collect()
    assert {(r.k, r.year): (r.area, r.known) for r in found} == {
        (None, 2010): (10.0, True), (None, 2011): (15.0, False), (None, 2012): (20.0, True), (None, 2013): (15.0, False),
        (None, 2014): (10.0, False), (None, 2015): (5.0, True), ("b", 2020): (1.0, True),
    }
    assert len(found) == 7
    assert yearly_areas(spark.createDataFrame([], "k string, year int, area double"), ["k"]).count() == 0


def test_cells_without_an_id_are_told_from_subtotals(spark):
    given = [(1, 7, 1.0), (1, None, 2.0), (None, 7, float("nan")), (1, 7, None)]
    found = cover_levels(spark.createDataFrame(given, "r int, b int, snow double"), ["snow"], ["r", "b"]).collect()
    assert sorted(((r.level, r.r, r.b, r.cell_rows, r.sum_snow) for r in found), key=str) == sorted([
        ("r,b", 1, 7, 2, 1.0), ("r,b", 1, None, 1, 2.0), ("r,b", None, 7, 1, 0.0),
        ("r", 1, None, 3, 3.0), ("r", None, None, 1, 0.0), ("b", None, 7, 3, 1.0), ("b", None, None, 1, 2.0), ("", None, None, 4, 3.0),
    ], key=str)


def test_run_profile_compares_rows_without_moving_their_texts(spark):
    nan = float("nan")
    rows = [("u", "a", "R", "L", 2010, 0.0), ("u", "a", "R", "L", 2010, -0.0), ("u", "a", "R", "L", 2010, nan), ("u", "a", "R", "L", 2010, nan),
            ("u", "a", "R", "L", 2010, None), ("u", "a", None, "L", 2015, 1.0), ("u", "a", "L", None, 2015, 1.0), (None, None, "R", "L", 2020, None),
            (None, None, "R", "L", 2020, None), ("u", "", "R", "L", 2020, 1.0)]
    alloc = spark.createDataFrame(rows, "units string, scenario string, region string, land_allocation string, year int, value double")
    found = scenario_summary(alloc)
    assert {tuple(r) for r in found.collect()} == {("a", 7, 2, 3, 2010, 2015), (None, 2, 1, 2, 2020, 2020), ("", 1, 0, 0, 2020, 2020)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert keys and not any("land_allocation" in line.split("]")[0] for line in keys)
