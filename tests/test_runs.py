"""Jobs over many runs: balancing, quantiles, representative runs, deliveries and name suggestions, on hand-made rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

import fixtures as fx
from frames import assert_same_rows
from landalloc import settings as S
from landalloc.operators import ensembles
from landalloc.operators.allocation import allocation_matrix, matrix_keys, pivot_years, surviving_rows
from landalloc.operators.balancing import balance_base_year, fit_totals, unbalanced_runs
from landalloc.operators.deliveries import delivery_difference
from landalloc.operators.suggestions import closest_names
from landalloc.streaming.jobs import current_corrected_matrix, start_corrected_matrix_stream

PROJECTED = "scenario string, region_id bigint, metric_id bigint, landclass string, y2010 double"


def observed(spark, areas: dict[int, float]):
    rows = [(i, r, a, *[0.0] * 9) for i, (r, area) in enumerate(areas.items()) for a in (area / 4, 3 * area / 4)]
    return spark.createDataFrame(rows, "cell_id bigint, region_id bigint, " + ", ".join(f"{c} double" for c in S.OBSERVED_CLASSES))


def test_balanced_runs_meet_both_totals(spark):
    rng = random.Random(2)
    rows = [("a", r, b, c, rng.uniform(0.1, 9)) for r in (1, 2, 3) for b in (1, 2) for c in "xyz" if rng.random() < 0.9]
    rows += rows[:2] + [("a", 9, 1, "x", 5.0), ("a", None, 1, "x", 5.0), ("a", 1, 1, None, 5.0), ("a", 1, 3, "x", 0.0), ("a", 1, 4, "x", float("nan"))]
    rows += [("b", r[1], r[2], r[3], 7 * r[4] if r[4] else None) for r in rows]  # all areas times seven
    rows += [("c", 1, 1, "x", 1.0), ("c", 2, 1, "y", 1.0)]  # each class in one region: shares can't be kept
    land = {1: 4000.0, 2: 10.0, 3: 900.0, 5: 7.0}
    out = balance_base_year(spark.createDataFrame(rows, PROJECTED), observed(spark, land), "y2010")
    by_run = {run: [r for r in out.collect() if r.scenario == run] for run in "abc"}
    total = sum(land[r] for r in (1, 2, 3))
    for run in "ab":
        for region in (1, 2, 3):
            assert math.isclose(sum(r.balanced_km2 for r in by_run[run] if r.region_id == region), land[region], rel_tol=1e-6)
        start = sum(r.start_km2 for r in by_run[run])
        for c in "xyz":
            own = [r for r in by_run[run] if r.landclass == c]
            assert math.isclose(sum(r.balanced_km2 for r in own) / total, sum(r.start_km2 for r in own) / start, rel_tol=1e-6)
        factor = {(r.region_id, r.landclass): r.balanced_km2 / r.start_km2 for r in by_run[run]}
        if (1, "x") in factor and (2, "y") in factor and (1, "y") in factor and (2, "x") in factor:
            assert math.isclose(factor[1, "x"] * factor[2, "y"], factor[1, "y"] * factor[2, "x"], rel_tol=1e-6)
    same = {(r.region_id, r.metric_id, r.landclass): r.balanced_km2 for r in by_run["a"]}
    assert all(math.isclose(same[r.region_id, r.metric_id, r.landclass], r.balanced_km2, rel_tol=1e-6) for r in by_run["b"])
    assert len(by_run["c"]) == 2 and all(r.balanced_km2 is None for r in by_run["c"])
    assert [r.scenario for r in unbalanced_runs(out).collect()] == ["c"]


def test_totals_that_need_a_vanishing_cell_have_no_factors():
    assert fit_totals(np.array([[1.0, 1.0], [0.0, 1.0]]), np.array([1.0, 1.0]), np.array([1.0, 1.0]), most_turns=5000) is None
    down, across = fit_totals(np.array([[1.0, 1.0], [0.0, 1.0]]), np.array([1.5, 0.5]), np.array([1.0, 1.0]))
    assert np.allclose(np.outer(down, across) * [[1, 1], [0, 1]], [[1.0, 0.5], [0.0, 0.5]])


def test_quantiles_stay_within_their_error_however_runs_are_added(spark, scratch):
    rng = random.Random(1)
    rows = [("km2", f"r{i:03}", "USA", "Corn_NelsonR_IRR_hi", 2010 + 5 * (i % 2), rng.choice([1.0, rng.random()])) for i in range(120)]
    rows += [("km2", "r000", "Canada", "Forest_Yukon", 2010, 4.0)]
    areas = {year: [sum(r[5] for r in rows[:120] if r[1] == f"r{i:03}" and r[4] == year) for i in range(120)] for year in (2010, 2015)}
    for name, cuts in (("once", [0, 120]), ("often", [0, 1, 2, 50, 51, 120])):
        for low, high in zip(cuts, cuts[1:], strict=False):
            part = [r for r in rows if low <= int(r[1][1:]) < high]
            kept = surviving_rows(fx.allocation(spark, part), fx.regions(spark), fx.basins(spark), [2010, 2015, 2020], extra=["scenario"])
            present = sorted({r[4] for r in part})
            ensembles.add_runs(pivot_years(kept, matrix_keys(by_scenario=True), [2010, 2015, 2020]), [2010, 2015, 2020], present, f"{scratch}/{name}")
        assert ensembles.stored_runs(spark, f"{scratch}/{name}").count() == 120
        found = {(r.landclass, r.year): r for r in ensembles.read_quantiles(spark, f"{scratch}/{name}").collect()}
        assert set(found) == {(c, y) for c in ("Corn_IRR", "Forest") for y in (2010, 2015)}  # no run has 2020
        for year, given in areas.items():
            r = found["Corn_IRR", year]
            assert r.runs == 120 and r.p05 <= r.p50 <= r.p95
            for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                assert value in given
                assert sum(v < value for v in given) <= (q + 0.01) * 120 and sum(v <= value for v in given) >= (q - 0.01) * 120
        assert tuple(found["Forest", 2010])[-4:] == (1, 4.0, 4.0, 4.0)


def test_representative_runs(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "RUNS_AT_ONCE", 2)
    areas = {"mid": 5.0, "low": 1.0, "high": 9.0, "copy": 9.0, "near": 6.0}
    rows = [("km2", run, "USA", "Corn_NelsonR_IRR_hi", 2010, v) for run, v in areas.items()] + [("km2", "low", "USA", "Forest_Yukon", 2015, 2.0)]
    runs, distances = ensembles.run_distances(surviving_rows(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), [2010, 2015], extra=["scenario"]))
    assert runs == sorted(areas) and distances[runs.index("low"), runs.index("mid")] == 6.0
    assert ensembles.representative_order(runs, distances) == [
        (1, "near", None, None), (2, "low", "near", 7.0), (3, "copy", "near", 3.0), (4, "mid", "near", 1.0), (5, "high", "copy", 0.0)]
    assert ensembles.representative_order(*ensembles.run_distances(spark.createDataFrame([], "scenario string, gcam_region_name string, glu_name string, "
        "region_id bigint, metric_id bigint, landclass string, year int, value double"))) == []


def test_delivery_difference(spark):
    nan = float("nan")
    schema = "name string, value double"
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", nan), ("d ", 2.0), (None, 3.0)], schema)
    new = spark.createDataFrame([("a", 1.0), ("b", nan), ("c", nan), ("d", 2.0), (None, 3.0)], schema)
    found = {(r.name, None if r.value is None else str(r.value)): (r.old_count, r.new_count, r.change) for r in delivery_difference(old, new).collect()}
    assert found == {("a", "1.0"): (2, 1, "recounted"), ("b", None): (1, 0, "removed"), ("b", "nan"): (0, 1, "added"), ("d ", "2.0"): (1, 0, "removed"),
                     ("d", "2.0"): (0, 1, "added")}
    assert delivery_difference(new, new).count() == 0


def test_delivery_difference_tells_texts_apart(spark):
    schema = "`a.b` string, year int, c string"
    old = spark.createDataFrame([("ab", 1, "c"), (None, 1, ""), (None, None, None), ("x", 1, "y"), ("x", 1, "y")], schema)
    new = spark.createDataFrame([("a", 1, "bc"), ("", 1, None), (None, None, None), ("y", 1, "x"), ("x", 1, "y")], schema)
    found = delivery_difference(old, new)
    assert found.columns == ["a.b", "year", "c", "old_count", "new_count", "change"]
    assert {tuple(r) for r in found.collect()} == {
        ("ab", 1, "c", 1, 0, "removed"), (None, 1, "", 1, 0, "removed"), ("a", 1, "bc", 0, 1, "added"), ("", 1, None, 0, 1, "added"),
        ("y", 1, "x", 0, 1, "added"), ("x", 1, "y", 2, 1, "recounted")}
    numbers = [spark.createDataFrame([(n,) for n in rows], "n int") for rows in ([1, 1, None], [1, None, 2])]
    assert {tuple(r) for r in delivery_difference(*numbers).collect()} == {(1, 2, 1, "recounted"), (2, 0, 1, "added")}


def test_closest_names(spark, monkeypatch):
    monkeypatch.setattr("landalloc.operators.suggestions.NAMES_AT_ONCE", 2)  # several blocks
    known = spark.createDataFrame([(n,) for n in ("Norvale", "Kestria", "Éire", "norvale", "Ab")], "name string")
    asked = spark.createDataFrame([(n, 1) for n in (" KESTRIA\t", "Norvael", "éir", "zzzzzzzz", "NORVALE", "")], "name string, n int")
    found = {r.name: (r.suggestion, r.edits) for r in closest_names(asked, known).collect()}
    assert found == {" KESTRIA\t": ("Kestria", 0), "Norvael": ("Norvale", 2), "éir": ("Éire", 1), "zzzzzzzz": ("Kestria", 7) if found["zzzzzzzz"][1] == 7 else ("Ab", 8),
                     "NORVALE": ("Norvale", 0), "": ("Ab", 2)}
    assert [tuple(r) for r in closest_names(asked.limit(1), known.limit(0)).collect()] == [(" KESTRIA\t", 1, None, None)]


@pytest.mark.parametrize("first", [1, 2])
def test_corrections_replace_a_runs_region_in_any_order(spark, scratch, first):
    base = fx.ALLOCATION_ROWS + [("km2", None, "Canada", "Forest_Yukon", 2010, 1.0)]
    # Canada in run "ref" is corrected in 2010 only; in the run without a name, only a year that isn't listed is left.
    later = [("km2", "ref", "Canada", "Tundra_Yukon", 2010, 2.0), ("km2", None, "Canada", "Forest_Yukon", 1990, 5.0)]
    valid = [r for r in base if r[2] != "Canada"] + later
    args = dict(table_path=f"{scratch}/table", checkpoint_path=f"{scratch}/ckpt", years=[2010, 2015])
    for number in (first, 3 - first):
        rows = base if number == 1 else later
        for part in (rows[:1], rows[1:]):
            fx.allocation(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in/delivery={number}")
        for _ in range(2):  # the second start finds nothing new
            start_corrected_matrix_stream(spark, f"{scratch}/in", max_files_per_trigger=1, **args).awaitTermination()
    got = current_corrected_matrix(spark, f"{scratch}/table", fx.regions(spark), fx.basins(spark), [2010, 2015])
    assert_same_rows(got, allocation_matrix(fx.allocation(spark, valid), fx.regions(spark), fx.basins(spark), [2010, 2015]))


def test_corrected_stream_keeps_no_sums_between_batches(spark, scratch):
    fx.allocation(spark).write.parquet(f"{scratch}/in/delivery=1")
    query = start_corrected_matrix_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt", [2010, 2015])
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]
    runs = {(r[1], r[2], r[3]) for r in fx.ALLOCATION_ROWS if r[4] in (2010, 2015)} | {(r[1], r[2], None) for r in fx.ALLOCATION_ROWS if r[4] not in (2010, 2015)}
    assert spark.read.parquet(f"{scratch}/table").count() == len(runs)  # one row for all years of a label
    fx.allocation(spark, [("km2", "ref", "Canada", "Forest", 2010, 1.0)]).write.parquet(f"{scratch}/in/delivery=0")
    with pytest.raises(Exception, match="cannot decode land-allocation label"):
        start_corrected_matrix_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt", [2010, 2015]).awaitTermination()


def test_comparisons_and_rows_that_cannot_be_made_are_reported(spark, scratch):
    from landalloc.plans import comparisons
    from landalloc.sources.csv_files import read_csv_back

    tables = {
        "compared_alloc": fx.allocation(spark), "region_ref": fx.regions(spark), "basin_ref": fx.basins(spark),
        "run_pairs": spark.createDataFrame([(1, "ref", "alt"), (2, "ref", "none"), (3, "gone", "lost")], "pair_id bigint, run string, base_run string"),
        "projected_land": spark.createDataFrame(
            [("a", "R", "B", r, b, "x", *[1.0] * 19) for r, b in ((1, 7), (1, 8), (None, 7))],
            "scenario string, gcam_region_name string, glu_name string, region_id bigint, metric_id bigint, landclass string, "
            + ", ".join(f"{S.year_column(y)} double" for y in S.DEFAULT_YEARS)),
        "observed_cover": spark.createDataFrame(
            [(i, 0.0, 0.0, 1, 7, zone, area, *[0.0] * 9) for i, (zone, area) in enumerate([(3, 1.0), (4, 3.0), (None, 9.0)])],
            "cell_id bigint, latitude double, longitude double, region_id bigint, basin_id bigint, aez_id bigint, " + ", ".join(f"{c} double" for c in S.OBSERVED_CLASSES)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    found = {(r.pair_id, r.landclass, r.year): (r.run_area, r.base_area, r.difference) for r in comparisons.run_matrix_difference(spark, scratch, f"{scratch}/pairs").collect()}
    assert {k[0] for k in found} == {1} and found[1, "Corn_IRR", 2010] == (4.0, 1.0, 3.0) and found[1, "Corn_RFD", 2015] == (3.0, 0.0, 3.0)
    missing = read_csv_back(spark, f"{scratch}/pairs", {"pair_id": "int", "run_has_rows": "boolean", "base_run_has_rows": "boolean"})
    assert sorted(tuple(r) for r in missing.collect()) == [(2, True, False), (3, False, False)]
    zones = {(r.region_id, r.metric_id): r.y2010 for r in comparisons.basin_matrix_to_zones(spark, scratch, f"{scratch}/left").collect()}
    assert zones == {(1, 3): 0.25, (1, 4): 0.75}
    left = read_csv_back(spark, f"{scratch}/left", {"region_id": "int", "metric_id": "int"}).collect()
    assert {tuple(r) for r in left} == {(1, 8), (None, 7)} and len(left) == 2
