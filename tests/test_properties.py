"""Laws checked on random small tables against plain-Python versions of the rules.

All rows are generated for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pandas as pd
import pytest

from frames import assert_same_rows
from landalloc.operators.allocation import allocation_matrix
from landalloc.operators.shares import observed_shares
from landalloc.sources.tables import allocation_schema

YEARS = [2010, 2015, 2020]
REGIONS = ["North", "South", "north", "South ", "East", None]
BASINS = ["Alpha", "Beta", "Gamma", "IRRavan"]
CLASSES = ["Corn", "Root_Tuber", "biomass_grass", "Forest", "RockIceDesert"]


def random_allocation(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        cls = rnd.choice(CLASSES)
        label = f"{cls}_{rnd.choice(BASINS)}"
        if cls in ("Corn", "Root_Tuber", "biomass_grass"):
            label += rnd.choice(["_IRR", "_RFD", ""]) + rnd.choice(["_hi", "_lo"])
        year = rnd.choice(YEARS + [2005])
        if year == 2005 and rnd.random() < 0.3:
            label = rnd.choice(["Forest", None, "biomass_grass"])
        value = rnd.choice([float(rnd.randint(0, 50)), None, float("nan"), 0.0])
        rows.append((rnd.choice(["km2", None]), rnd.choice(["a", "b", None]), rnd.choice(REGIONS), label, year, value))
    rows += rows[:20]
    return rows


def brute_matrix(rows, regions, basins, years):
    def last(lookup):
        best = {}
        for line, ident, name in lookup:
            if name is not None and (name not in best or line > best[name][0]):
                best[name] = (line, ident)
        return {k: v[1] for k, v in best.items() if v[1] is not None}

    rid, bid = last(regions), last(basins)
    sums = defaultdict(lambda: defaultdict(float))
    present = set()
    for _, _, region, label, year, value in rows:
        if year not in years:
            continue
        t = label.split("_")
        compound = t[1] in ("Tuber", "grass", "tree")
        base = "_".join(t[:2]) if compound else t[0]
        basin = t[2] if compound else t[1]
        use = "_IRR" if "IRR" in t else "_RFD" if "RFD" in t else ""
        if region not in rid or basin not in bid:
            continue
        key = (region, basin, rid[region], bid[basin], base + use)
        present.add(year)
        v = 0.0 if value is None or math.isnan(value) else value
        sums[key][year] += v
    cols = ["gcam_region_name", "glu_name", "region_id", "metric_id", "landclass"] + [f"y{y}" for y in sorted(present)]
    data = [list(k) + [sums[k].get(y, 0.0) for y in sorted(present)] for k in sums]
    return pd.DataFrame(data, columns=cols)


REGION_LOOKUP = [(1, 10, "North"), (2, 20, "South"), (3, 11, "North"), (4, None, "East"), (5, 30, "north")]
BASIN_LOOKUP = [(1, 100, "Alpha"), (2, 200, "Beta"), (3, 101, "Alpha"), (4, 400, "IRRavan")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matrix_equals_brute_force(spark, seed):
    rows = random_allocation(seed)
    alloc = spark.createDataFrame(rows, allocation_schema())
    regions = spark.createDataFrame(REGION_LOOKUP, "line_no bigint, gcam_region_id bigint, gcam_region_name string")
    basins = spark.createDataFrame(BASIN_LOOKUP, "line_no bigint, basin_id bigint, glu_name string")
    got = allocation_matrix(alloc, regions, basins, years=YEARS).toPandas()
    assert_same_rows(got, brute_matrix(rows, REGION_LOOKUP, BASIN_LOOKUP, YEARS))


def random_observed(seed: int, n: int = 300):
    rnd = random.Random(seed)
    return [(rnd.choice([1, 2, 3, None]), rnd.choice([5, 6, None]),
             rnd.choice([0.0, 1.0, 2.5, None, float("nan")]), rnd.choice([0.0, 3.0, None]))
            for _ in range(n)]


@pytest.mark.parametrize("seed", [4, 5])
def test_shares_sum_to_one_or_zero(spark, seed):
    obs = spark.createDataFrame(random_observed(seed), "region_id bigint, basin_id bigint, snow double, sparse double")
    for r in observed_shares(obs, ["snow", "sparse"]).collect():
        total = r.frac_snow + r.frac_sparse
        assert math.isclose(total, 1.0) or (r.frac_snow == 0.0 and r.frac_sparse == 0.0)
