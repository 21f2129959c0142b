"""Label decoding on hand-worked cases, including the ones that cannot be decoded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landalloc.functions.labels import decode
from landalloc.operators.reports import decode_labels
from landalloc.sources.tables import allocation_schema

CASES = [
    ("Corn_NelsonR_IRR_hi", "Corn_IRR", "NelsonR"),
    ("Root_Tuber_NelsonR_RFD_lo", "Root_Tuber_RFD", "NelsonR"),
    ("biomass_grass_Yukon_IRR_hi", "biomass_grass_IRR", "Yukon"),
    ("biomass_tree_Yukon", "biomass_tree", "Yukon"),
    ("RockIceDesert_Yukon", "RockIceDesert", "Yukon"),
    ("Corn_Yukon_RFD_IRR", "Corn_IRR", "Yukon"),
    ("Corn_IRRawaddy_RFD", "Corn_RFD", "IRRawaddy"),
    ("Root_tuber_Yukon", "Root", "tuber"),
    ("Corn_IRR", "Corn_IRR", "IRR"),
    ("Corn_", "Corn", ""),
    ("Forest", None, None),
    ("biomass_grass", None, None),
    (None, None, None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "label string")
    d = decode(F.col("label"))
    got = {r.label: (r.landclass, r.basin, r.ok) for r in
           df.select("label", d.landclass.alias("landclass"), d.basin.alias("basin"), d.decodable.alias("ok")).collect()}
    for label, landclass, basin in CASES:
        assert got[label][0] == landclass, label
        assert got[label][1] == basin, label
        assert got[label][2] == (landclass is not None), label


def test_decode_labels_report_counts_and_quarantines(spark):
    rows = [(None, None, "R", lab, 2010, 1.0) for lab in ["Corn_A_IRR", "Corn_A_IRR", "Forest", "biomass_tree", None]]
    report = {r.label: r for r in decode_labels(spark.createDataFrame(rows, allocation_schema())).collect()}
    assert set(report) == {"Corn_A_IRR", "Forest", "biomass_tree"}
    assert report["Corn_A_IRR"].row_count == 2 and report["Corn_A_IRR"].decodable
    assert report["Corn_A_IRR"].use_suffix == "_IRR" and report["Corn_A_IRR"].base_class == "Corn"
    assert not report["Forest"].decodable and report["Forest"].landclass is None
    assert not report["biomass_tree"].decodable


@pytest.mark.parametrize("label", ["Corn_Yukon_RFD_IRR", "Corn_IRR_Yukon_RFD"])
def test_irrigated_wins_anywhere(spark, label):
    df = spark.createDataFrame([(label,)], "label string")
    assert df.select(decode(F.col("label")).use_suffix).first()[0] == "_IRR"


def test_quality_counts_edge_values(spark):
    from landalloc.operators.reports import observed_cover_quality

    # Made-up cells with a negative zero, a tiny negative, NaN and null values.
    rows = [(1, -0.0), (None, -1e-9), (3, float("nan")), (4, None), (-5, 2.0)]
    df = spark.createDataFrame(rows, "region_id bigint, snow double")
    got = {r.column_name: (r.null_count, r.nan_count, r.negative_count)
           for r in observed_cover_quality(df, ["region_id", "snow"]).collect()}
    assert got == {"region_id": (1, 0, 1), "snow": (1, 1, 1)}


def test_lookup_conflicts_and_resolution(spark):
    from landalloc.operators.lookups import latest_by_name, lookup_conflicts

    # Made-up lookup lines: superseded ids, an exact repeat and a null id on the last line.
    lines = [(1, 10, "A"), (2, 11, "A"), (3, 20, "B"), (4, 20, "B"), (5, 30, "C"), (6, None, "C"), (7, 40, "D"),
             (8, 50, None)]
    df = spark.createDataFrame(lines, "line_no bigint, id bigint, name string")
    resolved = {r.name: r.id for r in latest_by_name(df, "name", "id").collect()}
    assert resolved == {"A": 11, "B": 20, "C": None, "D": 40}
    got = {r.name: (r.line_count, r.distinct_ids, r.chosen_id) for r in lookup_conflicts(df, "name", "id", "x").collect()}
    assert got == {"A": (2, 2, 11), "B": (2, 1, 20), "C": (2, 1, None)}
