"""Plan shape: pushdown, pruning, shuffles and no Python evaluation in the hot path."""

from __future__ import annotations

import os
import re

from landalloc.plans import matrix, observed, split
from landalloc.operators.allocation import allocation_matrix, label_groups
from landalloc.operators.deliveries import delivery_difference
from landalloc.plans.inputs import allocation_inputs


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_export_scan_is_pruned_filtered_and_combined(spark, data_root):
    alloc, _, _ = allocation_inputs(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(label_groups(alloc, range(2010, 2105, 5)))
    assert "In(year, [2010" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "units" not in read_schema and "scenario" not in read_schema
    assert text.count("+- Exchange") == 1 and "hashpartitioning(region" in text
    assert "partial_sum" in text


def test_matrix_shuffles_the_exports_once(spark, data_root):
    alloc, regions, basins = allocation_inputs(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(allocation_matrix(alloc, regions, basins, drop_absent_years=False))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastHashJoin") >= 2
    assert text.count("land_alloc.parquet]") == 1
    # One shuffle of the exports (the lookups shuffle only their own few lines).
    assert len(re.findall(r"hashpartitioning\(gcam_region_name#\d+, glu_name", text)) == 1


def test_split_scans_projected_once(spark, data_root):
    df = split.split_landclass(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert text.count("projected_land.parquet]") == 1
    assert "Generate" in text and "BroadcastHashJoin LeftOuter" in text


def test_shares_read_only_needed_columns(spark, data_root):
    df = observed.observed_shares_basin(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    schema = text.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in text else text
    for unused in ("forest_evergreen", "aez_id", "latitude", "cell_id"):
        assert unused not in schema


def test_matrix_independent_of_shuffle_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    base = sorted(tuple(r) for r in matrix.allocation_matrix(spark, data_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(tuple(r) for r in matrix.allocation_matrix(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again


def test_split_never_shuffles_the_matrix(spark, data_root):
    text = plan_text(split.split_landclass(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning" not in text and "rangepartitioning" not in text


def test_shares_are_combined_before_the_shuffle(spark, data_root):
    text = plan_text(observed.observed_shares_basin(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in text
    assert len(re.findall(r"Arguments: hashpartitioning\(region_id#\d+L, basin_id#\d+L", text)) == 1


def test_compared_deliveries_move_no_texts_with_their_rows(spark):
    rows = spark.createDataFrame([("a long name", 2010, 1.0)], "name string, year int, value double")
    moved = re.findall(r"hashpartitioning\((.*)\)", plan_text(delivery_difference(rows, rows)))
    assert any("value#" in keys for keys in moved)
    assert not any("value#" in keys and "name#" in keys for keys in moved)
