"""The ordered split numbers rows in the classic block order, checked against a pandas rebuild."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq

from frames import assert_same_rows
from landalloc.plans import split


def test_positions_follow_blocks_and_file_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = split.split_landclass_ordered(spark, data_dir).toPandas().sort_values("position")
    assert list(got.position) == list(range(1, len(got) + 1))
    plain = split.split_landclass(spark, data_dir).toPandas()
    assert_same_rows(got.drop(columns="position"), plain)

    source = pq.read_table(os.path.join(data_dir, "projected_land.parquet")).to_pandas()
    is_target = source.landclass == "RockIceDesert"
    keys = ["gcam_region_name", "glu_name", "region_id", "metric_id", "scenario"]
    expected_keys = pd.concat([source[is_target][keys], source[is_target][keys], source[~is_target][keys]])
    expected_classes = (["sparse"] * int(is_target.sum()) + ["snow"] * int(is_target.sum())
                        + list(source[~is_target].landclass))
    for col in keys:
        assert [None if pd.isna(v) else v for v in got[col]] == [None if pd.isna(v) else v for v in expected_keys[col]]
    assert [None if pd.isna(v) else v for v in got.landclass] == expected_classes
