"""CSV output keeps text exactly and numbers parse back; CSV input binds by header name."""

from __future__ import annotations

import glob

import pandas as pd

import fixtures as fx
from frames import assert_same_rows
from landalloc.sources.csv_files import in_order, read_csv_back, write_csv
from landalloc.sources.tables import read_projected, read_region_lookup


def test_round_trip_keeps_odd_text(spark, scratch):
    # Made-up text with commas, quotes, spaces and a line break.
    rows = [(" lead", 1, 1.5e7), ('say "hi", ok', 2, None), ("tail ", 3, -0.0), ("", 4, 0.1), ("a\nb", None, 1e-300)]
    df = spark.createDataFrame(rows, "name string, id bigint, v double")
    path = write_csv(df, f"{scratch}/out", single_file=True)
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    back = read_csv_back(spark, path, {f.name: f.dataType for f in df.schema.fields})
    assert_same_rows(back, df, rel=0, abs_tol=0)
    text = open(glob.glob(f"{path}/part-*.csv")[0]).read()
    assert text.splitlines()[0] == "name,id,v"
    assert '"say ""hi"", ok"' in text and ".0," not in text.split("\n")[1]


def test_rerun_replaces_output(spark, scratch):
    df = fx.regions(spark)
    write_csv(df, f"{scratch}/o", single_file=True)
    write_csv(df.limit(1), f"{scratch}/o", single_file=True)
    assert read_csv_back(spark, f"{scratch}/o", {"gcam_region_name": "string"}).count() == 1


def test_lookup_csv_without_line_column_uses_file_order(spark, scratch):
    with open(f"{scratch}/regions.csv", "w") as fh:
        fh.write("gcam_region_id,gcam_region_name\n5,USA\nNA,Canada\n1,USA\n8,Canada\n")
    lookup = read_region_lookup(spark, f"{scratch}/regions.csv", fmt="csv", order_field=None)
    from landalloc.operators.lookups import latest_by_name

    got = {r[0]: r[1] for r in latest_by_name(lookup, "gcam_region_name", "gcam_region_id").collect()}
    assert got == {"USA": 1, "Canada": 8}


def test_run_names_of_any_kind_come_back_from_partitioned_files(spark, scratch):
    import os

    from landalloc.operators.allocation import allocation_matrix

    names = ["007", "010", "", None, "x" * 260, "a/b%c", "NaN"]
    rows = [("km2", name, "USA", "Corn_NelsonR_IRR_hi", 2010, float(i)) for i, name in enumerate(names)]
    m = allocation_matrix(fx.allocation(spark, rows), fx.regions(spark), fx.basins(spark), years=[2010, 2015],
                          by_scenario=True)
    path = write_csv(m, f"{scratch}/by_run", partition_by=["scenario"])
    assert len([d for d in os.listdir(path) if d.startswith("part=")]) == len(names)
    back = read_csv_back(spark, path, {f.name: f.dataType for f in m.schema.fields})
    assert {(r.scenario, r.y2010) for r in back.collect()} == {(name, float(i)) for i, name in enumerate(names)}


def test_nan_and_null_numbers_stay_apart(spark, scratch):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 0.5)], "id bigint, value double")
    path = write_csv(df, f"{scratch}/nan")
    back = {r.id: r.value for r in read_csv_back(spark, path, {f.name: f.dataType for f in df.schema.fields}).collect()}
    assert back[1] != back[1] and back[2] is None and back[3] == 0.5


def test_large_csv_exports_are_read_by_several_tasks(spark, scratch):
    from landalloc.sources.tables import read_allocation

    rows = spark.range(40_000).selectExpr("'USA' AS region", "'Corn_NelsonR_IRR_hi' AS land_allocation", "2010 AS year", "id * 0.5D AS value")
    path = write_csv(rows, f"{scratch}/large", single_file=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        read = read_allocation(spark, path, fmt="csv")
        assert read.selectExpr("spark_partition_id() AS task").distinct().count() > 3 and read.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_part_files_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr("landalloc.sources.csv_files.ROWS_PER_FILE", 300)
    df = spark.range(1000).selectExpr("id", "concat('a\\n', id) AS name").coalesce(1)
    path = write_csv(df, f"{scratch}/parts")
    assert len(glob.glob(f"{path}/part-*.csv")) == 4
    assert_same_rows(read_csv_back(spark, path, {f.name: f.dataType for f in df.schema.fields}), df, rel=0, abs_tol=0)
    assert len(glob.glob(f"{write_csv(df, path, single_file=True)}/part-*.csv")) == 1


def test_large_files_without_line_breaks_in_fields_are_shared_by_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("landalloc.sources.tables.LARGE_FILE", 1000)
    # Made-up names with quotes and commas; the second table has one line break.
    plain = spark.range(1000).selectExpr("id", """concat('say "hi", ', id, '"') AS name""", "'' AS empty", "string(null) AS none")
    broken = plain.selectExpr("id", "if(id = 700, 'a\\n7,b', name) AS name", "empty", "none")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for name, df, shared in (("plain", plain, True), ("broken", broken, False)):
            path = write_csv(df, f"{scratch}/{name}", single_file=True)
            back = read_csv_back(spark, path, {f.name: f.dataType for f in df.schema.fields})
            assert (back.rdd.getNumPartitions() > 1) == shared
            assert_same_rows(back, df, rel=0, abs_tol=0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_single_file_is_sorted_by_many_tasks(spark, scratch):
    rows = spark.range(5000, numPartitions=6).selectExpr("concat('n', hash(id)) AS name", "id % 7 AS part")
    path = write_csv(rows, f"{scratch}/sorted", single_file=True, order_by=["part", "name"])
    with open(glob.glob(f"{path}/part-*.csv")[0]) as file:
        lines = [line.rstrip("\n").split(",") for line in file][1:]
    assert len(lines) == 5000 and lines == sorted(lines, key=lambda x: (x[1], x[0]))
    old = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = in_order(rows, ["part", "name"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert "rangepartitioning" in plan and plan.index("SinglePartition" if "SinglePartition" in plan else "RoundRobin") < plan.index("rangepartitioning")


def test_command_line_runs_a_job(spark, data_root, scratch):
    import os

    from landalloc.__main__ import jobs, main

    assert "allocation_matrix" in jobs() and "run_allocation_matrix" not in jobs()
    out = f"{scratch}/cli"
    assert main(["observed_shares_basin", os.path.join(data_root, "sf0.001"), out, "--single-file"]) == 0
    from pyspark.sql import types as T

    back = read_csv_back(spark, out, {"region_id": T.LongType(), "basin_id": T.LongType(), "frac_snow": T.DoubleType()})
    assert back.count() > 0


def test_model_export_csv_with_its_own_column_names(spark, scratch):
    from landalloc import settings as S
    from landalloc.operators.allocation import allocation_matrix
    from landalloc.sources.tables import read_allocation

    with open(f"{scratch}/export.csv", "w") as fh:
        fh.write("Units,scenario,region,land-allocation,Year,value\n")
        for r in fx.ALLOCATION_ROWS:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    alloc = read_allocation(spark, f"{scratch}/export.csv", fmt="csv", rename=S.MODEL_EXPORT_NAMES)
    m = allocation_matrix(alloc, fx.regions(spark), fx.basins(spark), years=[2010, 2015, 2020], order=True)
    assert [tuple(r) for r in m.collect()] == fx.EXPECTED_MATRIX


def test_fractional_id_in_csv_is_rejected(spark, scratch):
    import pytest

    with open(f"{scratch}/prj.csv", "w") as fh:
        fh.write("gcam_region_name,glu_name,region_id,metric_id,landclass,y2010\n")
        fh.write("USA,Yukon,1.5,7,Forest,1.0\n")
    with pytest.raises(Exception, match="non-integral id"):
        read_projected(spark, f"{scratch}/prj.csv", fmt="csv").collect()


def test_missing_number_tokens_read_as_null(spark, scratch):
    with open(f"{scratch}/prj.csv", "w") as fh:
        fh.write("gcam_region_name,glu_name,region_id,metric_id,landclass,y2010\n")
        fh.write("NA,Yukon,NA,7,NA,NaN\n")
    row = read_projected(spark, f"{scratch}/prj.csv", fmt="csv").first()
    assert row.gcam_region_name == "NA" and row.landclass == "NA"
    assert row.region_id is None and row.y2010 is None and row.metric_id == 7
