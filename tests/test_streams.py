"""Streams give the batch result whatever the batch cuts, stops and restarts."""

from __future__ import annotations

import pandas as pd

import fixtures as fx
from frames import assert_same_rows
from landalloc.operators.allocation import allocation_matrix
from landalloc.operators.shares import observed_shares
from landalloc.streaming import jobs


def _write_parts(spark, df, folder, start, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{folder}/part-{start + i}")


def test_matrix_stream_survives_restart(spark, scratch):
    alloc = fx.allocation(spark)
    rows = alloc.collect()
    src = f"{scratch}/in"
    _write_parts(spark, alloc, src, 0, [rows[:5], rows[5:9]])
    regions, basins = fx.regions(spark), fx.basins(spark)
    args = dict(table_path=f"{scratch}/table", checkpoint_path=f"{scratch}/ckpt", years=[2010, 2015])
    jobs.start_allocation_matrix_stream(spark, f"{src}/*", max_files_per_trigger=1, **args).awaitTermination()
    partial = jobs.current_allocation_matrix(spark, f"{scratch}/table", regions, basins, [2010, 2015]).toPandas()
    assert len(partial) > 0
    # The late rows, including a repeat of an early row, arrive after a stop.
    _write_parts(spark, alloc, src, 2, [rows[9:], rows[:1]])
    q = jobs.start_allocation_matrix_stream(spark, f"{src}/*", **args)
    q.awaitTermination()
    jobs.compact_allocation_groups(spark, f"{scratch}/table", q.lastProgress["batchId"])
    jobs.start_allocation_matrix_stream(spark, f"{src}/*", **args).awaitTermination()
    got = jobs.current_allocation_matrix(spark, f"{scratch}/table", regions, basins, [2010, 2015]).toPandas()
    expected = allocation_matrix(fx.allocation(spark, rows + rows[:1]), regions, basins, years=[2010, 2015]).toPandas()
    assert_same_rows(got[list(expected.columns)], expected)


def test_shares_stream_matches_batch(spark, scratch):
    obs = fx.observed(spark)
    rows = obs.collect()
    src = f"{scratch}/in"
    _write_parts(spark, obs, src, 0, [rows[:2], rows[2:]])
    args = dict(table_path=f"{scratch}/table", checkpoint_path=f"{scratch}/ckpt")
    jobs.start_shares_stream(spark, f"{src}/*", obs.schema, ["snow", "sparse"], max_files_per_trigger=1,
                             **args).awaitTermination()
    got = jobs.current_shares(spark, f"{scratch}/table", ["snow", "sparse"]).toPandas()
    expected = pd.DataFrame(fx.EXPECTED_SHARES, columns=["region_id", "basin_id", "frac_snow", "frac_sparse"])
    assert_same_rows(got, expected)


def test_bad_label_stops_the_stream(spark, scratch):
    rows = fx.ALLOCATION_ROWS + [("km2", "ref", "USA", "Forest", 2010, 1.0)]
    alloc = fx.allocation(spark, rows)
    _write_parts(spark, alloc, f"{scratch}/in", 0, [alloc.collect()])
    q = jobs.start_allocation_matrix_stream(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/ckpt")
    try:
        q.awaitTermination()
        raised = False
    except Exception as err:
        raised = "cannot decode" in str(err)
    assert raised


def test_compacted_upserts_read_the_same(spark, scratch):
    from pyspark.sql import types as T

    from landalloc.streaming.upserts import compact, read_current, upsert_writer

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    write = upsert_writer(f"{scratch}/t")
    write(spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), 0)
    write(spark.createDataFrame([("a", 3.0)], schema), 1)
    compact(spark, f"{scratch}/t", ["k"], schema, through_batch=1)
    write(spark.createDataFrame([("b", 5.0), ("c", 7.0)], schema), 2)
    got = {r.k: r.v for r in read_current(spark, f"{scratch}/t", ["k"], schema).collect()}
    assert got == {"a": 3.0, "b": 5.0, "c": 7.0}
    compact(spark, f"{scratch}/t", ["k"], schema, through_batch=2)
    again = {r.k: r.v for r in read_current(spark, f"{scratch}/t", ["k"], schema).collect()}
    assert again == got


def test_shares_stream_restart_counts_late_tiles_once(spark, scratch):
    obs = fx.observed(spark)
    rows = obs.collect()
    src = f"{scratch}/in"
    args = dict(table_path=f"{scratch}/table", checkpoint_path=f"{scratch}/ckpt")
    _write_parts(spark, obs, src, 0, [rows[:3]])
    jobs.start_shares_stream(spark, f"{src}/*", obs.schema, ["snow", "sparse"], **args).awaitTermination()
    # Tiles arriving after a stop, one of them a repeat of an earlier cell.
    _write_parts(spark, obs, src, 1, [rows[3:], rows[:1]])
    jobs.start_shares_stream(spark, f"{src}/*", obs.schema, ["snow", "sparse"], **args).awaitTermination()
    jobs.start_shares_stream(spark, f"{src}/*", obs.schema, ["snow", "sparse"], **args).awaitTermination()
    got = jobs.current_shares(spark, f"{scratch}/table", ["snow", "sparse"]).toPandas()
    expected = observed_shares(fx.observed(spark, rows + rows[:1]), ["snow", "sparse"]).toPandas()
    assert_same_rows(got, expected)


def test_an_unfinished_batch_is_not_read(spark, scratch):
    import os

    from landalloc.streaming.upserts import read_current, upsert_writer

    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    write = upsert_writer(f"{scratch}/t")
    write(rows, 0)
    write(rows.selectExpr("k", "v + 10 AS v"), 1)
    os.remove(f"{scratch}/t/batch_id=1/_SUCCESS")  # as while the batch is being written
    assert {r.k: r.v for r in read_current(spark, f"{scratch}/t", ["k"], rows.schema).collect()} == {"a": 1.0, "b": 2.0}
    write(rows.selectExpr("k", "v + 10 AS v"), 1)
    assert {r.k: r.v for r in read_current(spark, f"{scratch}/t", ["k"], rows.schema).collect()} == {"a": 11.0, "b": 12.0}


def test_a_job_resumes_in_its_run_folder(spark, scratch):
    from landalloc.plans.streams import observed_shares_stream

    obs = fx.observed(spark)
    rows = obs.collect()
    spark.createDataFrame(rows[:2], obs.schema).write.parquet(f"{scratch}/in/observed_cover.parquet")
    first = observed_shares_stream(spark, f"{scratch}/in", f"{scratch}/run").collect()
    assert [tuple(r) for r in first] == [(1, 23, 0.25, 0.75)]
    spark.createDataFrame(rows[2:], obs.schema).write.parquet(f"{scratch}/in/observed_cover_2.parquet")
    again = observed_shares_stream(spark, f"{scratch}/in", f"{scratch}/run").collect()
    assert sorted(tuple(r) for r in again) == fx.EXPECTED_SHARES
