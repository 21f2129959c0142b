"""Positions in a total order, checked against a sort done in pandas."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landalloc.operators.ordering import with_position


def test_positions_match_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", "B", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n int, id int").repartition(5)
    got = with_position(df, [F.col("k").asc_nulls_first(), "n", "id"]).toPandas()
    assert sorted(got.position) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1], r[2]))
    by_pos = got.sort_values("position")
    assert [int(x) for x in by_pos.id] == [r[2] for r in expected]


def test_positions_of_empty_frame(spark):
    df = spark.createDataFrame([], "k string")
    assert with_position(df, ["k"]).count() == 0


def test_remove_written_deletes_only_own_folders(spark, scratch):
    import os

    from landalloc.runtime import materialize, remove_written, written_tables

    keep = os.path.join(scratch, "keep.txt")
    open(keep, "w").write("not ours")
    table = materialize(spark.range(5), "cleanup-check")
    assert table.count() == 5
    paths = [p for p in written_tables() if "cleanup-check" in p]
    assert len(paths) == 1
    remove_written(spark)
    assert not os.path.exists(paths[0].replace("file:", ""))
    assert os.path.exists(keep) and written_tables() == []
