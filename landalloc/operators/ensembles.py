"""Questions about many model runs at once: quantiles of their areas, and the few runs that stand for all."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.operators.allocation import matrix_keys, sum_area
from landalloc.runtime import materialize
from landalloc.streaming.upserts import published

#: Size of a quantile sketch: ranks are right to about half a percent of the runs, and exact for fewer runs than this.
SKETCH_SIZE = 1024
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
VERSION = "version"
#: Runs whose distances to all others are summed in one pass.
RUNS_AT_ONCE = 50


def stored_runs(spark: SparkSession, store: str) -> DataFrame:
    """The runs whose areas are in the sketches of ``store``: ``scenario``, and the ``years`` that had rows when they were added."""
    last = max(published(spark, f"{store}/sketches", VERSION), default=0)
    paths = [path for n, path in published(spark, f"{store}/runs", VERSION).items() if n <= last]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], f"{S.ALLOC_SCENARIO} string, years array<int>")


def add_runs(matrix: DataFrame, years: Sequence[int], present: Sequence[int], store: str) -> None:
    """Add the areas of new runs to ``store``, a sketch for each matrix key and year, without reading older runs again.

    ``matrix`` has a row for each run and key and a column for each of ``years``, of which those in ``present`` have rows. A run
    must be added only once (see :func:`stored_runs`). An addition counts when it is complete; one that was cut short is
    written over by the next.
    """
    spark = matrix.sparkSession
    stored = published(spark, f"{store}/sketches", VERSION)
    last = max(stored, default=0)
    keys = [*matrix_keys(), S.ALLOC_YEAR]
    by_year = F.array(*[F.struct(F.lit(y).alias(S.ALLOC_YEAR), F.col(S.year_column(y)).alias("area")) for y in years])
    areas = matrix.select(*matrix_keys(), F.inline(by_year))
    sketches = areas.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_double("area", SKETCH_SIZE).alias("sketch"))
    if stored:
        both = sketches.unionByName(spark.read.parquet(stored[last]))
        sketches = both.groupBy(*keys).agg(F.sum("runs").alias("runs"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    runs = matrix.select(S.ALLOC_SCENARIO).distinct().withColumn("years", F.array(*map(F.lit, present)).cast("array<int>"))
    runs.write.mode("overwrite").parquet(f"{store}/runs/{VERSION}={last + 1}")
    sketches.write.mode("overwrite").parquet(f"{store}/sketches/{VERSION}={last + 1}")


def read_quantiles(spark: SparkSession, store: str, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Per matrix key and year, the number of runs that have the key and quantiles of their areas, each the area of one of them.

    A run that has a key but no area for it in a year counts with 0.0, in years that any run has.
    """
    stored = published(spark, f"{store}/sketches", VERSION)
    years = [r[0] for r in stored_runs(spark, store).select(F.explode("years")).distinct().collect()]
    sketches = spark.read.parquet(stored[max(stored)]).where(F.col(S.ALLOC_YEAR).isin(years))
    return sketches.select(*matrix_keys(), S.ALLOC_YEAR, "runs", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()])


def run_distances(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Names of all runs in order, and the summed absolute difference of areas between any two.

    ``rows`` are export rows with ids. A key that a run lacks counts as 0.0. The areas of all runs for a key and year are
    one row; the driver gets a number for each two runs, whatever the size of the matrices.
    """
    areas = materialize(sum_area(rows, [S.ALLOC_SCENARIO, *matrix_keys(), S.ALLOC_YEAR]), "run-areas")
    runs = sorted(r[0] for r in areas.select(S.ALLOC_SCENARIO).distinct().collect())
    if not runs:
        return [], np.zeros((0, 0))
    numbers = areas.sparkSession.createDataFrame(list(enumerate(runs)), f"run int, {S.ALLOC_SCENARIO} string")
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "area")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(len(runs) - 1)), lambda i: F.coalesce(F.try_element_at("by_run", i), F.lit(0.0)))
    wide = areas.join(numbers, S.ALLOC_SCENARIO).groupBy(*matrix_keys(), S.ALLOC_YEAR).agg(by_run.alias("by_run")).select(filled.alias("areas"))
    wide = materialize(wide, "areas-by-run")
    distances = np.zeros((len(runs), len(runs)))
    for low in range(0, len(runs), RUNS_AT_ONCE):
        some = range(low, min(low + RUNS_AT_ONCE, len(runs)))
        each = wide.select(F.posexplode("areas").alias("run", "area"), *[F.get("areas", F.lit(i)).alias(f"r{i}") for i in some])
        for row in each.groupBy("run").agg(*[F.sum(F.abs(F.col("area") - F.col(f"r{i}"))).alias(f"r{i}") for i in some]).collect():
            distances[row["run"], low : low + len(some)] = row[1:]
    return runs, distances


def representative_order(runs: Sequence[str], distances: np.ndarray) -> list[tuple[int, str, str | None, float | None]]:
    """Position, run, the nearest run placed before it and their distance: the most central run, then always the one farthest from those placed.

    ``runs`` are in order of their names, to which ties go.
    """
    if not runs:
        return []
    placed = [int(np.argmin(distances.sum(axis=1)))]
    found: list[tuple[int, str, str | None, float | None]] = [(1, runs[placed[0]], None, None)]
    while len(placed) < len(runs):
        to_placed = distances[:, sorted(placed)]
        nearest = to_placed.min(axis=1)
        nearest[placed] = -1
        chosen = int(np.argmax(nearest))
        found.append((len(found) + 1, runs[chosen], runs[sorted(placed)[int(np.argmin(to_placed[chosen]))]], float(nearest[chosen])))
        placed.append(chosen)
    return found
