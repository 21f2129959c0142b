"""Grid cells: give cells without an id that of the nearest cell that has one, and place projected area on cells.

Nearest cells are found in a tree of cubes around the globe, each cut into 64 smaller ones. From the whole
globe down, a cell keeps the cubes that may hold its nearest neighbour: those no farther away than the closest
of the cells that stand for the cubes. So no distance is too far, none is measured twice, and neither the poles nor
the date line matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.measures import add_all, area_sum, nan_to_null
from landalloc.operators.comparisons import KM2_PER_PROJECTED_UNIT
from landalloc.runtime import materialize, materialize_observed

EARTH_RADIUS_KM = 6371.0
#: Cells that are less than this farther away than the nearest count as equally near: one centimetre.
SAME_KM = 1e-5
#: A cube is cut into this many along each axis.
CUTS = 4
#: Cells in a smallest cube, about.
CELLS_IN_CUBE = 4
ID_COLUMNS = (S.REGION_ID, S.BASIN_ID_FIELD, S.AEZ_ID)
XYZ = ("x", "y", "z")


def one_row_per_cell(observed: DataFrame) -> DataFrame:
    """Rows with the same ``cell_id`` are copies; one of them stays."""
    return observed.dropDuplicates(["cell_id"])


def _cube(level: int, axes: Sequence[Column]) -> Column:
    """Number of the cube of ``level`` in which a point lies."""
    side = 2.0 / CUTS**level
    x, y, z = (F.floor((a + 1) / side).cast("bigint") for a in axes)
    return x + F.shiftleft(y, 20) + F.shiftleft(z, 40)


def _distance_to_cube(level: int, cube: Column) -> Column:
    """Straight distance from the point ``x``, ``y``, ``z`` to a cube; 0 within it."""
    side = 2.0 / CUTS**level
    apart = []
    for i, axis in enumerate(XYZ):
        low = F.shiftright(cube, 20 * i).bitwiseAND((1 << 20) - 1) * side - 1
        apart.append(F.greatest(low - F.col(axis), F.lit(0.0), F.col(axis) - low - side))
    return F.sqrt(add_all([a * a for a in apart]))


def _distance_to_point(point: str) -> Column:
    return F.sqrt(add_all([F.pow(F.col(a) - F.col(f"{point}.{a}"), 2) for a in XYZ]))


def _great_circle_km(point: str) -> Column:
    """Exact for near and for opposite points alike."""
    (a, b, c), (d, e, f) = ([F.col(n) for n in XYZ], [F.col(f"{point}.{n}") for n in XYZ])
    across = F.sqrt(F.pow(b * f - c * e, 2) + F.pow(c * d - a * f, 2) + F.pow(a * e - b * d, 2))
    return F.atan2(across, a * d + b * e + c * f) * EARTH_RADIUS_KM


def nearest_ids(observed: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """One row for each cell and id that it lacks: ``cell_id``, ``id_name``, ``filled_id``, ``from_cell`` and ``distance_km``.

    Each id is taken from the nearest cell that has it in the table, from the one with the smallest
    ``cell_id`` if several are equally near. Cells without valid coordinates take no part. An id that
    no cell has gives no rows.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    ids = F.array(*[F.struct(F.lit(c).alias("id_name"), F.col(c).cast("bigint").alias("id")) for c in id_columns])
    cells = one_row_per_cell(observed).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "cell_id", (F.cos(latitude) * F.cos(longitude)).alias("x"), (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"), F.inline(ids))
    # Of cells in the same place, the one with the smallest number gives its id.
    givers = cells.where("id IS NOT NULL").groupBy("id_name", *XYZ).agg(F.min(F.struct("cell_id", "id")).alias("cell"))
    givers, seen = materialize_observed(givers.select("id_name", F.struct(*XYZ, "cell.*").alias("at")), "cells-with-ids", F.count(F.lit(1)).alias("n"))
    side = math.sqrt(4 * math.pi * CELLS_IN_CUBE * len(id_columns) / max(seen["n"], 1))
    levels = range(1, max(1, math.ceil(math.log(2 / side, CUTS))) + 1)
    axes = [F.col(f"at.{a}") for a in XYZ]
    places = F.array(*[F.struct(F.lit(k).alias("level"), _cube(k - 1, axes).alias("around"), _cube(k, axes).alias("cube")) for k in levels])
    cubes = materialize(givers.select("id_name", "at", F.inline(places)).groupBy("level", "id_name", "around", "cube").agg(F.min("at").alias("some")), "cubes")
    per_cell = Window.partitionBy("cell_id", "id_name")
    found = cells.where("id IS NULL").select("cell_id", *XYZ, "id_name", F.lit(None).cast("bigint").alias("around"))
    for k in levels:
        below = cubes.where(F.col("level") == k).select("id_name", "around", "cube", "some")
        if k == levels[0]:  # the first cuts of the globe are few, whatever the table's size
            found = found.drop("around").join(F.broadcast(below.drop("around")), "id_name")
        else:
            found = found.join(below, ["id_name", "around"])
        closest = F.min(_distance_to_point("some")).over(per_cell)
        found = found.withColumn("closest", closest).where(_distance_to_cube(k, F.col("cube")) <= F.col("closest") + SAME_KM / EARTH_RADIUS_KM + 1e-12)
        found = found.select("cell_id", *XYZ, "id_name", F.col("cube").alias("around"))
    near = found.join(givers.withColumn("around", _cube(levels[-1], axes)), ["id_name", "around"]).withColumn("km", _great_circle_km("at"))
    near = near.withColumn("least", F.min("km").over(per_cell)).where(F.col("km") - F.col("least") < SAME_KM)
    best = near.groupBy("cell_id", "id_name").agg(F.min(F.struct("at.cell_id", "at.id", "km")).alias("best"))
    return best.select("cell_id", "id_name", F.col("best.id").alias("filled_id"), F.col("best.cell_id").alias("from_cell"), F.col("best.km").alias("distance_km"))


def with_nearest_ids(observed: DataFrame, nearest: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """All rows of ``observed``, their missing ids filled from :func:`nearest_ids`."""
    wide = nearest.groupBy("cell_id").agg(*[F.max(F.when(F.col("id_name") == c, F.col("filled_id"))).alias(f"_near_{c}") for c in id_columns])
    filled = {c: F.coalesce(F.col(c), F.col(f"_near_{c}")).alias(c) for c in id_columns}
    return observed.join(wide, "cell_id", "left").select(*[filled.get(c, F.col(f"`{c}`")) for c in observed.columns])


def place_on_cells(projected: DataFrame, observed: DataFrame, target: str, classes: Sequence[str], year_columns: Sequence[str],
                   metric: str = S.BASIN_ID_FIELD) -> DataFrame:
    """Projected area of ``target``, in km2 and averaged over runs, on the cells where ``classes`` are observed.

    A subregion's area is spread in proportion to the cells' cover of each class. Missing and negative cover counts
    as none. One row for each cell and class with cover.
    """
    keys = [S.REGION_ID, metric]
    rows = projected.where((F.col(S.LANDCLASS) == target) & F.col(S.REGION_ID).isNotNull() & F.col(S.METRIC_ID).isNotNull())
    per_run = rows.groupBy("scenario", S.REGION_ID, F.col(S.METRIC_ID).alias(metric)).agg(*[area_sum(F.col(c)).alias(c) for c in year_columns])
    areas = per_run.groupBy(*keys).agg(*[(F.avg(c) * KM2_PER_PROJECTED_UNIT).alias(c) for c in year_columns])
    cover = [F.greatest(F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)), F.lit(0.0)).alias(c) for c in classes]
    cells = one_row_per_cell(observed).dropna(subset=keys).select("cell_id", "latitude", "longitude", *keys, *cover)
    totals = cells.groupBy(*keys).agg(F.sum(add_all([F.col(c) for c in classes])).alias("total"))
    parts = F.array(*[F.struct(F.lit(c).alias(S.LANDCLASS), F.col(c).alias("cover")) for c in classes])
    placed = cells.select("cell_id", "latitude", "longitude", *keys, F.inline(parts)).where("cover > 0")
    return placed.join(areas.join(totals, keys), keys).select(
        "cell_id", "latitude", "longitude", S.LANDCLASS, *[(F.col(c) * F.col("cover") / F.col("total")).alias(c) for c in year_columns])
