"""Scale a run's base-year matrix to observed land: every region gets its observed total, every class keeps its share.

Only the totals per region and class matter for the factors, a small table for each run, however many basins or
runs there are. Each run's table is fitted on its own by scaling rows and columns in turn.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.measures import area_sum
from landalloc.operators.comparisons import KM2_PER_PROJECTED_UNIT, observed_area

#: Largest relative difference from a total at which a run is balanced, and how often its rows and columns are scaled at most.
TOLERANCE, MOST_TURNS = 1e-9, 50_000


def fit_totals(table: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float = TOLERANCE,
               most_turns: int = MOST_TURNS) -> tuple[np.ndarray, np.ndarray] | None:
    """Positive factors for rows and columns that give ``table`` the totals asked for, or None if there are none.

    Where totals can only be met by making some cell vanish, scaling comes ever closer but never arrives.
    """
    across = np.ones(table.shape[1])
    for turn in range(most_turns):
        down = rows / (table @ across)
        reached = down @ table
        if turn % 10 == 0 and np.abs(reached * across / columns - 1).max() <= tolerance:
            return down, across
        across = columns / reached
        if not (np.isfinite(across).all() and across.all()):
            return None
    return None


def _fit_run(run: pd.DataFrame) -> pd.DataFrame:
    table = run.pivot_table(index=S.REGION_ID, columns=S.LANDCLASS, values="start_km2", aggfunc="sum", fill_value=0.0)
    observed = run.groupby(S.REGION_ID)["observed_km2"].first().loc[table.index].to_numpy()
    start = table.to_numpy() / table.to_numpy().sum()
    found = fit_totals(start, observed / observed.sum(), start.sum(axis=0))
    if found is None:
        return run.assign(factor=None)
    factor = pd.DataFrame(np.outer(*found) * observed.sum() / table.to_numpy().sum(), table.index, table.columns).stack().rename("factor")
    return run.drop(columns="factor").join(factor, on=[S.REGION_ID, S.LANDCLASS])


def balance_base_year(projected: DataFrame, observed: DataFrame, year_column: str, fit: Callable[[pd.DataFrame], pd.DataFrame] = _fit_run) -> DataFrame:
    """``start_km2`` and ``balanced_km2`` per run, region, ``metric_id`` and class.

    Rows without an id or class, sums not above 0 and regions without observed land are left out. All of a run's
    ``balanced_km2`` are null if no factors balance it.
    """
    keys = ["scenario", S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    land = observed_area(observed, [S.REGION_ID], "observed_km2").where("observed_km2 > 0")
    start = projected.dropna(subset=keys[1:]).groupBy(*keys).agg((area_sum(F.col(year_column)) * KM2_PER_PROJECTED_UNIT).alias("start_km2"))
    start = start.where("start_km2 > 0").join(land, S.REGION_ID)
    # A row for each run, region and class reaches the fit, so a run's table is small.
    totals = start.groupBy("scenario", S.REGION_ID, S.LANDCLASS).agg(
        F.sum("start_km2").alias("start_km2"), F.first("observed_km2").alias("observed_km2"), F.lit(None).cast("double").alias("factor"))
    factors = totals.groupBy("scenario").applyInPandas(fit, totals.schema).select(
        F.col("scenario").alias("run"), F.col(S.REGION_ID).alias("region"), F.col(S.LANDCLASS).alias("class"), "factor")
    same = F.col("scenario").eqNullSafe(F.col("run")) & (F.col(S.REGION_ID) == F.col("region")) & (F.col(S.LANDCLASS) == F.col("class"))
    return start.join(factors, same).select(*keys, "start_km2", (F.col("start_km2") * F.nanvl("factor", F.lit(None).cast("double"))).alias("balanced_km2"))


def unbalanced_runs(balanced: DataFrame) -> DataFrame:
    """The runs that cannot be balanced, with their number of rows and their area."""
    return balanced.where("balanced_km2 IS NULL").groupBy("scenario").agg(F.count(F.lit(1)).alias("rows"), F.sum("start_km2").alias("start_km2"))
