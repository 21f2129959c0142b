"""Gap-free row positions in a total order, computed without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead the rows are
range-partitioned and sorted in parallel, each task tags its rows with a running id,
and a table of per-partition counts (one row per partition, so bounded by the
partition count, not the data) turns those ids into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landalloc.runtime import materialize

PARTITION = "_part"
ROW_ID = "_row_id"


def with_position(df: DataFrame, order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: 1 for the first row in ``order_by`` order, counting up without gaps.

    ``order_by`` should be a total order; ties get distinct positions in an arbitrary
    but fixed order. The tagged rows are written once to the shared folder so the
    counts and the final join see the same partitioning.
    """
    tagged = materialize(
        df.orderBy(*order_by).select("*", F.spark_partition_id().alias(PARTITION),
                                     F.monotonically_increasing_id().alias(ROW_ID)),
        "positions",
    )
    counts = tagged.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_n"), F.min(ROW_ID).alias("_first_id"))
    running = Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        PARTITION, "_first_id", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), PARTITION)
    position = (F.col("_offset") + (F.col(ROW_ID) - F.col("_first_id")) + 1).cast("bigint")
    return out.select(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns], position.alias(name))
