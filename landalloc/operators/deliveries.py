"""Compare two deliveries of the same export, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landalloc.sources.tables import quote


def delivery_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that the deliveries hold a different number of times, both numbers, and what has changed.

    Rows are the same if all columns agree; null agrees with null, and NaN with NaN. ``change`` is ``added``, ``removed``
    or ``recounted``. Copies are counted before rows are moved, so a row that is repeated very often is no burden.
    While rows are counted, a digest stands for their texts; those of changed rows are looked up in a second pass over both deliveries.
    """
    columns = [quote(c) for c in new.columns]
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    texts = [quote(c) for c, kind in both.dtypes if kind == "string"]
    others = [c for c in columns if c not in texts]
    digest = text_digest(texts)
    counts = both.withColumns(digest).groupBy(*others, *digest).agg(F.sum("_old").alias("old_count"), F.sum("_new").alias("new_count"))
    change = F.when(F.col("old_count") == 0, "added").when(F.col("new_count") == 0, "removed").otherwise("recounted")
    changed = counts.where("old_count <> new_count").withColumn("change", change)
    if texts:
        changed = changed.join(both.select(*texts).distinct().withColumns(digest), list(digest))
    return changed.select(*columns, "old_count", "new_count", "change")


def text_digest(texts: list[str]) -> dict[str, Column]:
    """Two columns of 96 bits in all that stand for the values of the columns ``texts``, which are long and shared by many rows.

    A null differs from every text. Among a billion different combinations, the chance that any two agree in both is below 1e-10.
    """
    values = [part for c in texts for part in (F.isnull(c), F.col(c))] or [F.lit(0)]
    return {"_digest1": F.xxhash64(*values), "_digest2": F.hash(*values)}
