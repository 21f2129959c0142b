"""Name-to-id lookups: last-line-wins resolution, id attachment and conflict reports.

Lookup files list a name on several lines when an id was superseded; the line that
comes last is the current one, even when its id is empty. Resolution therefore keeps
one id per name chosen by the line order, and a join against the resolved lookup can
never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.sources.tables import quote


def latest_by_name(lookup: DataFrame, name: str, id_col: str, order_by: str = S.LINE_NO) -> DataFrame:
    """One row per non-null ``name``: the ``id_col`` of the line with the largest ``order_by``.

    A null id on the last line wins over earlier ids. Names compare exactly (case,
    spaces and Unicode form included).
    """
    return (
        lookup.where(F.col(quote(name)).isNotNull())
        .groupBy(quote(name))
        .agg(F.max_by(F.col(quote(id_col)), F.col(quote(order_by))).alias(id_col))
    )


def id_table(lookup: DataFrame, name: str, id_col: str, key_as: str, id_as: str, order_by: str = S.LINE_NO) -> DataFrame:
    """Resolved lookup ready to join: names whose current id is not null, as ``(key_as, id_as)``.

    Spark broadcasts the table by its size in bytes; a larger one is joined by a shuffle.
    """
    resolved = latest_by_name(lookup, name, id_col, order_by)
    ids = resolved.where(F.col(quote(id_col)).isNotNull()).select(
        F.col(quote(name)).alias(key_as), F.col(quote(id_col)).alias(id_as)
    )
    return ids


def attach_id(df: DataFrame, ids: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``df`` to an :func:`id_table` on the column ``key`` present in both.

    ``inner`` drops rows without an id (as the matrix does); ``left`` keeps them with a
    null id (for reports on what the matrix drops).
    """
    return df.join(ids, on=key, how=how)


def lookup_conflicts(lookup: DataFrame, name: str, id_col: str, lookup_label: str, order_by: str = S.LINE_NO) -> DataFrame:
    """Names on two or more lines: line count, distinct non-null ids and the winning id."""
    return (
        lookup.where(F.col(quote(name)).isNotNull())
        .groupBy(quote(name))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct(F.col(quote(id_col))).alias("distinct_ids"),
            F.max_by(F.col(quote(id_col)), F.col(quote(order_by))).alias("chosen_id"),
        )
        .where(F.col("line_count") >= 2)
        .select(
            F.lit(lookup_label).alias("lookup"),
            F.col(quote(name)).alias("name"),
            "line_count",
            "distinct_ids",
            "chosen_id",
        )
    )
