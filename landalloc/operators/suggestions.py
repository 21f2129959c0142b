"""For names in the exports that have no id, the closest names in the lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.labels import DEFAULT_GRAMMAR, LabelGrammar
from landalloc.operators.allocation import DEFAULT_FIELDS, ROW_COUNT, LookupFields, check_years, decoded_groups
from landalloc.operators.lookups import id_table

#: Lookup names that are compared together.
NAMES_AT_ONCE = 1000


def comparable(name: Column) -> Column:
    """A name without its case and the white space at either end."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def closest_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked`` (``name`` and other columns) with ``suggestion``, the closest ``name`` in ``known``, and ``edits``, by how many characters they differ.

    Ties go to the name that sorts first; without any known name both are null. Names are compared
    with the known ones in blocks, each of which gives one row, so that pairs are never spelt out.
    """
    blocks = known.count() // NAMES_AT_ONCE + 1
    in_blocks = known.groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("name", comparable(F.col("name")).alias("plain"))).alias("known"))
    plain = comparable(F.col("name"))
    best = F.array_min(F.transform("known", lambda k: F.struct(F.levenshtein(plain, k["plain"]).alias("edits"), k["name"].alias("suggestion"))))
    every = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    compared = every.join(in_blocks, "block", "left").withColumn("best", best)
    return compared.groupBy(*asked.columns).agg(F.min("best").alias("best")).select(*asked.columns, "best.suggestion", "best.edits")


def suggest_names(alloc: DataFrame, regions: DataFrame, basins: DataFrame, years: Iterable[int] = S.DEFAULT_YEARS,
                  grammar: LabelGrammar = DEFAULT_GRAMMAR, fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """One row for each region and basin name without an id in listed years: its rows, the closest name with an id, and the edits between them."""
    rows = decoded_groups(alloc, check_years(years), grammar, fields, fail=False)
    found = None
    for label, lookup, name, id_column in (("region", regions, fields.region_name, fields.region_id), ("basin", basins, fields.basin_name, fields.basin_id)):
        known = id_table(lookup, name, id_column, "name", "id", fields.order_by).select("name")
        names = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.sum(ROW_COUNT).alias("row_count"))
        suggested = closest_names(names.join(known, "name", "left_anti"), known)
        part = suggested.select(F.lit(label).alias("lookup"), "name", "row_count", "suggestion", "edits")
        found = part if found is None else found.unionByName(part)
    return found
