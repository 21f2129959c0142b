"""Audits and summaries around the matrix and the split.

These answer the questions a modeller asks before trusting a matrix: which labels
decode, which rows the matrix drops, how runs differ, how clean the observed cover is,
and where the split will erase or blank out area. Every report is a grouped
aggregation with partial sums, so hot regions or runs never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landalloc import settings as S
from landalloc.functions.labels import DEFAULT_GRAMMAR, LabelGrammar, decode
from landalloc.functions.measures import add_all, area_sum, conditional_area_sum, ratio_or_null
from landalloc.operators.allocation import (
    DEFAULT_FIELDS,
    ROW_COUNT,
    LookupFields,
    check_years,
    decoded_groups,
)
from landalloc.operators.lookups import attach_id, id_table
from landalloc.operators.shares import sum_observed
from landalloc.operators.split import WORK
from landalloc.runtime import materialize
from landalloc.sources.tables import quote


def decode_labels(alloc: DataFrame, grammar: LabelGrammar = DEFAULT_GRAMMAR) -> DataFrame:
    """One row per distinct non-null label with its parts, a ``decodable`` flag and its row count.

    Labels are counted first and decoded after, so the decoding runs once per distinct
    label; undecodable labels are kept (with null parts) as a quarantine list.
    """
    counts = (
        alloc.where(F.col(S.ALLOC_LABEL).isNotNull())
        .groupBy(F.col(S.ALLOC_LABEL).alias("label"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    d = decode(F.col("label"), grammar)
    return counts.select(
        "label",
        d.decodable.alias("decodable"),
        d.base_class.alias("base_class"),
        d.basin.alias("basin"),
        d.use_suffix.alias("use_suffix"),
        d.landclass.alias("landclass"),
        "row_count",
    )


def unmapped_allocation(alloc: DataFrame, regions: DataFrame, basins: DataFrame,
                        years: Iterable[int] = S.DEFAULT_YEARS, grammar: LabelGrammar = DEFAULT_GRAMMAR,
                        fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Rows in listed years with a decodable label that lack a region id or a basin id.

    One row per (region, basin) among them, with which side mapped, the row count and the
    summed area: exactly what the matrix drops without a word.
    """
    ys = check_years(years)
    rows = decoded_groups(alloc, ys, grammar, fields, fail=False)
    region_ids = id_table(regions, fields.region_name, fields.region_id, fields.region_name, S.REGION_ID, fields.order_by)
    basin_ids = id_table(basins, fields.basin_name, fields.basin_id, fields.basin_name, S.METRIC_ID, fields.order_by)
    joined = attach_id(attach_id(rows, region_ids, fields.region_name, "left"), basin_ids, fields.basin_name, "left")
    missing = joined.where(F.col(S.REGION_ID).isNull() | F.col(S.METRIC_ID).isNull())
    return (
        missing.groupBy(F.col(fields.region_name).alias("region"), F.col(fields.basin_name).alias("basin"))
        .agg(
            F.max(F.col(S.REGION_ID).isNotNull()).alias("region_mapped"),
            F.max(F.col(S.METRIC_ID).isNotNull()).alias("basin_mapped"),
            F.sum(ROW_COUNT).alias("row_count"),
            area_sum(F.col(S.ALLOC_VALUE)).alias("area"),
        )
    )


def scenario_summary(alloc: DataFrame) -> DataFrame:
    """Per run: rows, exact repeats, missing values and year range.

    Repeats are rows that agree in all six columns (nulls and NaN compare equal). Rows are told apart by
    128-bit digests, which take a fraction of the memory of the long texts in them.
    """
    cols = [S.ALLOC_UNITS, S.ALLOC_SCENARIO, S.ALLOC_REGION, S.ALLOC_LABEL, S.ALLOC_YEAR, S.ALLOC_VALUE]
    run = F.xxhash64(F.isnull(S.ALLOC_SCENARIO), S.ALLOC_SCENARIO)
    distinct = alloc.select(run.alias("_run"), *row_digest(cols)).distinct().groupBy("_run").agg(F.count(F.lit(1)).alias("_distinct"))
    missing = F.col(S.ALLOC_VALUE).isNull() | F.isnan(F.col(S.ALLOC_VALUE))
    runs = alloc.groupBy(S.ALLOC_SCENARIO).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(missing).alias("missing_values"),
        F.min(S.ALLOC_YEAR).alias("first_year"),
        F.max(S.ALLOC_YEAR).alias("last_year"),
    )
    return runs.withColumn("_run", run).join(distinct, "_run").select(
        S.ALLOC_SCENARIO, "row_count", (F.col("row_count") - F.col("_distinct")).alias("repeated_rows"), "missing_values", "first_year", "last_year")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``_digest1`` and ``_digest2``, that together stand for the values of ``columns``.

    A null differs from every value. Among a billion rows, the chance that any two different ones agree in both is below 1e-20.
    """
    values = [part for c in columns for part in (F.isnull(quote(c)), F.col(quote(c)))]
    return [F.xxhash64(*values).alias("_digest1"), F.xxhash64(*reversed(values)).alias("_digest2")]


def observed_cover_quality(observed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: null, NaN and negative counts, from one pass over the table.

    All counts are computed in a single aggregation, then unpivoted into one row per
    column. NaN is never counted as negative, and -0.0 is not below zero.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(quote(c))
        is_float = isinstance(observed.schema[c].dataType, (T.DoubleType, T.FloatType))
        nan = F.isnan(col) if is_float else F.lit(False)
        aggs += [
            F.count_if(col.isNull()).alias(f"_null_{i}"),
            F.count_if(F.coalesce(nan, F.lit(False))).alias(f"_nan_{i}"),
            F.count_if(F.coalesce((col < 0) & ~nan, F.lit(False))).alias(f"_neg_{i}"),
        ]
    wide = observed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"),
                 F.col(f"_nan_{i}").alias("nan_count"), F.col(f"_neg_{i}").alias("negative_count"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def irrigated_share(rows: DataFrame, fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Irrigated and rainfed area per crop, subregion and year, with the irrigated share.

    ``rows`` are surviving allocation rows. Labels with both use tokens decode as
    irrigated, so they count on the irrigated side only.
    """
    irr = "_" + S.IRRIGATED_TOKEN
    rfd = "_" + S.RAINFED_TOKEN
    crops = rows.where(F.col("use_suffix").isin(irr, rfd))
    keys = [fields.region_name, fields.basin_name, S.REGION_ID, S.METRIC_ID, "base_class", S.ALLOC_YEAR]
    sums = crops.groupBy(*keys).agg(
        conditional_area_sum(F.col("use_suffix") == irr, F.col(S.ALLOC_VALUE)).alias("irr_area"),
        conditional_area_sum(F.col("use_suffix") == rfd, F.col(S.ALLOC_VALUE)).alias("rfd_area"),
    )
    return sums.select(*keys, "irr_area", "rfd_area",
                       ratio_or_null(F.col("irr_area"), F.col("irr_area") + F.col("rfd_area")).alias("irr_share"))


def class_area_change(rows: DataFrame, first_year: int, last_year: int,
                      fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Per matrix row: area in the first and last year, their difference and relative change."""
    keys = [fields.region_name, fields.basin_name, S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    a0, a1 = f"area_{first_year}", f"area_{last_year}"
    sums = rows.groupBy(*keys).agg(
        conditional_area_sum(F.col(S.ALLOC_YEAR) == first_year, F.col(S.ALLOC_VALUE)).alias(a0),
        conditional_area_sum(F.col(S.ALLOC_YEAR) == last_year, F.col(S.ALLOC_VALUE)).alias(a1),
    )
    change = F.col(a1) - F.col(a0)
    return sums.select(*keys, a0, a1, change.alias("change"), ratio_or_null(change, F.col(a0)).alias("rel_change"))


def land_total_change(rows: DataFrame, base_year: int, fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Per run, region and year: total area and its change against ``base_year`` (null if absent).

    The window runs over at most one row per listed year of a (run, region) group.
    """
    keys = [S.ALLOC_SCENARIO, fields.region_name, S.REGION_ID]
    totals = rows.groupBy(*keys, S.ALLOC_YEAR).agg(area_sum(F.col(S.ALLOC_VALUE)).alias("area"))
    per_group = Window.partitionBy(*keys)
    base = F.max(F.when(F.col(S.ALLOC_YEAR) == base_year, F.col("area"))).over(per_group)
    return totals.select(*keys, S.ALLOC_YEAR, "area", (F.col("area") - base).alias(f"change_vs_{base_year}"))


def target_rows(projected: DataFrame, target: str) -> DataFrame:
    """Projected rows whose class equals ``target`` exactly."""
    return projected.where(F.coalesce(F.col(S.LANDCLASS) == F.lit(target), F.lit(False)))


def unobserved_subregions(projected: DataFrame, observed: DataFrame, target: str,
                          metric: str = S.BASIN_ID_FIELD, year_col: str = "y2010") -> DataFrame:
    """Target rows whose subregion has no observed cell (or a null id), grouped by subregion.

    Observed subregions are reduced to distinct id pairs and written once, so the anti
    join's build side is bounded by the number of subregions and broadcast after a
    size check.
    """
    seen = materialize(
        observed.where(F.col(S.REGION_ID).isNotNull() & F.col(quote(metric)).isNotNull())
        .select(F.col(S.REGION_ID).alias("_r"), F.col(quote(metric)).alias("_m"))
        .distinct(),
        "observed-subregions",
    )
    rows = target_rows(projected, target)
    cond = (F.col(S.REGION_ID) == F.col("_r")) & (F.col(S.METRIC_ID) == F.col("_m"))
    unseen = rows.join(seen, cond, "left_anti")
    return unseen.groupBy(S.REGION_ID, S.METRIC_ID).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.coalesce(F.sum(quote(year_col)), F.lit(0.0)).alias(f"area_{year_col.lstrip(S.YEAR_PREFIX)}"),
    )


def zero_total_subregions(projected: DataFrame, totals: DataFrame, target: str,
                          metric: str = S.BASIN_ID_FIELD, year_col: str = "y2010") -> DataFrame:
    """Subregions whose chosen-class total is zero and that hold target rows.

    ``totals`` is :func:`landalloc.operators.shares.share_totals`; the split would give
    their target rows zero area in every year.
    """
    zero = materialize(
        totals.where(F.col("total") == 0).select(F.col(S.REGION_ID).alias("_r"), F.col(quote(metric)).alias("_m")),
        "zero-total-subregions",
    )
    rows = target_rows(projected, target)
    hit = rows.join(zero, (F.col(S.REGION_ID) == F.col("_r")) & (F.col(S.METRIC_ID) == F.col("_m")), "inner")
    return hit.groupBy(F.col("_r").alias(S.REGION_ID), F.col("_m").alias(metric)).agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.coalesce(F.sum(quote(year_col)), F.lit(0.0)).alias(f"area_{year_col.lstrip(S.YEAR_PREFIX)}"),
    )


def observed_class_totals(observed: DataFrame, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD) -> DataFrame:
    """Per subregion: row count and the sum of every class (``sum_<class>``)."""
    return sum_observed(observed, classes, metric, prefix="sum_", count_rows="cell_rows")


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summed ``value`` as ``area`` per ``keys`` (null and NaN ignored, 0.0 if none)."""
    return rows.groupBy(*[quote(k) for k in keys]).agg(area_sum(F.col(S.ALLOC_VALUE)).alias("area"))


def split_area_audit(projected: DataFrame, shares: DataFrame, target: str, classes: Sequence[str],
                     year_cols: Sequence[str], metric: str = S.BASIN_ID_FIELD) -> DataFrame:
    """Per subregion and listed year: target area before the split and finer-class area after.

    ``shares`` is a prepared share table (see :func:`landalloc.operators.split.prepare_shares`).
    Each target row's area after the split is the sum of its year value times each
    class's share, so the audit is one join to the (broadcast) shares and one
    aggregation, without building the split. ``lost`` is before minus after: zero where
    shares add to one, the whole area where the observed total is zero, and null where
    the subregion was never observed.
    """
    keys = [S.REGION_ID, S.METRIC_ID]
    renamed = shares.select(
        F.col(S.REGION_ID).alias(WORK + "region"), F.col(quote(metric)).alias(WORK + "metric"),
        *[F.col(quote("frac_" + c)).alias(f"{WORK}share_{i}") for i, c in enumerate(classes)],
    )
    cond = (F.col(S.REGION_ID) == F.col(WORK + "region")) & (F.col(S.METRIC_ID) == F.col(WORK + "metric"))
    joined = target_rows(projected, target).join(renamed, cond, "left")
    pairs = F.array(*[
        F.struct(
            F.lit(int(c[len(S.YEAR_PREFIX):])).alias(S.ALLOC_YEAR),
            F.col(quote(c)).alias("_before"),
            add_all([F.col(quote(c)) * F.col(f"{WORK}share_{i}") for i in range(len(classes))]).alias("_after"),
        )
        for c in year_cols
    ])
    per_year = joined.select(*keys, F.inline(pairs)).groupBy(*keys, S.ALLOC_YEAR).agg(
        F.count(F.lit(1)).alias("target_rows"), F.sum("_before").alias("before"), F.sum("_after").alias("after"),
    )
    return per_year.select(*keys, S.ALLOC_YEAR, "target_rows", "before", "after",
                           (F.col("before") - F.col("after")).alias("lost"))


def dominant_class(totals: DataFrame, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD,
                   prefix: str = "sum_") -> DataFrame:
    """Per subregion: the cover class with the largest summed area, its area and its share.

    ``totals`` holds ``prefix + class`` sums per subregion. Ties go to the class listed
    first; a subregion whose classes all sum to zero or less gets a null class.
    """
    cs = list(classes)
    # Larger area first; on equal area the earlier class (higher rank) wins.
    candidates = F.array(*[
        F.struct(F.col(quote(prefix + c)).alias("area"), F.lit(len(cs) - i).alias("rank"), F.lit(c).alias("name"))
        for i, c in enumerate(cs)
    ])
    best = F.array_max(candidates)
    total = add_all([F.col(quote(prefix + c)) for c in cs])
    return totals.select(
        S.REGION_ID, quote(metric),
        F.when(best["area"] > 0, best["name"]).alias("dominant_class"),
        F.when(best["area"] > 0, best["area"]).alias("dominant_area"),
        F.when(best["area"] > 0, ratio_or_null(best["area"], total)).alias("dominant_share"),
        total.alias("total_area"),
    )


def run_spread(rows: DataFrame, fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Per matrix key and year: how many runs have it and the smallest, largest and spread of their areas.

    ``rows`` are surviving rows with the scenario kept; a null scenario is one run.
    Runs without a row for the key and year are not counted.
    """
    keys = [fields.region_name, fields.basin_name, S.REGION_ID, S.METRIC_ID, S.LANDCLASS, S.ALLOC_YEAR]
    per_run = rows.groupBy(S.ALLOC_SCENARIO, *keys).agg(area_sum(F.col(S.ALLOC_VALUE)).alias("area"))
    return per_run.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
    ).withColumn("spread", F.col("max_area") - F.col("min_area"))


def yearly_areas(areas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row for every year from the first to the last one of each key, with areas between known years on a straight line.

    ``areas`` has one row per key and year with its ``area``. ``known`` tells given from filled-in
    years. Nothing is added before a key's first year or after its last one.
    """
    later = Window.partitionBy(*[quote(k) for k in keys]).orderBy(S.ALLOC_YEAR)
    steps = areas.select(
        *[quote(k) for k in keys], F.col(S.ALLOC_YEAR).alias("_from"), F.col("area").alias("_area"),
        F.lead(S.ALLOC_YEAR).over(later).alias("_to"), F.lead("area").over(later).alias("_next"),
    )
    filled = steps.select("*", F.explode(F.sequence("_from", F.coalesce(F.col("_to") - 1, F.col("_from")))).alias(S.ALLOC_YEAR))
    passed = (F.col(S.ALLOC_YEAR) - F.col("_from")) / (F.col("_to") - F.col("_from"))
    known = F.col(S.ALLOC_YEAR) == F.col("_from")
    area = F.when(known, F.col("_area")).otherwise(F.col("_area") + (F.col("_next") - F.col("_area")) * passed)
    return filled.select(*[quote(k) for k in keys], S.ALLOC_YEAR, area.alias("area"), known.alias("known"))


def cover_levels(observed: DataFrame, classes: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Row count and class sums (``sum_<class>``) for every combination of ``ids``, from all of them to none.

    ``level`` names the ids by which a row's cells are grouped, joined by commas (empty for the total
    of all cells); the others are null. A cell without an id counts in the group of the null id.
    Cells are summed by all ids first, so only these sums are spread over the levels. Without cells there is no row.
    """
    sums = observed.groupBy(*[quote(i) for i in ids]).agg(
        F.count(F.lit(1)).alias("_cells"), *[area_sum(F.col(quote(c))).alias(f"_{c}") for c in classes])
    level = F.concat_ws(",", *[F.when(F.grouping(i) == 0, F.lit(i)) for i in ids])
    return sums.cube(*[quote(i) for i in ids]).agg(
        level.alias("level"), F.coalesce(F.sum("_cells"), F.lit(0)).alias("cell_rows"), *[area_sum(F.col(f"_{c}")).alias(f"sum_{c}") for c in classes])


def target_near_misses(projected: DataFrame, target: str, year_col: str = "y2010") -> DataFrame:
    """Rows whose class equals ``target`` only after trimming spaces and ignoring case.

    The split matches the target exactly, so these rows pass through unsplit. One row
    per (scenario, class) with the row count and the summed area in ``year_col``.
    """
    folded = F.lower(F.trim(F.col(S.LANDCLASS)))
    misses = projected.where((folded == target.strip().lower()) & (F.col(S.LANDCLASS) != F.lit(target)))
    return misses.groupBy(S.ALLOC_SCENARIO, S.LANDCLASS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(quote(year_col)), F.lit(0.0)).alias(f"area_{year_col.lstrip(S.YEAR_PREFIX)}"),
    )


def projected_summary(projected: DataFrame, target: str, classes: Sequence[str]) -> DataFrame:
    """Per run of the projected matrices: what the split will meet.

    Rows, exact repeats (all columns compared, nulls and NaN equal), rows with a null
    region or basin id (their split rows get null areas), rows with a null class,
    target rows (exact match) and rows that already hold one of the finer ``classes``.
    Rows are first folded into distinct rows with their copy count, so a run holding
    most of the rows is summed from partial counts.
    """
    copies = projected.groupBy(*[quote(c) for c in projected.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return copies.groupBy(S.ALLOC_SCENARIO).agg(
        F.sum(n).cast("bigint").alias("row_count"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted(F.col(S.REGION_ID).isNull() | F.col(S.METRIC_ID).isNull()).alias("null_id_rows"),
        weighted(F.col(S.LANDCLASS).isNull()).alias("null_class_rows"),
        weighted(F.col(S.LANDCLASS) == F.lit(target)).alias("target_rows"),
        weighted(F.col(S.LANDCLASS).isin(*classes)).alias("finer_class_rows"),
    )
