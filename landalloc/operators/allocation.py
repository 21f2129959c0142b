"""From the long allocation export to the region-by-basin-by-class matrix.

Plan: a first scan of the needed columns stops the job at a label that cannot be decoded and, where
columns depend on it, tells which years have rows. The second one (year filter and column pruning
reach Parquet) decodes each row, attaches the ids of the two lookups and sums by the matrix's own
keys, so the exports are read twice at most, shuffled once and never copied. Map-side partial sums absorb skew: a region holding a third of all rows still
sends one partial row per key and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landalloc import settings as S
from landalloc.functions.labels import DEFAULT_GRAMMAR, LabelGrammar, decode
from landalloc.functions.measures import area_sum, conditional_area_sum, nan_to_null
from landalloc.operators.lookups import attach_id, id_table
from landalloc.runtime import materialize_observed
from landalloc.sources.tables import quote


@dataclass(frozen=True)
class LookupFields:
    """Column names in the two lookup files; the name fields also name matrix columns."""

    region_name: str = S.REGION_NAME
    region_id: str = S.REGION_ID_FIELD
    basin_name: str = S.BASIN_NAME
    basin_id: str = S.BASIN_ID_FIELD
    order_by: str = S.LINE_NO


DEFAULT_FIELDS = LookupFields()


def check_years(years: Iterable[int | str]) -> list[int]:
    """Years as sorted distinct ints; repeated or empty lists are errors."""
    ys = [int(y) for y in years]
    if not ys:
        raise ValueError("the year list is empty")
    if len(set(ys)) != len(ys):
        raise ValueError(f"repeated years in {ys}")
    return sorted(ys)


def filter_years(alloc: DataFrame, years: Iterable[int]) -> DataFrame:
    """Keep rows whose year is listed; the predicate is pushed into the Parquet scan."""
    return alloc.where(F.col(S.ALLOC_YEAR).isin(list(years)))


ROW_COUNT = "rows"


def label_groups(alloc: DataFrame, years: Iterable[int], extra: Sequence[str] = ()) -> DataFrame:
    """Listed-year rows reduced to one row per (``extra``, region, label, year).

    ``value`` is the sum of the group's values with null and NaN ignored (null when
    none remain) and ``rows`` its row count. Every later step works on these groups,
    whose number is bounded by regions x labels x years (x runs), however many rows
    the exports hold; the reduction is combined map-side, so a region holding a third
    of the rows still sends one partial row per group and task through the shuffle.
    """
    return (
        filter_years(alloc, years)
        .groupBy(*[quote(c) for c in extra], S.ALLOC_REGION, S.ALLOC_LABEL, S.ALLOC_YEAR)
        .agg(F.sum(nan_to_null(F.col(S.ALLOC_VALUE))).alias(S.ALLOC_VALUE), F.count(F.lit(1)).alias(ROW_COUNT))
    )


def decoded_labels(groups: DataFrame, grammar: LabelGrammar = DEFAULT_GRAMMAR) -> DataFrame:
    """The distinct labels of ``groups`` with their decoded parts and a ``decodable`` flag.

    Decoding runs once per distinct label, not once per row.
    """
    d = decode(F.col(S.ALLOC_LABEL), grammar)
    return groups.select(S.ALLOC_LABEL).distinct().select(
        S.ALLOC_LABEL,
        d.decodable.alias("decodable"),
        d.basin.alias("basin"),
        d.base_class.alias("base_class"),
        d.use_suffix.alias("use_suffix"),
        d.landclass.alias(S.LANDCLASS),
    )


def group_metrics(grammar: LabelGrammar = DEFAULT_GRAMMAR) -> list:
    """Metrics gathered while label groups are written: group count and undecodable groups."""
    d = decode(F.col(S.ALLOC_LABEL), grammar)
    return [F.count(F.lit(1)).alias("groups"), F.count_if(~d.decodable).alias("bad")]


def write_groups(groups: DataFrame, name: str = "label-groups",
                 grammar: LabelGrammar = DEFAULT_GRAMMAR) -> tuple[DataFrame, dict]:
    """Write label groups once to the shared folder; return the table and its :func:`group_metrics`."""
    return materialize_observed(groups, name, *group_metrics(grammar))


def raise_for_bad_labels(labels: DataFrame, sample: int = 5) -> None:
    """Raise ``ValueError`` naming up to ``sample`` labels that cannot be decoded."""
    bad = [r[0] for r in labels.where(~F.col("decodable")).select(S.ALLOC_LABEL).limit(sample).collect()]
    shown = ", ".join("<null>" if b is None else repr(b) for b in bad)
    raise ValueError(f"cannot decode land-allocation label(s) in listed years: {shown}")


def label_or_error(label: Column, grammar: LabelGrammar = DEFAULT_GRAMMAR) -> Column:
    """``label`` itself, or an error that stops the job when it cannot be decoded."""
    message = F.concat(F.lit("cannot decode land-allocation label(s) in listed years: "), F.coalesce(label, F.lit("<null>")))
    return F.when(decode(label, grammar).decodable, label).otherwise(F.raise_error(message))


def decode_groups(groups: DataFrame, stats: dict, grammar: LabelGrammar = DEFAULT_GRAMMAR,
                  fields: LookupFields = DEFAULT_FIELDS, fail: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Attach decoded labels to written label groups, renaming the region column.

    Output: ``extra`` columns, region name, basin name, base class, use suffix, final
    class, year, value (group sum) and row count. ``stats`` are the groups' write
    metrics (:func:`write_groups`): with ``fail`` any undecodable label (null included)
    stops the job before anything else runs, otherwise such groups are dropped. The
    distinct labels are decoded once each.
    """
    labels = decoded_labels(groups, grammar)
    if fail and stats["bad"]:
        raise_for_bad_labels(labels)
    good = labels.where(F.col("decodable"))
    joined = groups.join(good, on=S.ALLOC_LABEL, how="inner")
    return joined.select(
        *[F.col(quote(c)) for c in extra],
        F.col(S.ALLOC_REGION).alias(fields.region_name),
        F.col("basin").alias(fields.basin_name),
        "base_class", "use_suffix", S.LANDCLASS, S.ALLOC_YEAR, S.ALLOC_VALUE, ROW_COUNT,
    )


def decoded_groups(alloc: DataFrame, years: Iterable[int], grammar: LabelGrammar = DEFAULT_GRAMMAR,
                   fields: LookupFields = DEFAULT_FIELDS, fail: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Listed-year label groups of ``alloc``, written once, with decoded labels (:func:`decode_groups`)."""
    groups, stats = write_groups(label_groups(alloc, years, extra), grammar=grammar)
    return decode_groups(groups, stats, grammar, fields, fail, extra)


def rows_with_ids(rows: DataFrame, regions: DataFrame, basins: DataFrame, fields: LookupFields = DEFAULT_FIELDS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Decoded groups with region and basin ids attached; groups lacking either id are dropped."""
    region_ids = id_table(regions, fields.region_name, fields.region_id, fields.region_name, S.REGION_ID, fields.order_by)
    basin_ids = id_table(basins, fields.basin_name, fields.basin_id, fields.basin_name, S.METRIC_ID, fields.order_by)
    joined = attach_id(attach_id(rows, region_ids, fields.region_name), basin_ids, fields.basin_name)
    return joined.select(
        *[F.col(quote(c)) for c in extra],
        fields.region_name, fields.basin_name, S.REGION_ID, S.METRIC_ID,
        "base_class", "use_suffix", S.LANDCLASS, S.ALLOC_YEAR, S.ALLOC_VALUE, ROW_COUNT,
    )


def decoded_rows(
    alloc: DataFrame,
    regions: DataFrame,
    basins: DataFrame,
    years: Iterable[int] = S.DEFAULT_YEARS,
    grammar: LabelGrammar = DEFAULT_GRAMMAR,
    fields: LookupFields = DEFAULT_FIELDS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Listed-year rows, decoded, with both ids, without a check of their labels (see :func:`surviving_rows`)."""
    listed = filter_years(alloc, check_years(years))
    d = decode(F.col(S.ALLOC_LABEL), grammar)
    rows = listed.select(
        *[F.col(quote(c)) for c in extra],
        F.col(S.ALLOC_REGION).alias(fields.region_name),
        d.basin.alias(fields.basin_name),
        d.base_class.alias("base_class"),
        d.use_suffix.alias("use_suffix"),
        d.landclass.alias(S.LANDCLASS),
        S.ALLOC_YEAR,
        nan_to_null(F.col(S.ALLOC_VALUE)).alias(S.ALLOC_VALUE),
        F.lit(1).alias(ROW_COUNT),
    )
    return rows_with_ids(rows, regions, basins, fields, extra)


def check_labels(alloc: DataFrame, years: Iterable[int], grammar: LabelGrammar = DEFAULT_GRAMMAR) -> None:
    """Stop at a label in a listed year that cannot be decoded, null included."""
    labels = filter_years(alloc, check_years(years)).select(
        S.ALLOC_LABEL, decode(F.col(S.ALLOC_LABEL), grammar).decodable.alias("decodable"))
    if not labels.where(~F.col("decodable")).isEmpty():
        raise_for_bad_labels(labels.distinct())


def present_years(alloc: DataFrame, regions: DataFrame, basins: DataFrame, years: Iterable[int],
                  grammar: LabelGrammar = DEFAULT_GRAMMAR, fields: LookupFields = DEFAULT_FIELDS) -> list[int]:
    """The listed years in which some row has both ids, found by the same scan that does :func:`check_labels`."""
    d = decode(F.col(S.ALLOC_LABEL), grammar)
    rows = filter_years(alloc, check_years(years)).select(
        F.col(S.ALLOC_REGION).alias(fields.region_name), d.basin.alias(fields.basin_name), d.decodable.alias("decodable"), S.ALLOC_YEAR)
    region_ids = id_table(regions, fields.region_name, fields.region_id, fields.region_name, S.REGION_ID, fields.order_by)
    basin_ids = id_table(basins, fields.basin_name, fields.basin_id, fields.basin_name, S.METRIC_ID, fields.order_by)
    joined = attach_id(attach_id(rows, region_ids, fields.region_name, "left"), basin_ids, fields.basin_name, "left")
    survives = F.col(S.REGION_ID).isNotNull() & F.col(S.METRIC_ID).isNotNull()
    found = joined.agg(F.count_if(~F.col("decodable")).alias("bad"),
                       F.collect_set(F.when(survives, F.col(S.ALLOC_YEAR))).alias("years")).first()
    if found["bad"]:
        check_labels(alloc, years, grammar)
    return sorted(found["years"])


def surviving_rows(
    alloc: DataFrame,
    regions: DataFrame,
    basins: DataFrame,
    years: Iterable[int] = S.DEFAULT_YEARS,
    grammar: LabelGrammar = DEFAULT_GRAMMAR,
    fields: LookupFields = DEFAULT_FIELDS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Listed-year rows, decoded, with both ids; rows lacking an id are dropped.

    Labels that cannot be decoded stop the job here, also those of rows that have no id.
    Columns: ``extra``, region name, basin name, ``region_id``, ``metric_id``, ``base_class``,
    ``use_suffix``, ``landclass``, ``year``, ``value`` (null for NaN) and ``rows`` (1).
    """
    check_labels(alloc, years, grammar)
    return decoded_rows(alloc, regions, basins, years, grammar, fields, extra)


def matrix_keys(fields: LookupFields = DEFAULT_FIELDS, by_scenario: bool = False) -> list[str]:
    """Row keys of the matrix, in output order."""
    keys = [fields.region_name, fields.basin_name, S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    return ([S.ALLOC_SCENARIO] if by_scenario else []) + keys


def sum_area(rows: DataFrame, keys: Sequence[str], value: str = S.ALLOC_VALUE, name: str = "area") -> DataFrame:
    """Sum ``value`` by ``keys``, ignoring null and NaN, 0.0 for groups with no value."""
    return rows.groupBy(*[quote(k) for k in keys]).agg(area_sum(F.col(value)).alias(name))


def pivot_years(rows: DataFrame, keys: Sequence[str], years: Iterable[int], value: str = S.ALLOC_VALUE,
                prefix: str = S.YEAR_PREFIX, extra_aggs: Sequence = ()) -> DataFrame:
    """One row per key with a column per year (ascending) summing ``value``, 0.0 for gaps.

    Written as one conditional sum per year rather than ``pivot`` so the whole
    reshaping is a single hash aggregate with one shuffle. Without years only the keys are left.
    """
    cols = [
        conditional_area_sum(F.col(S.ALLOC_YEAR) == y, F.col(value)).alias(S.year_column(y, prefix))
        for y in sorted(years)
    ]
    if not cols and not extra_aggs:
        return rows.select(*[quote(k) for k in keys]).distinct()
    return rows.groupBy(*[quote(k) for k in keys]).agg(*cols, *extra_aggs)


def allocation_long(alloc: DataFrame, regions: DataFrame, basins: DataFrame, years: Iterable[int] = S.DEFAULT_YEARS,
                    by_scenario: bool = False, grammar: LabelGrammar = DEFAULT_GRAMMAR,
                    fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """Summed area per matrix key and year, in long form (one row per combination present)."""
    extra = [S.ALLOC_SCENARIO] if by_scenario else []
    rows = surviving_rows(alloc, regions, basins, years, grammar, fields, extra=extra)
    return sum_area(rows, matrix_keys(fields, by_scenario) + [S.ALLOC_YEAR])


def allocation_matrix(
    alloc: DataFrame,
    regions: DataFrame,
    basins: DataFrame,
    years: Iterable[int] = S.DEFAULT_YEARS,
    drop_absent_years: bool = True,
    by_scenario: bool = False,
    order: bool = False,
    grammar: LabelGrammar = DEFAULT_GRAMMAR,
    fields: LookupFields = DEFAULT_FIELDS,
    prefix: str = S.YEAR_PREFIX,
    write_result: bool = True,
) -> DataFrame:
    """The wide allocation matrix: one row per (region, basin, class), one column per year.

    Scenarios, units and management levels are summed together unless ``by_scenario``
    keeps the scenario as the first key. With ``drop_absent_years`` (the default) a year
    gets a column only when some surviving row has it; an export without any such row gives
    the key columns alone. Without it every listed year gets a column.

    To learn which years have rows, the matrix is either built for every listed year with
    per-year row counts and written once (``write_result``), or the check of the labels finds
    them and the matrix stays a lazy plan that a following step (such as the split) consumes
    without any file in between. ``order`` sorts rows by the keys.
    """
    listed = ys = check_years(years)
    extra = [S.ALLOC_SCENARIO] if by_scenario else []
    keys = matrix_keys(fields, by_scenario)
    if drop_absent_years and not write_result:
        ys = present_years(alloc, regions, basins, listed, grammar, fields)
        # Where no year has rows, the listed ones give the empty matrix.
        rows = decoded_rows(alloc, regions, basins, ys or listed, grammar, fields, extra)
    else:
        rows = surviving_rows(alloc, regions, basins, ys, grammar, fields, extra)
    if drop_absent_years and write_result:
        matrix = written_matrix(rows, keys, ys, prefix)
    else:
        matrix = pivot_years(rows, keys, ys, prefix=prefix)
    return matrix.orderBy(*[quote(k) for k in keys]) if order else matrix


def written_matrix(rows: DataFrame, keys: Sequence[str], years: Sequence[int], prefix: str = S.YEAR_PREFIX) -> DataFrame:
    """:func:`pivot_years` written once, with columns only for the years that have rows."""
    counts = [F.count(F.when(F.col(S.ALLOC_YEAR) == y, 1)).alias(f"_n{y}") for y in years]
    seen = [F.max(f"_n{y}").alias(f"_n{y}") for y in years]
    full, stats = materialize_observed(pivot_years(rows, keys, years, prefix=prefix, extra_aggs=counts), "matrix", *seen)
    present = [y for y in years if stats[f"_n{y}"]]
    return full.select(*[quote(k) for k in keys], *[S.year_column(y, prefix) for y in present])
