"""Structured Streaming versions of the matrix, the shares and the split.

Inputs arrive as appended files; progress lives in a checkpoint folder, so a stopped
query restarts where it left off without losing or repeating input. Aggregations
keep no watermark on purpose: a row that arrives late still counts, and the state is
bounded by the number of keys (region x label x year, or subregions), not by the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landalloc import settings as S
from landalloc.functions.labels import decode
from landalloc.functions.measures import add_all, area_sum, nan_to_null, share
from landalloc.operators.allocation import (
    DEFAULT_FIELDS,
    ROW_COUNT,
    LookupFields,
    check_years,
    decoded_labels,
    decoded_rows,
    label_groups,
    label_or_error,
    matrix_keys,
    pivot_years,
    raise_for_bad_labels,
    written_matrix,
)
from landalloc.operators.shares import check_classes
from landalloc.operators.split import apply_shares, check_split_inputs, prepare_shares
from landalloc.sources.tables import allocation_schema, quote
from landalloc.streaming.upserts import BATCH_ID, compact, read_added, read_current, upsert_writer

#: Partition column that numbers deliveries.
DELIVERY = "delivery"


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def allocation_groups_stream(spark: SparkSession, input_path: str, years: Iterable[int] = S.DEFAULT_YEARS,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming label groups (region, label, year -> value sum, row count) over appended export files."""
    ys = check_years(years)
    reader = spark.readStream.schema(allocation_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return label_groups(reader.parquet(input_path), ys)


def group_schema() -> T.StructType:
    """Columns of the streamed label-group table."""
    return T.StructType([
        T.StructField(S.ALLOC_REGION, T.StringType()), T.StructField(S.ALLOC_LABEL, T.StringType()),
        T.StructField(S.ALLOC_YEAR, T.IntegerType()), T.StructField(S.ALLOC_VALUE, T.DoubleType()),
        T.StructField(ROW_COUNT, T.LongType()),
    ])


def checked_upsert_writer(table_path: str):
    """Upsert each batch of updated label groups, then stop the stream on an undecodable label.

    The write counts such labels; a batch that had been written before a stop is read for them. Groups
    without a year have no label to check.
    """
    write = upsert_writer(table_path)
    bad = F.count_if(F.col(S.ALLOC_YEAR).isNotNull() & ~decode(F.col(S.ALLOC_LABEL)).decodable).alias("bad")

    def write_and_check(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        wrote = write(batch.observe(seen, bad), batch_id)
        written = batch.sparkSession.read.parquet(f"{table_path}/{BATCH_ID}={batch_id}")
        if (seen.get if wrote else written.agg(bad).first().asDict())["bad"]:
            raise_for_bad_labels(decoded_labels(written.where(F.col(S.ALLOC_YEAR).isNotNull())))

    return write_and_check


def start_allocation_matrix_stream(spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str,
                                   years: Iterable[int] = S.DEFAULT_YEARS, available_now: bool = True,
                                   processing_time: str | None = None,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the label groups of the exports in ``table_path`` current as files arrive.

    The stream's state is one running sum per (region, label, year), so it stays small
    however many rows arrive; decoding and id lookups happen when the matrix is read
    (:func:`current_allocation_matrix`). Each batch's labels are checked after it is
    written, so an undecodable label in a listed year stops the stream. With
    ``available_now`` the query processes what is there and stops; otherwise it keeps
    running on a processing-time trigger. Either way it resumes from ``checkpoint_path``.
    """
    groups = allocation_groups_stream(spark, input_path, years, max_files_per_trigger)
    writer = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(checked_upsert_writer(table_path)))
    return _start(writer, available_now, processing_time)


def current_allocation_matrix(spark: SparkSession, table_path: str, regions: DataFrame, basins: DataFrame,
                              years: Iterable[int] = S.DEFAULT_YEARS, drop_absent_years: bool = True,
                              fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """The matrix as of the latest processed batch, built from the streamed label groups.

    A label that cannot be decoded fails the matrix as it fails the stream.
    """
    ys = check_years(years)
    groups = read_current(spark, table_path, [S.ALLOC_REGION, S.ALLOC_LABEL, S.ALLOC_YEAR], group_schema())
    rows = decoded_rows(groups.withColumn(S.ALLOC_LABEL, label_or_error(F.col(S.ALLOC_LABEL))), regions, basins, ys, fields=fields)
    build = written_matrix if drop_absent_years else pivot_years
    return build(rows, matrix_keys(fields), ys)


def compact_allocation_groups(spark: SparkSession, table_path: str, through_batch: int) -> str:
    """Fold the streamed label groups up to a committed batch into a snapshot (see ``upserts.compact``)."""
    return compact(spark, table_path, [S.ALLOC_REGION, S.ALLOC_LABEL, S.ALLOC_YEAR], group_schema(), through_batch)


def _year_fields(years: Sequence[int]) -> list[tuple[str, str, int]]:
    """Columns of the table of deliveries for each year: its sum, its number of rows, and the year."""
    return [(S.year_column(y), f"{ROW_COUNT}_{y}", y) for y in years]


def delivered_schema(years: Iterable[int] = S.DEFAULT_YEARS) -> T.StructType:
    """Columns of the streamed table of deliveries."""
    return T.StructType([
        T.StructField(DELIVERY, T.IntegerType()), *[T.StructField(c, T.StringType()) for c in (S.ALLOC_SCENARIO, S.ALLOC_REGION, S.ALLOC_LABEL)],
        *[f for area, count, _ in _year_fields(check_years(years)) for f in (T.StructField(area, T.DoubleType()), T.StructField(count, T.LongType()))],
    ])


def start_corrected_matrix_stream(spark: SparkSession, input_path: str, table_path: str, checkpoint_path: str,
                                  years: Iterable[int] = S.DEFAULT_YEARS, available_now: bool = True,
                                  processing_time: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep sums current of exports of which later deliveries replace earlier ones.

    ``input_path`` is a folder with a folder ``delivery=N`` for each delivery, which holds its files. What the highest one says about a run's region
    replaces all that others say (:func:`current_corrected_matrix`), so files may arrive in any order. Each batch adds
    its own sums to the table: a row for each delivery, run, region and label with a sum for each listed year, and a row without
    label for each run's region that it mentions in other years. The stream keeps no state but its progress, so
    a batch costs what its own files cost, however many runs came before. A label in a listed year that
    cannot be decoded stops the stream, whatever its delivery.
    """
    ys = check_years(years)
    listed = F.col(S.ALLOC_YEAR).isin(ys)
    reader = spark.readStream.schema(T.StructType([*allocation_schema().fields, T.StructField(DELIVERY, T.IntegerType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(input_path).select(
        DELIVERY, S.ALLOC_SCENARIO, S.ALLOC_REGION, F.when(listed, label_or_error(F.col(S.ALLOC_LABEL))).alias(S.ALLOC_LABEL),
        S.ALLOC_YEAR, S.ALLOC_VALUE)
    counts = [F.count_if(F.col(S.ALLOC_YEAR) == y).alias(count) for _, count, y in _year_fields(ys)]
    write = upsert_writer(table_path)

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        write(pivot_years(batch, [DELIVERY, S.ALLOC_SCENARIO, S.ALLOC_REGION, S.ALLOC_LABEL], ys, extra_aggs=counts), batch_id)

    return _start(rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_sums), available_now, processing_time)


def current_corrected_matrix(spark: SparkSession, table_path: str, regions: DataFrame, basins: DataFrame,
                             years: Iterable[int] = S.DEFAULT_YEARS, drop_absent_years: bool = True,
                             fields: LookupFields = DEFAULT_FIELDS) -> DataFrame:
    """The matrix of all rows that no later delivery has replaced, as of the latest processed batch."""
    ys = check_years(years)
    sums = read_added(spark, table_path, delivered_schema(ys))
    latest = sums.groupBy(F.col(S.ALLOC_SCENARIO).alias("_run"), F.col(S.ALLOC_REGION).alias("_region")).agg(F.max(DELIVERY).alias("_latest"))
    valid = sums.join(latest, F.col(S.ALLOC_SCENARIO).eqNullSafe(F.col("_run")) & F.col(S.ALLOC_REGION).eqNullSafe(F.col("_region"))
                      & (F.col(DELIVERY) == F.col("_latest")))
    by_year = F.array(*[F.struct(F.lit(y).alias(S.ALLOC_YEAR), F.col(area).alias(S.ALLOC_VALUE), F.col(count).alias(ROW_COUNT))
                        for area, count, y in _year_fields(ys)])
    groups = valid.select(S.ALLOC_REGION, S.ALLOC_LABEL, F.inline(by_year)).where(F.col(ROW_COUNT) > 0)
    rows = decoded_rows(groups, regions, basins, ys, fields=fields)
    build = written_matrix if drop_absent_years else pivot_years
    return build(rows, matrix_keys(fields), ys)


def shares_stream(spark: SparkSession, input_path: str, schema: T.StructType, classes: Sequence[str],
                  metric: str = S.BASIN_ID_FIELD, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming class shares per (region, metric) over observed-cover files appended to ``input_path``."""
    cs = check_classes(classes)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cells = reader.parquet(input_path).select(S.REGION_ID, quote(metric), *[quote(c) for c in cs])
    sums = (cells.where(F.col(S.REGION_ID).isNotNull() & F.col(quote(metric)).isNotNull())
            .groupBy(S.REGION_ID, quote(metric))
            .agg(*[area_sum(F.col(quote(c))).alias("_sum_" + c) for c in cs]))
    total = add_all([F.col(quote("_sum_" + c)) for c in cs])
    return sums.select(S.REGION_ID, quote(metric), *[share(F.col(quote("_sum_" + c)), total).alias("frac_" + c) for c in cs])


def start_shares_stream(spark: SparkSession, input_path: str, schema: T.StructType, classes: Sequence[str],
                        table_path: str, checkpoint_path: str, metric: str = S.BASIN_ID_FIELD,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the shares per subregion in ``table_path`` current as cover tiles arrive."""
    shares = shares_stream(spark, input_path, schema, classes, metric, max_files_per_trigger)
    writer = (shares.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(upsert_writer(table_path)))
    return _start(writer, available_now, processing_time)


def current_shares(spark: SparkSession, table_path: str, classes: Sequence[str], metric: str = S.BASIN_ID_FIELD) -> DataFrame:
    """Shares per subregion as of the latest processed batch."""
    schema = T.StructType([T.StructField(S.REGION_ID, T.LongType()), T.StructField(metric, T.LongType())]
                          + [T.StructField("frac_" + c, T.DoubleType()) for c in classes])
    return read_current(spark, table_path, [S.REGION_ID, metric], schema)


def compact_shares(spark: SparkSession, table_path: str, classes: Sequence[str], through_batch: int,
                   metric: str = S.BASIN_ID_FIELD) -> str:
    """Fold the streamed shares up to a committed batch into a snapshot (see ``upserts.compact``)."""
    schema = T.StructType([T.StructField(S.REGION_ID, T.LongType()), T.StructField(metric, T.LongType())]
                          + [T.StructField("frac_" + c, T.DoubleType()) for c in classes])
    return compact(spark, table_path, [S.REGION_ID, metric], schema, through_batch)


def start_split_stream(spark: SparkSession, input_path: str, schema: T.StructType, observed: DataFrame,
                       target: str, classes: Sequence[str], output_path: str, checkpoint_path: str,
                       years: Iterable[int] = S.DEFAULT_YEARS, metric: str = S.BASIN_ID_FIELD,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start splitting ``target`` rows of projected matrices appended to ``input_path``.

    The shares come from the complete, static ``observed`` cover: they are computed and
    written once before the stream starts, then joined to every micro-batch. Output is
    append-only Parquet in ``output_path``; the file sink's log makes each input row's
    output appear exactly once, also across restarts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(input_path)
    cs, year_cols = check_split_inputs(stream, classes, years)
    shares = prepare_shares(observed, cs, metric)
    out = apply_shares(stream, shares, target, cs, year_cols, metric)
    writer = (out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_path)
              .option("path", output_path))
    return _start(writer, available_now, processing_time)
