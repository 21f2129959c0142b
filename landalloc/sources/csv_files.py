"""CSV output for the downstream land model, and reading such files back.

Spark's CSV writer trims spaces and escapes quotes with a backslash by default; the
options below keep text exactly and double embedded quotes instead, so a standard CSV
reader gets back the same characters. Numbers are written in Java's shortest
round-trip form and parse back to the same doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landalloc.sources.tables import load, quote, require_columns, shared_options

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

#: Rows of one part file at most, so that readers which take a file per task share large outputs.
ROWS_PER_FILE = 500_000
#: Folder column of partitioned output.
PART = "part"
#: Working column that numbers sorted rows.
NUMBER = "__landalloc_number"

GLOB_CHARACTERS = set("*?[]{}")


def check_output_path(path: str | None) -> str:
    """Validate an output path before any work is started."""
    if path is None or not isinstance(path, str) or not path.strip():
        raise ValueError("an output path is required to write CSV")
    if GLOB_CHARACTERS & set(path):
        raise ValueError(f"output path may not contain glob characters: {path!r}")
    return path


def in_order(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """``df`` in one partition, in order.

    Many tasks compare and sort the rows; as each then has a number that grows from task to task, the
    last one orders whole numbers, whatever the columns of ``order_by`` are.
    """
    numbered = df.orderBy(*[F.col(quote(c)) for c in order_by]).withColumn(NUMBER, F.monotonically_increasing_id())
    return numbered.repartition(1).sortWithinPartitions(NUMBER).drop(NUMBER)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    order_by: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as CSV with a header to the folder ``path``, replacing what was there.

    By default every task writes its own part files, of :data:`ROWS_PER_FILE` rows at most. ``single_file`` gives a folder with
    exactly one part file: the rows are computed and, when ``order_by`` is given, sorted in
    parallel; the one task that writes them only puts them in line by their number.
    ``partition_by`` writes one sub-folder ``part=...`` for each combination of values, e.g. one
    matrix per scenario. The folder's name is a digest of the values, which may be of any length
    and hold any characters; the columns themselves stay in the files. Rows are range-partitioned
    so that files per folder stay few and hot values are split.
    """
    check_output_path(path)
    out = df
    if single_file:
        out = in_order(out, order_by) if order_by else out.repartition(1)
    elif partition_by:
        # Range-partition on the partition columns and then every other column: each
        # task covers a contiguous slice of values, so a value's rows land in few files,
        # and a value holding a large share of the rows is still split across tasks.
        values = F.to_json(F.struct(*[F.col(quote(c)) for c in partition_by]), {"ignoreNullFields": "false"})
        spread = [PART] + list(partition_by) + [c for c in out.columns if c not in partition_by]
        out = out.withColumn(PART, F.substring(F.sha2(values, 256), 1, 24))
        out = out.repartitionByRange(*[F.col(quote(c)) for c in spread])
    if order_by and not single_file:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(PART)
    writer.csv(path)
    return path


def read_csv_back(
    spark: SparkSession,
    path: str,
    declared: Mapping[str, T.DataType],
    what: str = "CSV output",
) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`, by header name, in the order and types of ``declared``.

    Only an empty field is null: NaN, and texts that look like missing values, come back as they were.
    """
    options = {"multiLine": "true"}
    require_columns(load(spark, path, "csv", options), declared, what)
    raw = load(spark, path, "csv", shared_options(spark, path, options))
    return raw.select(*[F.col(quote(name)).cast(dtype).alias(name) for name, dtype in declared.items()])
