"""Readers for the five inputs of the land-allocation jobs.

Every reader binds columns **by name** and casts them to declared types, whatever the
storage format. Required columns are checked against the file schema on the driver
before any job starts. Parquet and catalog tables carry their own types; CSV files are
read as text and converted here, so that header order does not matter, the usual
missing-value tokens become null only in numeric columns, and ids written as ``1.0``
still load as integers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landalloc import settings as S

# Text that pandas-style CSV readers take as a missing number.
MISSING_NUMBER_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CSV_NULL_MARKER = "\ue000"

#: CSV files above this many bytes are looked through for records of several lines before one task reads a whole file.
LARGE_FILE = 128 << 20

ALLOCATION_COLUMNS: dict[str, T.DataType] = {
    S.ALLOC_UNITS: T.StringType(),
    S.ALLOC_SCENARIO: T.StringType(),
    S.ALLOC_REGION: T.StringType(),
    S.ALLOC_LABEL: T.StringType(),
    S.ALLOC_YEAR: T.IntegerType(),
    S.ALLOC_VALUE: T.DoubleType(),
}
# Units and scenario are optional: the matrix sums over them.
ALLOCATION_REQUIRED = (S.ALLOC_REGION, S.ALLOC_LABEL, S.ALLOC_YEAR, S.ALLOC_VALUE)

OBSERVED_KEY_COLUMNS: dict[str, T.DataType] = {
    "cell_id": T.LongType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    S.REGION_ID: T.LongType(),
    S.BASIN_ID_FIELD: T.LongType(),
    S.AEZ_ID: T.LongType(),
}

PROJECTED_KEY_COLUMNS: dict[str, T.DataType] = {
    S.REGION_NAME: T.StringType(),
    S.BASIN_NAME: T.StringType(),
    S.REGION_ID: T.LongType(),
    S.METRIC_ID: T.LongType(),
    S.LANDCLASS: T.StringType(),
}


def allocation_schema() -> T.StructType:
    """Declared schema of the long allocation export (also used by stream readers)."""
    return T.StructType([T.StructField(n, t, True) for n, t in ALLOCATION_COLUMNS.items()])


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at or below ``path``, which may be a pattern."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    most = 0
    for found in fs.globStatus(pattern) or []:
        files = fs.listFiles(found.getPath(), True)
        while files.hasNext():
            most = max(most, files.next().getLen())
    return most


def lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether each line of the CSV files is a whole record, so that tasks can share a file.

    True only if all quotes are closed in the line that opens them and lines end in a plain line feed.
    """
    line = F.replace(F.col("value"), F.lit('""'), F.lit(""))  # quotes within a field, and empty fields
    whole = line.rlike(r'''^(?:"[^"]*+"|[^",]*+)(?:,(?:"[^"]*+"|[^",]*+))*+\z''') & F.col("value").rlike(r"[^\x00-\x20]") & ~F.contains("value", F.lit("\r"))
    return spark.read.text(path, lineSep="\n").where(~whole).isEmpty()


def shared_options(spark: SparkSession, path: str, options: Mapping[str, str]) -> dict[str, str]:
    """Reader ``options`` for CSV files, without ``multiLine`` where files are large and no field has a line break.

    That takes a look at all lines, so check columns first. Files read with further options are left alone.
    """
    if dict(options) == {"multiLine": "true"} and largest_file(spark, path) > LARGE_FILE and lines_are_records(spark, path):
        return {}
    return dict(options)


def load(spark: SparkSession, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Open ``path`` in ``fmt`` (``parquet``, ``csv``, ``orc``, ``json`` or ``table``) without typing it.

    CSV is read with a header and every column as text; :func:`bind` types it. Large files are
    read by several tasks; where fields may hold line breaks, ask for ``multiLine``. Then a file is read by
    one task (see :func:`shared_options`). Without it, a record that is cut at a line break stops the job.
    """
    if fmt == "table":
        return spark.table(path)
    reader = spark.read
    if fmt == "csv":
        # An unquoted empty field reads as null and a quoted one ("") as an empty string:
        # the parser's null marker is a character that never appears in the data.
        reader = reader.options(header="true", inferSchema="false", escape='"', nullValue=CSV_NULL_MARKER,
                                mode="FAILFAST", columnPruning="false")
    return reader.options(**dict(options or {})).format(fmt).load(path)


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks (exact names)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _missing_token(c: Column) -> Column:
    return F.trim(c).isin(*MISSING_NUMBER_TOKENS)


def text_to_long(c: Column, name: str) -> Column:
    """Parse an integer id written as text, accepting ``7`` and ``7.0`` but not ``7.5``."""
    d = F.trim(c).cast("decimal(38,6)")
    bad = F.raise_error(F.concat(F.lit(f"non-integral id in column {name}: "), c))
    return F.when(_missing_token(c), F.lit(None).cast("bigint")).when(d != F.floor(d), bad).otherwise(d.cast("bigint"))


def text_to_number(c: Column, dtype: T.DataType) -> Column:
    """Parse a number written as text; missing-value tokens become null."""
    return F.when(_missing_token(c), F.lit(None).cast(dtype)).otherwise(F.trim(c).cast(dtype))


def typed(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """Column ``name`` of ``df`` cast to ``dtype``, parsing text where the source is text."""
    c = F.col(quote(name))
    if _is_text(df, name) and not isinstance(dtype, T.StringType):
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            c = text_to_long(c, name).cast(dtype)
        else:
            c = text_to_number(c, dtype)
    elif df.schema[name].dataType != dtype:
        c = c.cast(dtype)
    return c.alias(name)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and other characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def bind(
    df: DataFrame,
    declared: Mapping[str, T.DataType],
    required: Iterable[str],
    what: str,
    keep_others: bool = False,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the declared columns by name, cast to their types.

    ``rename`` maps source names to the declared names. Absent optional columns are
    added as typed nulls. With ``keep_others`` the remaining columns follow, unchanged,
    in their input order.
    """
    if rename:
        for src, dst in rename.items():
            if src in df.columns:
                df = df.withColumnRenamed(src, dst)
    require_columns(df, required, what)
    if keep_others:
        cols = [typed(df, c, declared[c]) if c in declared else F.col(quote(c)) for c in df.columns]
        return df.select(*cols)
    cols = [
        typed(df, name, dtype) if name in df.columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in declared.items()
    ]
    return df.select(*cols)


def read_allocation(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """The long allocation export: units, scenario, region, label, year and value."""
    return bind(load(spark, path, fmt, options), ALLOCATION_COLUMNS, ALLOCATION_REQUIRED, "allocation export", rename=rename)


def read_lookup(
    spark: SparkSession,
    path: str,
    name_field: str,
    id_field: str,
    order_field: str | None = S.LINE_NO,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A name-to-id lookup with its line order, as ``(name, id, line_no)``.

    The order column decides which line wins when a name repeats. When the file has
    none (``order_field=None``), ``line_no`` is a sortable position in file order.
    """
    raw = load(spark, path, fmt, {"multiLine": "true"} | dict(options or {}))
    declared = {name_field: T.StringType(), id_field: T.LongType()}
    if order_field is not None:
        declared[order_field] = T.LongType()
        return bind(raw, declared, list(declared), f"lookup {path}").withColumnRenamed(order_field, S.LINE_NO)
    # File order without funnelling through one task: (file, start of the split, running
    # id within the split) sorts like the lines of the files.
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                        F.monotonically_increasing_id().alias("row"))
    typed_df = bind(raw.withColumn(S.LINE_NO, position), declared, list(declared), f"lookup {path}", keep_others=True)
    return typed_df.select(*[quote(c) for c in declared], S.LINE_NO)


def read_region_lookup(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Region names and ids: ``gcam_region_name``, ``gcam_region_id``, ``line_no``."""
    return read_lookup(spark, path, kw.pop("name_field", S.REGION_NAME), kw.pop("id_field", S.REGION_ID_FIELD), fmt=fmt, **kw)


def read_basin_lookup(spark: SparkSession, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Basin abbreviations and ids: ``glu_name``, ``basin_id``, ``line_no``."""
    return read_lookup(spark, path, kw.pop("name_field", S.BASIN_NAME), kw.pop("id_field", S.BASIN_ID_FIELD), fmt=fmt, **kw)


def read_observed(
    spark: SparkSession,
    path: str,
    classes: Iterable[str] | None = None,
    metric: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Observed land cover, pruned to ``region_id``, the ``metric`` id and the chosen class columns.

    With ``metric`` and ``classes`` left out, every key column present and all ten
    cover classes are read.
    """
    raw = load(spark, path, fmt, options)
    classes = list(S.OBSERVED_CLASSES if classes is None else classes)
    if metric is None:
        keys = {k: t for k, t in OBSERVED_KEY_COLUMNS.items() if k in raw.columns}
        required = [S.REGION_ID]
    else:
        keys = {S.REGION_ID: T.LongType(), metric: T.LongType()}
        required = list(keys)
    declared = {**keys, **{c: T.DoubleType() for c in classes}}
    return bind(raw, declared, required + classes, f"observed cover {path}")


def projected_year_columns(columns: Iterable[str], prefix: str = S.YEAR_PREFIX) -> list[str]:
    """The year columns of a projected matrix (``y2010`` … for the default prefix)."""
    pattern = re.compile("^" + re.escape(prefix) + r"\d{4}$")
    return [c for c in columns if pattern.match(c)]


def read_projected(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    year_prefix: str = S.YEAR_PREFIX,
) -> DataFrame:
    """A projected wide matrix with all its columns, in file order.

    The five key columns are typed, every year column becomes a double, and any other
    column (such as ``scenario``) is carried through unchanged.
    """
    raw = load(spark, path, fmt, options)
    declared = dict(PROJECTED_KEY_COLUMNS)
    for c in projected_year_columns(raw.columns, year_prefix):
        declared[c] = T.DoubleType()
    required = [S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    return bind(raw, declared, required, f"projected matrix {path}", keep_others=True)


def read_projected_in_file_order(spark: SparkSession, path: str, order_col: str) -> DataFrame:
    """Parquet projected matrix plus ``order_col``, a sortable position in storage order.

    The position is (file path, row index within the file), taken from Parquet's
    hidden ``_metadata`` column, so it does not depend on how the scan is split.
    """
    raw = spark.read.parquet(path)
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    declared = dict(PROJECTED_KEY_COLUMNS)
    for c in projected_year_columns(raw.columns):
        declared[c] = T.DoubleType()
    required = [S.REGION_ID, S.METRIC_ID, S.LANDCLASS]
    return bind(raw.withColumn(order_col, position), declared, required, f"projected matrix {path}", keep_others=True)
