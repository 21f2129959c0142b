"""A keyed table kept current by a streaming aggregation.

Each micro-batch of an update-mode aggregation carries the new totals of the keys it
touched. ``foreachBatch`` writes them to ``<table>/batch_id=<n>``; readers see a batch once
it is complete, and a replay leaves it alone, so it is applied exactly once. A table belongs to one
checkpoint. Reading it keeps, per key, the row from the highest batch: the current total.
The log grows with batches x touched keys, never with the input rows; :func:`compact`
folds committed batches into a snapshot so reads stay bounded by keys plus recent
batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landalloc.sources.tables import quote

BATCH_ID = "batch_id"


def published(spark: SparkSession, root: str, label: str) -> dict[int, str]:
    """The finished folders ``<label>=<number>`` below ``root``, by number; those still being written are left out."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [f.getPath() for f in fs.listStatus(path) if f.isDirectory() and f.getPath().getName().startswith(f"{label}=")]
    return {int(f.getName().split("=", 1)[1]): f.toString() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))}


def upsert_writer(table_path: str):
    """A ``foreachBatch`` function that writes each batch's updated rows under its batch id.

    A replayed batch has the same rows, so one that is already published stays as it is. The
    function tells whether it wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> bool:
        if batch_id in published(batch.sparkSession, table_path, BATCH_ID):
            return False
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_ID}={batch_id}")
        return True

    return write


def _base_root(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.base"


def _rows_since_base(spark: SparkSession, table_path: str, schema, through: int | None = None) -> DataFrame | None:
    """Log rows newer than the newest snapshot (up to ``through`` when given), plus that snapshot."""
    base = max(published(spark, _base_root(table_path), "through"), default=None)
    batches = {n: path for n, path in published(spark, table_path, BATCH_ID).items()
               if (base is None or n > base) and (through is None or n <= through)}
    parts = []
    if batches:
        with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType())])
        parts.append(spark.read.schema(with_batch).option("basePath", table_path).parquet(*batches.values()))
    if base is not None:
        snapshot = spark.read.schema(schema).parquet(f"{_base_root(table_path)}/through={base}")
        parts.append(snapshot.withColumn(BATCH_ID, F.lit(base).cast("long")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _latest_per_key(rows: DataFrame, keys: Sequence[str], schema) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*[quote(k) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(quote(v)) for v in values]), F.col(BATCH_ID)).alias("_latest")
    )
    return latest.select(*[quote(k) for k in keys], *[F.col("_latest." + quote(v)).alias(v) for v in values])


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str], schema) -> DataFrame:
    """The latest row of every key in an upsert table (empty when nothing was written yet).

    Reads the newest compacted snapshot, if any, and only the batches after it.
    """
    rows = _rows_since_base(spark, table_path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _latest_per_key(rows, keys, schema)


def read_added(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All rows of a table whose batches add to each other instead of replacing earlier rows (empty when nothing was written yet)."""
    batches = published(spark, table_path, BATCH_ID).values()
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


def compact(spark: SparkSession, table_path: str, keys: Sequence[str], schema, through_batch: int) -> str:
    """Fold every batch up to ``through_batch`` into a snapshot written beside the table.

    ``through_batch`` must be a committed batch (for example ``query.lastProgress["batchId"]``
    after the query stopped): committed batches are never rewritten. Later reads start
    from the snapshot, so their cost is bounded by the number of keys plus the batches
    since; the batch folders themselves are left in place.
    """
    rows = _rows_since_base(spark, table_path, schema, through=through_batch)
    path = f"{_base_root(table_path)}/through={int(through_batch)}"
    current = _latest_per_key(rows, keys, schema) if rows is not None else spark.createDataFrame([], schema)
    current.write.mode("overwrite").parquet(path)
    return path
