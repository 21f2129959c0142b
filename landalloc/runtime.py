"""Session-level helpers: the shared work folder and written intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders this process wrote below the shared folder, so that they (and only they) can
# be removed once the results that read them have been used.
_WRITTEN: list[str] = []
# Catalog entries of those that are tables.
_TABLES: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, since a machine-local folder would lose data
    when an executor goes away.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="landalloc-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path below the shared folder; ``unique`` adds a fresh suffix per call."""
    suffix = f"-{uuid.uuid4().hex}" if unique else ""
    return f"{shared_dir(spark)}/landalloc/{name}{suffix}"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh :func:`work_path` that :func:`remove_written` deletes with the other intermediates."""
    path = work_path(spark, name)
    _WRITTEN.append(path)
    return path


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used where a result is needed by more than one job (for example to learn which
    years are present before pivoting): the upstream scan runs once, and the read-back
    frame has no lineage to recompute if an executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    _WRITTEN.append(path)
    return df.sparkSession.read.parquet(path)


def materialize_next(df: DataFrame, name: str, previous: str | None = None) -> tuple[DataFrame, str]:
    """:func:`materialize` for jobs that go on from step to step; also returns the folder written.

    ``previous`` is the folder of the step before, as returned by this function. It is deleted once
    the new one is complete.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    if previous is not None:
        _WRITTEN.remove(previous)  # an error for any folder that was not written here
        _delete(df.sparkSession, previous)
    _WRITTEN.append(path)
    return df.sparkSession.read.parquet(path), path


def _delete(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize_observed(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics`` gathered by the same write.

    The metrics (named aggregate columns) are computed by the write job itself through
    Spark's ``Observation``, so no extra pass over the data is needed.
    """
    observation = Observation(f"{name}-{uuid.uuid4().hex}")
    path = work_path(df.sparkSession, name)
    df.observe(observation, *metrics).write.mode("overwrite").parquet(path)
    _WRITTEN.append(path)
    return df.sparkSession.read.parquet(path), observation.get


def written_tables() -> list[str]:
    """Folders written by this process's jobs below the shared folder, oldest first."""
    return list(_WRITTEN)


def remove_written(spark: SparkSession) -> int:
    """Delete the intermediate folders this process wrote; return how many were removed.

    Call it after the results that read them have been collected or written: frames
    returned earlier read these folders lazily. Nothing else is touched.
    """
    while _TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {_TABLES.pop()}")
    removed = 0
    while _WRITTEN:
        removed += _delete(spark, _WRITTEN.pop())
    return removed


def materialize_bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """:func:`materialize` as a table bucketed by ``key``, so that later joins on it do not move its rows.

    The table has as many buckets as shuffles have partitions; meant for tables of few, large rows.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table)
    _WRITTEN.append(path)
    _TABLES.append(table)
    return spark.table(table)
