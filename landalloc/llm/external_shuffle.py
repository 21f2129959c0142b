"""Shuffle a table that fits in no single memory, in two passes, and deal it out to shards of equal row counts.

The first pass scatters the rows uniformly into buckets of bounded size and writes them; the
second takes each bucket alone and puts it in random order (Fisher-Yates, by Spark's own
``shuffle``). Buckets one after another are then a random order of all rows, from which row
``p`` goes to shard ``p mod n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landalloc.runtime import materialize, work_path

BUCKET_BYTES = 16 << 20
#: What a row takes in memory besides its payload.
ROW_BYTES = 256


def external_shuffle(df: DataFrame, shards: int, row_bytes: str = "size", seed: int = 17,
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), in random order.

    Shards' row counts are at most one apart, whatever the rows: null keys, repeated rows and
    very large rows are dealt like any others. ``row_bytes`` names a column with a row's size,
    by which the number of buckets is chosen. Columns named ``shard`` or ``slot`` are replaced.
    """
    payload = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.select(*[F.col(f"`{c}`") for c in payload])
    total = rows.agg(F.sum(F.coalesce(F.col(f"`{row_bytes}`"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    # Row numbers scatter repeated rows and repeated keys as well as any others. Once written, the buckets no longer depend on them.
    number = F.monotonically_increasing_id()
    scattered = rows.select(number.alias("number"), F.struct(*[F.col(f"`{c}`") for c in payload]).alias("row")).select(
        F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(buckets)).alias("bucket"), F.struct("number", "row").alias("row"))
    written = materialize(scattered, "scattered", "zstd")
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))  # a row for every 16 MB of input
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # The rows meet in any order, so they are put in that of their numbers first; a rerun then gives the same shuffle.
    in_line = F.array_sort(F.collect_list("row"), lambda a, b: F.signum(a["number"] - b["number"]).cast("int"))
    shuffled = written.groupBy("bucket").agg(F.shuffle(in_line, F.lit(seed)).alias("rows"))
    placed = shuffled.join(offsets, "bucket").select("before", F.posexplode("rows").alias("i", "row")).select("before", "i", "row.row")
    position = F.col("before") + F.col("i")
    return placed.select(
        "row.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"), F.floor(position / shards).alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str | None = None) -> str:
    """Write each shard as a folder ``shard=N`` with its rows in slot order within each file; return the path.

    The task that shuffles a bucket also writes its rows, so they move once.
    """
    path = path or work_path(shuffled.sparkSession, "shards")
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return path
