"""Token ids of a corpus in compact files: Huffman-coded by the counts of all ids, readable from any block.

Documents lie in the order of their key, so the files are one long sequence of ids in which each document
has a start. The folder holds

* ``code``: ``id`` and ``length`` for each id that occurs, from which the canonical code follows,
* ``segments``: runs of whole documents of about a million ids, each with its coded bits, the bit at which
  every block of 1,024 ids begins, and its documents' keys and sizes,
* ``parts``: the ids before each part of the corpus; a segment counts from its part's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType, _parse_datatype_string

from landalloc.llm.huffman import MAX_LENGTH, Code, code_lengths
from landalloc.llm.word_tokens import binary_rows

#: A segment is closed with the document that reaches this number of ids.
SEGMENT = 1 << 20


def id_counts(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in a table with one column of ids. A row for each id reaches the driver, however many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                here = np.bincount(np.frombuffer(row.as_buffer(), kind))
                if len(here) > len(total):
                    total = np.pad(total, (0, len(here) - len(total)))
                total[: len(here)] += here
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = ids.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(int(found["id"].to_numpy().max(initial=-1)) + 1, np.int64)
    total[found["id"].to_numpy()] = found["n"].to_numpy()
    return total


def write_token_files(tokens: DataFrame, key: str, kind: str, folder: str, ids: str = "ids", limit: int = MAX_LENGTH) -> str:
    """Write the ids of all documents in ascending order of ``key``; return ``folder``.

    ``ids`` is a binary column of whole numbers of type ``kind``. It is read twice, for the counts of all ids and
    to code them, so the table had better be a written one. Null keys come first, and rows that share a key follow
    each other by their ids' bytes. Null and empty ids are documents without any. An empty table gives files
    without segments. Other columns are not read.
    """
    spark = tokens.sparkSession
    rows = tokens.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{ids}`"), F.lit(b"")).alias("ids"))
    lengths = code_lengths(id_counts(rows.select("ids"), kind), limit)
    used = np.flatnonzero(lengths)
    codes = pa.table({"id": pa.array(used, pa.int64()), "length": pa.array(lengths[used], pa.int32())})
    spark.createDataFrame(codes).coalesce(1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast(lengths)
    schema = StructType([StructField("keys", ArrayType(rows.schema["key"].dataType))] + _parse_datatype_string(
        "part int, first bigint, sizes array<bigint>, begins array<bigint>, bits binary").fields)

    def code_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, arrow = Code(shared.value), to_arrow_schema(schema)
        part, first, n, keys, documents = TaskContext.get().partitionId(), 0, 0, [], []

        def segment() -> pa.RecordBatch:
            bits, begins = code.encode(np.concatenate(documents))
            row = [keys, part, first, [len(x) for x in documents], begins, bits]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for k, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(k)
                documents.append(np.frombuffer(row, kind))
                n += len(documents[-1])
                if n >= SEGMENT:
                    yield segment()
                    first, n, keys, documents = first + n, 0, [], []
        if keys:
            yield segment()

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "ids")
    ordered.mapInArrow(code_segments, schema).write.option("compression", "none").parquet(f"{folder}/segments")
    sizes = spark.read.parquet(f"{folder}/segments").select("part", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task that wrote
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    parts.coalesce(1).write.parquet(f"{folder}/parts")
    return folder


def read_token_files(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """``key``, ``start`` (ids before the document), ``n_tokens`` and ``ids`` (32-bit little-endian) of every document in the files."""
    used = spark.read.parquet(f"{folder}/code").toArrow()
    lengths = np.zeros(int(used["id"].to_numpy().max(initial=0)) + 1, np.uint8)
    lengths[used["id"].to_numpy()] = used["length"].to_numpy()
    shared = spark.sparkContext.broadcast(lengths)
    segments = spark.read.parquet(f"{folder}/segments")
    schema = StructType([StructField(key, segments.schema["keys"].dataType.elementType)] + _parse_datatype_string(
        "start bigint, n_tokens bigint, ids binary").fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, arrow = Code(shared.value), to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                keys, first, sizes, begins, bits = (c[i] for c in batch.columns)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                ids = code.decode(bits.as_py(), begins.values.to_numpy(), int(ends[-1])).astype("<u4")
                yield pa.record_batch([keys.values, pa.array(first.as_py() + ends - sizes), pa.array(sizes), binary_rows(ids, sizes)], schema=arrow)

    placed = segments.join(spark.read.parquet(f"{folder}/parts"), "part")
    return placed.select("keys", (F.col("before") + F.col("first")).alias("first"), "sizes", "begins", "bits").mapInArrow(decode, schema)
