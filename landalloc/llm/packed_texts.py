"""Whole texts in blocks of a few megabytes, and questions about all blocks' substrings.

Blocks send distinct numbers (fingerprints of substrings) to buckets, packed and without
positions. A bucket is sorted alone and answers each block with one value per number that it
sent; the block can work out the same numbers again, so it knows what the values mean. A
number leaves a block once however often it stands there, so frequent ones make no bucket large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

BLOCK_BYTES = 4 << 20
#: Numbers in a bucket, about.
BUCKET_NUMBERS = 1 << 20
SENT = "block bigint, bucket bigint, packed binary"

BASE = 0x5851F42D4C957F2D
BYTE_VALUES = np.random.default_rng(73).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for ``i`` below ``n``."""
    made = np.full(n, base, np.uint64)
    made[:1] = 1
    return np.multiply.accumulate(made)


class Block:
    """Texts laid end to end, with fingerprints of their substrings."""

    POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: bytes, starts: np.ndarray) -> None:
        self.data = np.frombuffer(data, np.uint8)
        n = len(self.data)
        self.ends = np.append(starts[1:], n)
        size = 1 << max(n, 1).bit_length()
        if size not in self.POWERS:
            self.POWERS.clear()
            self.POWERS[size] = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        up, self.down = self.POWERS[size]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * up[:n], out=self.sums[1:])
        # How much text follows each position before its document ends.
        self.room = np.repeat(self.ends, self.ends - starts) - np.arange(n)

    def fingerprints(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the strings that start at ``at``."""
        made = (self.sums[at + length] - self.sums[at]) * self.down[at]
        made ^= made >> np.uint64(32)
        made *= np.uint64(0x9E3779B97F4A7C15)
        return made ^ (made >> np.uint64(29))


class Numbers:
    """A block's distinct numbers in order, cut into buckets by their leading bits."""

    def __init__(self, values: np.ndarray, bucket_bits: int, width: int) -> None:
        """``width`` is the number of trailing bytes that are sent; the bucket stands for the leading bits."""
        self.distinct, self.inverse, self.counts = np.unique(values, return_inverse=True, return_counts=True)
        buckets = (self.distinct >> np.uint64(64 - bucket_bits)).astype(np.int64)
        self.buckets, firsts = np.unique(buckets, return_index=True)
        self.bounds = np.append(firsts, len(buckets))
        self.width = width

    def sent(self, block: int) -> pa.RecordBatch:
        values = self.distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        packed = [values[a:b].tobytes() for a, b in zip(self.bounds, self.bounds[1:], strict=False)]
        columns = [pa.array([block] * len(packed), pa.int64()), pa.array(self.buckets), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "packed"])

    def answered(self, answers: list[dict] | None) -> np.ndarray:
        """In how many blocks each distinct number stands, as :func:`count_class` gives it."""
        return np.concatenate([*[np.frombuffer(a["classes"], np.uint8) for a in answers or []], np.zeros(0, np.uint8)])


def count_class(counts: np.ndarray) -> np.ndarray:
    """Counts on a scale of eight steps for each doubling; 0 for one."""
    return np.minimum(np.round(8 * np.log2(np.maximum(counts, 1))), 255).astype(np.uint8)


def bucket_bits(numbers: int) -> int:
    return max(1, (numbers // BUCKET_NUMBERS).bit_length())


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


def ask_buckets(blocks: DataFrame, numbers: Callable[[dict], Numbers], width: int, name: str) -> DataFrame:
    """``block`` and column ``name``: the answers to the numbers that a function makes from each block's row."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in block_rows(batches):
            yield numbers(row).sent(row["block"])

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, width) for x in table["packed"].combine_chunks()]
        padded = np.zeros((sum(map(len, parts)), 8), np.uint8)
        padded[:, :width] = np.concatenate(parts)
        values = padded.view("<u8").ravel()
        order = np.argsort(values, kind="stable")
        firsts = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]))
        runs = np.diff(np.append(firsts, len(values)))
        classes = np.empty(len(values), np.uint8)
        classes[order] = np.repeat(count_class(runs), runs)
        split = np.split(classes, np.cumsum([len(p) for p in parts])[:-1])
        answer = pa.StructArray.from_arrays(
            [table["bucket"].combine_chunks(), pa.array([c.tobytes() for c in split], pa.binary())], ["bucket", "classes"]
        )
        return pa.table({"block": table["block"], "answer": answer})

    sent = blocks.mapInArrow(send, SENT)
    answers = sent.groupBy("bucket").applyInArrow(compare, "block bigint, answer struct<bucket:bigint,classes:binary>")
    return answers.groupBy("block").agg(F.array_sort(F.collect_list("answer")).alias(name))


def lay_out(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Blocks of whole texts: ``block``, the documents' keys, where they start, and their bytes.

    ``block`` numbers the block's first document; those after it have the numbers after it.
    """
    fields = [StructField(k, ArrayType(texts.schema[k].dataType)) for k in keys]
    schema = StructType([StructField("block", LongType()), *fields, StructField("starts", ArrayType(LongType())), StructField("data", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        held: list[tuple] = []
        first, size = TaskContext.get().partitionId() << 40, 0

        def block() -> pa.RecordBatch:
            sizes = [len(row[-1]) for row in held]
            columns = [[list(c)] for c in list(zip(*held, strict=True))[:-1]]
            values = [[first], *columns, [(np.cumsum(sizes) - sizes).tolist()], [b"".join(row[-1] for row in held)]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for i in range(batch.num_rows):
                row = tuple(c[i].as_py() for c in batch.columns)
                if held and size + len(row[-1]) > BLOCK_BYTES:
                    yield block()
                    first, held, size = first + len(held), [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield block()

    data = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary")
    return texts.select(*[F.col(f"`{k}`") for k in keys], data.alias("_data")).mapInArrow(run, schema)
