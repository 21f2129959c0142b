"""Short codes for vectors: each part of a vector is replaced by the number of the closest entry in a small codebook.

The codebooks are learned from all vectors by whole-number k-means. From round to round each part keeps
its ``b`` + 1 closest entries, a lower bound for the distance to each of them but the first, and one
outer bound for all the others (Drake and Hamerly's adaptive bounds). Once entries have moved, bounds
shrink by as much; distances are computed only for entries that the bounds no longer rule out, in whole
numbers, so that codes are exact. ``b`` falls to what parts have needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from landalloc.runtime import materialize, materialize_next

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Greatest component whose distances are sure to fit in 64 bits.
LARGEST = 32768
ROWS_AT_ONCE = 8192
#: More than the rounding error of any bound.
SLACK = 1e-3
#: ``b`` falls to the number of bounds that is enough for all but this share of the parts.
BEYOND = 0.01
UNKNOWN = np.iinfo(np.int64).max


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def measure_all(x: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``b`` + 1 closest entries, ties by number, and the distances to the entries after the first."""
    far = squares(x[:, None, :], book)
    order = np.argsort(far, axis=1, kind="stable")
    bounds = np.full((len(x), b + 1), np.inf)
    rest = np.sqrt(np.take_along_axis(far, order[:, 1 : b + 2], axis=1))
    bounds[:, : rest.shape[1]] = rest
    return order[:, : b + 1].astype(np.uint8), bounds


def ordered(bounds: np.ndarray) -> np.ndarray:
    """Lower bounds made to rise from left to right."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` after the entries moved by up to ``moved``, and how many bounds each row needed."""
    b = near.shape[1] - 1
    near, bounds = near.copy(), bounds.astype(np.float64)
    bounds[:, :b] -= moved[near[:, 1:]]
    bounds[:, b] -= moved.max()
    bounds = ordered(bounds)
    own = squares(x, book[near[:, 0]])
    needed = np.count_nonzero(bounds <= np.sqrt(own)[:, None] + SLACK, axis=1)
    lost = np.flatnonzero(needed > b)
    near[lost], bounds[lost] = measure_all(x[lost], book, b)
    some = np.flatnonzero((needed > 0) & (needed <= b))
    row, place = np.nonzero(np.arange(b) < needed[some, None])
    known = near[some]
    far = np.full(known.shape, UNKNOWN)
    far[:, 0] = own[some]
    far[row, place + 1] = squares(x[some[row]], book[known[row, place + 1]])
    best = np.where(far == far.min(axis=1, keepdims=True), known, len(book)).min(axis=1)
    value = np.concatenate([np.zeros((len(some), 1)), bounds[some, :b]], axis=1)
    value[far < UNKNOWN] = np.sqrt(far[far < UNKNOWN])
    value[known == best[:, None]] = -1
    order = np.argsort(value, axis=1)
    near[some] = np.take_along_axis(known, order, axis=1)
    bounds[some, :b] = np.take_along_axis(value, order, axis=1)[:, 1:]
    return near, bounds, needed


@dataclass(frozen=True)
class Codebooks:
    """``entries`` (entry, component), how far each part of them has ``moved`` at most (entry, part), and ``b`` for the next round."""

    entries: np.ndarray
    moved: np.ndarray
    parts: int
    b: int

    def slices(self) -> list[slice]:
        d = self.entries.shape[1]
        return [slice(d * p // self.parts, d * (p + 1) // self.parts) for p in range(self.parts)]

    def assign(self, x: np.ndarray, state: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Closest entries and bounds of every row and part, and the numbers of bounds needed; without a ``state`` all is measured."""
        made = []
        for p, part in enumerate(self.slices()):
            if state is None:
                made.append((*measure_all(x[:, part], self.entries[:, part], self.b), np.full(len(x), -1)))
            else:
                made.append(reassign(x[:, part], self.entries[:, part], self.moved[:, p], state[0][:, p], state[1][:, p]))
        near, bounds, needed = (np.stack(m, axis=1) for m in zip(*made, strict=True))
        bounds = np.stack([ordered(bounds[:, p]) for p in range(self.parts)], axis=1)[:, :, : self.b + 1]  # what falls away joins the outer bound
        return near[:, :, : self.b + 1], np.nextafter(bounds.astype(np.float32), np.float32(-np.inf)), needed

    def totals(self, x: np.ndarray, codes: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Numbers of parts by entry, their sums by entry and component, and the numbers of bounds needed, in one line."""
        k = len(self.entries)
        counts = np.stack([np.bincount(codes[:, p], minlength=k) for p in range(self.parts)], axis=1)
        sums = np.stack([np.bincount(codes[:, p], x[:, i], k) for p, part in enumerate(self.slices()) for i in range(part.start, part.stop)]
                        or [np.zeros(k)], axis=1).astype(np.int64)  # whole numbers below 2^53, so they are exact
        return np.concatenate([counts.ravel(), sums.ravel(), np.bincount(needed[needed >= 0], minlength=k + 1)])

    def updated(self, totals: np.ndarray) -> Codebooks:
        """Entries moved to the means of their parts, rounded down; those without any stay."""
        k, d = self.entries.shape
        counts, sums, needed = np.split(totals, [k * self.parts, totals.size - k - 1])
        counts, sums = counts.reshape(k, self.parts), sums.reshape(k, -1)[:, :d]
        wide = np.repeat(counts, [s.stop - s.start for s in self.slices()], axis=1)
        entries = np.where(wide > 0, sums // np.maximum(wide, 1), self.entries)
        moved = np.stack([np.sqrt(squares(entries[:, s], self.entries[:, s])) for s in self.slices()], axis=1)
        enough = int(np.argmax(np.cumsum(needed) >= (1 - BEYOND) * needed.sum())) if needed.sum() else self.b
        return Codebooks(entries, moved, self.parts, min(self.b, max(enough, 1)))


def _binary(rows: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(rows).reshape(len(rows), -1)
    width = flat.shape[1] * flat.itemsize
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(np.arange(len(flat) + 1, dtype=np.int32) * width), pa.py_buffer(flat)])


def _numbers(column: pa.Array, dtype: type, shape: tuple) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def _read(batch: pa.RecordBatch, others: int, books: Codebooks) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
    """Components and state of the vectors in a batch: the table's own vectors in the first round, later what was written."""
    if batch.num_columns == others + 1:
        x = batch.column(others).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
        if np.abs(x).max(initial=0) > LARGEST:
            raise ValueError(f"a component is beyond {LARGEST}")
        return np.floor(x * SCALE).astype(np.int64), None
    x = _numbers(batch.column(others), np.int32, (-1,)).astype(np.int64)
    state = _numbers(batch.column(others + 1), np.uint8, (books.parts, -1)), _numbers(batch.column(others + 2), np.float32, (books.parts, -1))
    return x, state


def _round(vectors: DataFrame, others: StructType, books: Codebooks) -> DataFrame:
    """Assign all parts; each task adds one row with its ``totals``, in which everything else is null."""
    schema = StructType(others.fields + _parse_datatype_string("x binary, near binary, bounds binary, totals array<bigint>").fields)
    n = len(others.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, totals = to_arrow_schema(schema), 0
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                x, state = _read(batch, n, books)
                near, bounds, needed = books.assign(x, state)
                totals = totals + books.totals(x, near[:, :, 0], needed)
                made = [_binary(x.astype(np.int32)), _binary(near), _binary(bounds), pa.nulls(len(x), arrow.field("totals").type)]
                yield pa.record_batch(batch.columns[:n] + made, schema=arrow)
        if not isinstance(totals, int):
            yield pa.record_batch([pa.nulls(1, f.type) for f in arrow][:-1] + [pa.array([totals], arrow.field("totals").type)], schema=arrow)

    return vectors.mapInArrow(run, schema)


def vector_codes(df: DataFrame, key: str, vector: str, keep: list[str] | None = None, parts: int = 8, entries: int = 16,
                 rounds: int = 6, b: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as whole numbers (entry, component).

    The codes have ``key``, the columns ``keep``, ``code`` (a byte for each part) and ``error`` (the squared distance
    to the coded vector). The codebooks begin with the vectors of the smallest keys (null keys last), of which fewer
    than ``entries`` may exist. Ties go to the lower entry. Rows without a vector, with a null, NaN or infinite
    component, or with another length than the first vector have no code and are left out; a component beyond
    ``LARGEST`` stops the job. Repeated keys and vectors are coded like any others. An empty table gives no codes.
    """
    kept = [key, *(keep or [])]
    names = [f"k{i}" for i in range(len(kept))]
    rows = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)], F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    first = [r["vector"] for r in rows.orderBy(F.asc_nulls_last("k0"), "vector").limit(entries).select("vector").collect()]
    length = len(first[0]) if first else 0
    alike = [v for v in first if len(v) == length]
    start = np.floor(np.array(alike).reshape(len(alike), length) * SCALE).astype(np.int64)
    books = Codebooks(start, np.zeros((len(start), parts)), parts, max(min(b, len(start) - 1), 0))
    vectors, folder = rows.where(F.size("vector") == length), None
    others = StructType(rows.schema.fields[:-1])
    for _ in range(rounds if first else 0):
        written, folder = materialize_next(_round(vectors, others, books), "vector-codes", folder)
        sums = written.where("totals IS NOT NULL").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").toArrow()
        books = books.updated(sums["n"].to_numpy())
        vectors = written.where("totals IS NULL").select(*names, "x", "near", "bounds")
    schema = StructType(others.fields + _parse_datatype_string("code binary, error bigint").fields)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                x, state = _read(batch, len(names), books)
                codes = books.assign(x, state)[0][:, :, 0]
                error = sum(squares(x[:, part], books.entries[codes[:, p], part]) for p, part in enumerate(books.slices()))
                yield pa.record_batch([*batch.columns[: len(names)], _binary(codes), pa.array(error)], schema=to_arrow_schema(schema))

    coded = materialize(vectors.mapInArrow(finish, schema), "vector-codes")
    return coded.select(*[F.col(n).alias(c) for c, n in zip(kept, names, strict=True)], "code", "error"), books.entries
