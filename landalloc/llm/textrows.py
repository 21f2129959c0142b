"""Run a function on each text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

ROWS_AT_ONCE = 256


def output_type(df: DataFrame, keys: list[str], columns: str) -> StructType:
    """The key columns as ``df`` has them, then the columns of a DDL string."""
    return StructType([StructField(k, df.schema[k].dataType) for k in keys] + _parse_datatype_string(columns).fields)


def map_texts(
    df: DataFrame, keys: list[str], text: str, columns: str, start: Callable[[], Callable[[list], list[tuple]]]
) -> DataFrame:
    """``keys`` of every row beside the values that a function makes from its whole text.

    ``start`` runs once per task and returns a function from a list of values of column ``text``
    (``None`` for null) to one tuple per value, in the order of ``columns``. Other columns of ``df`` are
    not read.
    """
    schema = output_type(df, keys, columns)
    width = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        describe = start()
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                made = list(zip(*describe(part.column(width).to_pylist()), strict=True))
                values = [pa.array(v, arrow.field(width + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(width)] + values, schema=arrow)

    return df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{text}`")).mapInArrow(run, schema)
