"""Remove every byte that lies in a long string which also starts somewhere else in the corpus.

In a suffix array of all texts, neighbours that share their first ``LENGTH`` bytes start a repeated
string. Only those matter here, so no array is built: strings of ``LENGTH`` bytes are told apart by
fingerprints, which fall into buckets that are counted one at a time. A difference cover keeps that small. It
picks one position in eight so that, of two equal strings wherever they stand, some pair of picked
positions lines up. These samples are counted first, and only strings with a repeated sample in the right
place are counted at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landalloc.llm.packed_texts import Block, Numbers, ask_buckets, block_rows, bucket_bits, lay_out
from landalloc.llm.textrows import output_type
from landalloc.runtime import materialize_bucketed

LENGTH = 200
#: The powers of two modulo 73: every distance modulo 73 is the difference of two of them.
PERIOD, COVER = 73, sorted(pow(2, k, 73) for k in range(9))
SAMPLE_LENGTH = LENGTH - PERIOD + 1
#: Bytes of a fingerprint that are sent. With a few hundred buckets, seven are the whole of it.
SAMPLE_BYTES, SUFFIX_BYTES = 4, 7


def samples(block: Block) -> np.ndarray:
    """Positions in the cover with enough text behind them."""
    picked = np.zeros(PERIOD, bool)
    picked[COVER] = True
    n = len(block.data)
    return np.flatnonzero(np.resize(picked, n) & (block.room >= SAMPLE_LENGTH)) if n else np.zeros(0, np.int64)


def candidates(block: Block, repeated_samples: np.ndarray) -> np.ndarray:
    """Positions whose string can be repeated, as one of the samples that it could share is."""
    before = np.zeros(len(block.data) + PERIOD + 1, np.int32)
    before[repeated_samples + 1] = 1
    before = np.cumsum(before, dtype=np.int32)
    n = len(block.data)
    return np.flatnonzero((before[PERIOD : PERIOD + n] > before[:n]) & (block.room >= LENGTH))


def repeated(numbers: Numbers, answers: list[dict] | None) -> np.ndarray:
    """For each of the values, whether it stands anywhere else, in the same block or another."""
    return ((numbers.answered(answers) > 0) | (numbers.counts > 1))[numbers.inverse]


def widened(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a character of UTF-8 that has any byte in ``gone``."""
    character = np.cumsum((data & 0xC0) != 0x80)
    touched = np.zeros(len(data) + 1, bool)
    touched[character[gone]] = True
    return touched[character]


def remove_repeated_passages(df: DataFrame, keys: list[str], text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``keys``, ``n_bytes``, ``n_removed``, ``spans`` (start and length of removed runs) and ``kept`` (bytes) of every row.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the
    same text or another; all copies lose it. Texts are UTF-8 and are judged as given. Null and
    empty texts have no bytes; repeated rows of at least ``LENGTH`` bytes lose all of theirs.
    With ``whole_characters``, a character that would lose some of its bytes loses all of them.
    """
    blocks = materialize_bucketed(lay_out(df, keys, text), "text_blocks", "block")
    total = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    sample_bits, suffix_bits = bucket_bits(total * len(COVER) // PERIOD), bucket_bits(total)

    def ranked(row: dict) -> tuple[Block, np.ndarray, Numbers]:
        block = Block(row["data"], np.array(row["starts"], np.int64))
        at = samples(block)
        # Half of each sample's fingerprint will do, as a wrong match only means one more suffix to sort.
        return block, at, Numbers(block.fingerprints(at, SAMPLE_LENGTH), sample_bits, SAMPLE_BYTES)

    def suffixes(row: dict) -> tuple[Block, np.ndarray, Numbers]:
        block, at, numbers = ranked(row)
        at = candidates(block, at[repeated(numbers, row["samples"])])
        return block, at, Numbers(block.fingerprints(at, LENGTH), suffix_bits, SUFFIX_BYTES)

    schema = output_type(df, keys, "n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,length:bigint>>, kept binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for row in block_rows(batches):
            block, at, numbers = suffixes(row)
            gone = np.zeros(len(block.data) + 1, np.int32)
            found = at[repeated(numbers, row["suffixes"])]
            gone[found] += 1
            gone[found + LENGTH] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            values = []
            for start, end in zip(row["starts"], block.ends.tolist(), strict=True):
                own = gone[start:end]
                if whole_characters and own.any():
                    own = widened(own, block.data[start:end])
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": a, "length": b - a} for a, b in turns.tolist()]
                values.append((end - start, int(own.sum()), spans, block.data[start:end][~own].tobytes()))
            columns = [row[k] for k in keys] + list(zip(*values, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, arrow, strict=True)], schema=arrow)

    ranks = ask_buckets(blocks.select("block", "starts", "data"), lambda row: ranked(row)[2], SAMPLE_BYTES, "samples")
    ranks = materialize_bucketed(ranks, "sample_ranks", "block")
    known = blocks.join(ranks.hint("shuffle_hash"), "block", "left")
    ordered = ask_buckets(known.select("block", "starts", "data", "samples"), lambda row: suffixes(row)[2], SUFFIX_BYTES, "suffixes")
    return known.join(ordered.hint("shuffle_hash"), "block", "left").mapInArrow(cut, schema)


def without_repeated_passages(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` with what is left of their texts; rows that lose all of their text go.

    Characters cut in two at the edge of a passage go with it. Other columns stay as they are.
    """
    others = [c for c in df.columns if c != text]
    named = df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(others)], F.col(f"`{text}`").alias("text"))
    cut = remove_repeated_passages(named, named.columns[:-1], whole_characters=True).where("n_removed = 0 OR n_removed < n_bytes")
    values = {c: F.col(f"k{i}") for i, c in enumerate(others)} | {text: F.col("kept").cast("string")}
    return cut.select(*[values[c].alias(c) for c in df.columns])
