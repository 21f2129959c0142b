"""Byte-level BPE: texts to token ids and back, with the merges and the decoding done by DuckDB inside each task.

A split pattern cuts a text into pieces that are encoded separately. The distinct pieces
of a task become rows, one per byte; a recursive query joins neighbouring rows with the
merge table and contracts each piece's leftmost pair of lowest rank until none is left.
Decoding joins ids with their bytes and puts them together in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landalloc.llm.textrows import ROWS_AT_ONCE, output_type

#: How the public 50k vocabulary splits texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the word behind it. No piece of a split pattern of this kind runs on from a
#: word into the white space after it, so these chunks can be split, encoded and remembered alone.
CHUNK = re.compile(r"\s*\S+|\s+")
#: White space to Python, but not to Unicode: texts that hold these are split as a whole.
SEPARATORS = re.compile("[\x1c-\x1f]")

#: Contractions in one recursive query; longer pieces take several queries, which bounds the rows that one keeps.
STEPS_AT_ONCE = 32
#: Pieces of more bytes are encoded in overlapping segments, which begin this far apart.
LONG_PIECE, SEGMENT = 192, 48
#: Bytes of segments in one query, about.
BYTES_AT_ONCE = 1 << 17
#: Chunks whose ids a task remembers before it starts afresh.
CHUNKS_KEPT = 1_200_000

# ``place`` holds a row's piece and its position there, so that one sort brings neighbours together.
CONTRACT = f"""
CREATE OR REPLACE TABLE contracted AS
WITH RECURSIVE steps AS (
    SELECT place, id, 0 AS step, false AS done FROM parts
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT s.place, s.id, s.step, s.next, (m.id << 32) | (s.place & 4294967295) AS pair
        FROM (
            SELECT place, id, step, lead(place) OVER w AS next,
                if(lead(place) OVER w >> 32 = place >> 32, (id::BIGINT << 32) | lead(id) OVER w, NULL) AS neighbours
            FROM steps WHERE NOT done AND step < {STEPS_AT_ONCE}
            WINDOW w AS (ORDER BY place)
        ) s LEFT JOIN merges m USING (neighbours)
    ), best AS (
        SELECT place >> 32 AS piece, min(pair) AS best, arg_min(next, pair) AS gone FROM pairs GROUP BY piece
    )
    SELECT place, if(pair = best, (pair >> 32)::INTEGER, id), step + 1, best IS NULL
    FROM pairs JOIN best ON piece = place >> 32
    WHERE best IS NULL OR place <> gone)
)
SELECT place, id, done FROM steps WHERE done OR step = {STEPS_AT_ONCE}
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines; the ranks are the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def seam(left: np.ndarray, left_at: np.ndarray, right: np.ndarray, right_at: np.ndarray) -> int | None:
    """Where to go from one segment's tokens to the next one's: at a boundary of both, next to a token of both."""
    shared, i, k = np.intersect1d(left_at, right_at, assume_unique=True, return_indices=True)
    for place, a, b in zip(shared.tolist(), i.tolist(), k.tolist(), strict=True):
        if a < len(left) and b < len(right) and left[a] == right[b] or b and left[a - 1] == right[b - 1]:
            return place
    return None


class PieceEncoder:
    """Encodes distinct pieces with a DuckDB connection of its own."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]
        splits = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        left, right, merged = zip(*(s for s in splits if s[0] is not None and s[1] is not None), strict=True)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        given = pa.table({"neighbours": (np.array(left, np.int64) << 32) | np.array(right), "id": np.array(merged, np.int64)})
        self.db.register("given", given)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as packed 32-bit integers."""
        made = iter(self.contract([p for p in pieces if len(p) <= LONG_PIECE]))
        return [next(made) if len(p) <= LONG_PIECE else self.encode_long(p) for p in pieces]

    def encode_long(self, piece: bytes) -> bytes:
        """The ids of one long piece, in time that grows with its length.

        Ids are those of the whole piece exactly if any two neighbours are what their own bytes
        give. So segments are encoded alone and joined where two of them agree on a token and
        on where it starts or ends; those that never agree become one segment.
        """
        starts, made = [*range(0, len(piece), SEGMENT), len(piece)], {}
        while True:
            # Each segment reaches to the middle of the next one.
            ends = [b + (c - b) // 2 for b, c in pairwise(starts[1:])] + [len(piece)]
            spans = list(zip(starts[:-1], ends, strict=True))
            made = {s: made[s] for s in spans if s in made}
            new = [s for s in spans if s not in made]
            step = max(1, BYTES_AT_ONCE * len(new) // max(sum(b - a for a, b in new), 1))
            for low in range(0, len(new), step):
                some = new[low : low + step]
                for (a, b), packed in zip(some, self.contract([piece[a:b] for a, b in some]), strict=True):
                    ids = np.frombuffer(packed, np.int32)
                    made[a, b] = ids, np.cumsum([a, *self.sizes[ids]])
            seams = [seam(*made[x], *made[y]) for x, y in pairwise(spans)]
            if None not in seams:
                break
            kept, joined = starts[:1], False
            for start, found in zip(starts[1:-1], seams, strict=True):
                joined = found is None and not joined
                if not joined:
                    kept.append(start)
            starts = [*kept, len(piece)]
        cuts = [0, *seams, len(piece)]
        parts = []
        for span, (low, high) in zip(spans, pairwise(cuts), strict=True):
            ids, at = made[span]
            parts.append(ids[np.searchsorted(at, low) : np.searchsorted(at, high)].tobytes())
        return b"".join(parts)

    def contract(self, pieces: list[bytes]) -> list[bytes]:
        """:meth:`encode` by contracting pairs in all pieces at once."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        rows = {
            "place": np.repeat((np.arange(len(pieces)) << 32) - starts, sizes) + np.arange(sizes.sum()),
            "id": self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)],
        }
        self.db.register("given", pa.table(rows))
        self.db.execute("CREATE OR REPLACE TABLE parts AS SELECT * FROM given")
        self.db.execute("CREATE OR REPLACE TABLE encoded (place BIGINT, id INTEGER)")
        while self.db.execute("SELECT count(*) FROM parts").fetchone()[0]:
            self.db.execute(CONTRACT)
            self.db.execute("INSERT INTO encoded SELECT place, id FROM contracted WHERE done")
            self.db.execute("CREATE OR REPLACE TABLE parts AS SELECT place, id FROM contracted WHERE NOT done")
        made = self.db.execute("SELECT place >> 32 AS piece, id FROM encoded ORDER BY place").fetchnumpy()
        ends = np.searchsorted(made["piece"], np.arange(len(pieces)), side="right") * 4
        packed = np.asarray(made["id"], np.int32).tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class TextEncoder:
    """Encodes texts, remembering the ids of the chunks it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.pieces, self.pattern, self.known = PieceEncoder(ranks), regex.compile(pattern), {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        chunked = [[t] if SEPARATORS.search(t) else CHUNK.findall(t) for t in (t or "" for t in texts)]
        if len(self.known) > CHUNKS_KEPT:
            self.known = {}
        known = self.known
        if new := list(set().union(*chunked).difference(known)):
            split = [self.pattern.findall(c) for c in new]
            pieces = list(set().union(*split).difference(known))  # most words are chunks met before
            ids = dict(zip(pieces, self.pieces.encode([p.encode() for p in pieces]), strict=True))
            known.update((c, b"".join([ids[p] if p in ids else known[p] for p in s])) for c, s in zip(new, split, strict=True))
        return [b"".join([known[c] for c in chunks]) for chunks in chunked]


def encode_texts(df: DataFrame, ranks: dict[bytes, int], keys: list[str], text: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``keys`` and ``ids`` (array of int) of every row's whole text.

    A null or empty text has no ids. Strings of special tokens are ordinary text. Rows that
    repeat stay apart; other columns are not read.
    """
    schema = output_type(df, keys, "ids array<int>")
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value, pattern)
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for low in range(0, batch.num_rows, 8 * ROWS_AT_ONCE):
                part = batch.slice(low, 8 * ROWS_AT_ONCE)
                made = encoder.encode(part.column(len(keys)).to_pylist())
                offsets = np.cumsum([0, *map(len, made)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(made), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids.cast(arrow.field("ids").type)], schema=arrow)

    return df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """All columns of ``df`` and ``decoded``: the bytes (binary) that its array of ids stands for; null ids give none."""
    schema = output_type(df, df.columns, f"`{decoded}` binary")
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    at = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        # One character per byte lets string_agg put bytes together.
        vocabulary = pa.table({"id": pa.array(shared.value.values(), pa.int32()), "piece": [t.decode("latin-1") for t in shared.value]})
        db.register("given", vocabulary)
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                column = part.column(at)
                flat = column.flatten()
                db.register("given", pa.table({
                    "doc": np.repeat(np.arange(len(column)), np.asarray(column.value_lengths().fill_null(0))),
                    "pos": np.arange(len(flat), dtype=np.int32), "id": flat,
                }))
                rows = db.execute("SELECT doc, string_agg(piece, '' ORDER BY pos) FROM given JOIN vocabulary USING (id) GROUP BY doc").fetchall()
                texts = dict(rows)
                made = pa.array([texts.get(i, "").encode("latin-1") for i in range(len(column))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], schema=arrow)

    return df.mapInArrow(run, schema)
