"""Find documents that hold passages of a benchmark, a few typing differences apart.

A random walk over a string (CGK embedding) repeats some characters so that strings a few edits
apart end up a few places apart. Windows of a text that agree with an item in some sampled
places of the walk are candidates; several walks together reach the wanted recall. Each
candidate's edit distance is then worked out in full. Windows start at words, or at any character
in scripts without spaces, and only where the text shares as many twelve-byte strings with the
benchmark as any match must.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from landalloc.llm.textrows import output_type

MAX_EDIT_PERCENT = 5
GRAM = 12
#: Places compared in each walk, at least, and how often one of them agrees for passages at the limit.
SAMPLED, AGREEMENT = 4, 0.7
#: Of so many other texts, one agrees in a place; a benchmark with so many times the items needs one more place.
CHANCE = 15
RECALL = 0.98
#: Items whose strings a task remembers.
ITEMS_KEPT = 4096
#: Items of one class differ in length by this factor at most, as they share walks and windows.
CLASS_RATIO = 1.25
#: Bytes of benchmark texts that tasks get at once; a larger benchmark takes several passes.
ITEM_BYTES = 16 << 20
#: Bytes of texts searched at once, about.
TEXT_BYTES = 8 << 20
#: Bits of the filter for each byte of the benchmark; so few are set that other texts rarely meet them.
BITS_PER_BYTE = 16
#: Words that an item of fewer than ``GRAM`` bytes needs to be more than vocabulary.
SHORT_WORDS = 3

PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
BEYOND_ASCII = re.compile(r"[^\x00-\x7F]")
#: Punctuation, symbols, spaces and controls beyond ASCII.
SEPARATORS = frozenset(
    c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] in "PSZ" or unicodedata.category(c) in ("Cc", "Cf")
)


def normalized(text: str | None) -> bytes:
    """Words in lower case (A to Z) with one space between them, without punctuation."""
    text = text or ""
    for c in SEPARATORS.intersection(BEYOND_ASCII.findall(text)):
        text = text.replace(c, " ")
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().translate(PLAIN).split())


def passage_starts(codes: np.ndarray) -> np.ndarray:
    """Positions where a passage can start: at words, and on both sides of characters of three bytes or more.

    All scripts that are written without spaces have such characters.
    """
    starts = np.zeros(len(codes), bool)
    starts[1:] = (codes[1:] > 32) & (codes[:-1] <= 32)
    wide = np.flatnonzero(codes >= 0xE0)
    after = wide + 3 + (codes[wide] >= 0xF0)
    starts[wide] = True
    starts[after[codes[after] > 32]] = True
    return np.flatnonzero(starts)


def allowed_edits(length: int, percent: int) -> int:
    """Edits that a match of this length may have; always so few that a string of ``GRAM`` bytes stays whole."""
    return max(0, min(length * percent // 100, (length - GRAM) // GRAM))


def grams(data: bytes) -> np.ndarray:
    """Hashes (32 bits) of the ``GRAM`` bytes from every position on."""
    n = max(len(data) - GRAM + 1, 0)
    if not n:
        return np.zeros(0, np.uint32)
    words = np.ndarray((n,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= np.ndarray((n,), "<u4", data, GRAM - 4, strides=(1,)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (words >> np.uint64(32)).astype(np.uint32)


class GramFilter:
    """A bit for each hash of a benchmark's strings, in a table that grows with the benchmark."""

    def __init__(self, items: list[bytes]) -> None:
        bits = min(max((BITS_PER_BYTE * sum(map(len, items))).bit_length(), 16), 32)
        self.shift, self.table = np.uint32(32 - bits), np.zeros(1 << (bits - 3), np.uint8)
        for item in items:
            at = grams(item) >> self.shift
            np.bitwise_or.at(self.table, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return self.table[at >> 3] >> (at & 7).astype(np.uint8) & 1


class ShortItems:
    """Items of several words in fewer than ``GRAM`` bytes, found as whole words without any edit."""

    def __init__(self, items: list[bytes]) -> None:
        self.items: dict[bytes, list[int]] = {}
        for i, item in enumerate(items):
            if len(item) < GRAM and item.count(b" ") >= SHORT_WORDS - 1:
                self.items.setdefault(item, []).append(i)
        first = np.zeros(1, np.int64)
        self.hashes = {n: np.concatenate([self.hashed(t + bytes(GRAM), first, n) for t in self.items if len(t) == n]) for n in {*map(len, self.items)}}

    @staticmethod
    def hashed(data: bytes, at: np.ndarray, n: int) -> np.ndarray:
        """A number for the ``n`` bytes (5 to 11) from each position on."""
        first, last = (np.ndarray((len(data) - GRAM + 1,), "<u8", data, k, strides=(1,))[at] for k in (0, 4))
        return (first << np.uint64(8 * max(8 - n, 0))) * np.uint64(0x9E3779B97F4A7C15) ^ last << np.uint64(8 * (12 - n))

    def find(self, data: bytes, codes: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int]]:
        """Positions of items among ``places``, where words start."""
        for n, known in self.hashes.items():
            at = places[codes[places + n] <= 32]
            for place in at[np.isin(self.hashed(data, at, n), known)].tolist():
                for i in self.items.get(data[place : place + n], ()):
                    yield place, i


def edit_distance(item: bytes, text: bytes) -> int:
    """Least edits between ``item`` and any string that ``text`` starts with (bit-parallel)."""
    m = len(item)
    at: dict[int, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    mask, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = mask, 0, m
    best = score
    for c in text:
        eq = at.get(c, 0)
        x = (((eq & up) + up) ^ up) | eq | down
        more, less = down | ~(x | up) & mask, up & x
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1 | 1) & mask, less << 1 & mask
        up, down = less | ~(eq | down | more) & mask, more & (eq | down)
        best = min(best, score)
    return best


class Walks:
    """Items of similar length, found by what their random walks show at sampled places."""

    def __init__(self, items: list[tuple[int, bytes]], percent: int) -> None:
        lengths = [len(t) for _, t in items]
        edits = [allowed_edits(n, percent) for n in lengths]
        self.window = max(n + e for n, e in zip(lengths, edits, strict=True))
        self.need = min(n - GRAM + 1 - GRAM * e for n, e in zip(lengths, edits, strict=True))
        steps = 3 * min(lengths) // 2
        rng = np.random.default_rng(min(lengths))
        sampled = max(SAMPLED, SAMPLED - 2 + math.ceil(math.log(len(items), CHANCE)))
        repeats = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**sampled))
        self.moves = rng.integers(0, 2, (repeats, steps, 256), np.int64)
        self.places = [set(rng.choice(steps, min(sampled, steps), replace=False).tolist()) for _ in range(repeats)]
        data = b"".join(t + bytes(steps) for _, t in items)
        starts = np.cumsum([0, *(len(t) + steps for _, t in items)])[:-1]
        self.known = []
        for k in range(repeats):
            seen = self.walk(np.frombuffer(data, np.uint8), starts, k)
            order = np.argsort(seen, kind="stable")
            self.known.append((seen[order], np.array([i for i, _ in items])[order]))

    def walk(self, data: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
        """What walk ``k`` from each of the positions shows in its sampled places, as one number."""
        at, seen = at.copy(), np.zeros(len(at), np.uint64)
        for step in range(max(self.places[k]) + 1):
            here = data[at]
            if step in self.places[k]:
                seen = seen << np.uint64(8) | here
            at += self.moves[k, step][here]
        return seen

    def candidates(self, data: np.ndarray, at: np.ndarray) -> Counter[tuple[int, int]]:
        """Positions and items that agree, with the number of walks in which they do."""
        found: Counter[tuple[int, int]] = Counter()
        for k, (seen, items) in enumerate(self.known):
            own = self.walk(data, at, k)
            low, high = np.searchsorted(seen, own), np.searchsorted(seen, own, side="right")
            for i in np.flatnonzero(high > low):
                found.update((int(at[i]), int(x)) for x in items[low[i] : high[i]])
        return found


class PassageFinder:
    def __init__(self, items: list[bytes], percent: int) -> None:
        self.items, self.percent = items, percent
        self.short = ShortItems(items)
        self.filter = GramFilter(items)
        self.item_grams = lru_cache(ITEMS_KEPT)(lambda i: frozenset(grams(items[i]).tolist()))
        classes: dict[int, list[tuple[int, bytes]]] = {}
        for i, item in enumerate(items):
            if len(item) >= GRAM:
                classes.setdefault(int(math.log(len(item), CLASS_RATIO)), []).append((i, item))
        self.walks = [Walks(c, percent) for c in classes.values()]
        self.gap = 2 * max((w.window for w in self.walks), default=GRAM) + GRAM

    def find(self, texts: list[bytes]) -> list[dict[int, int]]:
        """For each normalized text, the items that stand in it and the edit distance of a passage that matches."""
        data = bytes(1) + b"".join(t + bytes(self.gap) for t in texts)
        starts = np.cumsum([1, *(len(t) + self.gap for t in texts)])
        codes = np.frombuffer(data, np.uint8)
        hits = np.zeros(len(codes) + 1, np.int32)
        held = grams(data)
        own = self.filter.holds(held)
        hits[1 : len(own) + 1] = own
        hits = np.cumsum(hits, dtype=np.int32)
        hits[len(own) + 1 :] = hits[len(own)]
        places = passage_starts(codes)
        found: list[dict[int, int]] = [{} for _ in texts]
        for place, i in self.short.find(data, codes, places):
            found[int(np.searchsorted(starts, place, side="right")) - 1][i] = 0
        for walks in self.walks:
            at = places[hits[np.minimum(places + walks.window, len(codes))] - hits[places] >= walks.need]
            # Windows next to a passage agree in some walks, its own in most; so the first one compared is mostly the match.
            for (place, i), _ in walks.candidates(codes, at).most_common() if len(at) else ():
                own_text = found[int(np.searchsorted(starts, place, side="right")) - 1]
                if i not in own_text:
                    n = len(self.items[i])
                    limit = allowed_edits(n, self.percent)
                    shared = sum(map(self.item_grams(i).__contains__, held[place : place + n + limit].tolist()))
                    if shared < n - GRAM + 1 - GRAM * limit:
                        continue  # too little in common for a match
                    distance = edit_distance(self.items[i], data[place : place + n + limit])
                    if distance <= limit:
                        own_text[i] = distance
        return found


def find_passages(df: DataFrame, keys: list[str], benchmark: DataFrame, item: str, text: str = "text", item_text: str = "text",
                  max_edit_percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """``keys``, ``item_id`` and ``edits`` for every document and each benchmark item that stands in it.

    Case, punctuation and spacing don't count. Items that differ from a passage in at most
    ``max_edit_percent`` of their bytes are found. Those of fewer than twelve bytes must stand there
    exactly, as whole words; with fewer than three words they are mere vocabulary and match nothing,
    like null and empty texts. Items that repeat are found once for each of their rows; clean
    documents have no row.
    """
    schema = output_type(df, keys, "item_id string, edits int")
    source = df.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{text}`").cast("string"))
    found = df.sparkSession.createDataFrame([], schema)
    for rows in item_parts(benchmark, item, item_text):
        found = found.unionByName(_search(source, len(keys), rows, max_edit_percent, schema))
    return found


def item_parts(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """Ids and normalized texts of a benchmark's items, in parts of about ``ITEM_BYTES``."""
    named = benchmark.select(F.col(f"`{item}`").cast("string").alias("item_id"), F.col(f"`{text}`").cast("string").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    for part in range(parts):
        chosen = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        rows = [(r["item_id"], t) for r in chosen if (t := normalized(r["text"]))]
        if rows:
            yield rows


def search(batch: pa.RecordBatch, column: int, finder: PassageFinder) -> Iterator[tuple[pa.RecordBatch, list[dict[int, int]]]]:
    """Parts of a batch, with what :meth:`PassageFinder.find` finds in each row's text."""
    texts = batch.column(column)
    step = max(1, TEXT_BYTES * len(texts) // max(texts.nbytes, 1))
    for low in range(0, batch.num_rows, step):
        part = batch.slice(low, step)
        yield part, finder.find([normalized(t) for t in part.column(column).to_pylist()])


def _search(source: DataFrame, width: int, rows: list[tuple[str, bytes]], percent: int, schema) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        finder = PassageFinder([t for _, t in shared.value], percent)
        for batch in batches:
            for part, found in search(batch, width, finder):
                hits = [(i, shared.value[k][0], edits) for i, own in enumerate(found) for k, edits in sorted(own.items())]
                picked = part.take(pa.array([h[0] for h in hits], pa.int64()))
                made = [pa.array([h[1] for h in hits], pa.string()), pa.array([h[2] for h in hits], pa.int32())]
                yield pa.RecordBatch.from_arrays([*picked.columns[:width], *made], schema=arrow)

    return source.mapInArrow(run, schema)


def without_passages(df: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                     max_edit_percent: int = MAX_EDIT_PERCENT) -> DataFrame:
    """The rows of ``df`` in which no benchmark item stands; columns and their order stay, and so do null texts.

    Rows go in the pass that searches them (one for each part of a large benchmark), so none is moved.
    """
    at = df.columns.index(text)
    for rows in item_parts(benchmark, item, text):
        df = _keep_clean(df, at, rows, max_edit_percent)
    return df


def _keep_clean(df: DataFrame, at: int, rows: list[tuple[str, bytes]], percent: int) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder([t for _, t in shared.value], percent)
        for batch in batches:
            for part, found in search(batch, at, finder):
                yield part.filter(pa.array([not own for own in found], pa.bool_()))

    return df.mapInArrow(run, df.schema)
