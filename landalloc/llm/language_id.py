"""Language of a text from Bloom filters of character n-grams, one bit per language.

The filters of all languages share one table: slot by slot, bit ``l`` tells whether language
``l`` has set it. One look-up per hash then returns all languages that contain an n-gram.
A text's language is the one that contains most of its n-grams once the false positives
that its filter's fill leads one to expect are taken off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landalloc.llm.textrows import map_texts
from landalloc.runtime import materialize

#: Texts per language, about, from which the n-grams are learned.
SAMPLE_TEXTS = 3000
#: An n-gram belongs to a language that uses it at least so often, and at least a quarter as often as any other does.
MIN_SHARE = 2e-5
SLOTS = 1 << 20
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"

#: Whether each code point is a letter.
LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Three neighbouring characters around each letter, as one number; anything but letters counts as a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([0], np.where(LETTER[codes], codes, 0), [0])).astype(np.int64)
    for low in range(0, len(codes) - 2, CHARS_AT_ONCE):
        part = codes[low : low + CHARS_AT_ONCE + 2]
        grams = part[:-2] << 42 | part[1:-1] << 21 | part[2:]
        yield grams[part[1:-1] > 0]


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two table positions for each n-gram."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(44)).astype(np.int64), (mixed >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)


@dataclass
class LanguageFilters:
    """Filters of the learned languages, the most frequent language first; one table for every eight of them."""

    languages: list[str]
    tables: list[np.ndarray]
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        names = list(grams)
        tables = [np.zeros(SLOTS, np.uint8) for _ in range(0, len(names), 8)]
        for i, name in enumerate(names):
            for at in slots(grams[name]):
                tables[i // 8][np.unique(at)] |= np.uint8(1 << i % 8)
        fill = np.array([np.count_nonzero(tables[i // 8] & (1 << i % 8)) / SLOTS for i in range(len(names))])
        return cls(names, tables, fill**2)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it contains; ``und`` without a letter."""
        n, found = 0, np.zeros(len(self.tables) * 8)
        for grams in ngrams(text or ""):
            first, second = slots(grams)
            n += len(grams)
            for i, table in enumerate(self.tables):
                sets = np.bincount(table[first] & table[second], minlength=256)
                found[8 * i : 8 * i + 8] += sets @ (np.arange(256)[:, None] >> np.arange(8) & 1)
        if not n or not self.languages:
            return UNKNOWN, 0.0
        own = (found[: len(self.languages)] - n * self.false_positives) / (1 - self.false_positives)
        best = int(np.argmax(own))
        return self.languages[best], float(min(max(own[best] / n, 0.0), 1.0))


def learn_languages(labelled: DataFrame, key: str, text: str, language: str, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Filters from about ``sample_texts`` whole texts of each language, chosen by a hash of ``key``.

    Rows without a language or text teach nothing. What reaches the driver is one row per language
    and the n-grams that a language uses often, neither of which grows with the table.
    """
    rows = labelled.select(
        F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").cast("string").alias("text"),
        F.col(f"`{language}`").cast("string").alias("language"),
    ).where("language IS NOT NULL AND text IS NOT NULL")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, sample_texts / n))])
    place = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.where(place < share[F.col("language")])

    def start() -> Callable[[list], list[tuple]]:
        def count(texts: list) -> list[tuple]:
            made = [np.unique(np.concatenate([*ngrams(t), np.zeros(0, np.int64)]), return_counts=True) for t in texts]
            return [(pa.array(g).to_pylist(), pa.array(c).to_pylist()) for g, c in made]

        return count

    pairs = map_texts(chosen, ["language"], "text", "gram array<bigint>, n array<bigint>", start)
    totals = pairs.select("language", F.explode(F.arrays_zip("gram", "n")).alias("x")).groupBy("language", "x.gram").agg(F.sum("x.n").alias("n"))
    totals = materialize(totals, "ngrams")
    of_language = totals.groupBy("language").agg(F.sum("n").alias("total"))
    shares = totals.join(of_language, "language").select("language", "gram", (F.col("n") / F.col("total")).alias("share"))
    found = shares.where(F.col("share") >= MIN_SHARE).toPandas()  # no more than 1 / MIN_SHARE for each language
    found = found[found["share"] >= found.groupby("gram")["share"].transform("max") / 4]
    order = sorted(counts, key=lambda name: (-counts[name], name))
    return LanguageFilters.build({name: found.loc[found["language"] == name, "gram"].to_numpy(np.int64) for name in order})


def identify_languages(df: DataFrame, keys: list[str], filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``keys``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text alone.

    ``und`` and 0 for a text that is null or has no letter. A text that no language fits, or that
    several fit alike, gets the most frequent of them.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def start() -> Callable[[list], list[tuple]]:
        return lambda texts: [shared.value.predict(t) for t in texts]

    return map_texts(df, keys, text, "lang_pred string, score double", start)
