"""Token ids of whole texts by a word-based BPE tokenizer, which looks at each distinct word once.

For tokenizers that drop white space, lower their text and never join text across a space. Most words of a
corpus repeat, so a batch of texts is split into words, and only those not seen before are tokenized. Words of
plain ASCII are cut into their runs of letters, digits and other signs, which repeat even more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

#: Words and pieces of words that a process remembers, each.
REMEMBERED = 1 << 20
#: Characters of the longest word that is remembered.
REMEMBERED_CHARS = 48
BYTES_AT_ONCE = 8 << 20

PLAIN = re.compile(r"[!-~]+")
#: How such tokenizers cut words, for plain ASCII in lower case.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
CONTROL = "<|"


def id_type(largest: int) -> str:
    """The little-endian type in which ids up to ``largest`` are kept."""
    return "<u2" if largest < 1 << 16 else "<u4"


class WordTokens:
    """The ids of words, remembered by word."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.words: dict[str, list[int]] = {}
        self.pieces: dict[str, list[int]] = {}

    def piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = [token.id for token in self.tokenizer.model.tokenize(piece)]
            if len(piece) <= REMEMBERED_CHARS:
                self.pieces[piece] = ids
        return ids

    def tokenize(self, word: str) -> list[int]:
        """The ids of one word. Control strings and anything but plain ASCII are left to the tokenizer as a whole."""
        if not PLAIN.fullmatch(word) or CONTROL in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if word.isalpha():
            return self.piece(word)
        return [i for piece in PIECES.findall(word) for i in self.piece(piece)]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none) in one line, each followed by ``end``, and the number of ids of each text."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        if len(self.words) + len(self.pieces) > REMEMBERED:
            self.words, self.pieces = {}, {}
        found = []
        for word in distinct.dictionary.to_pylist():
            ids = self.words.get(word)
            if ids is None:
                ids = self.tokenize(word)
                if len(word) <= REMEMBERED_CHARS:
                    self.words[word] = ids
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        line = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        which = distinct.indices.to_numpy()
        size = sizes[which]
        ends = np.cumsum(size)
        ids = line[np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - size), size) + np.arange(size.sum())]
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]
        return np.insert(ids, cuts, end), np.diff(cuts, prepend=0) + 1


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One for each process, so that tasks that follow each other share what it remembers."""
    return WordTokens(tokenizer)


def parts_by_size(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that hold up to ``BYTES_AT_ONCE``, or a single larger one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(ends):
        high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BYTES_AT_ONCE, "right")), low + 1)
        yield low, high - low
        low = high


def binary_rows(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Neighbouring runs of values, of the given sizes, as binary rows."""
    cuts = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def tokenize_words(df: DataFrame, key: str, text: str, tokenizer: str, end: int) -> DataFrame:
    """``key`` and ``ids`` (of :func:`id_type`) of every whole text; null and empty texts have the end id alone.

    ``tokenizer`` is the JSON of a tokenizer. Rows with equal keys or texts are treated like any others.
    """
    schema = StructType([StructField("key", df.schema[key].dataType), StructField("ids", BinaryType())])
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    kind = id_type(max(Tokenizer.from_str(tokenizer).get_vocab_size(), end))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, arrow = word_tokens(shared.value), to_arrow_schema(schema)
        for batch in batches:
            for low, n in parts_by_size(batch.column(1)):
                ids, sizes = words.encode(batch.column(1).slice(low, n), end)
                yield pa.record_batch([batch.column(0).slice(low, n), binary_rows(ids.astype(kind), sizes)], schema=arrow)

    return df.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema).withColumnRenamed("key", key)
