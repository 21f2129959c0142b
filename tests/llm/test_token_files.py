"""Length-limited Huffman codes and the token files made with them, against brute force and exact round trips."""

from __future__ import annotations

import heapq
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landalloc.llm import token_files, word_tokens
from landalloc.llm.huffman import BLOCK, Code, code_lengths
from landalloc.llm.token_files import read_token_files, write_token_files
from landalloc.llm.word_tokens import WordTokens, id_type, tokenize_words


def total(counts, lengths) -> int:
    return int(np.dot(np.asarray(counts, np.int64), np.asarray(lengths, np.int64)))


def best_by_trying(counts, limit: int) -> int:
    """The smallest total over all lengths up to ``limit`` that leave room for each other."""
    fits = (x for x in itertools.product(range(1, limit + 1), repeat=len(counts)) if sum(2.0**-n for n in x) <= 1)
    return min(total(counts, x) for x in fits)


def plain_huffman(counts) -> int:
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_lengths_are_the_best_within_the_limit():
    rng = random.Random(3)
    for limit in (3, 4):
        for _ in range(12):
            counts = [rng.choice([1, 1, 2, 5, 40, 900]) for _ in range(rng.randint(2, 6))]
            lengths = code_lengths(np.array(counts), limit)
            assert max(lengths) <= limit and sum(2.0 ** -int(n) for n in lengths) <= 1
            assert total(counts, lengths) == best_by_trying(counts, limit)
    counts = [rng.randint(1, 5000) for _ in range(700)]
    assert total(counts, code_lengths(np.array(counts), 20)) == plain_huffman(counts)
    assert list(code_lengths(np.array([0, 7, 0]))) == [0, 1, 0] and not code_lengths(np.zeros(3, int)).any()
    with pytest.raises(ValueError, match="bits"):
        code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize("n", [0, 1, 7, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK, 70_001])
def test_coded_values_come_back(n):
    counts = np.r_[0, 2 ** np.arange(25), np.zeros(5, int), np.ones(3000, int)]  # so skewed that the limit binds
    code = Code(code_lengths(counts))
    values = np.random.default_rng(n).choice(np.flatnonzero(counts), n)
    bits, begins = code.encode(values)
    assert np.array_equal(code.decode(bits, begins, n), values)
    if n > 3 * BLOCK:  # from a block in the middle
        assert np.array_equal(code.decode(bits, begins[2:], n - 2 * BLOCK), values[2 * BLOCK :])


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Made up for the test: odd spaces, marks that combine, a control string, one very long word.
TEXTS = [None, "", " ", "It's  one\n\ntwo three", "é ́x ẛ̣", "a\x1cb\x85c d\r\nE", "say <|endoftext|>now", "漢字 🙂🙂 ΑΣ ΑΣ.",
         "x" * 9000, "Words, words; 123 45.6! they'll can't o'd rock'n'roll 'S '" * 900, "same", "same"]


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 2000)
    keys = [5, None, 3, 9, 1, 0, -4, 12, 8, 2, 7, 7]
    rows = spark.createDataFrame([(k, t, 1, "x") for k, t in zip(keys, TEXTS, strict=True)], "doc_id int, text string, part int, bits string")
    write_token_files(tokenize_words(rows.repartition(3), "doc_id", "text", tokenizer, 2), "doc_id", id_type(49408), f"{scratch}/files")
    library = Tokenizer.from_str(tokenizer)
    start = 0
    got = sorted(read_token_files(spark, f"{scratch}/files", "doc_id").collect(), key=lambda r: r.start)
    assert len({r.start for r in got}) == len(TEXTS)
    for (k, t), r in zip(sorted(zip(keys, TEXTS, strict=True), key=lambda x: (x[0] is not None, x[0] or 0)), got, strict=True):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, list(np.frombuffer(r.ids, "<u4"))) == (k, start, len(ids), ids)
        start += len(ids)


def test_empty_table_gives_empty_files(spark, tokenizer, scratch):
    none = tokenize_words(spark.createDataFrame([], "doc_id string, text string"), "doc_id", "text", tokenizer, 2)
    assert read_token_files(spark, write_token_files(none, "doc_id", "<u2", f"{scratch}/files"), "doc_id").count() == 0


def test_documents_without_ids_have_a_place(spark, scratch):
    rows = spark.createDataFrame([(2, b"\7\0\0\0"), (1, None), (3, b"")], "k int, ids binary")
    got = read_token_files(spark, write_token_files(rows, "k", "<u4", f"{scratch}/files"), "k").collect()
    assert sorted((r.k, r.start, r.n_tokens, bytes(r.ids)) for r in got) == [(1, 0, 0, b""), (2, 0, 1, b"\7\0\0\0"), (3, 1, 0, b"")]


def test_what_is_remembered_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED", 3)
    words, library = WordTokens(tokenizer), Tokenizer.from_str(tokenizer)
    for text in ("one two three four five one " + "y" * 60, "Six, seven", "eight"):
        ids, sizes = words.encode(pa.array([text, None]), 2)
        assert list(ids) == [*library.encode(text, add_special_tokens=False).ids, 2, 2] and list(sizes) == [len(ids) - 1, 1]
    assert len(words.words) == 2  # the last word and the empty one
