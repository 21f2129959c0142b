"""The text jobs over a small data folder: one row for each of its rows, with the columns and digests they promise."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
import tiktoken

from landalloc.llm import queries
from landalloc.llm.byte_pairs import SPLIT_PATTERN, read_ranks

LONG = " ".join(f"word{i}" for i in range(60)) + "."
QUESTION = "Which river flows past the old mill before it meets the sea?"
TEXTS = {11: LONG, 4: LONG + " more", 7: "Licensed under CC BY-SA 4.0\n" + "les mots de la phrase sont ici " * 2, 3: None, 9: "", 5: "He asked: " + QUESTION, 8: "12 % 🙂"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "fr" if t and "mots" in t else "en" if t else None, "s") for k, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    page = f"<body><nav><a href=/>Home</a></nav><article><p>{LONG}</p></article></body>"
    spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(df, columns: str) -> dict:
    assert df.columns[: len(columns.split())] == columns.split()
    found = {r[0]: r for r in df.collect()}
    return found


def test_pages_and_documents_keep_a_row_each(spark, folder):
    pages = rows(queries.page_texts(spark, folder), "page_id url text n_chars")
    assert (pages[1].text, pages[1].n_chars, pages[2].text, pages[2].n_chars) == (LONG, len(LONG), "", 0)
    quality = rows(queries.document_quality(spark, folder), "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert quality.keys() == TEXTS.keys() and (quality[11].n_words, quality[11].kept, quality[3].kept) == (60, True, False)
    licenses = rows(queries.document_licenses(spark, folder), "doc_id n_words n_base first_word last_word base_labels labels score")
    assert licenses.keys() == TEXTS.keys() and (licenses[7].labels, licenses[7].first_word, licenses[11].labels) == ("cc-by,cc-by-sa", 2, "")


def test_languages_hold_out_a_quarter_by_id(spark, folder):
    found = rows(queries.document_languages(spark, folder), "doc_id held_out lang_pred score")
    assert {k: r.held_out for k, r in found.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in TEXTS}
    assert {found[k].lang_pred for k in (3, 9, 8)} == {"und"}


def test_near_duplicates_carry_the_smallest_id(spark, folder):
    found = rows(queries.near_duplicate_components(spark, folder), "doc_id n_shingles component_id")
    assert {k: r.component_id for k, r in found.items()} == {k: 4 if k == 11 else k for k in TEXTS}
    assert (found[11].n_shingles, found[3].n_shingles, found[8].n_shingles) == (57, 0, 1)


def test_contaminated_documents_are_named(spark, folder):
    found = rows(queries.contaminated_documents(spark, folder), "doc_id item_id")
    assert {k: r.item_id for k, r in found.items()} == {5: 1}


def test_digests_of_tokens_and_of_what_is_left(spark, folder):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = rows(queries.token_round_trip(spark, folder), "doc_id n_tokens ids_sha256 decoded_sha256")
    for k, t in TEXTS.items():
        ids = library.encode_ordinary(t or "")
        assert tuple(tokens[k])[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
    left = rows(queries.documents_without_repeats(spark, folder), "doc_id n_bytes n_removed n_spans kept_sha256")
    assert tuple(left[4])[1:] == (len(LONG) + 5, len(LONG), 1, hashlib.sha256(b" more").hexdigest())
    assert tuple(left[3])[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest())
