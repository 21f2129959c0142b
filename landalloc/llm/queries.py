"""The text jobs with production settings, each over the whole of its table in a data folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landalloc.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from landalloc.llm.decontamination import find_passages
from landalloc.llm.external_shuffle import external_shuffle, write_shards
from landalloc.llm.language_id import identify_languages, learn_languages
from landalloc.llm.license_scan import license_scan
from landalloc.llm.page_text import page_text
from landalloc.llm.quality_rules import quality_rules
from landalloc.llm.repeated_passages import remove_repeated_passages
from landalloc.llm.reply_trees import format_reply_trees, read_learned, read_turns
from landalloc.llm.shingle_join import similar_documents
from landalloc.llm.textrows import map_texts
from landalloc.llm.token_files import read_token_files, write_token_files
from landalloc.llm.vector_codes import vector_codes
from landalloc.llm.word_tokens import id_type, tokenize_words
from landalloc.runtime import materialize, work_folder

SHARDS = 24
END_OF_DOCUMENT = 2
#: Parts of an embedding that are coded on their own.
PARTS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text(table(spark, folder, "pages"), ["page_id", "url"])


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations (rows by turn) and digest what can be read back from the formatted text.

    Each turn replies to the one before it; turns with the same number follow each other by
    role and text. One row per conversation: turns, their digest, and the text to learn from.
    """
    from pyspark.sql import Window

    turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    replies = conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(turn).alias("node"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
    formatted = format_reply_trees(replies)

    def start():
        def read(rows: list[dict]) -> list[tuple]:
            made = []
            for r in rows:
                turns, learned = read_turns(r["formatted"]), read_learned(r["formatted"], r["loss_spans"])
                made.append((len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), learned, len(r["formatted"])))
            return made

        return read

    rows = formatted.select("tree", F.struct("formatted", "loss_spans").alias("row"))
    read = map_texts(rows, ["tree"], "row", "n_turns bigint, turns string, learned string, formatted_chars bigint", start)
    return read.select(
        F.col("tree").alias("conv_id"), "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digest of every document, and the digest of the text decoded from its tokens."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(table(spark, folder, "documents"), ranks, ["doc_id"]), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and texts of every document."""
    return license_scan(table(spark, folder, "documents"), ["doc_id"]).drop("blocks")


def remainder_of_id(parts: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label; the last quarter is held out."""
    documents = table(spark, folder, "documents").withColumn("held_out", remainder_of_id(4) == 2)
    filters = learn_languages(documents.where("NOT held_out"), "doc_id", "text", "lang")
    return identify_languages(documents, ["doc_id", "held_out"], filters)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(table(spark, folder, "documents"), ["doc_id"]).drop("clean_text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place after a full shuffle into shards of equal row counts, with size and checksum of its text there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 8).cast("bigint")
    shuffled = external_shuffle(table(spark, folder, "documents").withColumn("size", size), SHARDS)
    shards = spark.read.schema(shuffled.schema).parquet(write_shards(shuffled, work_folder(spark, "shards")))
    return shards.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that also stand elsewhere are gone."""
    cut = remove_repeated_passages(table(spark, folder, "documents"), ["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among the documents that it is connected with."""
    found = similar_documents(table(spark, folder, "documents"), ["doc_id"])
    found = materialize(found, "components")
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("doc_id", "n_shingles", "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how far the passages differ."""
    found = find_passages(table(spark, folder, "documents"), ["doc_id"], table(spark, folder, "benchmark"), "item_id")
    return found.select("doc_id", F.col("item_id").cast("bigint").alias("item_id"), "edits")


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus's token ids to compact files; each document's place, size and checksum as read back from them."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    tokens = materialize(tokenize_words(table(spark, folder, "documents"), "doc_id", "text", tokenizer, END_OF_DOCUMENT), "tokens")
    kind = id_type(Tokenizer.from_str(tokenizer).get_vocab_size())
    files = write_token_files(tokens, "doc_id", kind, work_folder(spark, "token-files"))
    return read_token_files(spark, files, "doc_id").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every embedding, with its error, that of all embeddings with its label, and a digest of the codebooks."""
    codes, books = vector_codes(table(spark, folder, "embeddings"), "vec_id", "embedding", ["label"], PARTS)
    numbers = [str(n) for part in np.array_split(books, PARTS, axis=1) for n in part.ravel().tolist()]
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(numbers).encode()).hexdigest()).alias("codebooks_sha256"))
