"""Near-duplicate documents by an exact join on the Jaccard similarity of their word shingles.

Shingles are ordered from the rarest in the corpus to the most frequent. Two sets that are
similar enough share one of the first few in that order, their prefixes. Documents with the same
size and the same prefix form one group; groups that share a prefix shingle are paired if their
sizes allow, and the members of paired groups are then compared in full.

In a group of copies every member links to every other, which is never spelt out: documents are
first compared with one leader for each shingle, and afterwards only if they are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from landalloc.llm.components import components
from landalloc.llm.packed_texts import Block, Numbers, ask_buckets, block_rows, bucket_bits, lay_out
from landalloc.runtime import materialize, materialize_bucketed

SET = "row bigint, n_shingles bigint, digest bigint, digest2 bigint, prefix bigint, tokens array<struct<token:bigint,place:int>>, members binary"
#: Bytes of a shingle's fingerprint by which its frequency is found.
TOKEN_BYTES = 4
#: Rounds of comparisons with leaders before all pairs that are left.
LEADER_ROUNDS = 2
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mixed(values: np.ndarray, by: np.uint64) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * by
    return values ^ (values >> np.uint64(29))


def shingles(row: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document (place in the block) and fingerprint of each distinct shingle of a block, in order.

    A document of fewer words than ``width`` has one shingle of all its words.
    """
    starts = np.array(row["starts"], np.int64)
    block = Block(row["data"].lower(), starts)  # on bytes, this changes A to Z only
    edge = np.zeros(len(block.data) + 1, bool)
    edge[starts] = True
    word = np.append(~SPACE[block.data], False)
    first = np.flatnonzero(word & (edge | ~np.concatenate(([False], word[:-1]))))
    last = np.flatnonzero(word[:-1] & (edge[1:] | ~word[1:])) + 1
    words = block.fingerprints(first, last - first) if len(first) else np.zeros(0, np.uint64)
    # Among documents that start at the same place, only the last one has text.
    owner = np.searchsorted(starts, first, side="right") - 1
    count = np.bincount(owner, minlength=len(starts))
    left = np.repeat(np.cumsum(count), count) - np.arange(len(words))  # words from here to the document's end
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        later = np.zeros(len(words), np.uint64)
        later[: len(words) - k] = words[k:]
        total += np.where(left > k, mixed(later, ODD[k % len(ODD)] + np.uint64(2 * (k // len(ODD)))), np.uint64(k + 1))
    whole = (left >= width) | (left == np.repeat(count, count))
    owner, values = owner[whole], mixed(total[whole], ODD[0])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (np.diff(owner) > 0) | (np.diff(values) > 0)
    return owner[new], values[new]


def need(a: int, b: int, percent: int) -> int:
    """Shared shingles that two sets of these sizes need: 100 * shared >= percent * (a + b - shared)."""
    return -(-percent * (a + b) // (100 + percent))


def describe_sets(blocks: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    """A row for each document: ``row`` (unique), size, two digests of the set, and those of the prefix.

    ``tokens`` are the prefix's shingles that other documents have too; only with any of them
    does the row carry its whole ``members``.
    """
    size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    bits = bucket_bits(size // 6)  # about one shingle for each word

    def numbers(row: dict) -> Numbers:
        return Numbers(shingles(row, width)[1], bits, TOKEN_BYTES)

    own = [StructField(k, blocks.schema[k].dataType.elementType) for k in keys]
    schema = StructType(own + _parse_datatype_string(SET).fields)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for row in block_rows(batches):
            owner, values = shingles(row, width)
            known = Numbers(values, bits, TOKEN_BYTES)
            classes = known.answered(row["classes"])[known.inverse]
            shared = (classes > 0) | (known.counts > 1)[known.inverse]
            order = np.lexsort((values, classes, owner))
            bounds = np.searchsorted(owner, np.arange(len(row["starts"]) + 1)).tolist()
            made = []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                n, own = b - a, values[a:b]
                prefix = order[a : a + n - -(-percent * n // 100) + 1] if n else order[:0]
                places = np.flatnonzero(shared[prefix])
                tokens = [{"token": t, "place": k} for t, k in zip(values[prefix[places]].view(np.int64).tolist(), places.tolist(), strict=True)]
                sums = [int(mixed(v, by).sum(dtype=np.uint64).view(np.int64)) for v, by in ((own, ODD[1]), (own, ODD[2]), (values[prefix], ODD[3]))]
                made.append((row["block"] + i, n, *sums, tokens, own.tobytes() if len(tokens) else None))
            columns = [row[k] for k in keys] + list(zip(*made, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, arrow, strict=True)], schema=arrow)

    classes = ask_buckets(blocks.select("block", "starts", "data"), numbers, TOKEN_BYTES, "classes")
    return materialize(blocks.join(classes.hint("shuffle_hash"), "block", "left").mapInArrow(describe, schema), "shingle_sets")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of rows whose whole sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                good.append(shared >= need(len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    members = sets.where("members IS NOT NULL")
    both = pairs.join(members.select(F.col("row").alias("a"), F.col("members").alias("x")), "a").join(
        members.select(F.col("row").alias("b"), F.col("members").alias("y")), "b"
    )
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the components that ``links`` between its rows make of its present ones."""
    part = members.select("row", "part")
    edges = links.join(part.toDF("a", "x"), "a").join(part.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = components(edges).toDF("part", "merged")
    return materialize(members.join(merged, "part", "left").select("row", "group", F.coalesce("merged", "part").alias("part")), "members")


def connect(sets: DataFrame, percent: int) -> DataFrame:
    """``row`` and ``part`` (a row of its component) for one row of each distinct set that may be similar to another."""
    rows = sets.where("members IS NOT NULL")
    distinct = rows.groupBy("n_shingles", "digest", "digest2").agg(F.min("row").alias("row")).select("row")
    rows = rows.join(distinct, "row")
    groups = rows.groupBy("n_shingles", "prefix").agg(F.min("row").alias("group"), F.min_by("tokens", "row").alias("tokens"))
    members = rows.join(groups.drop("tokens"), ["n_shingles", "prefix"]).select("row", "group", F.col("row").alias("part"))
    members = materialize(members, "members")
    entries = groups.select("group", F.col("n_shingles").alias("n"), F.inline("tokens"))
    shared = entries.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    entries = materialize(entries.join(shared.select("token"), "token"), "prefixes")

    # The rarest shingle that two sets share has only unshared ones before it, and both can have only so many.
    needed = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    fit = (F.col("place") <= F.col("n") - needed) & (F.col("at") <= F.col("m") - needed)

    pairs = members.where("row <> group").select(F.col("row").alias("a"), F.col("group").alias("b"))
    for round_ in range(LEADER_ROUNDS + 1):
        parts = members.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        here = entries.join(parts, "group")
        # The document with the fewest rarer shingles is the one most like the others.
        order = F.xxhash64("group", F.lit(round_)).alias("by")
        lead = F.min(F.struct(F.col("place").alias("at"), order, F.col("group").alias("g"), F.col("n").alias("m"), F.col("low").alias("part")))
        apart = here.groupBy("token").agg(lead.alias("lead"), F.min("low").alias("l"), F.max("high").alias("h")).where("l < h")
        if round_ < LEADER_ROUNDS:
            with_leader = here.join(apart.select("token", "lead.*"), "token").where((F.col("low") != F.col("part")) & fit)
            pairs = pairs.unionByName(with_leader.select(F.col("group").alias("a"), F.col("g").alias("b")))
        else:
            still = here.join(apart.select("token"), "token")
            other = still.select("token", F.col("group").alias("g"), F.col("n").alias("m"), F.col("place").alias("at"), F.col("low").alias("l"), F.col("high").alias("h"))
            differ = F.least("low", "l") < F.greatest("high", "h")
            paired = still.join(other, "token").where((F.col("group") < F.col("g")) & differ & fit).select("group", "g")
            paired = paired.unionByName(parts.where("low < high").select("group", F.col("group").alias("g"))).distinct()
            left = paired.join(members.toDF("a", "group", "x"), "group").join(members.toDF("b", "g", "y"), "g")
            pairs = left.where("x <> y").select("a", "b")
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = materialize(verified(ordered, sets, percent), "similar")
        members = members if links.isEmpty() else relabel(members, links)
        pairs = pairs.limit(0)
    return members.select("row", "part")


def join_similar(blocks: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    sets = describe_sets(blocks, keys, width, percent)
    one = sets.groupBy("n_shingles", "digest", "digest2").agg(F.min("row").alias("first"))
    rows = sets.select(*[F.col(f"`{k}`") for k in keys], "row", "n_shingles", "digest", "digest2").join(one, ["n_shingles", "digest", "digest2"])
    # Documents without words equal each other, but are linked with nothing.
    rows = rows.withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("row")))
    parts = connect(sets, percent).toDF("first", "part")
    found = rows.join(parts, "first", "left").withColumn("component", F.coalesce("part", "first"))
    return found.select(*[F.col(f"`{k}`") for k in keys], "row", "n_shingles", "component")


def similar_documents(df: DataFrame, keys: list[str], text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """``keys``, ``row``, ``n_shingles`` and ``component`` for every document.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` in a hundred; documents connected by links have the same ``component``,
    the ``row`` of one of them. A-Z count as lower case. Null texts and texts without words have
    no shingles and no links; repeated rows are documents of their own.
    """
    return join_similar(materialize_bucketed(lay_out(df, keys, text), "text_blocks", "block"), keys, width, percent)


def without_near_duplicates(df: DataFrame, text: str = "text", width: int = 5, percent: int = 80, first: str | None = None) -> DataFrame:
    """The rows of ``df``, with only one document left of each component of similar ones: the one with the smallest ``first``.

    Near duplicates are linked as in :func:`similar_documents`. Columns and their order stay;
    documents without words all stay. Without a column ``first``, any of them may be left.
    """
    keys = [c for c in df.columns if c != text]
    held = [f"k{i}" for i in range(len(keys))]
    named = df.select(*[F.col(f"`{k}`").alias(h) for k, h in zip(keys, held, strict=True)], F.col(f"`{text}`").alias("text"))
    nothing = F.col("text").isNull().alias("no_text")
    blocks = materialize_bucketed(lay_out(named.withColumn("no_text", nothing), [*held, "no_text"], "text"), "text_blocks", "block")
    order = [held[keys.index(first)]] if first else []
    similar = join_similar(blocks, order, width, percent)
    kept = similar.groupBy("component").agg(F.min(F.struct(*order, "row")).alias("least")).select("least.row")
    inside = blocks.select("block", F.explode(F.sequence(F.col("block"), F.col("block") + F.size("starts") - 1)).alias("row"))
    flags = inside.join(kept, "row").groupBy("block").agg(F.collect_list("row").alias("rows"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.octet_length("data").cast("bigint")))
    documents = blocks.join(flags.hint("shuffle_hash"), "block").select(
        "block", "data", "rows", F.inline(F.arrays_zip(*held, "no_text", "starts", ends.alias("ends"), F.sequence(F.col("block"), F.col("block") + F.size("starts") - 1).alias("row")))
    )
    whole = F.when(~F.col("no_text"), F.expr("decode(substring(data, int(starts) + 1, int(ends - starts)), 'UTF-8')"))
    chosen = documents.where(F.array_contains("rows", F.col("row")))
    columns = {k: F.col(h) for k, h in zip(keys, held, strict=True)} | {text: whole}
    return chosen.select(*[columns[c].alias(c) for c in df.columns])
