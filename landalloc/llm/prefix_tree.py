"""The tree of conversations that begin alike: what each shared beginning is worth to whoever stores or computes it once.

Totals go up the tree by time-forward processing. Conversations are dealt out in the order of their
turns, so a shard holds whole subtrees, but for the nodes on its two edges. In each shard the nodes
are sorted by level, deepest first; a node takes the totals that its children have left for it in a
priority queue, adds its own and leaves the sum for its parent. The edge nodes of all shards, of
which each shard has no more than its first and last conversations have turns, are then added up and
processed in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from landalloc.runtime import materialize

#: Messages that a queue holds in memory.
QUEUED = 200_000
ROWS_AT_ONCE = 5000
#: Bytes that stand for a turn. Of its SHA-256, they tell any two turns apart.
TURN = 16
#: Conversations whose keys agree but for these last bits are listed together.
KEY_BITS = 12
NO_KEYS = hashlib.sha256().hexdigest()

NODE = StructType([
    StructField("depth", IntegerType()), StructField("node", BinaryType()), StructField("parent", BinaryType()),
    StructField("size", LongType()), StructField("n_convs", LongType()), StructField("conv_id", LongType()),
    StructField("ends", StringType()), StructField("edge", BooleanType()), StructField("n_children", LongType()),
    StructField("n_leaves", LongType()), StructField("saved_tokens", LongType()), StructField("parent_conv_id", LongType()),
])


@dataclass
class Node:
    """A beginning of conversations, with the totals of what has been added up below it so far."""

    depth: int
    node: bytes
    parent: bytes | None
    size: int
    n_convs: int = 0
    conv_id: int | None = None
    ends: str | None = None
    edge: bool = False
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    parent_conv_id: int | None = None

    def row(self) -> tuple:
        return tuple(self.__dict__.values())


@dataclass
class SpillingQueue:
    """A priority queue that moves sorted runs of items to unnamed files of the task when it holds too many."""

    limit: int = QUEUED
    heap: list[tuple] = field(default_factory=list)
    runs: list[tuple[tuple, int, Iterator[tuple]]] = field(default_factory=list)
    spilled: int = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self.spill()

    def spill(self) -> None:
        file = tempfile.TemporaryFile()
        for item in sorted(self.heap):
            pickle.dump(item, file, pickle.HIGHEST_PROTOCOL)
        n, self.heap = len(self.heap), []
        file.seek(0)
        self.spilled += 1
        self.advance(self.spilled, (pickle.load(file) for _ in range(n)))

    def advance(self, run: int, items: Iterator[tuple]) -> None:
        for item in items:
            heapq.heappush(self.runs, (item, run, items))
            return

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Take out the items that begin with ``key``, in order. None smaller may be left."""
        while True:
            in_run = self.runs and (not self.heap or self.runs[0][0] < self.heap[0])
            first = self.runs[0][0] if in_run else self.heap[0] if self.heap else None
            if first is None or first[: len(key)] != key:
                return
            if in_run:
                _, run, items = heapq.heappop(self.runs)
                self.advance(run, items)
            else:
                heapq.heappop(self.heap)
            yield first


def tree_nodes(rows: Iterable[tuple[bytes, list[int], str, int, int]]) -> Iterator[Node]:
    """The nodes of conversations in order of their turns: path, sizes of the texts, keys, their number and the least.

    Rows with one path follow each other by key. The beginnings of the first and the last path are edge nodes.
    """
    stack: list[Node] = []
    before = None
    for path, same in groupby(rows, key=lambda row: row[0]):
        turns, common = len(path) // TURN, -1
        if before is not None:
            common = next((i for i in range(min(turns, len(before) // TURN)) if path[i * TURN : (i + 1) * TURN] != before[i * TURN : (i + 1) * TURN]),
                          min(turns, len(before) // TURN))
        while len(stack) > common + 1:
            yield stack.pop()
        keys, sizes = hashlib.sha256(), []
        n, least = 0, None
        for _, sizes, listed, some, first in same:
            keys.update(("," if n else "").encode() + listed.encode())
            n, least = n + some, first if least is None else least
        for depth in range(common + 1, turns + 1):
            parent = stack[-1].node if stack else None
            digest = hashlib.blake2b((parent or b"") + path[(depth - 1) * TURN : depth * TURN] if depth else b"", digest_size=TURN).digest()
            stack.append(Node(depth, digest, parent, sizes[depth - 1] if depth else 0, edge=before is None))
        stack[-1].n_convs, stack[-1].conv_id, stack[-1].ends = n, least, keys.hexdigest()
        before = path
    while stack:
        stack[-1].edge = True
        yield stack.pop()


def time_forward(nodes: Iterable[Node], queue: SpillingQueue) -> Iterator[Node]:
    """Nodes, deepest first, with the totals of their subtrees and, unless it is an edge node, their parent's ``conv_id``.

    A node comes out when its parent has got all messages: the least key among them is the first. Edge nodes come out
    at once, with the totals of their other children only.
    """
    for node in nodes:
        least = None
        for *_, child in queue.pop_all((-node.depth, node.node)):
            if least is None:
                least = node.conv_id = min(child.conv_id, child.conv_id if node.conv_id is None else node.conv_id)
            node.n_convs += child.n_convs
            node.n_children += 1
            node.n_leaves += child.n_leaves
            node.saved_tokens += child.saved_tokens
            child.parent_conv_id = None if node.edge else least
            yield child
        if node.edge:
            yield node
            continue
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.size
        if node.parent is None:
            yield node
        else:
            queue.push((1 - node.depth, node.parent, node.conv_id, node.node, node))


def _table(nodes: Iterator[Node]) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(NODE)
    for some in batched(nodes, ROWS_AT_ONCE):
        columns = zip(*(n.row() for n in some), strict=True)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(low, ROWS_AT_ONCE).columns), strict=True)


def _pass_up(nodes: DataFrame) -> DataFrame:
    """:func:`time_forward` in every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _table(time_forward((Node(*row) for row in _rows(batches)), SpillingQueue()))

    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(run, NODE)


def _digest(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.substring(F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256), 1, 2 * TURN)


def prefix_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0) to whole conversations.

    ``turns`` is an array of structs with ``role`` and ``text`` (null: empty); null and empty arrays are conversations
    without turns. ``key`` is a whole number, and belongs to one conversation; a row given twice counts once, and
    rows without a key are left out. No conversation, no node.

    ``conv_id`` is the least key of the conversations that begin so, ``parent_conv_id`` that of the beginning one
    turn shorter, ``n_convs`` their number, ``n_children`` the number of beginnings one turn longer. ``n_leaves`` counts
    the nodes without children and ``saved_tokens`` the bytes of repeated turns in the whole subtree. ``ends_sha256``
    is the digest of the keys of conversations that end here, in ascending order.
    """
    given = F.coalesce(F.col(f"`{turns}`"), F.array().cast(conversations.schema[turns].dataType))
    paths = conversations.select(F.col(f"`{key}`").cast("bigint").alias("key"), given.alias("turns")).where("key IS NOT NULL").select(
        "key", F.unhex(F.array_join(F.transform("turns", _digest), "")).alias("path"),
        F.transform("turns", lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("bigint")).alias("sizes"))
    # Equal conversations, however many, become a row for every few thousand keys.
    listed = paths.groupBy("path", F.shiftright("key", KEY_BITS).alias("some")).agg(
        F.first("sizes").alias("sizes"), F.sort_array(F.collect_set("key")).alias("keys"))
    ordered = listed.repartitionByRange("path").sortWithinPartitions("path", "some").select(
        "path", "sizes", F.array_join("keys", ",").alias("listed"), F.size("keys").alias("n"), F.get("keys", F.lit(0)).alias("least"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _table(tree_nodes(_rows(batches)))

    shards = materialize(_pass_up(ordered.mapInArrow(build, NODE)), "prefix-tree")
    edges = shards.where("edge").groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent", "size", "ends")], F.min("conv_id").alias("conv_id"), F.lit(False).alias("edge"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.lit(None).cast("bigint").alias("parent_conv_id"))
    tops = materialize(_pass_up(edges.select(*NODE.names).repartition(1)), "prefix-tree-tops")
    inner = shards.where("NOT edge")
    under_tops = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").join(
        tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").select(*NODE.names)
    return inner.where("parent_conv_id IS NOT NULL").unionByName(under_tops).unionByName(tops).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_KEYS)).alias("ends_sha256"))
