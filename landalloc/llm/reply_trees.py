"""Conversations from trees of replies: pick each tree's best branches and format them as training text.

Paths are found by self-joins that double their reach each time, so a thread of a thousand
replies takes ten of them, and rows stay small: texts join only once the paths are chosen.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landalloc.llm.textrows import map_texts
from landalloc.runtime import materialize

START, END, BREAK = "<|turn|>", "<|end|>", "<|nl|>"
#: Control strings of this and other chat formats. A backslash behind their first character makes them plain text.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)")

FORMATTED = "formatted string, loss_spans array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[dict], learn_from: str = "assistant") -> tuple[str, list[dict]]:
    """One text of all turns, and where in it (in code points) the escaped texts of the role to learn stand."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = f"{START}{escape(role).replace('\n', BREAK)}\n"
        if role == learn_from:
            spans.append({"start": at + len(head), "length": len(text)})
        parts += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = [t.removesuffix(f"{END}\n").partition("\n") for t in formatted.split(START)[1:]]
    return [(unescape(role.replace(BREAK, "\n")), unescape(text)) for role, _, text in turns]


def read_learned(formatted: str, spans: list[dict]) -> str:
    """All text under the loss mask, as it was before it was escaped."""
    return "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)


def branch_nodes(replies: DataFrame, branches: int) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``above`` (distance to the leaf) along the best branches of each tree.

    Rows are joined on ``tree``, which must not be null; :func:`format_reply_trees` wraps it for that.
    """
    links = replies.select("tree", "node", F.when(F.col("parent") != F.col("node"), F.col("parent")).alias("parent"), "score")
    known = links.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    # A reply to a message that is missing starts a tree of its own.
    links = links.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("total"),
        F.lit(1).cast("bigint").alias("length"),
    )
    jumps = [materialize(links, "replies")]
    limit = jumps[0].count().bit_length() + 1
    while not (open_jumps := jumps[-1].where("up IS NOT NULL")).isEmpty():
        if len(jumps) > limit:
            raise ValueError("replies refer to each other in a circle")
        last = jumps[-1]
        further = last.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("length").alias("longer"))
        reached = open_jumps.join(further, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("longer")).alias("length")
        )
        jumps.append(materialize(reached.unionByName(last.where("up IS NULL")), "replies"))
    answered = jumps[0].where("up IS NOT NULL").select("tree", F.col("up").alias("node"))
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "node")
    leaves = jumps[-1].join(answered, ["tree", "node"], "left_anti").withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    path = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("above"))
    for k, jump in enumerate(jumps[:-1]):
        step = jump.where("up IS NOT NULL").select("tree", "node", "up")
        higher = path.join(step, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), F.col("above") + (1 << k))
        path = path.unionByName(higher.toDF("tree", "leaf", "node", "above"))
        path = materialize(path, "branches")
    return path


def format_reply_trees(replies: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``leaf`` and the columns of ``FORMATTED``: each tree's ``branches`` best root-to-leaf paths.

    ``replies`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null for the first
    message), ``role``, ``text`` and ``score``. Branches rank by mean score, then the longer one,
    then the smaller node. Rows with a null ``tree`` are one tree. Null roles, texts and scores
    count as empty and 0; an empty table gives no conversation; replies in a circle are an error.
    """
    # Joins match a struct that holds a null, but no null.
    replies = replies.withColumn("tree", F.struct("tree"))
    path = branch_nodes(replies, branches)
    turns = path.join(replies.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns")
    )

    def start() -> Callable[[list], list[tuple]]:
        return lambda rows: [format_turns(t) for t in rows]

    return map_texts(turns.withColumn("tree", F.col("tree.tree")), ["tree", "leaf"], "turns", FORMATTED, start)
