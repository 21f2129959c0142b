"""The tree of conversations that begin alike, against a plain count of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from landalloc.llm import prefix_tree as pt

SCHEMA = "conv_id bigint, turns array<struct<role string, text string>>, depth int, node string"


def by_counting(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every row of the result, from the members of every beginning."""
    members: dict[tuple, list[int]] = {}
    for key, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    children = {node: [c for c in members if c and c[:-1] == node] for node in members}

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), *below(node),
         hashlib.sha256(",".join(str(k) for k in m if len(conversations[k]) == len(node)).encode()).hexdigest())
        for node, m in members.items()}


def conversations(seed: int, n: int = 160) -> dict[int, list[tuple[str, str]]]:
    """Invented turns from a small stock, so that many conversations begin alike; a third are the same."""
    rng = random.Random(seed)
    stock = [(role, text) for role in ("user", "assistant", "") for text in ("", "yes", "é漢", "no: why", "why")]
    made = {rng.randint(-9000, 90_000): [rng.choice(stock[:5]) for _ in range(rng.choice([0, 1, 3, 6]))] for _ in range(n)}
    return {k: [stock[1], stock[2]] if i % 3 == 0 else v for i, (k, v) in enumerate(made.items())} | {7: [stock[1]] * 60}


@pytest.fixture(params=[True, False], ids=["one shard", "many shards"])
def shards(spark, request):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, old)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_a_plain_count(spark, shards, seed):
    given = conversations(seed)
    rows = [(k, [(r or None, t or None) for r, t in turns] or None, 1, "x") for k, turns in given.items()]
    rows += rows[:5] + [(None, [("user", "no key")], 1, "x")]  # repeats, and a row without a key
    found = [tuple(r) for r in pt.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert len(found) == len(set(found)) and set(found) == by_counting(given)


def test_few_or_no_conversations(spark):
    assert pt.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = pt.prefix_tree(spark.createDataFrame([(3, [], 1, "x")], SCHEMA)).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def test_queue_gives_all_items_in_order_however_often_it_spills():
    rng, queue = random.Random(4), pt.SpillingQueue(limit=7)
    items = [(rng.randint(0, 9), i) for i in range(300)]
    late = [(rng.randint(5, 9), i) for i in range(300, 400)]
    for item in items:
        queue.push(item)
    got = [item for key in range(5) for item in queue.pop_all((key,))]
    for item in late:
        queue.push(item)
    got += [item for key in range(5, 10) for item in queue.pop_all((key,))]
    assert queue.spilled > 40 and got == sorted(items + late) and not queue.heap and not queue.runs
