import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from duebook.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def plain(conversations):
    """All nodes from dictionaries of whole beginnings."""
    paths = {key: tuple((role or "", text or "") for role, text in turns or ()) for key, turns in conversations}
    members, ends, children = defaultdict(set), defaultdict(set), defaultdict(set)
    for key, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(key)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].add(key)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return sorted((
        min(inside), len(node), min(members[node[:-1]]) if node else -1, len(inside), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, inside in members.items())


def found(conversations, **sizes):
    return sorted(tuple(-1 if value is None else value for value in row) for row in prefix_trie(conversations, **sizes).collect())


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 7, "shard_turns": 60}, {"shard_rows": 2, "shard_turns": 1}])
def test_random_conversations(spark, sizes):
    """Copies, beginnings of others, empty conversations and a long one, in shards of any size."""
    rng = random.Random(8)
    rows = [(key, [("user", rng.choice(["a", "bb", ""])) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))]) for key in rng.sample(range(5000), 300)]
    rows += [(key, [("user", "a"), ("assistant", "ccc")]) for key in range(6000, 6100)] + [(7000, [("user", "bb")] * 400), (7001, None), (-3, [(None, None)])]
    assert found(spark.createDataFrame(rows, TURNS), **sizes) == plain(rows)


def test_whole_table(spark, tables_root):
    turns = spark.read.parquet(f"{tables_root}/sf0.01/conversations.parquet")
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    assert found(whole, shard_rows=20) == plain([(row[0], [tuple(turn) for turn in row[1]]) for row in whole.collect()])


def test_odd_rows(spark):
    rows = [(1, [("user", "x" * 300_000), None]), (2, [("user", "x" * 300_000)]), (None, [("user", "a")])]
    table = spark.createDataFrame(rows, TURNS).withColumns({name: F.lit("x") for name in ("path", "name", "parent", "ids", "depth", "first")})
    assert found(table) == plain([(1, [("user", "x" * 300_000), ("", "")]), rows[1]])
    assert prefix_trie(table.limit(0)).count() == 0
