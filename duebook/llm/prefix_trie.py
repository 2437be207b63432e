"""Which beginnings conversations share, as a trie of their turns.

Conversations are sorted, so that those with a common beginning stand together,
and cut into shards.  A shard writes its part of the trie as balanced
parentheses.  Everything about a subtree is then a difference of running sums
between a parenthesis and the one that closes it: conversations, leaves (pairs
``()``) and savings.

Only the first and the last conversation of a shard can have nodes in common
with other shards.  These spines, with the sums of what hangs on them, are the
conversations of the next level, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.staging import staged
from duebook.session import bounded

#: Parentheses whose lowest excess is kept as one number.
BLOCK = 64
#: Turns and conversations that a shard holds at most, if one conversation isn't longer.
SHARD_TURNS, SHARD_ROWS = 40_000, 4_000
#: Ids that one piece of a list of members holds.
PIECE_IDS = 1000
#: Bytes of a turn's digest.
DIGEST = 16

#: What a path carries for each of its nodes (the root included) from subtrees
#: that an earlier level cut off: smallest member, members, children, leaves, savings.
WEIGHTS = ("first", "members", "children", "leaves", "saved")
NODE = "name binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SCHEMA = f"kind string, path binary, sizes array<long>, {', '.join(f'{name} array<long>' for name in WEIGHTS)}, {NODE}, ids string, smallest_id long"
NO_MEMBER = np.iinfo(np.int64).max


class Parentheses:
    """Balanced parentheses with a tree of the lowest excess in each block."""

    def __init__(self, is_open: np.ndarray):
        self.is_open = is_open
        excess = np.cumsum(np.where(is_open, 1, -1))
        self.leaves = 1 << max(0, (-(-len(excess) // BLOCK) - 1)).bit_length()
        self.excess = np.concatenate([excess, np.full(self.leaves * BLOCK - len(excess), -1)])
        self.lowest = np.empty(2 * self.leaves, np.int64)
        self.lowest[self.leaves :] = self.excess.reshape(-1, BLOCK).min(1)
        for node in range(self.leaves - 1, 0, -1):
            self.lowest[node] = min(self.lowest[2 * node], self.lowest[2 * node + 1])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses at ``opens`` are closed: the next place with less excess."""
        target = self.excess[opens] - 1
        block = opens // BLOCK
        found = self._in_block(block, opens % BLOCK, target)
        left = np.flatnonzero(found < 0)
        node = block[left] + self.leaves
        goal = target[left]
        climbing = np.ones(len(left), bool)
        while climbing.any():
            # Up until the neighbour on the right holds a low enough place.
            is_left = node % 2 == 0
            there = climbing & is_left
            there[there] = self.lowest[node[there] + 1] <= goal[there]
            node = np.where(there, node + 1, np.where(climbing, node // 2, node))
            climbing &= ~there
        while (down := node < self.leaves).any():
            left_child = 2 * node[down]
            node[down] = left_child + (self.lowest[left_child] > goal[down])
        found[left] = self._in_block(node - self.leaves, np.full(len(left), -1), goal)
        return found

    def _in_block(self, block: np.ndarray, after: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place of each block behind ``after`` with that excess, or -1."""
        found = np.full(len(block), -1)
        for start in range(0, len(block), 1 << 14):
            part = slice(start, start + (1 << 14))
            places = self.excess.reshape(-1, BLOCK)[block[part]]
            hits = (places <= target[part, None]) & (np.arange(BLOCK) > after[part, None])
            found[part] = np.where(hits.any(1), block[part] * BLOCK + hits.argmax(1), -1)
        return found


def smallest_of_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest value of each range ``starts <= place < ends``, none of them empty."""
    width = np.frexp(ends - starts)[1] - 1
    result, level = np.empty(len(starts), values.dtype), values
    for power in range(int(width.max(initial=0)) + 1):
        now = width == power
        result[now] = np.minimum(level[starts[now]], level[ends[now] - (1 << power)])
        if 1 << power < len(level):
            level = np.minimum(level[: -(1 << power)], level[1 << power :])
    return result


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * DIGEST] == b[: middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class Shard:
    """The trie of sorted paths, each of them a conversation or a spine of the level before."""

    def __init__(self, paths: list[dict]):
        own = {name: [] for name in WEIGHTS}
        sizes, depths, parents, opens, names = [], [], [], [], []
        self.ended: dict[int, list[int]] = {}
        trail, before, places = [], b"", 0
        for path in paths:
            digests = path["path"]
            shared = 1 + shared_turns(before, digests) if trail else 0
            places += len(trail) - shared
            del trail[shared:]
            for depth in range(shared, len(digests) // DIGEST + 1):
                parent = trail[-1] if trail else -1
                trail.append(len(sizes))
                parents.append(parent)
                depths.append(depth)
                sizes.append(path["sizes"][depth - 1] if depth else 0)
                names.append(hashlib.sha256(names[parent] + digests[(depth - 1) * DIGEST : depth * DIGEST]).digest() if depth else b"")
                opens.append(places)
                places += 1
                for name in WEIGHTS:
                    own[name].append(NO_MEMBER if name == "first" else 0)
            if path["conv_id"] is not None:
                own["first"][trail[-1]] = min(own["first"][trail[-1]], path["conv_id"])
                own["members"][trail[-1]] += 1
                self.ended.setdefault(trail[-1], []).append(path["conv_id"])
            else:
                for name in WEIGHTS:
                    for node, value in zip(trail, path[name], strict=True):
                        own[name][node] = min(own[name][node], value) if name == "first" else own[name][node] + value
            before = digests
            if path is paths[0]:
                self.first_trail = trail.copy()
        self.last_trail, self.first_path, self.last_path, self.names = trail, paths[0], paths[-1], names
        self.depths, self.parents = np.array(depths), np.array(parents)
        self.own = {name: np.array(values, np.int64) for name, values in own.items()}
        self._sum_up(np.array(sizes, np.int64), np.array(opens))

    def _sum_up(self, sizes: np.ndarray, opens: np.ndarray) -> None:
        """Everything about subtrees, from running sums between two parentheses."""
        count, own = len(sizes), self.own
        is_open = np.zeros(2 * count, bool)
        is_open[opens] = True
        rank = np.concatenate([[0], np.cumsum(is_open)])
        starts, ends = np.arange(count), rank[Parentheses(is_open).find_close(opens)]

        def within(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[ends] - sums[starts]

        self.members = within(own["members"])
        self.first = smallest_of_ranges(own["first"], starts, ends)
        self.children = own["children"] + np.bincount(self.parents[1:], minlength=count)
        # A pair "()" is a leaf, unless its children were cut off in an earlier level.
        self.is_leaf = ~is_open[opens + 1] & (own["children"] == 0)
        self.leaves = within(self.is_leaf + own["leaves"])
        self.own_savings = (self.members - 1) * sizes
        self.saved = within(self.own_savings + own["saved"])

    def finished(self, is_last: bool) -> Iterator[dict]:
        """Nodes that no other shard can have; with ``is_last``, all nodes.

        The smallest member of a parent on a spine isn't known yet; its name stands for it."""
        spine = set() if is_last else {*self.first_trail, *self.last_trail}
        is_first_level = self.first_path["conv_id"] is not None
        for node, parent in enumerate(self.parents.tolist()):
            if node in spine:
                continue
            yield {
                "kind": "node", "name": None if is_first_level else self.names[node], "parent": self.names[parent] if parent in spine else None,
                "depth": int(self.depths[node]), "conv_id": int(self.first[node]), "parent_conv_id": int(self.first[parent]) if parent >= 0 and parent not in spine else None,
                "n_convs": int(self.members[node]), "n_children": int(self.children[node]), "n_leaves": int(self.leaves[node]), "saved_tokens": int(self.saved[node]),
                "ends_sha256": hashlib.sha256(",".join(map(str, self.ended.get(node, ()))).encode()).hexdigest() if is_first_level else None,
            }

    def spines(self) -> Iterator[dict]:
        """The first and the last path with what hangs on them, and who ends there."""
        spine = dict.fromkeys([*self.first_trail, *self.last_trail])
        on_spine = np.zeros(len(self.parents), bool)
        on_spine[list(spine)] = True
        rest = {"members": self.members.copy(), "children": self.children.copy(), "leaves": self.leaves - self.is_leaf, "saved": self.saved - self.own_savings, "first": self.own["first"].copy()}
        hanging = np.flatnonzero(~on_spine & on_spine[self.parents])
        np.minimum.at(rest["first"], self.parents[hanging], self.first[hanging])
        for node in spine:
            if node:
                parent = self.parents[node]
                for name, values in (("members", self.members), ("children", np.ones_like(self.members)), ("leaves", self.leaves), ("saved", self.saved)):
                    rest[name][parent] -= values[node]
            for start in range(0, len(self.ended.get(node, ())), PIECE_IDS):
                piece = self.ended[node][start : start + PIECE_IDS]
                yield {"kind": "ids", "name": self.names[node], "ids": ",".join(map(str, piece)), "smallest_id": piece[0]}
        for path, trail in ((self.first_path, self.first_trail), (self.last_path, self.last_trail)):
            if spine:
                yield {"kind": "path", "path": path["path"], "sizes": path["sizes"]} | {
                    name: [int(rest[name][node]) if node in spine else NO_MEMBER if name == "first" else 0 for node in trail] for name in WEIGHTS}
            for node in trail:
                spine.pop(node, None)


def _level(paths: DataFrame, shard_rows: int, shard_turns: int, is_last: bool) -> DataFrame:
    """One level of the trie: finished nodes, and spines for the next level."""

    def as_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        rows = list(rows)
        for start in range(0, len(rows), 10_000):
            part = rows[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([row.get(field.name) for row in part], field.type) for field in arrow], schema=arrow)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, turns = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            shard = Shard(waiting)
            yield from as_batches(shard.finished(is_last))
            if not is_last:
                yield from as_batches(shard.spines())

        for batch in batches:
            for path in batch.to_pylist():
                size = len(path["path"]) // DIGEST
                if waiting and not is_last and (len(waiting) >= shard_rows or turns + size > shard_turns):
                    yield from close()
                    waiting, turns = [], 0
                waiting.append(path)
                turns += size
        if waiting:
            yield from close()

    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))
    in_order = paths.coalesce(1) if is_last else paths.repartitionByRange("path", "conv_id")
    return staged(in_order.sortWithinPartitions("path", "conv_id").mapInArrow(encode, SCHEMA), "trie")


def _digests(pieces: DataFrame) -> DataFrame:
    """The digest of each node's members, taken piece by piece in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["name"] != name:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = row["name"], hashlib.sha256(row["ids"].encode())
                else:
                    state.update(f",{row['ids']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["name", "late_ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["name", "late_ends"])

    return pieces.repartition("name").sortWithinPartitions("name", "smallest_id").select("name", "ids").mapInArrow(run, "name binary, late_ends string")


def prefix_trie(conversations: DataFrame, shard_rows: int = SHARD_ROWS, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conversations`` has a whole-numbered ``conv_id``, each once, and ``turns``, an array of
    structs with ``role`` and ``text``; a null role, text or turn counts as empty,
    null turns as no turns.  Rows without an id are left out, other columns are
    ignored, and an empty table gives an empty result.

    A node is named by its smallest conversation and its depth.  It has the
    smallest conversation of its parent, the number of conversations that start
    with it, of children, of nodes without children below it (itself included),
    the characters saved below it by storing each node's text once, and the
    SHA-256 of the ids that end at it, in ascending order.
    """
    empty = F.lit("")
    role, text = (lambda turn: F.coalesce(turn["role"], empty)), (lambda turn: F.coalesce(turn["text"], empty))
    digest = lambda turn: F.substring(F.sha2(F.concat(F.length(role(turn)).cast("string"), F.lit(":"), role(turn), text(turn)).cast("binary"), 256), 1, 2 * DIGEST)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.length(text(turn)).cast("long")).alias("sizes"),
        *(F.lit(None).cast("array<long>").alias(name) for name in WEIGHTS),
    )
    paths, levels, is_last = staged(paths, "conversation-paths"), [], False
    while not is_last:
        rows, total = paths.agg(F.count("*"), F.coalesce(F.sum(F.length("path")), F.lit(0)) / DIGEST).first()
        is_last = rows <= shard_rows and total <= shard_turns
        levels.append(_level(paths, shard_rows, shard_turns, is_last))
        paths = levels[-1].filter("kind = 'path'").select(paths.columns)
        shard_rows, shard_turns = 2 * shard_rows, 2 * shard_turns
    found = reduce(DataFrame.unionByName, levels)
    nodes = found.filter("kind = 'node'").select(*(field.split()[0] for field in NODE.split(", ")))
    late = nodes.filter("name is not null")
    parents = late.select(F.col("name").alias("parent"), F.col("conv_id").alias("late_parent"))
    ends = _digests(found.filter("kind = 'ids'"))
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.join(bounded(parents), "parent", "left").join(bounded(staged(ends, "trie-ends")), "name", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "late_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", "late_ends", F.lit(nobody)).alias("ends_sha256"),
    )
