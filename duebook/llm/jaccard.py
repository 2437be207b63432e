"""Exact near duplicates by Jaccard similarity of word shingles.

Documents with the same shingles form a class.  Two sets that are similar
enough must share some of their rarest shingles, so only those are compared
first: classes that share them with others are put into groups of similar
ones, a token-group matrix holds the union of rare shingles of each group, and
a class is checked against a group's members only where its overlap with that
union leaves a link possible.  No pair that reaches the threshold is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.components import components
from duebook.llm.shingles import shingle_set
from duebook.llm.staging import staged

#: Buckets of the frequency sketch, as a power of two, and slices it is summed in.
SKETCH_BITS, SLICES = 18, 64
#: Rare shingles that two similar sets share at least (fewer for tiny sets).
SHARED = 4
#: Sets in one group, and queries checked against it in one task.
GROUP_SETS = 512


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each hash bucket, over all texts.

    The sketch has a fixed size.  It only decides which shingles count as rare,
    so collisions cost time, never a result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _bucket(shingle_set(text, width)), 1)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [part.tobytes() for part in np.split(total, SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"], strict=True):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"slice": list(total), "counts": [part.tobytes() for part in total.values()]})

    kinds = "slice int, counts binary"
    rows = texts.select("text").mapInPandas(count, kinds).repartition(SLICES, "slice").mapInPandas(add, kinds).collect()
    out = np.zeros((SLICES, (1 << SKETCH_BITS) // SLICES), np.int64)
    for k, counts in rows:
        out[k] = np.frombuffer(counts, np.int64)
    return out.ravel()


def _digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of n shares with any set similar enough."""
    return -(-percent * n // 100)


def signatures(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Per document: id, set size ``n``, a digest of the set and its rarest shingles, rarest first."""
    frequencies = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts, width))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, digests, rare = [], [], []
            for text in batch["text"]:
                found = shingle_set(text, width)
                least = least_overlap(len(found), percent)
                order = np.argsort(frequencies.value[_bucket(found)], kind="stable")
                n.append(len(found))
                digests.append(_digest(found.tobytes()))
                rare.append(found[order[: len(found) - least + min(SHARED, least)]].view(np.int64))
            yield pd.DataFrame({"id": batch["id"], "n": n, "digest": digests, "rare": rare})

    return texts.mapInPandas(sign, f"id {dict(texts.dtypes)['id']}, n long, digest binary, rare array<long>")


def _candidates(signed: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of similar sets (digest, group), and the sets to check against
    each group (digest, group)."""
    rare = signed.filter("n > 0").select("digest", "n", F.posexplode("rare").alias("place", "shingle"))
    met = rare.groupBy("shingle").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low != high").select("shingle")
    shared = staged(rare.join(met, "shingle").distinct(), "shared-shingles")

    needed = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))
    # A little wider than the largest ratio of sizes, so that sets that link lie in the same or in neighbouring bands.
    band = F.floor(F.log("n") / F.log(F.lit(101 / percent))).cast("int")
    active = (
        shared.groupBy("digest", "n").agg(F.count("*").alias("met"), F.max_by("shingle", "place").alias("mark"))
        .filter(F.col("met") >= needed).select("digest", needed.alias("needed"), band.alias("band"), "mark")
    )
    parts = active.groupBy("mark", "band").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    part = F.pmod(F.xxhash64("digest"), F.col("parts"))
    groups = staged(active.join(parts, ["mark", "band"]).select("digest", "needed", "band", F.xxhash64("mark", "band", part).alias("group")), "set-groups")

    tokens = shared.select("digest", "shingle").join(groups, "digest")
    matrix = tokens.groupBy("shingle", "group", "band").agg(F.count("*").alias("holders"))
    near = F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))).alias("band")
    asked = tokens.select("shingle", "digest", "needed", F.col("group").alias("own"), near)
    overlap = (
        asked.join(matrix, ["shingle", "band"])
        .filter("`group` > own or `group` = own and holders > 1")
        .groupBy("digest", "group", "needed").agg(F.count("*").alias("overlap"))
    )
    return groups.select("digest", "group"), staged(overlap.filter("overlap >= needed").select("digest", "group"), "open-groups")


def links_of_group(ids: list, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple]:
    """Links between the sets that ask and the members (the rest), without
    those that only join what is joined already."""
    members, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    sizes = np.array([len(sets[k]) for k in members])
    owner = np.repeat(np.arange(len(members)), sizes)
    tokens = np.concatenate([sets[k] for k in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    root = {key: key for key in ids}

    def top(key):
        while root[key] != key:
            root[key] = key = root[root[key]]
        return key

    out = []
    for k in queries:
        first, last = np.searchsorted(tokens, sets[k], "left"), np.searchsorted(tokens, sets[k], "right")
        runs = last - first
        at = np.arange(runs.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs)
        both = np.bincount(owner[at], minlength=len(members))
        for m in np.flatnonzero(100 * both >= percent * (len(sets[k]) + sizes - both)):
            a, b = ids[k], ids[members[m]]
            if top(a) != top(b):
                root[top(a)] = top(b)
                out.append((a, b))
    return out


def _links(texts: DataFrame, classes: DataFrame, groups: DataFrame, opened: DataFrame, percent: int, width: int) -> DataFrame:
    """Check every set against the members of the groups opened for it."""
    load = opened.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    asks = opened.join(load, "group").select("digest", "group", F.pmod(F.xxhash64("digest"), F.col("parts")).alias("part"), F.lit(True).alias("asks"))
    members = groups.join(load, "group").select("digest", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"))
    roles = staged(asks.unionByName(members), "group-roles")
    kind = dict(texts.dtypes)["id"]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame({"id": batch["id"], "digest": batch["digest"], "shingles": [shingle_set(text, width).tobytes() for text in batch["text"]]})
            yield found[[_digest(x) == digest for x, digest in zip(found["shingles"], found["digest"], strict=True)]]

    wanted = roles.select("digest").distinct().join(classes, "digest")
    sets = staged(texts.join(wanted, "id").select("id", "digest", "text").mapInPandas(hashed, f"id {kind}, digest binary, shingles binary"), "opened-sets")

    def check(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy(bool)
        found = [] if asks.all() else links_of_group(frame["id"].tolist(), [np.frombuffer(x, np.uint64) for x in frame["shingles"]], asks, percent)
        return pd.DataFrame(found, columns=["a", "b"])

    return roles.join(sets.dropDuplicates(["digest"]), "digest").groupBy("group", "part").applyInPandas(check, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``,
    the least id that links lead to, the document's own included.

    Two documents link when they share at least ``percent`` of all the distinct
    shingles of ``width`` words that either has.  A null text, or one without
    words, has no shingles and no links.  Repeated rows get a row each, with the
    same result.  A row without an id belongs to the component of rows with the
    same shingles, and to none if there is no such row with an id.  An empty
    table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = staged(signatures(texts, percent, width), "signatures")
    classes = staged(signed.filter("n > 0").groupBy("digest").agg(F.min("id").alias("id")), "set-classes")
    groups, opened = _candidates(signed, percent)
    found = components(_links(texts, classes, groups, opened, percent, width))
    of_class = classes.join(found, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.select("id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(of_class, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
