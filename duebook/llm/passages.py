"""Passages that repeat across documents, found by hashing lines and sentences.

Lines are cut further at sentence ends and normalised.  From each of these units
on, the shortest run with enough words is hashed.  Digests are grouped over all
documents; the first occurrence by rank stays, later ones go.  So nothing is
removed that doesn't stand together elsewhere, and a phrase that two authors
share by chance is left alone.  On request, shorter lines go too that many
documents have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import same_text, staged

#: Where a unit ends: at a line's end, or after a sentence.
UNIT_END = re.compile(r"(?<=\n)|(?<=[.!?] )|(?<=[。！？｡])")
#: Words that a run of repeated units needs to be removed.
MIN_WORDS = 20
#: Letters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def units(text: str) -> list[str]:
    """The text cut into lines and sentences; joined, they give the text again."""
    return [unit for unit in UNIT_END.split(text) if unit]


def word_count(unit: str) -> int:
    """Words between blanks; in scripts without blanks, two letters count as one."""
    return max(len(unit.split()), 0 if unit.isascii() else len(UNSPACED.findall(unit)) // 2)


def runs_of(text: str, min_words: int, with_lines: bool = False) -> np.ndarray:
    """First unit, end and digest of the shortest run of ``min_words`` from each
    unit on; ``with_lines`` adds every whole line that holds a letter or digit.
    A fourth column tells lines (1) from runs (0).

    A run is hashed in lower case with single blanks."""
    parts = units(text)
    plain = [" ".join(part.lower().split()).encode() for part in parts]
    words = np.concatenate([[0], np.cumsum([word_count(part) for part in parts], dtype=np.int64)])
    ends = np.searchsorted(words, words[:-1] + min_words).tolist()
    found = [(k, end, xxhash.xxh64_intdigest(b" ".join(plain[k:end])), 0) for k, end in enumerate(ends) if end <= len(parts)]
    if with_lines:
        opens = lambda k: k == 0 or parts[k - 1].endswith("\n")
        closes = lambda k: k + 1 == len(parts) or parts[k].endswith("\n")
        found += [(k, k + 1, xxhash.xxh64_intdigest(plain[k], seed=1), 1) for k in range(len(parts)) if opens(k) and closes(k) and any(map(str.isalnum, parts[k]))]
    return np.array(found, np.uint64).reshape(-1, 4)


def merged_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end in code points of what runs of units cover, in rising order."""
    ends = np.cumsum([0, *map(len, units(text))]).tolist()
    found: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        start, end = ends[first], ends[last]
        if found and found[-1][1] >= start:
            start, before = found.pop()
            end = max(end, before)
        found.append((start, end))
    return found


def later_runs(texts: DataFrame, min_words: int, min_docs: int | None) -> DataFrame:
    """``id``, ``version`` and ``runs`` (first unit and end) of all runs that stand
    elsewhere first, from the columns ``rank``, ``id``, ``version`` and ``text``."""
    kinds = dict(texts.dtypes)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs_of(text, min_words, min_docs is not None) for text in batch["text"]]
            sizes = [len(runs) for runs in found]
            place, end, digest, is_line = np.concatenate([*found, np.empty((0, 4), np.uint64)]).T
            yield pd.DataFrame({
                "rank": batch["rank"].repeat(sizes), "id": batch["id"].repeat(sizes), "version": batch["version"].repeat(sizes),
                "place": place.astype(np.int32), "end": end.astype(np.int32), "digest": digest.copy().view(np.int64), "is_line": is_line.astype(bool),
                "is_new": np.concatenate([*(~pd.Series(runs[:, 2]).duplicated().to_numpy() for runs in found), np.empty(0, bool)]).astype(bool),
            })

    runs = texts.mapInPandas(hashed, f"rank {kinds['rank']}, id {kinds['id']}, version long, place int, end int, digest long, is_line boolean, is_new boolean")
    place = F.struct("rank", "id", "version", "place")
    enough = F.lit(True) if min_docs is None else ~F.bool_or("is_line") | (F.count_if("is_new") >= min_docs)
    first = runs.groupBy("digest").agg(F.count("*").alias("times"), enough.alias("enough"), F.min(place).alias("first")).filter("times > 1 and enough")
    later = runs.join(first, "digest").filter(place != F.col("first"))
    return later.groupBy("id", "version").agg(F.collect_set(F.struct("place", "end")).alias("runs"))


def without_repeats(docs: DataFrame, rank: Column | None = None, min_words: int = MIN_WORDS, min_docs: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the text without later occurrences,
    and ``removed``, their (start, end) in the original text in code points.

    ``rank`` says which occurrence counts as the first, by default that of the
    smallest id; within a document it is the first by place.  With ``min_docs``, a
    whole line of fewer words goes too if so many documents have it.  Null texts become
    empty ones; a text of nothing but repeats becomes empty too.  Repeated rows
    are one document and get a row each with the same text.  A null id comes
    before all others; other columns are ignored.
    """
    key = F.col(id_col)
    texts = docs.select(key.alias("id"), (key if rank is None else rank).alias("rank"), same_text(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    places = staged(later_runs(texts, min_words, min_docs), "repeated-runs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed = [], []
            for text, later in zip(batch["text"], batch["runs"], strict=True):
                runs = [] if later is None else merged_spans(text, [(run["place"], run["end"]) for run in later])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in runs])
            yield pd.DataFrame({"id": batch["id"], "text": kept, "removed": removed})

    later = places.withColumnsRenamed({"id": "later_id", "version": "later_version"})
    same = F.col("id").eqNullSafe(F.col("later_id")) & (F.col("version") == F.col("later_version"))
    joined = texts.join(later, same, "left").select("id", "text", "runs")
    return joined.mapInPandas(cut, f"id {dict(texts.dtypes)['id']}, text string, removed array<struct<start:long,end:long>>").withColumnRenamed("id", id_col)
