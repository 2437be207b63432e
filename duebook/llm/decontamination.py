"""Benchmark questions in training texts, re-parameterised ones included.

Words become templates: numbers, units after numbers and names within a
sentence turn into typed placeholders.  Windows of template words are hashed
and joined with those of the benchmark; so are windows of the words as they
stand, in lower case, since names can't be told in a text of one case.  Where a document repeats enough of an
item's template, the words behind the placeholders are compared: a question
that was asked anew swaps each name for one other name throughout, a chance
match doesn't.  Numbers may change one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.shingles import run_hashes
from duebook.llm.staging import same_text, staged
from duebook.session import bounded

#: Units that count as such after a number.
UNITS = "mm cm m km inches feet miles mg g kg tons pounds ounces ml l litres gallons seconds minutes hours days weeks months years mph kmh percent degrees dollars euros cents"
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
PLACEHOLDERS = f"{NUMBER}-{NAME}"


def template_words(text: Column) -> Column:
    """The words that hold a letter or digit, in lower case, without
    punctuation, with placeholders for numbers, units and names."""
    units = r"(?<=\p{N}\s?)(?:" + "|".join(UNITS.split()) + r")\b"
    numbered = F.regexp_replace(F.regexp_replace(text, units, UNIT), r"\p{N}[\p{N}.,]*", NUMBER)
    typed = F.when(text.rlike(r"\p{N}"), numbered).otherwise(text)
    named = F.regexp_replace(typed, r"(?<=[\p{Ll},;:]\s)\p{Lu}\p{Ll}+", NAME)
    plain = F.regexp_replace(named, rf"[^\p{{L}}\p{{N}}\s{PLACEHOLDERS}]+", "")
    return F.filter(F.split(F.lower(plain), r"\s+"), lambda word: word != "")


def slot_values(text: Column) -> Column:
    """The words behind `template_words`, one for one, as they stand."""
    return F.filter(F.split(text, r"\s+"), lambda word: word.rlike(rf"[\p{{L}}\p{{N}}{PLACEHOLDERS}]"))


def plain_words(text: Column) -> Column:
    """The same words as in `template_words`, without placeholders."""
    return F.filter(F.split(F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\s{PLACEHOLDERS}]+", "")), r"\s+"), lambda word: word != "")


def _window_hashes(template: pd.Series, plain: pd.Series, widths: pd.Series) -> pd.DataFrame:
    """Place and hash of every run of words, from the hashes of the words."""
    rows = []
    for named, bare, sizes in zip(template, plain, widths):
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(0, bool))]
        for size in sizes:
            if 0 < size <= len(named):
                ours, theirs = (run_hashes(np.asarray(words, np.int64).view(np.uint64), size) for words in (named, bare))
                changed = np.flatnonzero(ours != theirs)
                at = np.concatenate([np.arange(len(ours)), changed]).astype(np.int32)
                parts.append((at, np.concatenate([ours, theirs[changed]]), np.arange(len(at)) >= len(ours)))
        at, window, verbatim = map(np.concatenate, zip(*parts))
        rows.append((at, window.view(np.int64), verbatim))
    return pd.DataFrame(rows, columns=["at", "window", "verbatim"])


def _windows(texts: DataFrame, widths: Column, *keep: str) -> DataFrame:
    """One row per window of words with its place (``at``) and hash, for each
    of ``widths``; none for a shorter text.

    Windows of the column ``template`` count, and those of ``plain`` that
    differ from them, which are marked as ``verbatim``.
    """
    hashes = lambda words: F.transform(words, lambda word: F.xxhash64(word))
    windows = F.pandas_udf(_window_hashes, "at array<int>, window array<long>, verbatim array<boolean>")
    found = texts.select(*keep, windows(hashes("template"), hashes("plain"), widths).alias("found"))
    return found.select(*keep, "found", F.posexplode("found.window").alias("n", "window")).select(
        *keep, F.get("found.at", F.col("n")).alias("at"), "window", F.get("found.verbatim", F.col("n")).alias("verbatim"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_share: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it repeats: ``id_col``,
    ``item_col``, ``share`` of the item's words and ``changed_slots``, how many
    numbers, units or names differ.

    An item counts as repeated when windows near each other cover at least
    ``min_share`` of its words and its slots are filled consistently.  Words
    may be replaced, dropped or added, up to half of the item's length.  An
    item with fewer than ``width`` words is one window.  Templates with fewer
    than half of ``width`` words beside placeholders match only word for word;
    null and empty texts match nothing.  Rows of the same id, and those without
    one, count as one document each.  Other columns are ignored.
    """
    items = staged(
        benchmark.select(F.col(item_col).alias("item"), same_text(item_text_col).alias("text")).distinct()
        .select("item", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain"), slot_values(F.col("text")).alias("filled")),
        "templates",
    )
    length = F.least(F.size("template"), F.lit(width))
    asked = _windows(items.withColumn("words", F.size("template")), F.array(length), "item", "words", "template")
    fixed = F.filter(F.slice("template", F.col("at") + 1, width), lambda word: ~word.rlike(f"[{PLACEHOLDERS}]"))
    asked = staged(asked.filter(F.col("verbatim") | (F.size(fixed) == F.least("words", F.lit(width))) | (F.size(fixed) * 2 >= width)).select("item", "words", "at", "window"), "template-windows")
    widths = sorted({width, *(row["n"] for row in items.select(length.alias("n")).distinct().collect() if row["n"])})

    texts = docs.select(F.col(id_col).alias("id"), same_text(text_col).alias("text"))
    seen = texts.select("id", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain"))
    seen = _windows(seen, F.array(*map(F.lit, widths)), "id").select("id", F.col("at").alias("place"), "window")
    matches = (
        seen.join(bounded(asked), "window")
        .groupBy("id", "item", "words", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("starts"))
    )
    copies = staged(_copies(matches, width).filter(F.col("share") >= min_share), "template-copies")

    is_slot = lambda at: F.get("template", at).rlike(f"[{PLACEHOLDERS}]")
    shift = lambda at: F.get(F.filter("spots", lambda spot: (spot["at"] <= at) & (at < spot["at"] + length)), F.lit(0))["shift"]
    slots = F.transform(F.filter("covered", is_slot), lambda at: F.struct(F.get("template", at).alias("kind"), F.get("filled", at).alias("ours"), (at + shift(at)).alias("place")))
    filled = staged(copies.join(items, "item").select("id", "item", "share", slots.alias("slots")), "slots")
    plain = filled.filter(F.size("slots") == 0).select("id", "item", "share", F.lit(0).alias("changed_slots"))
    return (
        plain.unionByName(_consistent(filled.filter(F.size("slots") > 0), texts))
        .groupBy("id", "item").agg(F.max("share").alias("share"), F.min("changed_slots").alias("changed_slots"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "changed_slots")
    )


def _copies(matches: DataFrame, width: int) -> DataFrame:
    """Possible copies of an item: the words that windows cover, and the shift of each window.

    An added or dropped word moves all later windows, so shifts are taken alone
    and together with those up to half an item away.  Each shift is in two
    overlapping ranges, which are too short for two whole copies in a row.
    Where an item's window stands twice, the shift with most windows counts.
    """
    half = F.greatest(F.floor(F.col("words") / 2), F.lit(1))
    nearby = F.floor(F.col("shift") / half)
    group = lambda alone, part: F.struct(F.lit(alone).alias("alone"), part.cast("long").alias("part"))
    groups = F.array(group(True, F.col("shift")), group(False, nearby), group(False, nearby + 1))
    spots = (
        matches.select("id", "item", "words", "shift", "starts", F.size("starts").alias("windows"), F.explode(groups).alias("copy"))
        .select("id", "item", "words", "shift", "windows", "copy", F.explode("starts").alias("at"))
        .groupBy("id", "item", "words", "copy", "at").agg(F.max(F.struct("windows", "shift")).alias("best"))
        .groupBy("id", "item", "words", "copy")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("best.windows")).alias("order"), "at", F.col("best.shift").alias("shift")))).alias("spots"))
    )
    covered = F.array_distinct(F.flatten(F.transform("spots", lambda spot: F.sequence(spot["at"], spot["at"] + F.least("words", F.lit(width)) - 1))))
    return spots.withColumn("covered", covered).withColumn("share", F.size("covered") / F.col("words"))


def _consistent(filled: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep copies in which every name stands for one name throughout, or most slots are unchanged.

    Numbers may be equal by chance, so each may change on its own.
    """
    found = bounded(filled.withColumnRenamed("id", "found_id")).join(texts, F.col("found_id").eqNullSafe(F.col("id")))
    bare = lambda word: F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    value = lambda slot, words: F.struct(slot["kind"].contains(NAME).alias("named"), bare(slot["ours"]).alias("ours"), bare(F.get(words, slot["place"])).alias("theirs"))
    values = F.flatten(F.transform(F.array(slot_values(F.col("text"))), lambda words: F.transform("slots", lambda slot: value(slot, words))))
    names = F.array_distinct(F.filter("values", lambda pair: pair["named"]))
    one_to_one = (F.size(F.array_distinct(F.col("names.ours"))) == F.size("names")) & (F.size(F.array_distinct(F.col("names.theirs"))) == F.size("names"))
    unchanged = F.size(F.filter("values", lambda pair: pair["ours"] == pair["theirs"])) * 2 > F.size("values")
    changed = F.size(F.filter(F.array_distinct("values"), lambda pair: pair["ours"] != pair["theirs"]))
    return found.withColumn("values", values).withColumn("names", names).filter(one_to_one | unchanged).select("id", "item", "share", changed.alias("changed_slots"))
