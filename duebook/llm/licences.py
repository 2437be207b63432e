"""Licences of files, from notices in them or from the folders above them.

Lines and paragraphs are compared with known notices by the cosine of their
TF-IDF vectors over the notices' words; versions and variants must agree.  An
SPDX line says the licence itself.  A file without a notice takes the
licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import staged


def _gnu(name: str, version: str, date: str) -> tuple[str, ...]:
    """Short notice, title and file headers of a GNU licence."""
    header = f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    return (f"This work is licensed under the {name}, version {version}", f"{name} Version {version}, {date}", f"This program {header}", f"This library {header}")


#: Variants of Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Usual notices, file headers and first paragraphs by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license", "BSD 3-Clause License"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal",),
    "EPL-2.0": ("Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    "GPL-2.0": _gnu("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3", "29 June 2007"),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
} | {
    f"CC-{short}-{version}": (f"Licensed under CC {short} {version}", f"This work is licensed under a Creative Commons {long} {version} {area} License")
    for short, long in CREATIVE_COMMONS.items() for version, area in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
}
#: Words that tell variants of a licence apart.
VARIANTS = {
    "lesser": re.compile(r"(?i)lesser|library\s+general"), "affero": re.compile(r"(?i)affero"), "sa": re.compile(r"(?i)share[- ]?alike|\bby([- ]nc)?[- ]sa\b"),
    "nd": re.compile(r"(?i)no[- ]?deriv|\bby([- ]nc)?[- ]nd\b"), "nc": re.compile(r"(?i)non-?commercial|\bby[- ]nc\b"),
}
VERSIONS = frozenset((1.0, 1.1, 2.0, 2.1, 2.5, 3.0, 4.0))
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([(]*[A-Za-z0-9][\w.+-]*[)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[\w.+-]+[)]*)*)")
#: Names of files whose licence holds for their folder and all below it.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def variants(text: str) -> frozenset[str]:
    return frozenset(name for name, pattern in VARIANTS.items() if pattern.search(text))


def versions(text: str) -> frozenset[float]:
    return VERSIONS & {float(word) for word in words(text) if word[0].isdigit() and word.count(".") < 2}


def bsd_clauses(text: str) -> str:
    """Which BSD licence a text with its conditions is."""
    if re.search(r"(?i)all\W+advertising\W+materials", text):
        return "BSD-4-Clause"
    return "BSD-3-Clause" if re.search(r"(?i)neither\W+the\W+names?", text) else "BSD-2-Clause"


class Notices:
    """TF-IDF vectors of the notices, and the words without which none is similar enough."""

    def __init__(self, notices: dict[str, tuple[str, ...]], holders: dict[str, int], documents: int, least: float) -> None:
        self.least = least
        counts = [(name, Counter(words(text))) for name, texts in notices.items() for text in texts]
        self.idf = {word: 1 + math.log((1 + documents) / (1 + holders.get(word, 0))) for _, count in counts for word in count}
        self.vectors = [(name, self._unit(count)) for name, count in counts]
        self.marks = [(variants(text), versions(text)) if re.search(r"\d\.\d$", name) else None for name, texts in notices.items() for text in texts]
        families = Counter(name.rpartition("-")[0] for name in notices)
        self.one_version = {name for name in notices if families[name.rpartition("-")[0]] == 1}
        self.telling: set[str] = set()
        for _, vector in self.vectors:
            rest = 1.0
            for word, weight in sorted(vector.items(), key=lambda x: (-self.idf[x[0]], x[0])):
                if rest < least**2:
                    break
                self.telling.add(word)
                rest -= weight**2

    def _unit(self, count: Counter) -> dict[str, float]:
        """Words outside the notices weigh as much as the rarest inside."""
        most = max(self.idf.values())
        vector = {word: n * self.idf.get(word, most) for word, n in count.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        return {word: x / length for word, x in vector.items()}

    def _agrees(self, k: int, part: str) -> bool:
        """Whether variant and version are those of the notice; a licence with one version needn't name it."""
        if self.marks[k] is None:
            return True
        (variant, version), seen = self.marks[k], versions(part)
        return variant == variants(part) and (version <= seen or not seen and self.vectors[k][0] in self.one_version)

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The most similar notice among all lines and paragraphs; the first by name on a tie."""
        if stated := SPDX.search(text or ""):
            return re.sub(r"(-only|-or-later|\+)(?![\w.-])", "", stated[1]), 1.0
        found: tuple[float, str | None] = (0.0, None)
        for paragraph in re.split(r"\n(?:[^\w\n]*\n)+", text or ""):
            lines = paragraph.split("\n")
            for part in lines if len(lines) == 1 else [paragraph, *lines]:
                seen = words(part)
                if self.telling.isdisjoint(seen):
                    continue
                vector = self._unit(Counter(seen))
                for k, (name, notice) in enumerate(self.vectors):
                    cosine = sum(weight * vector.get(word, 0.0) for word, weight in notice.items())
                    if cosine >= self.least and cosine > found[0] + 1e-12 and self._agrees(k, part):
                        found = (cosine, name)
        if found[1] == "BSD-2-Clause" and re.search(r"(?i)redistribution\W+and\W+use", text or ""):
            return bsd_clauses(text or ""), min(1.0, found[0])
        return found[1], min(1.0, found[0])


def _learned(texts: DataFrame, notices: dict[str, tuple[str, ...]], least: float) -> Notices:
    """Weigh the notices' words by how many of all texts hold them."""
    known = frozenset(word for group in notices.values() for text in group for word in words(text))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            total[""] += len(batch)
            for text in batch["text"]:
                total.update(known.intersection(words(text or "")))
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    rows = texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    holders = {row["word"]: row["n"] for row in rows}
    return Notices(notices, holders, holders.pop("", 0), least)


def licences(files: DataFrame, least: float = 0.7, notices: dict[str, tuple[str, ...]] = NOTICES, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: ``id_col``, ``path_col``, ``licence``, ``score``,
    ``basis`` (own, inherited or none) and ``found_in``, the path that has it.

    A notice counts from a cosine of ``least``.  Where a folder has several
    licence files with a known licence, the first by path holds.  A null path
    counts as a file in no folder; null and empty texts have no notice of their
    own.  Repeated rows get a row each; other columns are ignored.
    """
    texts = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    known = files.sparkSession.sparkContext.broadcast(_learned(texts, notices, least))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [known.value.best(text) for text in batch.pop("text")]
            yield batch.assign(licence=[name for name, _ in best], score=[score for _, score in best])

    parts = F.split(F.coalesce("path", F.lit("")), "/")
    own = staged(
        texts.mapInPandas(scan, f"id {dict(texts.dtypes)['id']}, path string, licence string, score double")
        .withColumns({"folder": F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"), "name": F.element_at(parts, -1)}),
        "notices",
    )
    granted = own.filter(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE) & F.col("path").isNotNull()).groupBy("folder").agg(F.min(F.struct("path", "licence", "score")).alias("grant"))

    steps = F.split("folder", "/")
    bare = own.filter(F.col("licence").isNull() & F.col("path").isNotNull()).select("folder").distinct()
    above = bare.select(F.col("folder").alias("below"), F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"), steps.alias("steps"))
    above = above.select("below", "depth", F.array_join(F.slice("steps", 1, F.col("depth")), "/").alias("folder")).filter("depth = 0 or folder != ''")
    nearest = above.join(granted, "folder").groupBy("below").agg(F.max_by("grant", "depth").alias("grant")).withColumnRenamed("below", "folder")

    joined = own.join(nearest, "folder", "left")
    has, gets = F.col("licence").isNotNull(), F.col("grant").isNotNull() & F.col("path").isNotNull()
    return joined.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col),
        F.when(has, F.col("licence")).when(gets, F.col("grant.licence")).alias("licence"),
        F.when(has, F.col("score")).when(gets, F.col("grant.score")).otherwise(0.0).alias("score"),
        F.when(has, "own").when(gets, "inherited").otherwise("none").alias("basis"),
        F.when(has, F.col("path")).when(gets, F.col("grant.path")).alias("found_in"),
    )
