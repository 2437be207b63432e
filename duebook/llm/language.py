"""Language identification by bit-sliced Bloom filters of letter trigrams.

Training finds the trigrams that are typical of each language.  The filter has
one bitmask of languages per position, so one look-up tells all languages that
hold a trigram.  A text's language is the one with most of its trigrams, after
the matches that the filter makes up are taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Least share of a language's text that a trigram needs to be kept.
LEAST_SHARE = 1e-6
#: A language holds a trigram if it uses it at least so often as the language that uses it most.
TYPICAL = 0.3
UNDECIDED = "und"
_SEEDS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(k).isalpha() for k in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigrams(text: str | None) -> np.ndarray:
    """All runs of three letters of the lower-cased text, packed into integers.

    Other characters count as blanks; a letter
    between two blanks is kept, other runs with two blanks are left out.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    known = _letters()[points]
    if not known.any():
        return np.zeros(0, np.uint64)
    points = np.concatenate([[0], np.where(known, points, 0), [0]]).astype(np.uint64)
    packed = points[:-2] | points[1:-1] << np.uint64(21) | points[2:] << np.uint64(42)
    blanks = (points == 0).astype(np.int8)
    return packed[(blanks[:-2] + blanks[1:-1] + blanks[2:] < 2) | (blanks[1:-1] == 0)]


@dataclass
class LanguageFilter:
    """Bitmasks by position, 64 languages a column, and each language's share of set positions."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        self.bits = np.uint64(64 - (len(self.masks) - 1).bit_length())
        filled = np.array([self._of(self.masks, k).mean() for k in range(len(self.languages))])
        self.chance = filled ** len(_SEEDS)

    @staticmethod
    def _of(masks: np.ndarray, k: int) -> np.ndarray:
        return masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)

    @classmethod
    def build(cls, typical: dict[str, np.ndarray]) -> LanguageFilter:
        """From the packed trigrams of each language; about 16 positions a trigram."""
        size = 1 << max(10, (16 * max(map(len, typical.values()), default=1)).bit_length())
        masks = np.zeros((size, max(1, -(-len(typical) // 64))), np.uint64)
        shift = np.uint64(64 - (size - 1).bit_length())
        for k, grams in enumerate(typical.values()):
            for seed in _SEEDS:
                masks[(grams * seed) >> shift, k // 64] |= np.uint64(1 << k % 64)
        return cls(list(typical), masks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its lead as a share of all corrected matches."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNDECIDED, 0.0
        hits = self.masks[(grams * _SEEDS[0]) >> self.bits]
        for seed in _SEEDS[1:]:
            hits &= self.masks[(grams * seed) >> self.bits]
        counts = np.array([self._of(hits, k).sum() for k in range(len(self.languages))], float)
        real = np.maximum(0, (counts - len(grams) * self.chance) / (1 - np.minimum(self.chance, 0.99)))
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.sum() else 0.0


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Fit a filter to all texts with a language; null languages are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, times = np.unique(np.concatenate([trigrams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "times": times})

    counts = (
        docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
        .mapInPandas(count, "lang string, gram long, times long")
        .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    )
    of_lang, of_gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    share = counts.withColumn("share", F.col("times") / F.sum("times").over(of_lang))
    typical = share.withColumn("most", F.max("share").over(of_gram)).filter((F.col("share") >= TYPICAL * F.col("most")) & (F.col("share") >= LEAST_SHARE))
    found = typical.select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: rows["gram"].to_numpy(np.int64).view(np.uint64) for lang, rows in sorted(found.groupby("lang"))})


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` from 0 to 1 for every row.

    A null text, or one without letters, is undecided with score 0.  An empty
    table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(predict, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double").withColumnRenamed("id", id_col)
