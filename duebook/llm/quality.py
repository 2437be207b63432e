"""Document quality from the text and from the site that it comes from.

A classifier fitted to labelled documents gives each text its own evidence.
Hosts and the paths below them get a share of bad documents each, drawn toward
the share of the level above: the fewer documents a site has, the more.  How
strongly is estimated from how much sites differ.  Both are then combined.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import staged

#: Labelled documents that the classifier is fitted to at most.
TRAINING_DOCS = 20_000
#: Share of those that must hold a term for the classifier to learn it; all such terms count.
#: A share bounds the vocabulary, which the driver holds, by the mean number of terms in a text.
LEAST_SHARE = 0.0005
TOKEN = re.compile(r"\w+|[^\w\s]+")


def marks(text: str | None) -> list[str]:
    """What the classifier sees: the distinct words and signs of the whole text,
    and a mark for texts that are empty or repeat the same few words."""
    tokens = TOKEN.findall((text or "").lower())
    distinct = set(tokens)
    if not tokens:
        return ["<empty>"]
    return [*distinct, "<repeats>"] if len(tokens) >= 20 and 5 * len(distinct) < len(tokens) else [*distinct]


def fit(labelled: DataFrame, limit: int = TRAINING_DOCS) -> tuple[dict[str, float], float]:
    """Weights of terms and the intercept, from the columns ``id``, ``text`` and
    ``bad`` (0 or 1), over at most ``limit`` documents chosen by a hash of the id.

    Without documents of both kinds nothing can be told from a text: no weights.
    """
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(limit)

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"marks": [marks(text) for text in batch["text"]], "label": batch["bad"].astype(float)})

    seen = staged(chosen.select("text", "bad").repartition(8).mapInPandas(see, "marks array<string>, label double"), "training")
    share = seen.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return {}, -math.inf if not share else math.inf
    terms = CountVectorizer(inputCol="marks", outputCol="features", binary=True, vocabSize=2**31 - 1, minDF=LEAST_SHARE).fit(seen)
    model = LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.5).fit(terms.transform(seen))
    return dict(zip(terms.vocabulary, model.coefficients.toArray().tolist(), strict=True)), model.intercept


def scored(docs: DataFrame, weights: dict[str, float], intercept: float) -> DataFrame:
    """Add ``evidence``, the classifier's probability that ``text`` is bad, in place of the text."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    rest = [(name, kind) for name, kind in docs.dtypes if name != "text"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight = model.value
        for batch in batches:
            sums = [intercept + sum(weight.get(mark, 0.0) for mark in marks(text)) for text in batch.pop("text")]
            yield batch.assign(evidence=[1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in sums])

    return docs.mapInPandas(score, ", ".join([*(f"`{name}` {kind}" for name, kind in rest), "evidence double"]))


def _strength(sites: DataFrame) -> float:
    """Documents that the level above weighs as much as, by the moments of the
    shares ``bad / n``: many if sites hardly differ, few if they differ much."""
    n, bad, count = sites.agg(F.sum("n"), F.sum("bad"), F.count("*")).first()
    if not n or not 0 < bad < n:
        return 1.0
    mean = bad / n
    spread = sites.agg(F.sum(F.col("n") * (F.col("bad") / F.col("n") - mean) ** 2)).first()[0] / n
    between = spread - mean * (1 - mean) * count / n
    return min(1e6, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1e6


def _logit(share: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(safe / (1 - safe))


def with_sites(scores: DataFrame) -> DataFrame:
    """Add ``site_share`` and ``bad_share`` to rows of ``id``, ``host``, ``path`` and ``evidence``.

    A document's own evidence is left out of its site's share.
    """
    paths = staged(scores.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("bad")), "paths")
    hosts = staged(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "hosts")
    total = hosts.agg((F.sum("bad") / F.sum("n")).alias("share")).first()["share"] or 0.0
    of_host, of_path = _strength(hosts), _strength(paths)
    host = hosts.select("host", ((F.col("bad") + of_host * total) / (F.col("n") + of_host)).alias("host_share"))
    sites = paths.join(host, "host")
    share = (F.col("bad") - F.col("evidence") + of_path * F.col("host_share")) / (F.col("n") - 1 + of_path)
    odds = _logit(F.col("evidence")) + _logit(F.col("site_share")) - _logit(F.lit(total))
    return scores.join(sites, ["host", "path"]).withColumn("site_share", share).select("id", "evidence", "site_share", (1 / (1 + F.exp(-odds))).alias("bad_share"))


def judged(docs: DataFrame, labels: DataFrame, host: Column, path: Column, most: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``evidence``, ``site_share``,
    ``bad_share`` and ``kept``, whether the last is below ``most``.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``; a document is bad when
    its quality is 0 or it is toxic.  Null labels say nothing, null hosts and
    paths count as empty, a null text as an empty one.  Without labels of both
    kinds all documents are taken for the kind there is, and without any for
    good.  Repeated ids get a row each.
    """
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int")
    known = labels.filter("quality is not null or toxic is not null").groupBy(F.col(id_col).alias("id")).agg(F.max(bad).alias("bad"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    few = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    weights, intercept = fit(texts.select("id", "text").join(F.broadcast(few), "id"))
    scores = staged(scored(texts, weights, intercept), "evidence")
    return with_sites(scores).select(F.col("id").alias(id_col), "evidence", "site_share", "bad_share", (F.col("bad_share") < most).alias("kept"))
