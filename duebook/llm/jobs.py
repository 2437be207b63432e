"""The corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.llm import bpe, centroids, chat, decontamination, exact_dedup, jaccard, language, packing, passages, quality, secret_scan


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, word for word or with other values."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain text turns for training and read each conversation back."""
    return chat.read_back(chat.formatted(turns, chat.text_part(F.col("text"))))


def quality_of(docs: DataFrame, labels: DataFrame, path: str = "lang") -> DataFrame:
    """How likely each document is bad, by its text and its source.

    Sources are the hosts.  Where documents have no folders on them, their
    parts in each language are the level below."""
    return quality.judged(docs, labels, F.col("source"), F.col(path))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one."""
    return passages.without_repeats(_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id, that no language model is fitted to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.filter(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    found = secret_scan.secrets(_table(spark, folder, "documents"))
    known = [kind for kind, *_ in secret_scan.KNOWN]
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(joined(of(*known)).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 1024."""
    return packing.packed_documents(_table(spark, folder, "documents"), packing.tokenizer_file())


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in 40 clusters, after five rounds."""
    vectors = centroids.whole_vectors(_table(spark, folder, "embeddings"), 64, 256)
    by_hash = F.sha2(F.concat_ws(":", F.lit("2"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return cluster_report(vectors, 40, 5, by_hash)


def cluster_report(vectors: DataFrame, k: int, rounds: int, order: Column) -> DataFrame:
    """Clusters with their inertia (the sum of squared distances) and a digest of each centroid."""
    found, places = centroids.clustered(vectors, k, rounds, order)
    digests = [(j, hashlib.sha256(",".join(map(str, place)).encode()).hexdigest()) for j, place in enumerate(places.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")
    per_cluster = inertia.select("cluster", "cluster_inertia", total).join(named, "cluster")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, with digests of the tokens and of the text that they give back."""
    return token_digests(_table(spark, folder, "documents"), packing.tokenizer_file())


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    tokens = bpe.encoded(docs, tokenizer)
    digests = {"n_tokens": (F.octet_length("tokens") / 4).cast("long"), "ids_sha256": F.sha2("tokens", 256)}
    return bpe.decoded(tokens, tokenizer).select("doc_id", *(value.alias(name) for name, value in digests.items()), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
