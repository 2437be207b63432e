"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again before the next one starts, so
a run that dies loses no more than the stage it was in.  Documents are told
apart by ``doc_id``; what has none can't be told apart and passes the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.decontamination import contaminated
from duebook.llm.exact_dedup import exact_duplicates
from duebook.llm.jaccard import near_duplicates
from duebook.llm.jobs import quality_of
from duebook.llm.packing import packed_documents, tokenizer_file
from duebook.llm.staging import staged
from duebook.session import bounded


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """All documents but those whose ids are in ``dropped``."""
    return docs.join(bounded(staged(dropped.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality_of(docs, spark.read.parquet(f"{folder}/labels.parquet")).filter("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of all that are equal but for white space, and one row of it."""
    kept = _without(docs, exact_duplicates(docs).filter("not kept"))
    ids = kept.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    repeated = bounded(staged(ids.filter("rows > 1").select("doc_id"), "repeated"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).filter("doc_id != component_id"))


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as tokens, packed into sequences."""
    return packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark decontamination", unleaked_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
