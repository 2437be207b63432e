"""Exact duplicates by a streaming aggregation with disk-backed state.

Digests of the texts run through a stream keyed by digest.  Its state lives in
RocksDB and never expires: per digest it keeps the number of texts and, of the
text that stays, the id, the length and the file that holds it.  Where a digest
was met more than once, the full texts are compared, so that two texts that
share a digest by accident are told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.staging import new_folder, same_text, staged

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    # A store per partition would reserve megabytes each for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Members of one group that are compared with one copy of the text that stays.
MEMBERS_PER_COPY = 1000


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Hold SQL settings for a while, then put the old ones back."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, facts: str, schema: str, checkpoint: str) -> DataFrame:
    """Feed the files of folder ``facts`` that are new to the state kept in
    ``checkpoint`` and return the state: one row per digest.

    Run again with the same checkpoint, it reads only files that came since.
    """
    with settings(spark, STATE_CONF):
        best = F.min(F.struct((-F.col("chars")).alias("fewer"), "id", "file"))
        query = (
            spark.readStream.schema(schema).parquet(facts)
            .groupBy("digest").agg(F.count("*").alias("n"), best.alias("best"))
            .writeStream.outputMode("update").format("noop")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        size, stays = (f"value.`{name}`" for name in state.schema["value"].dataType.names)
        return state.select("key.digest", F.expr(size).alias("group_size"), F.expr(f"{stays}.id").alias("keep_id"), F.expr(f"{stays}.file").alias("keep_file"))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: ``id_col``, ``digest``, ``keep_id``, ``keep_file``,
    ``group_size`` and ``kept``.

    Texts are equal when ``normalise`` makes them equal; null counts as empty,
    and all empty texts are equal.  Of equal texts the longest original stays,
    then the one with the smallest id; a null id comes before all others.
    Repeated rows are one document: each gets a row, and they stay or go
    together.  An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), same_text(text_col).alias("text"), F.input_file_name().alias("file"))
    texts = texts.select("id", normalise(F.col("text")).alias("text"), F.length("text").alias("chars"), "file")
    texts = texts.withColumn("digest", digest(F.col("text")))
    facts = texts.drop("text")
    path = new_folder(spark, "text-digests")
    facts.write.parquet(path)
    kinds = ", ".join(f"{name} {kind}" for name, kind in facts.dtypes)
    state = staged(update_state(spark, path, kinds, new_folder(spark, "digest-state")), "digests")

    hits = staged(texts.join(state.filter("group_size > 1"), "digest"), "digest-hits")
    clashes = staged(_clashes(hits), "digest-clashes")
    sure = spark.read.schema(kinds).parquet(path).join(clashes, "digest", "left_anti").join(state, "digest")
    return (
        sure.select("id", "digest", "keep_id", "keep_file", "group_size")
        .unionByName(_regrouped(hits.join(clashes, "digest", "left_semi")))
        .select(F.col("id").alias(id_col), "digest", "keep_id", "keep_file", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    )


def _clashes(hits: DataFrame) -> DataFrame:
    """Digests that stand for more than one text.

    Each text that met a known digest is compared with the text that stays.
    Members of a large group are dealt to several copies of that text, one for
    every ``MEMBERS_PER_COPY`` members.
    """
    copies = F.ceil(F.col("group_size") / MEMBERS_PER_COPY).cast("long")
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    one = hits.filter(stays).groupBy("digest", copies.alias("copies")).agg(F.min("text").alias("kept_text"))
    dealt = one.select("digest", "kept_text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("part"))
    members = hits.filter(~stays).select("digest", "text", F.pmod(F.xxhash64("id"), copies).alias("part"))
    return members.join(dealt, ["digest", "part"]).filter("text != kept_text").select("digest").distinct()


def _regrouped(rows: DataFrame) -> DataFrame:
    """Group rows whose digest stands for several texts by the texts themselves."""
    best = rows.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("fewer"), "id", "file")).alias("best"))
    return rows.drop("group_size").join(best, ["digest", "text"]).select("id", "digest", F.col("best.id").alias("keep_id"), F.col("best.file").alias("keep_file"), "group_size")
