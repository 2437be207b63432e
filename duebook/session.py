"""Session settings the engine relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL settings every plan of the engine assumes.  Timestamps and dates are read
# and printed in UTC; AQE re-plans joins from runtime sizes and splits skewed
# partitions (one key account can hold a large share of all lines).
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Each data line is parsed once into all of its cells; the rewrite that
    # prunes from_csv to one field per extraction would parse it once per
    # bound column instead.
    "spark.sql.optimizer.enableCsvExpressionOptimization": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the engine needs to an existing session."""
    for key, value in ENGINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("duebook")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh scratch folder of its own; a
    cluster session without it is a configuration error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="duebook-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


#: Bytes that a side of a join may have to be broadcast (see ``bounded``).
BROADCAST_BYTES = 32 << 20


def bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``max_bytes`` as
    text, which one pass over it tells; otherwise unchanged, so that the join
    shuffles both sides and AQE splits skewed partitions."""
    size = df.select(F.length(F.to_json(F.struct("*"))).alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
