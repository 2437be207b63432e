"""Serve run requests continuously against the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.feed import Feed, Ledger
from duebook.plans.runs import RUN_COLUMNS, Runs
from duebook.plans.warehouse import Warehouse, stream_source


class RunServer:
    """Publishes the runs of one micro-batch of requests.

    Runs are evaluated on the documents, dimensions and sales that the
    warehouse holds; one that holds none yet is loaded first."""

    def __init__(self, feed: Feed, warehouse: Warehouse):
        if not warehouse.loaded:
            warehouse.load(Ledger(feed, materialize=True))
        self.ledger = warehouse.ledger(feed)
        self.warehouse = warehouse

    def apply(self, requests: DataFrame, epoch_id: int) -> None:
        self.warehouse.publish_runs(Runs(self.ledger, requests.dropDuplicates(["request_id"])))


def stream_run_requests(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Run every request (until caught up) and return the published rows."""
    wh = Warehouse(spark, root)
    schema = spark.read.parquet(f"{tables}/run_requests.parquet").schema
    requests = spark.readStream.schema(schema).parquet(stream_source(spark, f"{tables}/run_requests.parquet"))
    server = RunServer(Feed.from_dir(spark, tables), wh)
    query = (
        requests.writeStream.foreachBatch(server.apply)
        .option("checkpointLocation", wh.path("_checkpoints/run_requests"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    published = wh.published("violations")
    if published is None:
        return Runs(Ledger(Feed.from_dir(spark, tables))).rows.limit(0)
    return published.select(*RUN_COLUMNS)
