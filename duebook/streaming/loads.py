"""Load report files continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.plans.warehouse import Warehouse, stream_source

LINE_COLUMNS = ("file_name", "line_no", "line")


class ReportLoader:
    """Applies micro-batches of arrived files to the warehouse.

    ``lines`` is a table that keeps its rows, so only those of files that have
    arrived are taken from it."""

    def __init__(self, spark: SparkSession, lines: DataFrame, warehouse: Warehouse):
        self.lines = lines.select(*LINE_COLUMNS)
        self.warehouse = warehouse

    def apply(self, files: DataFrame, epoch_id: int) -> None:
        waiting = self.warehouse.newest("waiting_files")
        known = files if waiting is None else files.unionByName(waiting)
        self.warehouse.arrive(files, self.lines.join(known.select("file_name").distinct(), "file_name", "left_semi"))


def stream_report_loads(spark: SparkSession, tables: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the loader over all that has arrived (until caught up) and return the
    loaded documents.

    The arrival log and the report lines are one stream, so a batch holds what
    came of either.  Lines of a file may come in any number of batches."""
    wh = Warehouse(spark, root)

    def arriving(name: str) -> DataFrame:
        path = f"{tables}/{name}.parquet"
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_source(spark, path))

    files = arriving("report_files").select(F.struct("*").alias("arrived"))
    lines = arriving("report_lines").select(F.struct(*LINE_COLUMNS).alias("line"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        wh.arrive(batch.filter("arrived is not null").select("arrived.*"), batch.filter("line is not null").select("line.*"))

    query = (
        files.unionByName(lines, allowMissingColumns=True)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", wh.path("_checkpoints/report_loads"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.documents
