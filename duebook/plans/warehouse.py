"""The warehouse on shared storage: loaded files, the file registry,
quarantine, published runs and backfills.

The warehouse only ever adds: every write goes to a folder that did not exist
before, and "replacing" is a choice made when reading.

* Documents are stored per snapshot *and file*; the current documents of a
  snapshot are those of its winning file in the registry, so a newer file
  replaces an older one without touching it.  Each write goes to a folder of
  its own that counts once its batch is recorded as complete, so files of a
  write cut short are stored again, and files already stored are skipped.
* Runs, backfills and replays are written in passes, each into folders of its
  own, and recorded when complete.  Readers take only completed passes: what a
  failure cut short is evaluated again, and what is done is never done twice.
* Dimensions, monthly sales and the snapshot list are stored as versions;
  readers take the newest complete one.
* Retention appends purged request ids to a log that every reader applies.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.feed import Feed, Ledger
from duebook.operators import loading
from duebook.operators.loading import SNAPSHOT
from duebook.operators.rules import VIOLATION_COLUMNS
from duebook.operators.sales import merge_monthly_sales
from duebook.operators.upserts import BEATS, CUSTOMERS, DERIVED_SALES, SALESMEN, UPLOADED_SALES
from duebook.plans.audit import snapshot_list
from duebook.plans.rulebook import RuleBook
from duebook.plans.runs import PublishedRuns, Runs
from duebook.session import bounded

DOCUMENT_COLUMNS = [
    *SNAPSHOT, "file_name", "row_no", "customer_code", "customer_name", "channel_type", "outlet_type",
    "loyalty_program", "credit_term", "salesman_name", "salesman_type", "beat", "document_type", "document_no",
    "document_date", "amount", "balance", "due_days", "overdue_days", "invoice_status", "source_ignored",
]
DOCUMENT_SCHEMA = (
    "branch_code string, snapshot_date date, snapshot_type string, file_name string, row_no int, customer_code string, "
    "customer_name string, channel_type string, outlet_type string, loyalty_program string, credit_term int, "
    "salesman_name string, salesman_type string, beat string, document_type string, document_no string, "
    "document_date date, amount decimal(14,2), balance decimal(14,2), due_days int, overdue_days int, "
    "invoice_status string, source_ignored boolean"
)
VIOLATION_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in VIOLATION_COLUMNS)
RUN_TABLES = {
    "violations": f"request_id bigint, {VIOLATION_SCHEMA}",
    "run_details": "request_id bigint, rule_code string, status string, hits bigint, message string, params string, ms bigint",
    "runs": "request_id bigint, branch_code string, snapshot_date date, snapshot_type string, requested_at timestamp, status string, "
            "scope_rows bigint, violations bigint, global_params string, started_at timestamp, finished_at timestamp",
}
UPLOAD_SCHEMA = (
    "upload_file string, uploaded_at timestamp_ntz, sales_month date, customer_code string, salesman_name string, category string, "
    "invoice_count int, total_amount decimal(14,2)"
)
#: Stored tables that every load updates.
UPSERTS = {
    "dim_salesman": SALESMEN, "dim_beat": BEATS, "dim_customer": CUSTOMERS,
    "derived_sales": DERIVED_SALES, "uploaded_sales": UPLOADED_SALES,
}
REGISTRY_COLUMNS = ["file_name", "branch_code", "snapshot_type", "as_on", "received_at", "printed_at", "header_line", "status"]


def columns_of(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of a key next to each other, for few files; several tasks share a large one."""
    return rows.hint("rebalance", *map(F.col, keys))


class Storage:
    """Folder operations through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def publish(self, src: str, dst: str) -> bool:
        """Move ``src`` to a new ``dst``; an existing ``dst`` is kept as it is."""
        s, fs = self._fs(src)
        d, _ = self._fs(dst)
        if fs.exists(d):
            return False
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")
        return True


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob
    that matches only that file."""
    if Storage(spark).is_dir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        if not self.storage.exists(p):
            return None
        return self.spark.read.parquet(p)

    # -- loading -----------------------------------------------------------------
    def register_files(self, inventory: DataFrame) -> None:
        """Append arrived files to the registry and refused ones to quarantine."""
        rows = inventory.select(*REGISTRY_COLUMNS)
        rows.write.mode("append").parquet(self.path("files"))
        rows.filter(F.col("status") != "ok").write.mode("append").parquet(self.path("quarantine"))

    def registry(self) -> DataFrame | None:
        """Every file ever registered.  A file processed twice counts once, as
        loadable if it ever was."""
        reg = self.read("files")
        if reg is None:
            return None
        best = F.max(F.struct((F.col("status") == "ok").alias("loadable"), *REGISTRY_COLUMNS[1:]))
        return reg.groupBy("file_name").agg(best.alias("r")).select("file_name", "r.*").select(*REGISTRY_COLUMNS)

    def write_files(self, documents: DataFrame) -> None:
        """Store the documents of loaded files, partitioned by snapshot and
        file; files already stored are skipped.

        Within a file customers lie in order, and a Bloom filter tells where
        they are not: all documents of one are found in a few row groups."""
        new = documents.join(self.stored().select("file_name").distinct(), "file_name", "left_anti")
        batch = uuid.uuid4().hex
        keys = [*SNAPSHOT, "file_name"]
        rows = spread(new.select(*DOCUMENT_COLUMNS), *keys).sortWithinPartitions(*keys, "customer_code")
        rows.write.option("parquet.bloom.filter.enabled#customer_code", "true").partitionBy(*keys).parquet(self.path(f"documents/batch={batch}"))
        self.spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(self.path("complete_batches"))

    def stored(self) -> DataFrame:
        """The documents of every file whose write was completed."""
        complete = self.read("complete_batches")
        if complete is None:
            return self.spark.createDataFrame([], DOCUMENT_SCHEMA)
        docs = self.spark.read.schema(f"{DOCUMENT_SCHEMA}, batch string").parquet(self.path("documents"))
        return docs.join(complete, "batch", "left_semi").select(*DOCUMENT_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        """The current documents: those of each snapshot's winning file."""
        docs, reg = self.stored(), self.registry()
        if reg is None:
            return docs.limit(0)
        winners = self.winners.select("file_name")
        return docs.join(winners, "file_name", "left_semi").select(*DOCUMENT_COLUMNS)

    # -- runs -------------------------------------------------------------------------
    def purged(self) -> DataFrame | None:
        return self.read("purged_runs")

    def published(self, table: str = "violations") -> DataFrame | None:
        """A table of the published runs (see ``RUN_TABLES``), without purged ones."""
        done, purged = self.read("published_runs"), self.purged()
        if done is None:
            return None
        done = done.groupBy("request_id").agg(F.min("pass").alias("pass"))
        if purged is not None:
            done = done.join(purged, "request_id", "left_anti")
        rows = self.spark.read.schema(f"{RUN_TABLES[table]}, pass string").parquet(self.path(table))
        return rows.join(done, ["request_id", "pass"], "left_semi").drop("pass").select(*columns_of(RUN_TABLES[table]))

    def publish_runs(self, runs: Runs) -> None:
        """Store the violations, run rows and rule details of runs not yet published.

        All go to folders of one new pass.  Readers see it once its requests are
        recorded, after the last write: nothing of a run that failed shows."""
        done = self.read("published_runs")
        new = runs.runs.select("request_id")
        new = new if done is None else new.join(done, "request_id", "left_anti")
        pass_id = f"p{uuid.uuid4().hex}"

        def write(rows: DataFrame, table: str) -> None:
            rows = rows.join(new, "request_id", "left_semi").select(*columns_of(RUN_TABLES[table]))
            spread(rows, "request_id").write.partitionBy("request_id").parquet(self.path(f"{table}/pass={pass_id}"))

        write(runs.rows, "violations")
        times = {"started_at": F.lit(runs.started_at), "finished_at": F.lit(runs.finished_at)}
        spent = int((runs.finished_at - runs.started_at).total_seconds() * 1000)
        given = runs.ledger.feed.rule_catalog.select("rule_code", "params")
        details = runs.gate_report().join(given, "rule_code", "left").withColumn("ms", F.when(F.col("status") == "success", F.lit(spent)))
        write(details, "run_details")
        settings = F.lit(json.dumps(runs.ledger.settings))
        write(runs.run_log().withColumns({**times, "global_params": settings}), "runs")
        runs.unknown_requests.select("request_id", *SNAPSHOT, "requested_at").write.mode("append").parquet(self.path("unknown_requests"))
        new.withColumn("pass", F.lit(pass_id)).write.mode("append").parquet(self.path("published_runs"))

    def run_detail_log(self) -> DataFrame | None:
        """Per run and rule: status, hits, parameters and times, as stored with the run."""
        details, runs = self.published("run_details"), self.published("runs")
        if details is None:
            return None
        return details.join(runs.select("request_id", "scope_rows", "global_params", "started_at", "finished_at"), "request_id")

    def purge_runs(self, requests: DataFrame) -> None:
        """Retire runs by request_id: their violations, details and run rows
        disappear from every reader of this warehouse."""
        requests.select("request_id").write.mode("append").parquet(self.path("purged_runs"))

    # -- dimensions, sales and registry ------------------------------------------------
    def store(self, tables: dict[str, DataFrame]) -> None:
        """Store a new version of tables; readers see them once all are written."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex}"
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(rows.write.parquet, self.path(f"tables/{name}/{version}")) for name, rows in tables.items()]
        for write in writes:
            write.result()
        names = [(name, version) for name in tables]
        self.spark.createDataFrame(names, "name string, version string").coalesce(1).write.mode("append").parquet(self.path("versions"))

    def newest(self, name: str) -> DataFrame | None:
        """The newest complete version of a stored table, as it was stored."""
        versions = self.read("versions")
        version = versions and versions.filter(F.col("name") == name).agg(F.max("version")).first()[0]
        return self.spark.read.parquet(self.path(f"tables/{name}/{version}")) if version else None

    def table(self, name: str) -> DataFrame:
        """A table of the warehouse as readers see it."""
        if name == "monthly_sales":
            return merge_monthly_sales(self.table("uploaded_sales"), self.table("derived_sales"))
        if name == "snapshot":
            return snapshot_list(self)
        return UPSERTS[name].table(self.newest(name))

    def merge(self, rows: dict[str, DataFrame]) -> None:
        """Merge what new rows bring into stored tables (see ``UPSERTS``)."""
        self.store({name: UPSERTS[name].merged(self.newest(name), UPSERTS[name].offers(new)) for name, new in rows.items()})

    def load(self, ledger: Ledger) -> None:
        """Add the files of a ledger that are whole and not stored yet."""
        files = ledger.feed.report_files.join(loading.whole_files(ledger.lines), "file_name", "left_semi")
        registry = self.registry()
        if registry is not None:
            files = files.join(registry.select("file_name"), "file_name", "left_anti")
        self.add(ledger.stage(files, "new_files", always=True), ledger.lines, ledger.feed.sales_uploads)

    def add(self, files: DataFrame, lines: DataFrame, uploads: DataFrame) -> None:
        """Store all that whole files and uploaded sales give: documents by
        snapshot and file, dimensions, monthly sales, and the file registry.

        The registry comes last, since it makes documents current: readers find
        every customer, salesman and beat of theirs in the dimensions.  A load
        that died before is repeated as a whole, which changes nothing twice."""
        new_lines = lines.join(bounded(files.select("file_name")), "file_name", "left_semi")
        new = Ledger(Feed(self.spark, {"report_files": files, "report_lines": new_lines}), materialize=True)
        self.write_files(loading.file_documents(new.file_rows, new.inventory))
        self.merge({name: uploads if name == "uploaded_sales" else new.file_rows for name in UPSERTS})
        self.register_files(new.inventory)

    def arrive(self, files: DataFrame, lines: DataFrame) -> None:
        """Take in files and lines in any order and any split: what is whole is
        loaded, the rest waits for more."""
        late_files, late_lines, registry = self.newest("waiting_files"), self.newest("waiting_lines"), self.registry()
        if late_files is not None:
            files, lines = files.unionByName(late_files), lines.unionByName(late_lines)
        if registry is not None:
            known = bounded(registry.select("file_name"))
            files, lines = (rows.join(known, "file_name", "left_anti") for rows in (files, lines))
        shared = Ledger(Feed(self.spark, {}))
        files = shared.stage(files.dropDuplicates(["file_name"]), "files", always=True)
        lines = shared.stage(lines.dropDuplicates(["file_name", "line_no"]), "lines", always=True)
        whole = bounded(shared.stage(loading.whole_files(lines).join(files, "file_name", "left_semi"), "whole", always=True))
        if not whole.isEmpty():
            self.add(files.join(whole, "file_name", "left_semi"), lines, self.spark.createDataFrame([], UPLOAD_SCHEMA))
        self.store({"waiting_files": files.join(whole, "file_name", "left_anti"), "waiting_lines": lines.join(whole, "file_name", "left_anti")})

    @property
    def winners(self) -> DataFrame:
        """Each snapshot's current file."""
        return loading.winning_files(self.registry())

    @property
    def loaded(self) -> bool:
        """Whether `load` has filled this warehouse."""
        return self.storage.exists(self.path("versions")) and self.storage.exists(self.path("files"))

    def ledger(self, feed: Feed) -> Ledger:
        """What `load` stored, as a ledger: nothing is parsed or derived anew.
        Rules, settings and exceptions are those of ``feed``."""
        sales = self.table("monthly_sales")
        return Ledger(feed, materialize=True).replaced(
            documents=self.documents,
            winners=self.winners,
            salesmen=self.table("dim_salesman"),
            beats=self.table("dim_beat"),
            customers=self.table("dim_customer"),
            sales=sales,
            has_sales=not sales.isEmpty(),
        )

    def runs(self, feed: Feed) -> PublishedRuns:
        """The published runs, for reports."""
        return PublishedRuns(self.ledger(feed), {name: self.published(name) for name in RUN_TABLES})

    def contents(self) -> DataFrame:
        """Per stored table: its rows, its total, and the rows that name a
        customer, salesman or beat that the stored dimensions lack."""
        none = F.lit(None)
        dimensions = {
            "customer_code": self.table("dim_customer").select("customer_code"),
            "salesman_name": self.table("dim_salesman").select("salesman_name"),
            "beat": self.table("dim_beat").select(F.col("raw_beat").alias("beat")),
        }

        def line(name: str, rows: DataFrame, total: Column = none, orphans: Column = none) -> DataFrame:
            return rows.agg(F.count("*").alias("rows"), total.cast("decimal(38,2)").alias("total"), orphans.cast("bigint").alias("orphans")).select(
                F.lit(name).alias("table_name"), "*")

        def fact(name: str, rows: DataFrame, amount: str) -> DataFrame:
            lacking = F.lit(False)
            for column, known in dimensions.items():
                if column in rows.columns:
                    rows = rows.join(known.withColumn(f"has_{column}", F.lit(True)), column, "left")
                    lacking = lacking | (F.col(column).isNotNull() & F.col(f"has_{column}").isNull())
            return line(name, rows, F.coalesce(F.sum(amount), F.lit(0)), F.count_if(lacking))

        lines = [line(name, self.table(name)) for name in ("dim_salesman", "dim_beat", "dim_customer", "snapshot")]
        lines.append(fact("outstanding_document", self.documents, "balance"))
        lines.append(fact("monthly_sales", self.table("monthly_sales"), "total_amount"))
        return reduce(DataFrame.unionByName, lines)

    # -- evaluations that resume ------------------------------------------------------
    def resume(self, name: str, todo: DataFrame, schema: str, evaluate: Callable[[DataFrame], DataFrame], folders: tuple[str, ...] = ()) -> DataFrame:
        """The rows of ``evaluate`` for all of ``todo``, of which only what no
        completed pass holds is evaluated now, as one new pass with a folder
        for each value of the columns ``folders``.

        The rows carry the columns of ``todo``.  A pass counts once its units
        are recorded after the write, so a restart neither loses nor doubles."""
        keys = todo.columns
        done = self.read(f"{name}_done")
        new = todo if done is None else todo.join(done, keys, "left_anti")
        if done is None or not new.isEmpty():
            pass_id = f"p{uuid.uuid4().hex}"
            rows = spread(evaluate(new), *folders) if folders else evaluate(new)
            rows.write.partitionBy(*folders).parquet(self.path(f"{name}/pass={pass_id}"))
            new.withColumn("pass", F.lit(pass_id)).write.mode("append").parquet(self.path(f"{name}_done"))
        done = self.read(f"{name}_done").groupBy(*keys).agg(F.min("pass").alias("pass"))
        rows = self.spark.read.schema(f"{schema}, pass string").parquet(self.path(name))
        return rows.join(done, [*keys, "pass"], "left_semi").select(*columns_of(schema))

    def backfill(self, book: RuleBook) -> DataFrame:
        """The rule book's rows of every loaded snapshot, stored by snapshot and rule."""
        lg = book.ledger

        def evaluate(todo: DataFrame) -> DataFrame:
            docs = lg.documents.join(todo, SNAPSHOT, "left_semi")
            return book.violations(lg.stage(lg.scope_of(docs), "backfill_scope"))

        return self.resume("backfill", lg.winners.select(*SNAPSHOT), VIOLATION_SCHEMA, evaluate, (*SNAPSHOT, "rule_code"))


def purge_published_runs(warehouse: Warehouse, months: int = 6, now=None) -> None:
    """Retention on a warehouse: retire the published runs requested more than
    ``months`` calendar months before ``now`` (default: the newest request)."""
    log = warehouse.published("runs")
    if log is None:
        return
    if now is None:
        now = log.agg(F.max("requested_at")).first()[0]
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(months)} MONTHS")
    warehouse.purge_runs(log.filter(F.col("requested_at") < cutoff))


def write_violations_csv(rows: DataFrame, folder: str, request_id, rule_code=None) -> str:
    """Write the rows in their order to one CSV file with a header line, named
    by rule and run, in a new folder below ``folder``; returns its path."""
    storage = Storage(rows.sparkSession)
    target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    parts = f"{target}/parts"
    rows.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(parts)
    path = f"{target}/violations_{rule_code or 'all'}_run{request_id}.csv"
    (part,) = [name for name in storage.children(parts) if name.endswith(".csv")]
    storage.publish(f"{parts}/{part}", path)
    return path


def read_violations_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file of ``write_violations_csv``."""
    return spark.read.schema(schema).options(header=True, escape='"').csv(path)
