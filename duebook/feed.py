"""Inputs (the arrived feed) and the ledger of everything derived from them.

``Feed`` holds the input tables as DataFrames.  ``Ledger`` derives, lazily and
once per instance, the report inventory, the typed and deduplicated rows, the
snapshot registry, the document fact, the dimensions, the monthly sales and
the scope.  With ``materialize=True`` the few frames that many later branches
read (file inventory, per-file rows, scope) are written once as parquet into
the session's shared checkpoint folder and read back, which cuts the lineage
and lets every rule read only the columns it needs.
"""

from __future__ import annotations

import uuid
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators import dimensions, loading, sales, upserts
from duebook.operators import scope as scope_op
from duebook.operators.params import CatalogRule, global_settings, read_catalog
from duebook.session import bounded, checkpoint_dir, configure
from duebook.sources import reports

TABLES = (
    "report_files",
    "report_lines",
    "sales_uploads",
    "rule_exceptions",
    "category_overrides",
    "run_requests",
    "rule_catalog",
    "scope_settings",
    "category_pairs",
)


@dataclass
class Feed:
    """The input tables of the engine.

    ``tables`` maps a table name to a DataFrame; with ``path`` set, a table not
    given is read from ``{path}/{name}.parquet`` the first time it is used.
    """

    spark: SparkSession
    tables: dict
    path: str | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, path: str) -> "Feed":
        """Read the input tables from ``{path}/{name}.parquet`` on first use."""
        configure(spark)
        return cls(spark, {}, path)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        tables = self.__dict__["tables"]
        if name not in tables:
            path = self.__dict__.get("path")
            if path is None:
                raise AttributeError(f"input table {name} was not given")
            tables[name] = self.spark.read.parquet(f"{path}/{name}.parquet")
        return tables[name]


class Ledger:
    """Derived tables of one feed."""

    # Look-back sums for the rules that compare with sales, where they aren't those of ``sales``.
    sales_history = None

    def __init__(self, feed: Feed, materialize: bool = False):
        self.feed = feed
        self.spark = feed.spark
        self.materialize = materialize
        self._stage_root = None

    def replaced(self, **tables) -> "Ledger":
        """A copy with some derived tables or settings replaced; it shares the others."""
        other = copy(self)
        vars(other).update(tables)
        return other

    # -- staging ---------------------------------------------------------------
    def stage(self, df: DataFrame, name: str, always: bool = False) -> DataFrame:
        """Write ``df`` once to the shared folder and read it back (when
        materialising, or ``always``); otherwise return it unchanged."""
        if not (self.materialize or always):
            return df
        if self._stage_root is None:
            self._stage_root = f"{checkpoint_dir(self.spark).rstrip('/')}/duebook-stage-{uuid.uuid4().hex}"
        path = f"{self._stage_root}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # -- report files ------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return self.feed.report_lines.select("file_name", "line_no", "line")

    @cached_property
    def headers(self) -> DataFrame:
        """Files with a header: header line and raw header cells."""
        return self.inventory.filter(F.col("header_line").isNotNull()).select("file_name", "header_line", "header_cells")

    @cached_property
    def inventory(self) -> DataFrame:
        """Per arrived file: header, stamp, report date, status, mapped header.

        Always written once: it is one row per file, and the header search
        over the first lines of every file is not worth repeating for each
        reader (layout, header width, snapshot registry)."""
        inv = reports.inventory(self.feed.report_files, self.lines)
        return self.stage(inv, "inventory", always=True)

    @cached_property
    def bound(self) -> DataFrame:
        """Data lines with their cells.  Lines are dealt out before parsing, so
        that many tasks share the parsing of a large file."""
        width = reports.header_width(self.inventory.select(F.col("mapped").alias("header_cells")))
        layout = bounded(reports.layouts(self.inventory))
        return reports.bind_cells(self.lines.repartition("file_name", "line_no"), layout, width)

    @cached_property
    def typed(self) -> DataFrame:
        return reports.typed_rows(self.bound)

    @cached_property
    def arrivals(self) -> DataFrame:
        return loading.loadable_files(self.inventory)

    @cached_property
    def file_rows(self) -> DataFrame:
        """Deduplicated rows of every loadable file with its arrival time and
        the distinct beat texts seen on the key's lines (for the beat dimension)."""
        t = self.typed
        payload = [c for c in reports.TYPED_COLUMNS if c not in loading.DOC_KEY]
        per_key = t.groupBy("file_name", *loading.DOC_KEY).agg(
            F.max(F.struct("line_no", *payload)).alias("r"),
            F.collect_set("beat").alias("beats_seen"),
        )
        rows = per_key.select(
            "file_name",
            F.col("r.line_no").alias("row_no"),
            *loading.DOC_KEY,
            *[F.col(f"r.{c}").alias(c) for c in payload],
            "beats_seen",
        ).join(self.arrivals.select("file_name", "received_at"), "file_name")
        return self.stage(rows, "file_rows")

    @cached_property
    def winners(self) -> DataFrame:
        return loading.winning_files(self.inventory)

    @cached_property
    def documents(self) -> DataFrame:
        """The document fact (one row per document of each snapshot's current file)."""
        return loading.documents(self.file_rows, self.winners)

    @cached_property
    def snapshot_count(self) -> int:
        """Number of loaded snapshots, counted up to two (all the gates need)."""
        return self.winners.limit(2).count()

    # -- dimensions and sales --------------------------------------------------------
    def _table(self, upsert: upserts.Upsert) -> DataFrame:
        return upsert.table(upsert.offers(self.file_rows))

    @cached_property
    def salesmen(self) -> DataFrame:
        return self._table(upserts.SALESMEN)

    @cached_property
    def beats(self) -> DataFrame:
        return self._table(upserts.BEATS)

    @cached_property
    def customers(self) -> DataFrame:
        return self._table(upserts.CUSTOMERS)

    @cached_property
    def derived_sales(self) -> DataFrame:
        return self._table(upserts.DERIVED_SALES)

    @cached_property
    def sales(self) -> DataFrame:
        uploaded = upserts.UPLOADED_SALES
        return sales.merge_monthly_sales(uploaded.table(uploaded.offers(self.feed.sales_uploads)), self.derived_sales)

    @cached_property
    def has_sales(self) -> bool:
        """Whether any monthly sales exist: an uploaded line, else a derived one."""
        if self.feed.sales_uploads.limit(1).count() > 0:
            return True
        return self.derived_sales.limit(1).count() > 0

    @cached_property
    def categories(self) -> DataFrame:
        return dimensions.salesman_categories(self.salesmen, self.feed.category_overrides)

    # -- configuration -------------------------------------------------------------
    @cached_property
    def settings(self) -> dict:
        return global_settings(self.feed.scope_settings)

    @cached_property
    def catalog(self) -> list[CatalogRule]:
        return read_catalog(self.feed.rule_catalog)

    # -- scope ---------------------------------------------------------------------
    def scope_of(self, documents: DataFrame) -> DataFrame:
        return scope_op.scope(documents, self.salesmen, self.beats, self.settings)

    @cached_property
    def scope(self) -> DataFrame:
        return self.stage(self.scope_of(self.documents), "scope")
