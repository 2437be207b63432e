"""Read-side reports over published runs: violation view and search, CSV
export, dashboards, salesman and customer pages, run comparison, trends.

Each report is a DataFrame; callers decide whether to collect, show or write
it.  Top-k reports use a per-run window over pre-aggregated rows; paging uses
a bounded ``limit`` (the page window is the feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import SNAPSHOT
from duebook.plans.runs import Runs
from duebook.session import bounded

EXPORT_COLUMNS = [
    "rule_code", "rule_title", "severity", "customer_code", "customer_name", "channel_type",
    "salesman_name", "salesman_type", "beat", "document_no", "document_date", "amount", "balance",
    "overdue_days", "reason",
]


def zero_money():
    return F.lit(0).cast("decimal(24,2)")


def money_sum(c: str = "balance"):
    return F.coalesce(F.sum(c), zero_money()).cast("decimal(24,2)")


class Reports:
    def __init__(self, ledger: Ledger, runs: Runs | None = None):
        self.ledger = ledger
        self.runs = runs or Runs(ledger)

    # -- the violation view ------------------------------------------------------
    def violation_view(self) -> DataFrame:
        lg = self.ledger
        titles = lg.feed.rule_catalog.select("rule_code", F.col("title").alias("rule_title"))
        cust = lg.customers.select("customer_code", "customer_name", "channel_type")
        sm = lg.salesmen.select("salesman_name", "salesman_type")
        beats = lg.documents.select(*SNAPSHOT, "customer_code", "document_type", "document_no", "beat")
        v = self.runs.rows
        return (
            v.join(titles, "rule_code", "left")
            .join(cust, "customer_code", "left")
            .join(sm, "salesman_name", "left")
            .join(beats, [*SNAPSHOT, "customer_code", "document_type", "document_no"], "left")
            .select(
                "request_id", "rule_code", "rule_title", "severity", "customer_code", "customer_name",
                "channel_type", "salesman_name", "salesman_type", "beat", "document_type", "document_no",
                "document_date", "amount", "balance", "overdue_days", "reason",
                F.lit(0).cast("bigint").alias("note_count"),
            )
        )

    def of(self, request_id=None) -> "Reports":
        """Reports over one run alone: the given one, else the latest."""
        if request_id is None:
            latest = self.runs.latest_run().first()
            return Reports(self.ledger, self.runs.only(*(latest[:1] if latest else ())))
        return Reports(self.ledger, self.runs.only(int(request_id)))

    def search(self, request_id=None, rule_code=None, salesman_name=None, severity=None, q=None) -> DataFrame:
        """Rows of one run's violation view passing the search filters."""
        v = self.of(request_id).violation_view()
        if rule_code is not None:
            v = v.filter(F.col("rule_code") == rule_code)
        if salesman_name is not None:
            v = v.filter(F.col("salesman_name") == salesman_name)
        if severity is not None:
            v = v.filter(F.col("severity") == severity)
        if q:
            needle = F.lit(q.lower())
            hit = F.lit(False)
            for c in ("customer_name", "customer_code", "salesman_name", "document_no"):
                hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
            v = v.filter(hit)
        return v

    def violation_search(self, request_id=None, rule_code=None, salesman_name=None, severity=None, q=None,
                         page_size: int = 100, offset: int = 0) -> DataFrame:
        """One page of the search, largest balances first, with positions."""
        page_size = max(1, min(int(page_size), 1000))
        offset = max(0, int(offset))
        order = [
            F.col("balance").desc_nulls_last(), F.col("overdue_days").desc_nulls_last(),
            F.col("rule_code").asc_nulls_last(), F.col("customer_code").asc_nulls_last(),
            F.col("document_no").asc_nulls_last(), F.col("salesman_name").asc_nulls_last(),
        ]
        top = self.search(request_id, rule_code, salesman_name, severity, q).orderBy(*order).limit(offset + page_size)
        w = Window.orderBy(*order)
        return (
            top.withColumn("position", F.row_number().over(w).cast("bigint"))
            .filter(F.col("position") > offset)
            .select("position", "rule_code", "customer_code", "customer_name", "salesman_name", "document_no",
                    "balance", "overdue_days", "severity", "reason")
        )

    def violation_totals(self, request_id=None, rule_code=None, salesman_name=None, severity=None, q=None) -> DataFrame:
        return self.search(request_id, rule_code, salesman_name, severity, q).agg(
            F.count(F.lit(1)).alias("violations"), money_sum().alias("exposure")
        )

    def export_rows(self, request_id=None, rule_code=None, salesman_name=None, severity=None, q=None) -> DataFrame:
        """The CSV export rows: 15 columns, by rule then balance descending."""
        return (
            self.search(request_id, rule_code, salesman_name, severity, q)
            .orderBy(F.col("rule_code").asc_nulls_last(), F.col("balance").desc_nulls_last())
            .select(*EXPORT_COLUMNS)
        )

    # -- dashboards ------------------------------------------------------------------
    def dashboard_run(self) -> DataFrame:
        files = self.ledger.winners.select(*SNAPSHOT, F.col("file_name").alias("source_file"))
        return (
            self.runs.sized().join(files, SNAPSHOT, "left")
            .select("request_id", *SNAPSHOT, "source_file", "requested_at", F.lit("success").alias("status"), "scope_rows")
        )

    def dashboard_by_rule(self) -> DataFrame:
        catalog = self.ledger.catalog
        if not catalog:
            return self.ledger.spark.createDataFrame([], "request_id bigint, rule_code string")
        rules = F.array(*[F.lit(r.rule_code) for r in catalog])
        per_run = self.runs.runs.select("request_id", F.explode(rules).alias("rule_code"))
        cat = self.ledger.feed.rule_catalog.select("rule_code", "title", "rule_group", "severity", "is_enabled", "sort_order")
        gate = self.runs.gate_report()
        stats = self.runs.rows.groupBy("request_id", "rule_code").agg(
            F.countDistinct("customer_code").alias("customers"), money_sum().alias("exposure")
        )
        return (
            per_run.join(cat, "rule_code")
            .join(gate, ["request_id", "rule_code"], "left")
            .join(stats, ["request_id", "rule_code"], "left")
            .select(
                "request_id", "rule_code", "title", "rule_group", "severity", "is_enabled", "sort_order",
                "status", "message",
                F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                F.coalesce("exposure", zero_money()).cast("decimal(24,2)").alias("exposure"),
            )
        )

    def dashboard_risk_share(self) -> DataFrame:
        w = Window.partitionBy("request_id")
        top = F.greatest(F.max("exposure").over(w), F.lit(1).cast("decimal(24,2)"))
        return self.dashboard_by_rule().select(
            "request_id", "rule_code", "exposure",
            (F.col("exposure").cast("double") * F.lit(100.0) / top.cast("double")).alias("share_pct"),
        )

    def dashboard_totals(self) -> DataFrame:
        agg = self.runs.rows.groupBy("request_id").agg(
            F.count(F.lit(1)).alias("violations"),
            F.countDistinct("customer_code").alias("customers"),
            F.countDistinct("salesman_name").alias("salesmen"),
            money_sum().alias("exposure"),
        )
        return self.runs.runs.select("request_id").join(agg, "request_id", "left").select(
            "request_id",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce("salesmen", F.lit(0)).cast("bigint").alias("salesmen"),
            F.coalesce("exposure", zero_money()).cast("decimal(24,2)").alias("exposure"),
        )

    def top_salesmen(self, k: int = 10) -> DataFrame:
        sm = self.ledger.salesmen.select("salesman_name", "salesman_type")
        g = (
            self.runs.rows.filter(F.col("salesman_name").isNotNull())
            .groupBy("request_id", "salesman_name")
            .agg(F.count(F.lit(1)).alias("flags"), money_sum().alias("exposure"))
            .join(sm, "salesman_name", "left")
        )
        w = Window.partitionBy("request_id").orderBy(F.col("exposure").desc(), F.col("salesman_name").asc())
        return (
            g.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("request_id", "rank", "salesman_name", "salesman_type",
                    F.col("flags").cast("bigint").alias("flags"), "exposure")
        )

    def top_customers(self, k: int = 10) -> DataFrame:
        cust = self.ledger.customers.select("customer_code", "customer_name", "channel_type")
        g = (
            self.runs.rows.groupBy("request_id", "customer_code")
            .agg(F.count(F.lit(1)).alias("flags"), money_sum().alias("exposure"))
            .join(cust, "customer_code", "left")
        )
        w = Window.partitionBy("request_id").orderBy(F.col("exposure").desc(), F.col("customer_code").asc())
        return (
            g.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("request_id", "rank", "customer_code", "customer_name", "channel_type",
                    F.col("flags").cast("bigint").alias("flags"), "exposure")
        )

    def salesmen_summary(self) -> DataFrame:
        """Every known salesman for every run, with that run's flags.

        The result is by definition runs x salesmen; the salesman dimension is
        the small side (one row per salesman name)."""
        sm = self.ledger.salesmen.select("salesman_name", "salesman_type")
        stats = self.runs.rows.filter(F.col("salesman_name").isNotNull()).groupBy("request_id", "salesman_name").agg(
            F.count(F.lit(1)).alias("flags"),
            money_sum().alias("exposure"),
            F.countDistinct("customer_code").alias("customers"),
        )
        grid = self.runs.runs.select("request_id").crossJoin(bounded(sm))
        return grid.join(stats, ["request_id", "salesman_name"], "left").select(
            "request_id", "salesman_name", "salesman_type",
            F.coalesce("flags", F.lit(0)).cast("bigint").alias("flags"),
            F.coalesce("exposure", zero_money()).cast("decimal(24,2)").alias("exposure"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )

    def salesmen_search(self, request_id=None, q: str = "") -> DataFrame:
        s = self.of(request_id).salesmen_summary()
        if q:
            needle = F.lit(q.lower())
            s = s.filter(
                F.lower("salesman_name").contains(needle)
                | F.coalesce(F.lower("salesman_type").contains(needle), F.lit(False))
            )
        return s

    # -- customer pages ----------------------------------------------------------------
    def busiest_customer(self, request_id=None) -> DataFrame:
        """The customer with the most documents in a run's snapshot (ties:
        smallest code), as a one-row frame; the default customer page."""
        snap = self.of(request_id).runs.runs.select(*SNAPSHOT)
        return (
            self.ledger.documents.join(snap, SNAPSHOT, "left_semi")
            .groupBy("customer_code").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("customer_code").asc())
            .limit(1)
            .select("customer_code")
        )

    def customer_documents(self, request_id=None, customer_code=None) -> DataFrame:
        """A customer's documents in a run's snapshot (scope not applied),
        newest first with undated documents first."""
        snap = self.of(request_id).runs.runs.select(*SNAPSHOT)
        who = (
            self.ledger.spark.range(1).select(F.lit(customer_code).alias("customer_code"))
            if customer_code is not None
            else self.busiest_customer(request_id)
        )
        docs = self.ledger.documents.join(snap, SNAPSHOT, "left_semi").join(who, "customer_code", "left_semi")
        w = Window.orderBy(F.col("document_date").desc_nulls_first(), "document_type", "document_no")
        return docs.select(
            F.row_number().over(w).cast("bigint").alias("position"),
            "document_type", "document_no", "document_date", "amount", "balance", "due_days", "overdue_days",
            F.coalesce("overdue_days", "due_days").alias("shown_days"),
            "invoice_status", "salesman_name", "beat",
        )

    def customer_violations(self, request_id=None, customer_code=None) -> DataFrame:
        v = self.of(request_id).violation_view()
        who = (
            self.ledger.spark.range(1).select(F.lit(customer_code).alias("customer_code"))
            if customer_code is not None
            else self.busiest_customer(request_id)
        )
        return (
            v.join(who, "customer_code", "left_semi")
            .orderBy("rule_code")
            .select("rule_code", "rule_title", "severity", "salesman_name", "document_no", "balance",
                    "overdue_days", "reason")
        )

    # -- comparisons -------------------------------------------------------------------
    def default_diff_pair(self):
        """(old, new) request ids: the latest run and the newest earlier run of
        the same branch and snapshot type (else the newest earlier run)."""
        runs = self.runs.runs.select("request_id", "branch_code", "snapshot_type")
        latest = runs.orderBy(F.col("request_id").desc()).limit(1).collect()
        if not latest:
            return None, None
        new = latest[0]
        earlier = runs.filter(F.col("request_id") < new["request_id"])
        same = earlier.filter(
            (F.col("branch_code") == new["branch_code"]) & (F.col("snapshot_type") == new["snapshot_type"])
        )
        pick = same.agg(F.max("request_id")).first()[0]
        if pick is None:
            pick = earlier.agg(F.max("request_id")).first()[0]
        return pick, new["request_id"]

    def run_diff(self, old_request=None, new_request=None) -> DataFrame:
        """Flags added, cleared and still open between two runs.  Keys match
        with nulls equal (a grouping, not a join, so no null-safe join is needed)."""
        if old_request is None or new_request is None:
            old_request, new_request = self.default_diff_pair()
        key = ["rule_code", "customer_code", "salesman_name", "document_no"]
        rows = self.runs.only(old_request, new_request).rows.withColumn(
            "side", F.when(F.col("request_id") == new_request, F.lit("new")).otherwise(F.lit("old"))
        )
        g = rows.groupBy(*key).agg(
            F.max(F.when(F.col("side") == "old", F.col("balance"))).alias("old_balance"),
            F.max(F.when(F.col("side") == "new", F.col("balance"))).alias("new_balance"),
            F.max((F.col("side") == "old").cast("int")).alias("in_old"),
            F.max((F.col("side") == "new").cast("int")).alias("in_new"),
        )
        change = (
            F.when((F.col("in_old") == 1) & (F.col("in_new") == 1), F.lit("still_open"))
            .when(F.col("in_new") == 1, F.lit("added"))
            .otherwise(F.lit("cleared"))
        )
        return g.select(*key, change.alias("change"), "old_balance", "new_balance")
