"""Run requests: each request runs the rule book on one loaded snapshot.

All requested runs are evaluated together: the scope is computed once for the
set of requested snapshots, the rule book runs once over it, and the result is
joined to the requests, so repeated requests for one snapshot cost nothing
extra and each still gets its own rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import SNAPSHOT
from duebook.plans.rulebook import RuleBook

RUN_COLUMNS = [
    "request_id", "rule_code", *SNAPSHOT, "customer_code", "salesman_name", "document_type",
    "document_no", "document_date", "amount", "balance", "overdue_days", "severity", "reason",
]


class Runs:
    """The runs of a ledger's run requests."""

    def __init__(self, ledger: Ledger, requests: DataFrame | None = None):
        self.ledger = ledger
        self.requests = ledger.feed.run_requests if requests is None else requests
        self.book = RuleBook(ledger)
        self.started_at = self.finished_at = None

    def only(self, *request_ids: int) -> "Runs":
        """The runs of these requests; no other run is evaluated for them."""
        return Runs(self.ledger, self.requests.filter(F.col("request_id").isin(list(request_ids))))

    @cached_property
    def runs(self) -> DataFrame:
        """Requests whose snapshot is loaded (one run each)."""
        snaps = self.ledger.winners.select(*SNAPSHOT)
        return self.requests.join(snaps, SNAPSHOT, "left_semi").select(
            "request_id", *SNAPSHOT, "rule_codes", "requested_at"
        )

    @cached_property
    def unknown_requests(self) -> DataFrame:
        """Requests naming a snapshot that was never loaded (they publish nothing)."""
        snaps = self.ledger.winners.select(*SNAPSHOT)
        return self.requests.join(snaps, SNAPSHOT, "left_anti")

    @cached_property
    def scope(self) -> DataFrame:
        """Scope of the requested snapshots only, computed once."""
        wanted = self.runs.select(*SNAPSHOT).distinct()
        docs = self.ledger.documents.join(wanted, SNAPSHOT, "left_semi")
        return self.ledger.stage(self.ledger.scope_of(docs), "run_scope")

    @cached_property
    def rows(self) -> DataFrame:
        """Every run's violations, tagged with its request."""
        self.started_at = datetime.now(timezone.utc)
        v = self.book.violations(self.scope)
        wanted = F.col("rule_codes").isNull() | F.array_contains(F.col("rule_codes"), F.col("rule_code"))
        rows = (
            v.join(self.runs.select("request_id", *SNAPSHOT, "rule_codes"), SNAPSHOT)
            .filter(wanted)
            .select(*RUN_COLUMNS)
        )
        # Reports read the run rows several times (hits, totals, views):
        # evaluate the rule book once.
        rows = self.ledger.stage(rows, "run_rows")
        self.finished_at = datetime.now(timezone.utc)
        return rows

    def sized(self) -> DataFrame:
        """Each run with the number of documents in its scope."""
        sizes = self.scope.groupBy(*SNAPSHOT).agg(F.count("*").alias("scope_rows"))
        return self.runs.join(sizes, SNAPSHOT, "left").fillna(0, "scope_rows")

    def hits(self) -> DataFrame:
        return self.rows.groupBy("request_id", "rule_code").agg(F.count(F.lit(1)).alias("hits"))

    def gate_report(self) -> DataFrame:
        """One row per run and enabled catalogue rule it asked for."""
        gates = self.book.gates()
        if not gates:
            return self.ledger.spark.createDataFrame(
                [], "request_id bigint, rule_code string, status string, hits bigint, message string"
            )
        per_rule = F.array(*[
            F.struct(
                F.lit(g.rule.rule_code).alias("rule_code"),
                F.lit(g.status).alias("status"),
                F.lit(g.message).cast("string").alias("message"),
            )
            for g in gates
        ])
        asked = (
            self.runs.select("request_id", "rule_codes", F.explode(per_rule).alias("g"))
            .select("request_id", "rule_codes", "g.*")
            .filter(F.col("rule_codes").isNull() | F.array_contains(F.col("rule_codes"), F.col("rule_code")))
        )
        return asked.join(self.hits(), ["request_id", "rule_code"], "left").select(
            "request_id",
            "rule_code",
            "status",
            F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
            "message",
        )

    def run_list(self, limit: int = 20) -> DataFrame:
        """The newest runs, newest first."""
        return self.run_log().orderBy(F.col("request_id").desc()).limit(limit)

    def run_log(self) -> DataFrame:
        """Every run with scope size and violation counts."""
        counts = self.rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("violations"))
        hits = self.gate_report().groupBy("request_id").agg(F.sum("hits").alias("hits_total"))
        return (
            self.sized()
            .join(counts, "request_id", "left")
            .join(hits, "request_id", "left")
            .select(
                "request_id",
                *SNAPSHOT,
                "requested_at",
                F.lit("success").alias("status"),
                "scope_rows",
                F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                F.coalesce("hits_total", F.lit(0)).cast("bigint").alias("hits_total"),
            )
        )

    def latest_run(self) -> DataFrame:
        """The newest successful run."""
        return self.runs.select("request_id", *SNAPSHOT).orderBy(F.col("request_id").desc()).limit(1)

    def run_for_snapshot(self) -> DataFrame:
        """Each snapshot's newest successful run."""
        return self.runs.groupBy(*SNAPSHOT).agg(F.max("request_id").alias("request_id"))

    def purge_old_runs(self, now=None, months: int = 6) -> DataFrame:
        """Runs kept by a retention of ``months`` calendar months before ``now``
        (default: the latest request time), with their violation counts."""
        if now is None:
            now = self.requests.agg(F.max("requested_at")).first()[0]
        if now is None:
            return self.runs.limit(0).select("request_id", "requested_at", F.lit(0).cast("bigint").alias("violations"))
        cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(months)} MONTHS")
        kept = self.runs.filter(F.col("requested_at") >= cutoff)
        counts = self.rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("violations"))
        return kept.join(counts, "request_id", "left").select(
            "request_id",
            "requested_at",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        )


class PublishedRuns(Runs):
    """Runs as they were published: reports over them evaluate no rule.

    ``tables`` are the stored ``runs``, ``violations`` and ``run_details``."""

    def __init__(self, ledger: Ledger, tables: dict[str, DataFrame]):
        super().__init__(ledger, tables["runs"])
        self.tables = tables

    def only(self, *request_ids: int) -> "PublishedRuns":
        """These runs alone; the partitions of others aren't read."""
        wanted = F.col("request_id").isin(list(request_ids))
        return PublishedRuns(self.ledger, {name: rows.filter(wanted) for name, rows in self.tables.items()})

    @cached_property
    def runs(self) -> DataFrame:
        return self.tables["runs"].select("request_id", *SNAPSHOT, "requested_at")

    @cached_property
    def rows(self) -> DataFrame:
        return self.tables["violations"].select(*RUN_COLUMNS)

    def sized(self) -> DataFrame:
        return self.tables["runs"].select("request_id", *SNAPSHOT, "requested_at", "scope_rows")

    def gate_report(self) -> DataFrame:
        return self.tables["run_details"].select("request_id", "rule_code", "status", "hits", "message")
