"""What becomes of flags: work lists for salesmen, flags that stay open, and
trials of other thresholds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import SNAPSHOT
from duebook.plans.audit import latest_snapshot
from duebook.plans.receivables import beside_previous
from duebook.plans.rulebook import RuleBook

LINE = ["branch_code", "salesman_name", "customer_code", "document_type", "document_no"]


def salesman_worklists(lg: Ledger, folder: str | None = None) -> DataFrame:
    """One line per flagged bill or shop of each branch's latest snapshot, with
    every rule and reason.  With ``folder``, the lists are written there, a
    folder per branch and salesman, and read back."""
    latest = latest_snapshot(lg)
    scope = lg.stage(lg.scope_of(lg.documents.join(latest, SNAPSHOT, "left_semi")), "latest_scope")
    names = lg.customers.select("customer_code", "customer_name")
    reasons = F.array_sort(F.collect_set(F.struct("rule_code", "reason")))
    lists = (
        RuleBook(lg).violations(scope)
        .groupBy(*LINE, "snapshot_date", "snapshot_type")
        .agg(
            F.max("balance").alias("balance"),
            F.max("overdue_days").alias("overdue_days"),
            F.array_sort(F.collect_set("rule_code")).alias("rules"),
            F.transform(reasons, lambda r: r["reason"]).alias("reasons"),
        )
        .join(names, "customer_code", "left")
        .select(*LINE, "snapshot_date", "snapshot_type", "customer_name", "balance", "overdue_days", "rules", "reasons")
    )
    if folder is None:
        return lists
    # Folder names can't tell an empty name from none, so the rows keep their own columns.
    parts = lists.withColumns({"branch": F.col("branch_code"), "salesman": F.col("salesman_name")})
    parts.repartition("branch", "salesman").write.partitionBy("branch", "salesman").parquet(folder)
    return lg.spark.read.schema(lists.schema).parquet(folder).select(*lists.columns)


def rule_flag_persistence(lg: Ledger) -> DataFrame:
    """Per snapshot and rule: its flags, and how many the next snapshot still has."""
    flag = ["rule_code", "customer_code", "salesman_name", "document_no"]
    found = RuleBook(lg).violations().select(*SNAPSHOT, *flag)
    pairs = beside_previous(found, lg.winners).groupBy("branch_code", "snapshot_type", "previous_date", "snapshot_date", *flag).agg(
        F.bool_or("is_now").alias("is_here"), F.bool_or(~F.col("is_now")).alias("was_here"))
    return pairs.filter("was_here").groupBy(
        "branch_code", F.col("previous_date").alias("snapshot_date"), "snapshot_type", "rule_code",
        F.col("snapshot_date").alias("next_date"),
    ).agg(F.count("*").alias("flags"), F.count_if("is_here").alias("still_open"))


def rule_what_if(lg: Ledger, rules: dict | None = None, settings: dict | None = None) -> DataFrame:
    """Hits and exposure of every rule under the stored thresholds and under others.

    ``rules`` gives new parameters by rule code and ``settings`` new global
    settings; both replace the keys they name.  Only the rules that they can
    change are evaluated again."""
    rules = {"R09_OVER_30_DAY_INVOICE": {"overdue_days": 45}} if rules is None else rules
    settings = settings or {}
    book, scope = RuleBook(lg), lg.scope
    codes = book.running_codes()
    catalog = [replace(r, params={**r.params, **rules.get(r.rule_code, {})}) for r in lg.catalog]
    trial = lg.replaced(settings={**lg.settings, **settings}, catalog=catalog)
    changed = codes if settings else [c for c in codes if c in rules]

    def figures(found: DataFrame, hits: str, exposure: str) -> DataFrame:
        return found.groupBy(*SNAPSHOT, "rule_code").agg(F.count("*").alias(hits), F.sum("balance").alias(exposure))

    stored = lg.stage(figures(book.violations(), "hits", "exposure"), "stored_figures")
    trial_scope = trial.stage(trial.scope_of(trial.documents), "trial_scope") if settings else scope
    tried = figures(RuleBook(trial).violations(trial_scope, changed), "trial_hits", "trial_exposure")
    grid = lg.winners.select(*SNAPSHOT, F.explode(F.array(*map(F.lit, codes)).cast("array<string>")).alias("rule_code"))
    again = F.col("rule_code").isin(changed)

    def value(column, kind: str):
        return F.coalesce(column, F.lit(0)).cast(kind)

    return (
        grid.join(stored, [*SNAPSHOT, "rule_code"], "left")
        .join(tried, [*SNAPSHOT, "rule_code"], "left")
        .select(
            *SNAPSHOT, "rule_code",
            value(F.col("hits"), "bigint").alias("hits"),
            value(F.col("exposure"), "decimal(24,2)").alias("exposure"),
            value(F.when(again, F.col("trial_hits")).otherwise(F.col("hits")), "bigint").alias("trial_hits"),
            value(F.when(again, F.col("trial_exposure")).otherwise(F.col("exposure")), "decimal(24,2)").alias("trial_exposure"),
        )
    )
