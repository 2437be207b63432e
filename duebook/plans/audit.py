"""Snapshot-level audits and summaries: registry listings, data-quality
invariants, reconciliation against simpler independent checks, trends and
the effect of exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import SNAPSHOT
from duebook.operators.rules import RULES
from duebook.operators.scope import cigarette_salesman
from duebook.plans.rulebook import RuleBook


def snapshot_list(lg: Ledger) -> DataFrame:
    counts = lg.documents.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("documents"))
    return (
        lg.winners.join(counts, SNAPSHOT, "left")
        .select(
            *SNAPSHOT,
            F.col("file_name").alias("source_file"),
            "printed_at",
            F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        )
        .orderBy(F.col("snapshot_date").desc(), "branch_code", "snapshot_type")
    )


def load_summary(lg: Ledger) -> DataFrame:
    inv = (F.col("document_type") == "INV") & F.col("salesman_name").isNotNull() & F.col("document_date").isNotNull()
    return lg.documents.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("customer_code").alias("customers"),
        F.countDistinct("salesman_name").alias("salesmen"),
        F.countDistinct("beat").alias("beats"),
        F.count(F.when(inv, F.lit(1))).alias("invoices"),
    )


def latest_snapshot(lg: Ledger) -> DataFrame:
    """Each branch's latest snapshot (ties: later-received file, then type)."""
    best = lg.winners.groupBy("branch_code").agg(
        F.max(F.struct("snapshot_date", "received_at", "snapshot_type")).alias("b")
    )
    return best.select("branch_code", F.col("b.snapshot_date").alias("snapshot_date"),
                       F.col("b.snapshot_type").alias("snapshot_type"))


def data_quality_checks(lg: Ledger) -> DataFrame:
    d = lg.documents
    dated = F.col("due_days").isNotNull() & F.col("document_date").isNotNull()
    match = dated & (F.col("due_days") == F.datediff("snapshot_date", "document_date"))
    dbn_opn = F.col("document_type").isin("DBN", "OPN")
    return d.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(dated, F.lit(1))).alias("dated_rows"),
        F.count(F.when(match, F.lit(1))).alias("due_days_match"),
        F.count(F.when(dbn_opn, F.lit(1))).alias("dbn_opn_rows"),
        F.count(F.when(dbn_opn & F.col("overdue_days").isNull(), F.lit(1))).alias("dbn_opn_null_overdue"),
        F.count(F.when(F.col("document_date").isNull(), F.lit(1))).alias("null_date_rows"),
        F.count(F.when(F.col("balance") == 0, F.lit(1))).alias("zero_balance_rows"),
    )


def reconcile_ignore_flag(lg: Ledger) -> DataFrame:
    """Agreement of the computed cigarette exclusion (location ignored) with
    the report's own IGNORE marks."""
    cig = cigarette_salesman(F.col("salesman_name"), lg.settings)
    return lg.documents.withColumn("cig", cig).groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cig"), F.lit(1))).alias("cigarette_rows"),
        F.count(F.when(F.col("source_ignored"), F.lit(1))).alias("ignored_rows"),
        F.count(F.when(F.col("cig") == F.col("source_ignored"), F.lit(1))).alias("agreeing_rows"),
    ).withColumn("agreement", F.col("agreeing_rows").cast("double") / F.col("rows").cast("double"))


# Codes of the four rules the independent check recomputes.
RECONCILED = ("R01_DBN_OVERDUE", "R02_SAME_SALESMAN_DOUBLE_BILL", "R07_LOW_OUTSTANDING_RATIO", "R09_OVER_30_DAY_INVOICE")


def reconcile_rules(lg: Ledger, violations: DataFrame) -> DataFrame:
    """Independent, deliberately simple recomputation of R01, R02, R07, R09
    next to the rule book's counts and balances, per snapshot."""
    names = [str(n).upper() for n in lg.settings.get("cig_salesman_names") or []]
    up = F.upper(F.coalesce("salesman_name", F.lit("")))
    d = lg.documents.filter(~up.startswith("TH") & ~up.isin(names) & (F.abs("balance") > 10)).withColumn(
        "eff", F.coalesce("overdue_days", "due_days", F.lit(0))
    )
    r09 = d.filter(F.col("document_type").isin("INV", "OPN", "DBN") & (F.col("balance") > 10) & (F.col("eff") > 30))
    r07 = d.filter((F.col("document_type") == "INV") & (F.col("amount") >= 500) & (F.col("balance") > 0)
                   & (F.col("balance") <= F.col("amount") * F.lit(0.10).cast("decimal(3,2)")))
    r01 = d.filter(((F.col("document_type") == "DBN") | F.upper("document_no").startswith("DR"))
                   & (F.col("balance") > 10) & (F.col("eff") >= 14))
    bill = d.filter((F.col("document_type") != "CRN") & (F.col("balance") > 10)).withColumn(
        "sm", F.coalesce("salesman_name", F.lit(""))
    )
    pairs = bill.groupBy(*SNAPSHOT, "customer_code", "sm").agg(
        F.count(F.lit(1)).alias("n"), F.max("eff").alias("mx"), F.sum("balance").alias("bal")
    ).filter((F.col("n") >= 2) & (F.col("mx") <= 30))
    r02 = pairs.groupBy(*SNAPSHOT).agg(F.sum("n").alias("check_rows"), F.sum("bal").alias("check_balance"))

    def counted(df, code):
        return df.groupBy(*SNAPSHOT).agg(
            F.count(F.lit(1)).alias("check_rows"), F.sum("balance").alias("check_balance")
        ).withColumn("rule_code", F.lit(code))

    checks = (
        counted(r01, RECONCILED[0])
        .unionByName(r02.withColumn("rule_code", F.lit(RECONCILED[1])))
        .unionByName(counted(r07, RECONCILED[2]))
        .unionByName(counted(r09, RECONCILED[3]))
    )
    engine = violations.filter(F.col("rule_code").isin(*RECONCILED)).groupBy(*SNAPSHOT, "rule_code").agg(
        F.count(F.lit(1)).alias("engine_rows"), F.sum("balance").alias("engine_balance")
    )
    grid = lg.winners.select(*SNAPSHOT, F.explode(F.array(*[F.lit(c) for c in RECONCILED])).alias("rule_code"))
    zero = F.lit(0).cast("decimal(24,2)")
    return (
        grid.join(checks, [*SNAPSHOT, "rule_code"], "left")
        .join(engine, [*SNAPSHOT, "rule_code"], "left")
        .select(
            *SNAPSHOT, "rule_code",
            F.coalesce("check_rows", F.lit(0)).cast("bigint").alias("check_rows"),
            F.coalesce("check_balance", zero).cast("decimal(24,2)").alias("check_balance"),
            F.coalesce("engine_rows", F.lit(0)).cast("bigint").alias("engine_rows"),
            F.coalesce("engine_balance", zero).cast("decimal(24,2)").alias("engine_balance"),
        )
    )


def customer_first_seen_asof(lg: Ledger) -> DataFrame:
    """Per (snapshot, customer): the first document date known on the
    snapshot's date, i.e. over every snapshot dated on or before it.

    Computed as a running minimum: per (customer, snapshot date) the least
    date, then a cumulative ``min`` over the customer's snapshot dates.  The
    window holds one row per distinct snapshot date of the customer, never its
    documents."""
    d = lg.documents
    per_date = d.groupBy("customer_code", "snapshot_date").agg(F.min("document_date").alias("m"))
    w = Window.partitionBy("customer_code").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    asof = per_date.withColumn("first_seen_on", F.min("m").over(w)).drop("m")
    present = d.select(*SNAPSHOT, "customer_code").distinct()
    return present.join(asof, ["customer_code", "snapshot_date"]).select(
        *SNAPSHOT, "customer_code", "first_seen_on",
        F.datediff("snapshot_date", "first_seen_on").alias("age_days"),
    )


def rule_hits_trend(lg: Ledger, violations: DataFrame) -> DataFrame:
    codes = [r.rule_code for r in lg.catalog if r.is_enabled and r.rule_code in RULES]
    grid = lg.winners.select(*SNAPSHOT, F.explode(F.array(*[F.lit(c) for c in codes])).alias("rule_code"))
    stats = violations.groupBy(*SNAPSHOT, "rule_code").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("balance").alias("exposure")
    )
    w = Window.partitionBy("branch_code", "snapshot_type", "rule_code").orderBy("snapshot_date")
    return (
        grid.join(stats, [*SNAPSHOT, "rule_code"], "left")
        .select(
            "branch_code", "snapshot_type", "snapshot_date", "rule_code",
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
            F.coalesce("exposure", F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)").alias("exposure"),
        )
        .withColumn("previous_hits", F.lag("hits").over(w))
    )


def approx_customer_reach(violations: DataFrame, exact_below: int = 200) -> DataFrame:
    """Distinct flagged customers per (snapshot, rule) and per snapshot,
    estimated with HyperLogLog++ (1% relative error); an estimate under
    ``exact_below`` is replaced by the exact count, computed only for those
    small groups, so small figures on the dashboard are exact."""
    rel = 0.01
    per_rule = violations.groupBy(*SNAPSHOT, "rule_code").agg(
        F.approx_count_distinct("customer_code", rel).alias("est")
    )
    per_snap = violations.groupBy(*SNAPSHOT).agg(F.approx_count_distinct("customer_code", rel).alias("est_all"))

    small_rule = per_rule.filter(F.col("est") < exact_below).select(*SNAPSHOT, "rule_code")
    exact_rule = (
        violations.join(small_rule, [*SNAPSHOT, "rule_code"], "left_semi")
        .select(*SNAPSHOT, "rule_code", "customer_code").distinct()
        .groupBy(*SNAPSHOT, "rule_code").agg(F.count("customer_code").alias("exact"))
    )
    small_snap = per_snap.filter(F.col("est_all") < exact_below).select(*SNAPSHOT)
    exact_snap = (
        violations.join(small_snap, SNAPSHOT, "left_semi")
        .select(*SNAPSHOT, "customer_code").distinct()
        .groupBy(*SNAPSHOT).agg(F.count("customer_code").alias("exact_all"))
    )
    return (
        per_rule.join(exact_rule, [*SNAPSHOT, "rule_code"], "left")
        .join(per_snap, SNAPSHOT)
        .join(exact_snap, SNAPSHOT, "left")
        .select(
            *SNAPSHOT, "rule_code",
            F.coalesce("exact", "est").cast("double").alias("customers_estimate"),
            F.coalesce("exact_all", "est_all").cast("double").alias("customers_all_rules"),
        )
    )


# The rule catalogue with its implemented flag, as SQL over the catalogue
# table (used as an independent check of ``rule_list``).
RULE_LIST_SQL = """
SELECT rule_code, title, rule_group, severity, is_enabled, needs_sales_data, needs_history, params, sort_order,
       rule_code IN ({codes}) AS implemented
FROM rule_catalog
""".format(codes=", ".join(f"'{c}'" for c in RULES))


def rule_list(lg: Ledger) -> DataFrame:
    return lg.feed.rule_catalog.select(
        "rule_code", "title", "rule_group", "severity", "is_enabled", "needs_sales_data", "needs_history",
        "params", "sort_order", F.col("rule_code").isin(list(RULES)).alias("implemented"),
    )


def exception_list(lg: Ledger) -> DataFrame:
    cust = lg.customers.select("customer_code", "customer_name")
    sm = lg.salesmen.select("salesman_name", "salesman_type")
    return (
        lg.feed.rule_exceptions.join(cust, "customer_code", "left")
        .join(sm, "salesman_name", "left")
        .select("exception_id", "rule_code", "customer_code", "customer_name", "salesman_name", "salesman_type",
                "note", "is_active")
        .orderBy(F.col("exception_id").desc())
    )


# Effective-overdue buckets of the aging report: (label, lowest day, highest day).
AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]


def salesman_aging_buckets(lg: Ledger) -> DataFrame:
    """Open balance per snapshot and salesman in effective-overdue buckets,
    over the scoped documents (a null salesman forms its own line)."""
    s = lg.scope
    aggs = [F.count(F.lit(1)).alias("documents"), F.sum("balance").cast("decimal(24,2)").alias("open_balance")]
    for label, lo, hi in AGING_BUCKETS:
        inside = F.col("eff_overdue") >= lo
        if hi is not None:
            inside = inside & (F.col("eff_overdue") <= hi)
        aggs.append(
            F.coalesce(F.sum(F.when(inside, F.col("balance"))), F.lit(0).cast("decimal(24,2)"))
            .cast("decimal(24,2)").alias(f"balance_{label.replace('-', '_').replace('+', '_plus')}")
        )
    return s.groupBy(*SNAPSHOT, "salesman_name").agg(*aggs)
