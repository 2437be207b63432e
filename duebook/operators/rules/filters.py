"""Row-filter rules: each violation is one scoped document."""

from __future__ import annotations

from pyspark.sql import functions as F

from duebook.functions.fmt import param_text, reason
from duebook.functions.text import starts_with_any
from duebook.operators.loading import SNAPSHOT, side_keys

DOC_COLUMNS = [*SNAPSHOT, "customer_code", "document_type", "document_no", "salesman_name",
               "document_date", "amount", "balance"]


def r01_dbn_overdue(ctx):
    """Debit notes and DR-numbered bills pending beyond the tolerated age."""
    p = ctx.params
    types = p.items("document_types", None) or p.items("document_type", ["DBN"])
    prefixes = [str(x).upper() for x in p.items("document_no_prefixes", ["DR"])]
    days = p.num("days", 14)
    s = ctx.scope
    hit = (
        (F.col("document_type").isin(types) | starts_with_any(F.upper("document_no"), prefixes))
        & (F.col("balance") > p.dec("min_amount", 10))
        & (F.col("eff_overdue") >= days)
    )
    return s.filter(hit).select(
        *DOC_COLUMNS,
        F.col("eff_overdue").alias("overdue_days"),
        "due_days",
        "beat",
        F.lit(ctx.severity).alias("severity"),
        reason("{document_type} {document_no} pending {eff_overdue} days (>= " + param_text(p.get("days", 14))
               + "), balance Rs.{balance}").alias("reason"),
    )


def r07_low_outstanding_ratio(ctx):
    """Invoices almost fully paid that still carry a small open tail."""
    p = ctx.params
    pct = p.dec("ratio_pct", 10)
    s = ctx.scope
    hit = (
        (F.col("document_type") == "INV")
        & (F.col("amount") >= p.dec("min_invoice_amount", 500))
        & (F.col("balance") > 0)
        & (F.col("balance") * F.lit(100) <= pct * F.col("amount"))
    )
    ratio = F.try_divide(F.col("balance") * F.lit(100), F.col("amount"))
    return s.filter(hit).select(
        *DOC_COLUMNS,
        F.col("eff_overdue").alias("overdue_days"),
        F.round(ratio, 2).cast("decimal(10,2)").alias("ratio_pct"),
        F.lit(ctx.severity).alias("severity"),
        reason("Only Rs.{round(balance, 0)} of Rs.{round(amount, 0)} left open "
               "({round(try_divide(balance * 100, amount), 0)}%) - confirm no short/return pending").alias("reason"),
    )


def r09_over_30_day_invoice(ctx):
    """Open invoices, openings and debit notes past the overdue threshold."""
    p = ctx.params
    s = ctx.scope
    hit = (
        F.col("document_type").isin(p.items("document_types", ["INV", "OPN", "DBN"]))
        & (F.col("balance") > p.dec("min_balance", 10))
        & (F.col("eff_overdue") > p.num("overdue_days", 30))
    )
    return s.filter(hit).select(
        *DOC_COLUMNS,
        F.col("eff_overdue").alias("overdue_days"),
        F.col("tolerance").alias("tolerance_days"),
        "due_days",
        "beat",
        F.lit(ctx.severity).alias("severity"),
        reason("{document_type} overdue {eff_overdue} days, Rs.{round(balance, 0)} outstanding").alias("reason"),
    )


def r18_new_customer_risk(ctx):
    """Invoices of recently acquired outlets that are already overdue.

    The outlet's age is the snapshot date minus the first document date ever
    seen for the customer (the customer dimension over all loads).
    """
    p = ctx.params
    known = side_keys(ctx.customers(), "customer_code")
    first = ctx.customers().select(*known, "first_seen_on").filter(F.col("first_seen_on").isNotNull())
    s = ctx.scope.filter(
        (F.col("document_type") == "INV")
        & (F.col("balance") > p.dec("min_balance", 10))
        & (F.col("eff_overdue") > p.num("overdue_days", 15))
    )
    age = F.datediff("snapshot_date", "first_seen_on")
    return (
        s.join(first, known)
        .withColumn("oldest_bill_age", age.cast("int"))
        .filter(F.col("oldest_bill_age") <= p.num("new_within_days", 60))
        .select(
            *DOC_COLUMNS,
            F.col("eff_overdue").alias("overdue_days"),
            "oldest_bill_age",
            F.lit(ctx.severity).alias("severity"),
            reason("New outlet (first bill {oldest_bill_age} days ago) already overdue {eff_overdue} days, "
                   "Rs.{round(balance, 0)}").alias("reason"),
        )
    )
