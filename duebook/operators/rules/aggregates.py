"""Grouped rules: a pre-aggregation per shop (and salesman or beat), a HAVING
test, and where the rule flags documents a hash join back to them.

What a rule asks about a salesman at a shop is in its ``measures``: the rule book
counts those of all rules in one grouping.

The group statistics are one row per group, so the join back is small on one
side; AQE broadcasts it when it is small and splits skewed partitions of the
document side when one shop holds a large share of the documents.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from duebook.functions.fmt import param_text, reason
from duebook.operators.loading import SNAPSHOT
from duebook.operators.rules.filters import DOC_COLUMNS


SHOP = [*SNAPSHOT, "customer_code"]


def _billable(p):
    return (
        ~F.col("document_type").isin(p.items("excluded_document_types", ["CRN"]))
        & (F.col("balance") > p.dec("min_balance", 10))
        & F.col("salesman_name").isNotNull()
    )


def r02_measures(p):
    mine = _billable(p)
    return {
        "pending_bills": F.count_if(mine),
        "pending_balance": F.sum(F.when(mine, F.col("balance"))).cast("decimal(24,2)"),
        "oldest_overdue": F.max(F.when(mine, F.col("eff_overdue"))),
    }


def r02_same_salesman_double_bill(ctx):
    """Every pending bill of a shop-salesman pair that billed again while its
    earlier bills are open but not yet badly overdue."""
    p = ctx.params
    groups = ctx.shop_salesmen().filter(
        (F.col("pending_bills") >= p.num("min_documents", 2))
        & (F.col("oldest_overdue") <= p.num("max_overdue_days", 30))
    )
    return ctx.scope.filter(_billable(p)).join(groups, [*SHOP, "salesman_name"]).select(
        *DOC_COLUMNS,
        F.col("eff_overdue").alias("overdue_days"),
        "pending_bills",
        "pending_balance",
        "oldest_overdue",
        F.lit(ctx.severity).alias("severity"),
        reason("{pending_bills} pending bills from the same salesman (oldest {oldest_overdue} days, "
               "total Rs.{round(pending_balance, 0)})").alias("reason"),
    )


def r08_measures(p):
    stuck = (F.col("balance") > p.dec("min_balance", 10)) & F.col("document_type").isin("INV", "OPN", "DBN")
    return {
        "stuck_bills": F.count_if(stuck),
        "least_stuck_overdue": F.min(F.when(stuck, F.col("eff_overdue"))),
        "stuck_balance": F.sum(F.when(stuck, F.col("balance"))),
    }


def r08_chronic_default(ctx):
    """Shops where every salesman has exactly one stuck bill, all long overdue."""
    p = ctx.params
    per_customer = (
        ctx.shop_salesmen().filter(F.col("stuck_bills") > 0)
        .groupBy(*SHOP)
        .agg(
            F.count(F.lit(1)).alias("salesmen"),
            F.max("stuck_bills").alias("max_bills"),
            F.min("least_stuck_overdue").alias("min_overdue"),
            F.sum("stuck_balance").cast("decimal(24,2)").alias("total_balance"),
        )
        .filter(
            (F.col("salesmen") >= p.num("min_salesmen", 2))
            & (F.col("max_bills") == 1)
            & (F.col("min_overdue") > p.num("overdue_days", 30))
        )
        .drop("max_bills")
    )
    return ctx.scope.filter(F.col("balance") > p.dec("min_balance", 10)).join(per_customer, SHOP).select(
        *DOC_COLUMNS,
        F.col("eff_overdue").alias("overdue_days"),
        "salesmen",
        "total_balance",
        "min_overdue",
        F.lit(ctx.severity).alias("severity"),
        reason("All {salesmen} salesmen have exactly one stuck bill here; total Rs.{round(total_balance, 0)}, all over "
               + param_text(p.get("overdue_days", 30)) + " days").alias("reason"),
    )


def r14_measures(p):
    old = (F.col("document_type") == "INV") & (F.col("eff_overdue") > p.num("overdue_days", 30))
    return {
        "total_amount": F.sum(F.when(old, F.col("amount"))).cast("decimal(24,2)"),
        "total_balance": F.sum(F.when(old, F.col("balance"))).cast("decimal(24,2)"),
        "worst_overdue": F.max(F.when(old, F.col("eff_overdue"))),
    }


def r14_high_uncollected_ratio(ctx):
    """Shop-salesman pairs whose old invoices are almost entirely uncollected."""
    p = ctx.params
    lo = p.dec("min_ratio_pct", 80)
    hi = p.dec("max_ratio_pct", 100)
    ta, tb = F.col("total_amount"), F.col("total_balance")
    kept = ctx.shop_salesmen().filter(
        (ta >= p.dec("min_invoice_amount", 500))
        & (ta > 0)
        & (tb * F.lit(100) >= lo * ta)
        & (tb * F.lit(100) <= hi * ta)
    )
    ratio = F.try_divide(tb * F.lit(100), ta)
    return kept.select(
        *SNAPSHOT,
        "customer_code",
        "salesman_name",
        "total_amount",
        "total_balance",
        "worst_overdue",
        F.round(ratio, 2).cast("decimal(10,2)").alias("uncollected_pct"),
        F.lit(ctx.severity).alias("severity"),
        reason("{round(try_divide(total_balance * 100, total_amount), 0)}% of Rs.{round(total_amount, 0)} "
               "still uncollected after {worst_overdue} days").alias("reason"),
    )


def r15_dormant_customer(ctx):
    """Outlets with no fresh billing for weeks whose bills are all fairly recent."""
    p = ctx.params
    inv = ctx.scope.filter(F.col("document_type") == "INV")
    g = inv.groupBy(*SNAPSHOT, "customer_code").agg(
        F.min("due_days").alias("days_since_last_bill"),
        F.max("due_days").alias("oldest"),
        F.max("salesman_name").alias("salesman_name"),
    )
    return g.filter(
        (F.col("days_since_last_bill") >= p.num("dormant_days", 45))
        & (F.col("oldest") <= p.num("was_active_within_days", 180))
    ).select(
        *SNAPSHOT,
        "customer_code",
        "salesman_name",
        "days_since_last_bill",
        F.lit(ctx.severity).alias("severity"),
        reason("No billing for {days_since_last_bill} days at this outlet").alias("reason"),
    )


def r17_beat_coverage_gap(ctx):
    """Outlets skipped for weeks on a beat that was served recently."""
    p = ctx.params
    g = p.num("gap_days", 21)
    inv = ctx.scope.filter((F.col("document_type") == "INV") & F.col("beat").isNotNull())
    per_customer = inv.groupBy(*SNAPSHOT, "beat", "customer_code").agg(
        F.min("due_days").alias("days_since_bill"),
        F.max("salesman_name").alias("salesman_name"),
    )
    per_beat = per_customer.groupBy(*SNAPSHOT, "beat").agg(F.min("days_since_bill").alias("beat_freshest_days"))
    return (
        per_customer.filter(F.col("days_since_bill") >= g)
        .join(per_beat.filter(F.col("beat_freshest_days") < g), [*SNAPSHOT, "beat"])
        .select(
            *SNAPSHOT,
            "beat",
            "customer_code",
            "salesman_name",
            "days_since_bill",
            "beat_freshest_days",
            F.lit(ctx.severity).alias("severity"),
            reason("Beat {beat} was served {beat_freshest_days} day(s) ago but this outlet was skipped for "
                   "{days_since_bill} days").alias("reason"),
        )
    )
