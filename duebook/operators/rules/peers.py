"""Rules that compare one salesman's documents at a shop with another
salesman's at the same shop, and the category cross-sell rule.

The peer side is first reduced to one row per (shop, salesman) or
(shop, category), so the equi join on the shop emits exactly one row per
(document, peer) pair the rule reports, never all pairs of documents.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from duebook.functions.fmt import reason
from duebook.operators.loading import SNAPSHOT, side_keys
from duebook.operators.rules.filters import DOC_COLUMNS

SHOP = [*SNAPSHOT, "customer_code"]


def r03_measures(p):
    stuck = (F.col("balance") > p.dec("min_balance", 10)) & (F.col("eff_overdue") > p.num("overdue_days", 30))
    return {
        "blocking_overdue_days": F.max(F.when(stuck, F.col("eff_overdue"))),
        "blocking_balance": F.sum(F.when(stuck, F.col("balance"))).cast("decimal(24,2)"),
    }


def r03_cross_salesman_credit(ctx):
    """Fresh invoices billed at a shop while another salesman's bills there are
    badly overdue: one row per (fresh invoice, blocking salesman)."""
    p = ctx.params
    d = p.num("overdue_days", 30)
    s = ctx.scope.filter(F.col("salesman_name").isNotNull())
    stuck = (
        ctx.shop_salesmen().filter("salesman_name is not null and blocking_overdue_days is not null")
        .select(*SHOP, F.col("salesman_name").alias("blocking_salesman"), "blocking_overdue_days", "blocking_balance")
    )
    fresh = s.filter((F.col("document_type") == "INV") & (F.col("eff_overdue") <= d))
    return (
        fresh.join(stuck, SHOP)
        .filter(F.col("blocking_salesman") != F.col("salesman_name"))
        .select(
            *DOC_COLUMNS,
            F.col("eff_overdue").alias("overdue_days"),
            "blocking_salesman",
            "blocking_overdue_days",
            "blocking_balance",
            F.lit(ctx.severity).alias("severity"),
            reason("Billing continues while {blocking_salesman} is overdue {blocking_overdue_days} days "
                   "(Rs.{round(blocking_balance, 0)}) at the same shop").alias("reason"),
        )
    )


def r05_measures(p):
    recent = (F.col("document_type") == "INV") & (F.col("due_days") <= p.num("window_days", 10))
    return {
        "peer_days_since_bill": F.min(F.when(recent, F.col("due_days"))),
        "peer_latest_bill": F.max(F.when(recent, F.col("document_date"))),
    }


def r05_underperforming_salesman(ctx):
    """A salesman's uncollected invoices at a shop another salesman billed
    within the last few days: one row per (invoice, recent peer)."""
    p = ctx.params
    w = p.num("window_days", 10)
    inv = ctx.scope.filter((F.col("document_type") == "INV") & F.col("salesman_name").isNotNull())
    performers = (
        ctx.shop_salesmen().filter("salesman_name is not null and peer_days_since_bill is not null")
        .select(*SHOP, F.col("salesman_name").alias("peer_salesman"), "peer_days_since_bill", "peer_latest_bill")
    )
    laggards = inv.filter(
        (F.col("balance") > p.dec("min_balance", 10))
        & (F.col("eff_overdue") < p.num("max_overdue_days", 30))
        & (F.col("due_days") > w)
    )
    return (
        laggards.join(performers, SHOP)
        .filter(F.col("peer_salesman") != F.col("salesman_name"))
        .select(
            *DOC_COLUMNS,
            F.col("eff_overdue").alias("overdue_days"),
            "peer_salesman",
            "peer_days_since_bill",
            "peer_latest_bill",
            F.lit(ctx.severity).alias("severity"),
            reason("{peer_salesman} billed this shop {peer_days_since_bill} day(s) ago; this bill is still "
                   "uncollected after {eff_overdue} days").alias("reason"),
        )
    )


def r06_lost_potential_sale(ctx):
    """Outlets that bought a category recently but were never billed its
    partner category (in the same snapshot)."""
    p = ctx.params
    known = side_keys(ctx.categories(), "salesman_name")
    cats = ctx.categories().select(*known, "category")
    inv = ctx.scope.filter((F.col("document_type") == "INV") & F.col("salesman_name").isNotNull())
    billed = (
        inv.join(cats, known)
        .groupBy(*SHOP, "category")
        .agg(
            F.min("due_days").alias("days_ago"),
            F.max("document_no").alias("document_no"),
            F.max("document_date").alias("document_date"),
            F.max("salesman_name").alias("salesman_name"),
        )
    )
    pairs = ctx.pairs().select("category", "expects_category").distinct()
    recent = billed.filter(F.col("days_ago") <= p.num("window_days", 10)).join(pairs, "category")
    present = billed.select(*SHOP, F.col("category").alias("expects_category"))
    return recent.join(present, [*SHOP, "expects_category"], "left_anti").select(
        *SHOP,
        F.col("category").alias("billed_category"),
        F.col("expects_category").alias("missing_category"),
        "salesman_name",
        "document_no",
        "document_date",
        "days_ago",
        F.lit(ctx.severity).alias("severity"),
        reason("{category} billed {days_ago} day(s) ago but {expects_category} was not billed at this outlet").alias(
            "reason"
        ),
    )
