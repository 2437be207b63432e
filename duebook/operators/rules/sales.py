"""Rules that compare documents with the outlet's monthly sales history.

Sales history is needed per (customer, month of the snapshot).  Instead of a
range join between snapshots and sales months, each monthly figure is
replicated to the few "anchor" months whose look-back window contains it
(``months`` + 1 copies at most), which turns the window into an equi-join on
(customer, anchor month).  Anchors are restricted to months that some
snapshot falls in.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from duebook.functions.fmt import param_text, reason
from duebook.operators.loading import SNAPSHOT, side_keys
from duebook.operators.rules.filters import DOC_COLUMNS


def sales_history(sales, scope, months: int, include_current: bool):
    """Per (customer, anchor month): hist over the ``months`` months before the
    anchor, invoices, months present and (optionally) the anchor month's sum."""
    anchors = scope.select(F.trunc("snapshot_date", "MM").alias("anchor")).distinct()
    per_month = sales.groupBy("customer_code", "month_start").agg(
        F.sum("total_amount").alias("amt"),
        F.sum("invoice_count").alias("inv"),
    )
    first = 0 if include_current else 1
    offsets = F.array(*[F.lit(k) for k in range(first, months + 1)]) if months + 1 > first else F.array().cast("array<int>")
    spread = per_month.select(
        "customer_code", "amt", "inv", F.explode(offsets).alias("k"), "month_start"
    ).withColumn("anchor", F.add_months("month_start", F.col("k")))
    spread = spread.join(anchors, "anchor", "left_semi")
    in_hist = F.col("k") >= 1
    return spread.groupBy("customer_code", "anchor").agg(
        F.sum(F.when(in_hist, F.col("amt"))).cast("decimal(24,2)").alias("hist"),
        F.sum(F.when(in_hist, F.col("inv"))).alias("invoices"),
        F.count(F.when(in_hist, F.lit(1))).alias("months_present"),
        F.coalesce(F.sum(F.when(~in_hist, F.col("amt"))), F.lit(0)).cast("decimal(24,2)").alias("current_amount"),
    )


def _history(ctx, months: int, include_current: bool):
    if ctx.history is not None:
        return ctx.history(ctx.scope, months, include_current)
    return sales_history(ctx.sales(), ctx.scope, months, include_current)


def _history_keys(history) -> list[str]:
    """History is kept per month, or per snapshot as it was known then."""
    return side_keys(history, *(c for c in ("customer_code", "anchor") if c in history.columns))


def r04_stock_dumping(ctx):
    """Recent invoices far above the outlet's usual monthly purchases."""
    p = ctx.params
    m = int(p.get("months", 3))
    pct = p.dec("threshold_pct", 10)
    per_invoice = p.text("average_basis", "monthly") == "per_invoice"
    hist = _history(ctx, m, include_current=False).filter(F.col("months_present") > 0)
    inv = ctx.scope.filter(
        (F.col("document_type") == "INV")
        & (F.col("amount") >= p.dec("min_invoice_amount", 1000))
        & (F.col("due_days") <= p.num("recent_days", 30))
    ).withColumn("anchor", F.trunc("snapshot_date", "MM"))
    divisor = F.col("invoices") if per_invoice else F.lit(m)
    avg = F.try_divide(F.col("hist"), divisor)
    big = F.col("amount") * F.lit(100) * divisor > (F.lit(100) + pct) * F.col("hist")
    j = inv.join(hist, _history_keys(hist)).filter(
        (divisor > 0) & (F.col("hist") > 0) & (F.col("months_present") >= m) & big
    )
    j = j.withColumn("avg_exact", avg).withColumn(
        "ratio_pct", F.round(F.try_divide(F.col("amount") * F.lit(100), F.col("avg_exact")), 0).cast("bigint")
    )
    return j.select(
        *[c for c in DOC_COLUMNS if c != "document_date"],
        F.col("eff_overdue").alias("overdue_days"),
        F.round("avg_exact", 2).cast("decimal(24,2)").alias("avg_value"),
        "ratio_pct",
        F.col("months_present").cast("bigint").alias("months_present"),
        F.lit(ctx.severity).alias("severity"),
        reason("Bill Rs.{round(amount, 0)} is {ratio_pct}% of this outlet's {months_present}-month average "
               "Rs.{round(avg_exact, 0)}").alias("reason"),
    )


def r16_sudden_drop(ctx):
    """Outlets whose sales this month are far below their own average."""
    p = ctx.params
    m = int(p.get("months", 3))
    pct = p.dec("drop_below_pct", 50)
    sums = _history(ctx, m, include_current=True).filter(F.col("months_present") > 0)
    shops = (
        ctx.scope.groupBy(*SNAPSHOT, "customer_code")
        .agg(F.max("salesman_name").alias("salesman_name"))
        .withColumn("anchor", F.trunc("snapshot_date", "MM"))
    )
    avg = F.try_divide(F.col("hist"), F.lit(m))
    drop = F.col("current_amount") * F.lit(100 * m) < pct * F.col("hist")
    return (
        shops.join(sums, _history_keys(sums))
        .filter(F.lit(m > 0) & (F.col("hist") > 0) & drop)
        .select(
            *SNAPSHOT,
            "customer_code",
            "salesman_name",
            "current_amount",
            F.round(avg, 2).cast("decimal(24,2)").alias("avg_amount"),
            F.lit(ctx.severity).alias("severity"),
            reason("This month Rs.{round(current_amount, 0)} vs " + param_text(p.get("months", 3))
                   + "-month average Rs.{round(try_divide(hist, " + str(m) + "), 0)}").alias("reason"),
        )
    )
