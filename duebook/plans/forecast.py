"""How likely an open document is paid before the next report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import DOC_KEY, SNAPSHOT
from duebook.plans.receivables import neighbours

#: What tells documents apart: weeks past due, from the first to the last that
#: has a group of its own, and whether a part is paid already.
GROUP = ["weeks_late", "partly_paid"]
FIRST_WEEK, LAST_WEEK = -4, 12
#: Days under observation that all documents together count for in each group.
PRIOR_DAYS = 100


def open_documents(lg: Ledger, horizon_days: int) -> DataFrame:
    """Documents with a balance, their group, the days until the next report
    and, where there is one, whether it shows a payment.

    A document that the next report lacks is paid.  Each document's rows are put
    in order of their reports once, so that no two reports are joined."""
    own = Window.partitionBy("branch_code", "snapshot_type", *DOC_KEY).orderBy("snapshot_date")
    age = F.coalesce("due_days", F.datediff("snapshot_date", "document_date"))
    late = F.coalesce("overdue_days", age - F.coalesce("credit_term", F.lit(0)), F.lit(0))
    remaining = F.when(F.col("seen_next") == F.col("next_date"), F.col("then")).otherwise(0)
    rows = lg.documents.join(neighbours(lg.winners), SNAPSHOT).withColumns(
        {"seen_next": F.lead("snapshot_date").over(own), "then": F.coalesce(F.lead("balance").over(own), F.lit(0))})
    return rows.filter("balance > 0").select(
        *SNAPSHOT, *DOC_KEY, "balance", "previous_date", "next_date",
        F.coalesce(F.datediff("next_date", "snapshot_date"), F.lit(horizon_days)).alias("days_ahead"),
        F.least(F.greatest(F.floor(late / 7), F.lit(FIRST_WEEK)), F.lit(LAST_WEEK)).cast("int").alias("weeks_late"),
        F.coalesce(F.col("balance") < F.col("amount"), F.lit(False)).alias("partly_paid"),
        F.when(F.col("next_date").isNotNull(), (remaining < F.col("balance")).cast("int")).alias("paid"),
    )


def daily_rates(documents: DataFrame) -> DataFrame:
    """Payments per document and day in each group, as known on each report's date.

    A paid document was open for half of the days between the two reports, on
    average.  Groups with few days lean on the rate of all documents.  Counts are
    whole numbers (of half days), so the order of rows can't change a rate."""
    counted = ["payments", "half_days"]
    learned = documents.filter("paid is not null").groupBy(*GROUP, F.col("next_date").alias("snapshot_date")).agg(
        F.sum("paid").alias("payments"), F.sum(F.col("days_ahead") * (2 - F.col("paid"))).alias("half_days"))
    asked = documents.select(*GROUP, "snapshot_date").distinct()
    by_date = learned.unionByName(asked, allowMissingColumns=True).groupBy(*GROUP, "snapshot_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted))
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    known = by_date.select(*GROUP, "snapshot_date", *(F.sum(c).over(Window.partitionBy(*GROUP).orderBy("snapshot_date")).alias(c) for c in counted))
    # One row per date, so the window without groups is small at any number of documents.
    overall = by_date.groupBy("snapshot_date").agg(*(F.sum(c).alias(c) for c in counted)).select(
        "snapshot_date", F.coalesce(F.try_divide(2 * F.sum("payments").over(so_far), F.sum("half_days").over(so_far)), F.lit(0.0)).alias("overall"))
    rate = (F.col("payments") + PRIOR_DAYS * F.col("overall")) / (F.col("half_days") / 2 + PRIOR_DAYS)
    return known.join(overall, "snapshot_date").select(*GROUP, "snapshot_date", rate.alias("rate"))


def payment_forecast(lg: Ledger, horizon_days: int = 14) -> DataFrame:
    """For each open document, the chance of a payment before the next report.

    Learned from the payments that reports up to that date show, in all branches.
    The latest report of a branch looks ``horizon_days`` ahead; the first has no
    forecast, since nothing is known about its branch by then."""
    documents = lg.stage(open_documents(lg, horizon_days), "open-documents")
    return documents.filter("previous_date is not null").join(daily_rates(documents), [*GROUP, "snapshot_date"]).select(
        *SNAPSHOT, *DOC_KEY, "balance", "days_ahead", (1 - F.exp(-F.col("rate") * F.col("days_ahead"))).alias("chance"))
