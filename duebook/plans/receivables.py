"""How receivables move from one report to the next, and who is beyond terms.

Consecutive reports of a branch and type are compared document by document.
Each document row goes once to its own snapshot and once to the next one, so
one grouping finds what is new, paid or gone; no two snapshots are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.loading import DOC_KEY, SNAPSHOT


def neighbours(winners: DataFrame) -> DataFrame:
    """Each snapshot with the dates of the ones before and after it."""
    series = Window.partitionBy("branch_code", "snapshot_type").orderBy("snapshot_date")
    return winners.select(
        *SNAPSHOT,
        F.lag("snapshot_date").over(series).alias("previous_date"),
        F.lead("snapshot_date").over(series).alias("next_date"),
    )


def beside_previous(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Every row of a snapshot that has a previous one (``is_now``), and every
    row of that previous one, both under the later snapshot's date."""
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("at"), F.col("previous_date").alias("before"), F.lit(True).alias("is_now")),
        F.struct(F.col("next_date").alias("at"), F.col("snapshot_date").alias("before"), F.lit(False).alias("is_now")),
    )
    return (
        rows.join(neighbours(winners), SNAPSHOT)
        .withColumn("side", F.explode(sides))
        .filter("side.at is not null and side.before is not null")
        .withColumns({"snapshot_date": F.col("side.at"), "previous_date": F.col("side.before"), "is_now": F.col("side.is_now")})
        .drop("side", "next_date")
    )


def balance_changes(lg: Ledger) -> DataFrame:
    """Each document of two consecutive snapshots with its balance in both.

    ``balance`` and ``was`` are 0 where the document is missing; the salesman
    and the document date are those of the previous snapshot.
    """
    rows = beside_previous(lg.documents, lg.winners).withColumn("balance", F.coalesce("balance", F.lit(0).cast("decimal(14,2)")))
    then = ~F.col("is_now")
    nothing = F.lit(0).cast("decimal(14,2)")
    return rows.groupBy(*SNAPSHOT, "previous_date", *DOC_KEY).agg(
        F.bool_or("is_now").alias("is_here"),
        F.bool_or(then).alias("was_here"),
        F.coalesce(F.max(F.when(F.col("is_now"), F.col("balance"))), nothing).alias("balance"),
        F.coalesce(F.max(F.when(then, F.col("balance"))), nothing).alias("was"),
        F.max(F.when(then, F.col("salesman_name"))).alias("salesman_name"),
        F.max(F.when(then, F.col("document_date"))).alias("document_date"),
    )


def receivables_rollforward(lg: Ledger) -> DataFrame:
    """Per snapshot and customer: opening balance, what was added, raised,
    reduced and cleared since the previous snapshot, and closing balance."""
    both = F.col("is_here") & F.col("was_here")
    change = F.col("balance") - F.col("was")

    def total(value, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("decimal(24,2)")

    return balance_changes(lg).groupBy(*SNAPSHOT, "customer_code", "previous_date").agg(
        total(F.col("was")).alias("opening"),
        total(F.col("balance"), ~F.col("was_here")).alias("added"),
        total(change, both & (change > 0)).alias("raised"),
        total(-change, both & (change < 0)).alias("reduced"),
        total(F.col("was"), ~F.col("is_here")).alias("cleared"),
        total(F.col("balance")).alias("closing"),
    )


def derived_collections(lg: Ledger) -> DataFrame:
    """Payments as seen between two reports: every fall of a positive balance."""
    earlier = Window.partitionBy("branch_code", "snapshot_type", *DOC_KEY).orderBy("snapshot_date")
    return balance_changes(lg).filter("was > 0 and balance < was").select(
        *SNAPSHOT, *DOC_KEY, "previous_date", "salesman_name", "document_date",
        (F.col("was") - F.col("balance")).cast("decimal(14,2)").alias("amount"),
        F.col("balance").alias("remaining"),
        F.datediff("snapshot_date", "document_date").alias("age_days"),
        F.row_number().over(earlier).alias("payment_no"),
    )


def customer_credit_exposure(lg: Ledger) -> DataFrame:
    """Open balance of each customer against the credit term, ranked for a
    credit hold within the snapshot.

    Documents are first added up by age, so that a key account with a large part
    of a report brings few rows to the comparison with its term.
    """
    customer = [*SNAPSHOT, "customer_code"]
    owed = F.sum(F.when(F.col("balance") > 0, F.col("balance")))
    by_age = (
        lg.documents.withColumn("age", F.coalesce("due_days", F.datediff("snapshot_date", "document_date")))
        .groupBy(*customer, "age")
        .agg(F.sum("balance").alias("balance"), owed.alias("owed"), F.max(F.coalesce("credit_term", F.lit(0))).alias("term"))
        .withColumn("term", F.max("term").over(Window.partitionBy(*customer)))
    )
    late = F.col("owed").isNotNull() & (F.col("age") > F.col("term"))
    money = "decimal(24,2)"
    per_customer = by_age.groupBy(*customer).agg(
        F.max("term").cast("int").alias("credit_term"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast(money).alias("open_balance"),
        F.coalesce(F.sum(F.when(late, F.col("owed"))), F.lit(0)).cast(money).alias("balance_beyond_term"),
        F.coalesce(F.max(F.when(late, F.col("age") - F.col("term"))), F.lit(0)).cast("int").alias("days_beyond_term"),
    )
    worst_first = Window.partitionBy(*SNAPSHOT, F.col("days_beyond_term") > 0).orderBy(
        F.desc("balance_beyond_term"), F.desc("days_beyond_term"), "customer_code")
    return per_customer.withColumn("hold_rank", F.when(F.col("days_beyond_term") > 0, F.row_number().over(worst_first)))
