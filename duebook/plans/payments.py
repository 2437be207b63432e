"""What the payments seen between reports tell about salesmen and customers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.exceptions import ExceptionShapes
from duebook.operators.loading import DOC_KEY, SNAPSHOT
from duebook.plans.receivables import customer_credit_exposure, derived_collections, neighbours

SERIES = ["branch_code", "snapshot_type"]
MONEY = "decimal(24,2)"
SMALL_PAYMENTS_RULE = "R20_FREQUENT_SMALL_PAYMENTS"
#: Payments up to this amount count as small where the catalogue has no other.
MAX_PAYMENT = 200


def salesman_collection_rate(lg: Ledger) -> DataFrame:
    """What each salesman collected in a month against the balance in the last
    report before the month; documents without a salesman have a row of their own."""
    month = F.trunc("snapshot_date", "MM").alias("month_start")
    months = neighbours(lg.winners).groupBy(*SERIES, month).agg(F.min_by("previous_date", "snapshot_date").alias("opening_date"))
    collected = derived_collections(lg).select(*SERIES, month, "salesman_name", F.col("amount").alias("collected"))
    opening = (
        lg.documents.filter("balance > 0").join(months.withColumnRenamed("opening_date", "snapshot_date"), [*SERIES, "snapshot_date"])
        .select(*SERIES, "month_start", "salesman_name", F.col("balance").alias("opening"))
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY)
    both = collected.unionByName(opening, allowMissingColumns=True).groupBy(*SERIES, "month_start", "salesman_name").agg(total("collected").alias("collected"), total("opening").alias("opening"))
    return both.join(months, [*SERIES, "month_start"]).select(
        *SERIES, "month_start", "salesman_name", "collected", F.when(F.col("opening_date").isNotNull(), F.col("opening")).alias("opening_balance"),
    ).withColumn("collection_rate", F.when(F.col("opening_balance") != 0, F.col("collected").cast("double") / F.col("opening_balance").cast("double")))


def credit_term_breach_history(lg: Ledger) -> DataFrame:
    """Unbroken runs of reports in which a customer is beyond its credit term.

    The number of a report less the number of the customer's breach is the same
    throughout a run."""
    series = Window.partitionBy(*SERIES).orderBy("snapshot_date")
    numbered = neighbours(lg.winners).withColumn("report", F.row_number().over(series))
    breaches = customer_credit_exposure(lg).filter("hold_rank is not null").join(numbered, SNAPSHOT)
    own = Window.partitionBy(*SERIES, "customer_code").orderBy("snapshot_date")
    return breaches.withColumn("run", F.col("report") - F.row_number().over(own)).groupBy(*SERIES, "customer_code", "run").agg(
        F.min("snapshot_date").alias("since_date"), F.max("snapshot_date").alias("last_date"),
        F.max_by("next_date", "snapshot_date").alias("ended_on"), F.count("*").alias("reports"),
        F.max("balance_beyond_term").cast(MONEY).alias("peak_balance"),
    ).drop("run")


def frequent_small_payments(lg: Ledger, min_payments: int = 2) -> DataFrame:
    """Customers with at least ``min_payments`` small payments on documents in scope.

    What is small comes from the rule's ``max_payment`` in the catalogue, enabled
    or not, and its exceptions apply."""
    params = next((rule.params for rule in lg.catalog if rule.rule_code == SMALL_PAYMENTS_RULE), {})
    limit = params.get("max_payment")
    at_previous = lg.scope.select(*SERIES, F.col("snapshot_date").alias("previous_date"), *DOC_KEY)
    payments = derived_collections(lg).join(at_previous, [*SERIES, "previous_date", *DOC_KEY], "left_semi")
    payments = ExceptionShapes(lg.feed.rule_exceptions).apply(payments, SMALL_PAYMENTS_RULE)
    small = F.col("amount") <= F.lit(Decimal(str(MAX_PAYMENT if limit is None else limit)))
    return payments.groupBy(*SERIES, "customer_code").agg(
        F.count_if(small).alias("small_payments"), F.sum(F.when(small, F.col("amount"))).cast(MONEY).alias("small_total"), F.count("*").alias("payments"),
        F.min(F.when(small, F.col("snapshot_date"))).alias("first_date"), F.max(F.when(small, F.col("snapshot_date"))).alias("last_date"),
    ).filter(F.col("small_payments") >= min_payments)
