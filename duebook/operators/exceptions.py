"""Rule exceptions: an active exception silences matching violations.

An exception names a rule and a customer, a salesman or both; a missing one
is a wildcard.  A violation without a salesman is matched only by an
exception without a salesman.  Instead of a theta join against the exception
list, the four shapes of exception become four equi joins, which stay
hash joins however long the list grows (AQE broadcasts them while small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_exceptions(exceptions: DataFrame) -> DataFrame:
    return exceptions.filter(F.col("is_active")).select("exception_id", "rule_code", "customer_code", "salesman_name")


class ExceptionShapes:
    """Active exceptions split by the columns they name, built once and
    shared by every rule."""

    def __init__(self, exceptions: DataFrame):
        ex = active_exceptions(exceptions)
        cust, sman = F.col("customer_code"), F.col("salesman_name")
        self.both = ex.filter(cust.isNotNull() & sman.isNotNull()).select("rule_code", "customer_code", "salesman_name")
        self.cust = ex.filter(cust.isNotNull() & sman.isNull()).select("rule_code", "customer_code")
        self.sman = ex.filter(cust.isNull() & sman.isNotNull()).select("rule_code", "salesman_name")
        # Rules silenced entirely: at most one row per rule code.
        self.whole = F.broadcast(ex.filter(cust.isNull() & sman.isNull()).select("rule_code").distinct())

    def apply(self, rows: DataFrame, rule_code: str | None = None) -> DataFrame:
        """Drop ``rows`` matched by an active exception of the same rule.

        With ``rule_code`` the rows are all that rule's; otherwise they carry
        their own."""
        if rule_code is not None:
            return self.apply(rows.withColumn("rule_code", F.lit(rule_code))).select(*rows.columns)
        out = rows
        for shape, keys in ((self.both, ["customer_code", "salesman_name"]), (self.cust, ["customer_code"]),
                            (self.sman, ["salesman_name"]), (self.whole, [])):
            # An anti join would be pushed into every rule of a union, with an
            # exchange of the exceptions for each; an outer join happens once.
            silenced = shape.distinct().withColumn("is_silenced", F.lit(True))
            out = out.join(silenced, ["rule_code", *keys], "left").filter("is_silenced is null").drop("is_silenced")
        # Joins on named keys move the keys first; keep the caller's order.
        return out.select(*rows.columns)


def apply_exceptions(rows: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Drop ``rows`` (with rule_code, customer_code, salesman_name) matched by
    an active exception of the same rule."""
    return ExceptionShapes(exceptions).apply(rows)


def exception_matches(rows: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per active exception, the number of ``rows`` it matches (0 if none)."""
    ex = active_exceptions(exceptions)
    keys = rows.groupBy("rule_code", "customer_code", "salesman_name").agg(F.count(F.lit(1)).alias("n"))
    # Each exception shape is an equi join on the columns it names.
    both = ex.filter(F.col("customer_code").isNotNull() & F.col("salesman_name").isNotNull()).join(
        keys, ["rule_code", "customer_code", "salesman_name"]
    ).select("exception_id", "n")
    by_cust = keys.groupBy("rule_code", "customer_code").agg(F.sum("n").alias("n"))
    cust = ex.filter(F.col("customer_code").isNotNull() & F.col("salesman_name").isNull()).join(
        by_cust, ["rule_code", "customer_code"]
    ).select("exception_id", "n")
    by_sman = keys.filter(F.col("salesman_name").isNotNull()).groupBy("rule_code", "salesman_name").agg(F.sum("n").alias("n"))
    sman = ex.filter(F.col("customer_code").isNull() & F.col("salesman_name").isNotNull()).join(
        by_sman, ["rule_code", "salesman_name"]
    ).select("exception_id", "n")
    by_rule = keys.groupBy("rule_code").agg(F.sum("n").alias("n"))
    whole = ex.filter(F.col("customer_code").isNull() & F.col("salesman_name").isNull()).join(
        by_rule, ["rule_code"]
    ).select("exception_id", "n")
    counts = both.unionByName(cust).unionByName(sman).unionByName(whole).groupBy("exception_id").agg(
        F.sum("n").alias("n")
    )
    return ex.join(counts, "exception_id", "left").select(
        "exception_id",
        "rule_code",
        "customer_code",
        "salesman_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("flags_removed"),
    )
