"""Product categories of salesmen, and how they pair up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.loading import side_keys

# Product category implied by a salesman type (case-insensitive "contains"),
# tried in this order; any other type, or none, gives PCP.
TYPE_CATEGORIES = [("grocery", "ATTA"), ("fmcg van", "AGARBATHI"), ("convenience", "FOODS")]
DEFAULT_CATEGORY = "PCP"


def category_from_type(salesman_type):
    """Category implied by a salesman type."""
    t = F.lower(salesman_type)
    expr = F.lit(DEFAULT_CATEGORY)
    for needle, category in reversed(TYPE_CATEGORIES):
        expr = F.when(t.contains(needle), F.lit(category)).otherwise(expr)
    return F.when(salesman_type.isNull(), F.lit(DEFAULT_CATEGORY)).otherwise(expr)


def salesman_categories(salesman_dim: DataFrame, overrides: DataFrame) -> DataFrame:
    """One category per known salesman: the latest override, else by type."""
    latest = overrides.groupBy("salesman_name").agg(
        F.max(F.struct("set_at", "category")).getField("category").alias("override")
    )
    return salesman_dim.join(latest, "salesman_name", "left").select(
        *side_keys(salesman_dim, "salesman_name"),
        "salesman_type",
        F.coalesce(F.col("override"), category_from_type(F.col("salesman_type"))).alias("category"),
        F.when(F.col("override").isNotNull(), F.lit("override")).otherwise(F.lit("type")).alias("source"),
    )


def category_map(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category pairing with the number of salesmen mapped to each side."""
    counts = categories.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    lhs = counts.select(F.col("category"), F.col("n").alias("salesmen"))
    rhs = counts.select(F.col("category").alias("expects_category"), F.col("n").alias("expected_salesmen"))
    return (
        pairs.select("category", "expects_category").distinct()
        .join(lhs, "category", "left")
        .join(rhs, "expects_category", "left")
        .select(
            "category",
            "expects_category",
            F.coalesce("salesmen", F.lit(0)).cast("bigint").alias("salesmen"),
            F.coalesce("expected_salesmen", F.lit(0)).cast("bigint").alias("expected_salesmen"),
        )
    )
