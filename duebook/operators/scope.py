"""The scope: global filters applied once per snapshot, before any rule.

Every rule reads the scope, so no rule can forget the small-bill threshold,
the cigarette exclusion or the PP-beat tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.text import starts_with_any
from duebook.operators.loading import SNAPSHOT, side_keys

SCOPE_COLUMNS = [
    *SNAPSHOT, "customer_code", "document_type", "document_no", "salesman_name",
    "salesman_type", "beat", "location", "document_date", "amount", "balance", "due_days",
    "overdue_days", "tolerance", "eff_overdue",
]


def cigarette_salesman(name, settings: dict):
    """True when a salesman name matches the cigarette names or prefixes."""
    upper = F.upper(F.coalesce(name, F.lit("")))
    names = [str(n).upper() for n in settings.get("cig_salesman_names") or []]
    prefixes = [str(p).upper() for p in settings.get("cig_salesman_prefixes") or []]
    return upper.isin(names) | starts_with_any(upper, prefixes)


def scope(docs: DataFrame, salesman_dim: DataFrame, beat_dim: DataFrame, settings: dict) -> DataFrame:
    """Documents rules may look at, with tolerance and effective overdue days."""
    known = side_keys(salesman_dim, "salesman_name")
    sm = salesman_dim.select(*known, "salesman_type")
    bt = beat_dim.select(F.col("raw_beat").alias("beat"), "beat_name", "location")
    d = docs.drop("salesman_type").join(sm, known, "left").join(bt, "beat", "left")

    tol_days = int(settings.get("pp_tolerance_days") or 0)
    types = settings.get("pp_salesman_types")
    pp = F.upper(F.coalesce("beat_name", F.lit(""))).endswith("PP")
    type_ok = F.lit(True) if types is None else F.col("salesman_type").isin(list(types))
    tolerance = F.when(F.lit(tol_days > 0) & pp & F.coalesce(type_ok, F.lit(False)), F.lit(tol_days)).otherwise(F.lit(0))
    d = d.withColumn("tolerance", tolerance.cast("int"))
    d = d.withColumn(
        "eff_overdue",
        F.greatest(F.coalesce("overdue_days", "due_days", F.lit(0)) - F.col("tolerance"), F.lit(0)).cast("int"),
    )

    keep = F.abs(F.col("balance")) > F.lit(_decimal(settings.get("min_balance", 10)))
    if settings.get("use_source_ignore_flag"):
        keep = keep & ~F.col("source_ignored")
    if settings.get("exclude_cigarette"):
        locs = settings.get("cig_locations")
        at_loc = F.lit(True) if locs is None else F.coalesce(F.col("location"), F.lit("CBE")).isin(list(locs))
        excluded = F.col("salesman_name").isNotNull() & at_loc & cigarette_salesman(F.col("salesman_name"), settings)
        keep = keep & ~excluded
    return d.filter(keep).select(*SCOPE_COLUMNS)


def _decimal(v):
    from decimal import Decimal

    return Decimal(str(v))
