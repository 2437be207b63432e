"""The rule book: one DataFrame operator per business rule.

A rule is a function ``rule(ctx) -> DataFrame`` over the scope of every
snapshot in ``ctx``; it returns its own columns (the snapshot identity, the
flagged customer and salesman, its measures, severity and reason) *before*
exceptions.  ``RULES`` registers each rule with the data it needs; the rule
book (``duebook.plans.rulebook``) adds exceptions, gating and the common
violation shape, so a rule author cannot forget them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.loading import SNAPSHOT
from duebook.operators.params import Params
from duebook.operators.rules import aggregates, filters, peers, sales


@dataclass
class RuleContext:
    """What a rule may read: the scope, its parameters and side tables."""

    scope: DataFrame
    params: Params
    severity: str
    sales: Callable[[], DataFrame]
    customers: Callable[[], DataFrame]
    categories: Callable[[], DataFrame]
    pairs: Callable[[], DataFrame]
    # One row per shop and salesman, with at least the rule's own measures.
    shop_salesmen: Callable[[], DataFrame]
    # Sales history by (scope, months, include_current), where it isn't that of ``sales``.
    history: Callable[[DataFrame, int, bool], DataFrame] | None = None


@dataclass(frozen=True)
class RuleSpec:
    code: str
    fn: Callable[[RuleContext], DataFrame]
    needs_sales: bool = False
    honours_exceptions: bool = True
    # Rule-specific columns that stand for the common amount/balance/overdue.
    renames: tuple = ()
    # What the rule counts per shop and salesman, by its parameters.
    measures: Callable[[Params], dict[str, Column]] | None = None


RULES: dict[str, RuleSpec] = {
    s.code: s
    for s in [
        RuleSpec("R01_DBN_OVERDUE", filters.r01_dbn_overdue),
        RuleSpec("R02_SAME_SALESMAN_DOUBLE_BILL", aggregates.r02_same_salesman_double_bill, measures=aggregates.r02_measures),
        RuleSpec("R03_CROSS_SALESMAN_CREDIT_BLOCK", peers.r03_cross_salesman_credit, measures=peers.r03_measures),
        RuleSpec("R04_STOCK_DUMPING", sales.r04_stock_dumping, needs_sales=True),
        RuleSpec("R05_UNDERPERFORMING_SALESMAN", peers.r05_underperforming_salesman, measures=peers.r05_measures),
        RuleSpec("R06_LOST_POTENTIAL_SALE", peers.r06_lost_potential_sale),
        RuleSpec("R07_LOW_OUTSTANDING_RATIO", filters.r07_low_outstanding_ratio),
        RuleSpec("R08_CHRONIC_DEFAULT_CUSTOMER", aggregates.r08_chronic_default, measures=aggregates.r08_measures),
        RuleSpec("R09_OVER_30_DAY_INVOICE", filters.r09_over_30_day_invoice),
        RuleSpec(
            "R14_HIGH_UNCOLLECTED_RATIO",
            aggregates.r14_high_uncollected_ratio,
            renames=(("total_amount", "amount"), ("total_balance", "balance"), ("worst_overdue", "overdue_days")),
            measures=aggregates.r14_measures,
        ),
        RuleSpec("R15_DORMANT_CUSTOMER", aggregates.r15_dormant_customer),
        RuleSpec("R16_SUDDEN_DROP", sales.r16_sudden_drop, needs_sales=True, honours_exceptions=False),
        RuleSpec("R17_BEAT_COVERAGE_GAP", aggregates.r17_beat_coverage_gap),
        RuleSpec("R18_NEW_CUSTOMER_RISK", filters.r18_new_customer_risk),
    ]
}

VIOLATION_COLUMNS = [
    ("rule_code", "string"),
    ("branch_code", "string"),
    ("snapshot_date", "date"),
    ("snapshot_type", "string"),
    ("customer_code", "string"),
    ("salesman_name", "string"),
    ("document_type", "string"),
    ("document_no", "string"),
    ("document_date", "date"),
    ("amount", "decimal(14,2)"),
    ("balance", "decimal(14,2)"),
    ("overdue_days", "int"),
    ("severity", "string"),
    ("reason", "string"),
]


def shop_salesmen(scope: DataFrame, params: dict[str, Params]) -> DataFrame:
    """One row per shop and salesman with what the rules in ``params`` count there."""
    measures = {name: value for code, p in params.items() if RULES[code].measures for name, value in RULES[code].measures(p).items()}
    return scope.groupBy(*SNAPSHOT, "customer_code", "salesman_name").agg(*(value.alias(name) for name, value in measures.items()))


def to_violations(df: DataFrame, spec: RuleSpec) -> DataFrame:
    """A rule's own rows in the common violation shape, tagged with the rule."""
    for src, dst in spec.renames:
        df = df.withColumnRenamed(src, dst)
    have = set(df.columns)
    exprs = []
    for name, dtype in VIOLATION_COLUMNS:
        if name == "rule_code":
            exprs.append(f"'{spec.code}' AS rule_code")
        elif name in have:
            exprs.append(f"CAST({name} AS {dtype}) AS {name}")
        else:
            exprs.append(f"CAST(NULL AS {dtype}) AS {name}")
    return df.selectExpr(*exprs)


__all__ = ["RULES", "RuleContext", "RuleSpec", "SNAPSHOT", "VIOLATION_COLUMNS", "shop_salesmen", "to_violations"]
