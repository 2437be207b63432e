"""The rule book: gate, evaluate, apply exceptions, tag and union.

All rules of all snapshots are evaluated as one Spark plan over one scope: a
backfill of a year is the same job as a single day with more snapshot keys.
Gates that depend on data (at least two loaded snapshots; some monthly sales)
are decided with ``limit``-bounded counts before the plan is built.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.feed import Ledger
from duebook.operators.exceptions import ExceptionShapes
from duebook.operators.params import CatalogRule, Params
from duebook.operators.rules import RULES, VIOLATION_COLUMNS, RuleContext, shop_salesmen, to_violations

NO_IMPLEMENTATION = "No implementation registered"
NEEDS_HISTORY = "Needs at least two loaded snapshots to tell a new outlet from an old one"
NEEDS_SALES = "Waiting for monthly sales data"


@dataclass(frozen=True)
class Gate:
    rule: CatalogRule
    status: str
    message: str | None

    @property
    def runs(self) -> bool:
        return self.status == "success"


class RuleBook:
    """Evaluates the rule catalogue of a ledger."""

    def __init__(self, ledger: Ledger):
        self.ledger = ledger

    @cached_property
    def exception_shapes(self) -> ExceptionShapes:
        return ExceptionShapes(self.ledger.feed.rule_exceptions)

    # -- configuration ---------------------------------------------------------
    def rule(self, code: str) -> CatalogRule | None:
        for r in self.ledger.catalog:
            if r.rule_code == code:
                return r
        return None

    def params(self, code: str) -> Params:
        r = self.rule(code)
        return Params(self.ledger.settings, r.params if r else {})

    def gate(self, rule: CatalogRule) -> Gate:
        """Why a catalogue rule runs or is skipped (checked in this order)."""
        spec = RULES.get(rule.rule_code)
        if spec is None:
            return Gate(rule, "skipped", NO_IMPLEMENTATION)
        if rule.needs_history and self.ledger.snapshot_count < 2:
            return Gate(rule, "skipped", NEEDS_HISTORY)
        if spec.needs_sales and not self.ledger.has_sales:
            return Gate(rule, "skipped", NEEDS_SALES)
        return Gate(rule, "success", None)

    def gates(self) -> list[Gate]:
        """Gates of the enabled catalogue rules, in sort order."""
        return [self.gate(r) for r in self.ledger.catalog if r.is_enabled]

    # -- evaluation ------------------------------------------------------------
    def shared_counts(self, scope: DataFrame, codes: list[str]) -> DataFrame | None:
        """What several of the rules count per shop and salesman, in one grouping.

        It is written once, since Spark would prune each rule's copy to its own
        columns and then group the scope again for every rule."""
        counting = {c: self.params(c) for c in codes if RULES[c].measures}
        return self.ledger.stage(shop_salesmen(scope, counting), "shop-salesmen") if len(counting) > 1 else None

    def context(self, code: str, scope: DataFrame, counts: DataFrame | None = None) -> RuleContext:
        r = self.rule(code)
        lg = self.ledger
        return RuleContext(
            scope=scope,
            params=self.params(code),
            severity=r.severity if r else None,
            sales=lambda: lg.sales,
            customers=lambda: lg.customers,
            categories=lambda: lg.categories,
            pairs=lambda: lg.feed.category_pairs,
            shop_salesmen=lambda: shop_salesmen(scope, {code: self.params(code)}) if counts is None else counts,
            history=lg.sales_history,
        )

    def candidates_of(self, code: str, scope: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
        """A rule's own rows before exceptions."""
        scope = self.ledger.scope if scope is None else scope
        return RULES[code].fn(self.context(code, scope, counts))

    def rule_rows(self, code: str, scope: DataFrame | None = None) -> DataFrame:
        """A rule's own rows after its exceptions (R16 takes none)."""
        rows = self.candidates_of(code, scope)
        if code == "R18_NEW_CUSTOMER_RISK" and self.ledger.snapshot_count < 2:
            return rows.limit(0)
        if not RULES[code].honours_exceptions:
            return rows
        return self.exception_shapes.apply(rows, code)

    def running_codes(self) -> list[str]:
        """Enabled, implemented rules that pass their gates, in sort order."""
        return [g.rule.rule_code for g in self.gates() if g.runs]

    def candidates(self, scope: DataFrame | None = None, codes: list[str] | None = None) -> DataFrame:
        """Every running rule's rows before exceptions, in the common shape,
        with a flag telling whether exceptions apply."""
        scope = self.ledger.scope if scope is None else scope
        codes = self.running_codes() if codes is None else codes
        counts = self.shared_counts(scope, codes)
        parts = [
            to_violations(self.candidates_of(c, scope, counts), RULES[c]).withColumn(
                "honours_exceptions", F.lit(RULES[c].honours_exceptions)
            )
            for c in codes
        ]
        if not parts:
            return empty_violations(self.ledger).withColumn("honours_exceptions", F.lit(True))
        return reduce(DataFrame.unionByName, parts)

    def violations(self, scope: DataFrame | None = None, codes: list[str] | None = None) -> DataFrame:
        """Every running rule's rows after exceptions: the backfill result.

        The rows of all rules that honour exceptions are unioned first and
        filtered by one set of anti joins keyed on the rule code."""
        scope = self.ledger.scope if scope is None else scope
        codes = self.running_codes() if codes is None else codes
        counts = self.shared_counts(scope, codes)
        checked, exempt = [], []
        for c in codes:
            spec = RULES[c]
            rows = to_violations(self.candidates_of(c, scope, counts), spec)
            (checked if spec.honours_exceptions else exempt).append(rows)
        parts = []
        if checked:
            parts.append(self.exception_shapes.apply(reduce(DataFrame.union, checked)))
        parts += exempt
        if not parts:
            return empty_violations(self.ledger)
        return reduce(DataFrame.union, parts)


def empty_violations(ledger: Ledger) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in VIOLATION_COLUMNS)
    return ledger.spark.createDataFrame([], schema)
