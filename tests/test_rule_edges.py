"""Rule operators on a hand-made scope: boundaries, nulls, fan-out and
exceptions.  All shops, salesmen and amounts are made up for the test."""

from datetime import date
from decimal import Decimal

import pytest

from duebook.operators.exceptions import ExceptionShapes, exception_matches
from duebook.operators.params import Params
from duebook.operators.rules import RULES, RuleContext, shop_salesmen, aggregates, filters, peers, sales
from duebook.operators.scope import SCOPE_COLUMNS

SNAP = ("BR1", date(2026, 9, 30), "daily")
SCHEMA = (
    "branch_code string, snapshot_date date, snapshot_type string, customer_code string, document_type string, "
    "document_no string, salesman_name string, salesman_type string, beat string, location string, "
    "document_date date, amount decimal(14,2), balance decimal(14,2), due_days int, overdue_days int, "
    "tolerance int, eff_overdue int"
)


def doc(cust, typ, no, sm, amount, balance, eff, due=None, beat=None):
    d = Decimal
    return (*SNAP, cust, typ, no, sm, None, beat, "CBE", date(2026, 9, 1), d(amount), d(balance),
            due if due is not None else eff, eff, 0, eff)


def ctx(spark, rows, params=None, sales_rows=None, customers=None):
    scope = spark.createDataFrame(rows, SCHEMA)
    assert scope.columns == SCOPE_COLUMNS
    sales_df = spark.createDataFrame(
        sales_rows or [],
        "month_start date, customer_code string, salesman_name string, category string, invoice_count bigint, "
        "total_amount decimal(24,2), source string",
    )
    cust_df = spark.createDataFrame(customers or [], "customer_code string, first_seen_on date")
    return RuleContext(scope=scope, params=Params({}, params or {}), severity="high", sales=lambda: sales_df,
                       customers=lambda: cust_df, categories=lambda: None, pairs=lambda: None,
                       shop_salesmen=lambda: shop_salesmen(scope, dict.fromkeys(RULES, Params({}, params or {}))))


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_r01_and_r09_boundaries(spark):
    rows = [doc("C1", "DBN", "D1", "A", "100", "100", 14), doc("C1", "DBN", "D2", "A", "100", "100", 13),
            doc("C1", "INV", "DR9", "A", "100", "10.00", 20), doc("C1", "INV", "DR8", "A", "100", "10.01", 20),
            doc("C2", "INV", "I1", "B", "100", "50", 30), doc("C2", "INV", "I2", "B", "100", "50", 31),
            doc("C2", "CRN", "I3", "B", "100", "50", 60)]
    c = ctx(spark, rows)
    assert keys(filters.r01_dbn_overdue(c), "document_no") == [("D1",), ("DR8",)]
    assert keys(filters.r09_over_30_day_invoice(c), "document_no") == [("I2",)]
    reason = filters.r09_over_30_day_invoice(c).collect()[0]["reason"]
    assert reason == "INV overdue 31 days, Rs.50 outstanding"


def test_r02_uses_the_oldest_bill_and_drops_null_salesman(spark):
    rows = [doc("C1", "INV", "a", "A", "100", "100", 5), doc("C1", "INV", "b", "A", "100", "100", 31),
            doc("C2", "INV", "c", "B", "100", "100", 5), doc("C2", "OPN", "d", "B", "100", "100", 30),
            doc("C2", "CRN", "e", "B", "100", "100", 1),
            doc("C3", "INV", "f", None, "100", "100", 1), doc("C3", "INV", "g", None, "100", "100", 2)]
    out = aggregates.r02_same_salesman_double_bill(ctx(spark, rows))
    assert keys(out, "document_no") == [("c",), ("d",)]
    assert out.collect()[0]["reason"] == "2 pending bills from the same salesman (oldest 30 days, total Rs.200)"


def test_r03_fans_out_per_blocking_salesman(spark):
    rows = [doc("C1", "INV", "fresh", "A", "100", "0", 3), doc("C1", "INV", "old1", "B", "100", "100", 40),
            doc("C1", "INV", "old2", "C", "100", "100", 50), doc("C1", "INV", "mine", "A", "100", "100", 45)]
    out = peers.r03_cross_salesman_credit(ctx(spark, rows))
    assert keys(out, "document_no", "blocking_salesman") == [("fresh", "B"), ("fresh", "C")]


def test_r08_counts_null_salesman_as_a_group_and_emits_crn(spark):
    rows = [doc("C1", "INV", "a", "A", "100", "100", 40), doc("C1", "INV", "b", None, "100", "100", 35),
            doc("C1", "CRN", "c", "A", "100", "20", 0),
            doc("C2", "INV", "d", "A", "100", "100", 40), doc("C2", "INV", "e", "A", "100", "100", 40),
            doc("C2", "INV", "f", "B", "100", "100", 40)]
    out = aggregates.r08_chronic_default(ctx(spark, rows))
    assert keys(out, "document_no") == [("a",), ("b",), ("c",)]
    assert {r["salesmen"] for r in out.collect()} == {2}


def test_r14_bounds_are_inclusive(spark):
    rows = [doc("C1", "INV", "a", "A", "500", "400", 40),      # exactly 80 %
            doc("C2", "INV", "b", "A", "500", "500", 40),      # exactly 100 %
            doc("C3", "INV", "c", "A", "499.99", "499.99", 40),  # below the minimum amount
            doc("C4", "INV", "d", None, "1000", "900", 40)]    # null salesman kept
    out = aggregates.r14_high_uncollected_ratio(ctx(spark, rows))
    assert keys(out, "customer_code") == [("C1",), ("C2",), ("C4",)]


def test_r16_divides_by_all_months(spark):
    rows = [doc("C1", "INV", "a", "A", "100", "100", 1)]
    d = Decimal
    sales_rows = [(date(2026, 7, 1), "C1", "A", None, 1, d("300"), "upload"),
                  (date(2026, 8, 1), "C1", "A", None, 1, d("300"), "upload"),
                  (date(2026, 9, 1), "C1", "A", None, 1, d("99"), "upload")]
    out = sales.r16_sudden_drop(ctx(spark, rows, sales_rows=sales_rows)).collect()
    # average 600 / 3 = 200; 99 < 50 % of 200
    assert len(out) == 1 and out[0]["avg_amount"] == Decimal("200.00")
    r4 = sales.r04_stock_dumping(ctx(spark, rows, sales_rows=sales_rows)).collect()
    assert r4 == []  # only two of three months present


def test_r17_per_beat(spark):
    rows = [doc("C1", "INV", "a", "A", "100", "100", 0, due=30, beat="B1"),
            doc("C2", "INV", "b", "A", "100", "100", 0, due=5, beat="B1"),
            doc("C1", "INV", "c", "A", "100", "100", 0, due=25, beat="B2"),
            doc("C3", "INV", "d", "A", "100", "100", 0, due=3, beat="B2")]
    out = aggregates.r17_beat_coverage_gap(ctx(spark, rows))
    assert keys(out, "beat", "customer_code") == [("B1", "C1"), ("B2", "C1")]


@pytest.fixture
def exception_rows(spark):
    return spark.createDataFrame(
        [(1, "R", "C1", None, True), (2, "R", None, "S2", True), (3, "R", "C3", "S3", True),
         (4, "R", "C4", None, False), (5, "OTHER", "C5", None, True)],
        "exception_id bigint, rule_code string, customer_code string, salesman_name string, is_active boolean",
    )


def test_exceptions(spark, exception_rows):
    rows = spark.createDataFrame(
        [("R", "C1", "S9"), ("R", "C1", None), ("R", "C2", "S2"), ("R", "C2", None), ("R", "C3", "S3"),
         ("R", "C3", "S4"), ("R", "C4", "S1"), ("R", "C5", "S1"), ("OTHER", "C5", "S1")],
        "rule_code string, customer_code string, salesman_name string",
    )
    kept = keys(ExceptionShapes(exception_rows).apply(rows), "rule_code", "customer_code", "salesman_name")
    assert kept == [("R", "C2", None), ("R", "C3", "S4"), ("R", "C4", "S1"), ("R", "C5", "S1")]
    counts = {r["exception_id"]: r["flags_removed"] for r in exception_matches(rows, exception_rows).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 5: 1}
