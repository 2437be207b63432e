"""What loads change, and kept results, against plain Python over whole small tables."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from duebook import jobs
from duebook.feed import Feed, Ledger
from duebook.operators.loading import DOC_KEY


@pytest.fixture(scope="module")
def path(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="module")
def lg(spark, path):
    return Ledger(Feed.from_dir(spark, path), materialize=True)


def test_flagged_customers_of_every_span(spark, path):
    flagged = defaultdict(set)
    for row in jobs.backfill_rule_book(spark, path).select("rule_code", "snapshot_date", "customer_code").collect():
        flagged[row["rule_code"], row["snapshot_date"].replace(day=1)].add(row["customer_code"])
    months = sorted({row["snapshot_date"].replace(day=1) for row in jobs.snapshot_list(spark, path).collect()})
    expected = {}
    for rule in {rule for rule, _ in flagged}:
        for first in months:
            for last in months:
                if found := set().union(*(flagged.get((rule, m), ()) for m in months if first <= m <= last)):
                    expected[rule, first, last] = len(found)
    got = {tuple(row)[:3]: row["customers_estimate"] for row in jobs.flagged_customers_by_period(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in expected.items())


def test_collection_rates(spark, path):
    snapshots = defaultdict(list)
    for row in jobs.snapshot_list(spark, path).collect():
        snapshots[row["branch_code"], row["snapshot_type"]].append(row["snapshot_date"])
    collected, opening = Counter(), Counter()
    for row in jobs.derived_collections(spark, path).collect():
        collected[row["branch_code"], row["snapshot_type"], row["snapshot_date"].replace(day=1), row["salesman_name"]] += row["amount"]
    before = {(*series, day.replace(day=1)): max((d for d in days if d < day.replace(day=1)), default=None) for series, days in snapshots.items() for day in days}
    months = defaultdict(list)
    for (branch, kind, month), day in before.items():
        months[branch, kind, day].append(month)
    for row in jobs.load_reports(spark, path).filter("balance > 0").collect():
        for month in months.get((row["branch_code"], row["snapshot_type"], row["snapshot_date"]), ()):
            opening[row["branch_code"], row["snapshot_type"], month, row["salesman_name"]] += row["balance"]
    expected = {key: (collected[key], opening[key] if before[key[:3]] else None) for key in collected.keys() | opening.keys()}
    rows = jobs.salesman_collection_rate(spark, path).collect()
    assert {tuple(row)[:4]: (row["collected"], row["opening_balance"]) for row in rows} == expected
    assert all(row["collection_rate"] == (float(row["collected"]) / float(row["opening_balance"]) if row["opening_balance"] else None) for row in rows)


def test_breaches_are_unbroken_runs_of_reports(spark, path):
    series, held = defaultdict(list), defaultdict(dict)
    for row in jobs.snapshot_list(spark, path).collect():
        series[row["branch_code"], row["snapshot_type"]].append(row["snapshot_date"])
    for row in jobs.customer_credit_exposure(spark, path).filter("hold_rank is not null").collect():
        held[row["branch_code"], row["snapshot_type"], row["customer_code"]][row["snapshot_date"]] = row["balance_beyond_term"]
    expected = set()
    for key, balances in held.items():
        run: list[date] = []
        for day in [*sorted(series[key[:2]]), None]:
            if day in balances:
                run.append(day)
            elif run:
                expected.add((*key, run[0], run[-1], day, len(run), max(balances[d] for d in run)))
                run = []
    assert {tuple(row) for row in jobs.credit_term_breach_history(spark, path).collect()} == expected


def test_small_payments_on_documents_in_scope(spark, tables_root):
    path = str(tables_root / "sf0.01")
    lg = Ledger(Feed.from_dir(spark, path))
    key = lambda row, day: (row["branch_code"], row["snapshot_type"], row[day], *(row[c] for c in DOC_KEY))
    inside = {key(row, "snapshot_date") for row in jobs.scope_documents(spark, path).collect()}
    silent = [(e["customer_code"], e["salesman_name"]) for e in lg.feed.rule_exceptions.filter("is_active and rule_code = 'R20_FREQUENT_SMALL_PAYMENTS'").collect()]
    (limit,) = [rule.params.get("max_payment", 200) for rule in lg.catalog if rule.rule_code == "R20_FREQUENT_SMALL_PAYMENTS"] or [200]
    payments = defaultdict(list)
    for row in jobs.derived_collections(spark, path).collect():
        matched = any(c in (None, row["customer_code"]) and s in (None, row["salesman_name"]) for c, s in silent)
        if key(row, "previous_date") in inside and not matched:
            payments[row["branch_code"], row["snapshot_type"], row["customer_code"]].append((row["amount"], row["snapshot_date"]))
    expected = {}
    for who, paid in payments.items():
        small = [(amount, day) for amount, day in paid if amount <= limit]
        if len(small) >= 2:
            expected[who] = len(small), sum(a for a, _ in small), len(paid), min(d for _, d in small), max(d for _, d in small)
    assert {tuple(row)[:3]: tuple(row)[3:] for row in jobs.frequent_small_payments(spark, path).collect()} == expected
