"""Payment forecasts: against plain Python, later reports, and what happened."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from duebook import jobs
from duebook.operators.loading import DOC_KEY, SNAPSHOT
from duebook.plans.forecast import FIRST_WEEK, LAST_WEEK, PRIOR_DAYS, payment_forecast
from duebook.plans.receivables import derived_collections


@pytest.fixture(scope="module")
def ledger(spark, tables_root):
    return jobs.ledger(spark, str(tables_root / "sf0.001"))


@pytest.fixture(scope="module")
def forecast(ledger):
    return {tuple(row[c] for c in SNAPSHOT + DOC_KEY): row for row in payment_forecast(ledger).collect()}


def _expected(ledger, horizon=14):
    """Every open document's days ahead, chance and outcome, by loops over rows."""
    rows = [row.asDict() for row in ledger.documents.collect()]
    dates = defaultdict(set)
    balances = {}
    for r in rows:
        dates[r["branch_code"], r["snapshot_type"]].add(r["snapshot_date"])
        balances[tuple(r[c] for c in SNAPSHOT + DOC_KEY)] = r["balance"] or 0
    seen = []
    for r in rows:
        if not r["balance"] or r["balance"] <= 0:
            continue
        series = sorted(dates[r["branch_code"], r["snapshot_type"]])
        at = series.index(r["snapshot_date"])
        following = series[at + 1] if at + 1 < len(series) else None
        late = r["overdue_days"]
        if late is None:
            age = r["due_days"]
            if age is None and r["document_date"]:
                age = (r["snapshot_date"] - r["document_date"]).days
            late = 0 if age is None else age - (r["credit_term"] or 0)
        group = max(FIRST_WEEK, min(LAST_WEEK, late // 7)), r["amount"] is not None and r["balance"] < r["amount"]
        key = tuple(r[c] for c in SNAPSHOT + DOC_KEY)
        later = (key[0], following, *key[2:])
        paid = following and balances.get(later, 0) < r["balance"]
        seen.append((key, group, r["snapshot_date"], following, (following - r["snapshot_date"]).days if following else horizon, paid, at > 0))
    result = {}
    for key, group, date, following, days, paid, has_earlier in seen:
        if has_earlier:
            known = [(g, p, d * (0.5 if p else 1)) for _, g, _, f, d, p, _ in seen if f and f <= date]
            overall = sum(p for _, p, _ in known) / sum(d for *_, d in known)
            own = [(p, d) for g, p, d in known if g == group]
            rate = (sum(p for p, _ in own) + PRIOR_DAYS * overall) / (sum(d for _, d in own) + PRIOR_DAYS)
            result[key] = days, 1 - math.exp(-rate * days), paid if following else None
    return result


def test_forecast_equals_plain_python_and_beats_the_overall_share(ledger, forecast):
    expected = _expected(ledger)
    assert forecast.keys() == expected.keys() and forecast
    for key, (days, chance, _) in expected.items():
        assert forecast[key]["days_ahead"] == days
        assert forecast[key]["chance"] == pytest.approx(chance, abs=1e-9)
    known = [(chance, bool(paid)) for _, chance, paid in expected.values() if paid is not None]
    share = sum(paid for _, paid in known) / len(known)
    error = sum((chance - paid) ** 2 for chance, paid in known)
    assert error <= 0.85 * sum((share - paid) ** 2 for _, paid in known)


def test_outcomes_are_the_derived_collections(ledger, forecast):
    paid = {key for key, (_, _, outcome) in _expected(ledger).items() if outcome}
    following = defaultdict(list)
    for row in ledger.winners.collect():
        following[row.branch_code, row.snapshot_type].append(row.snapshot_date)
    seen = {(r.branch_code, r.previous_date, r.snapshot_type, r.customer_code, r.document_type, r.document_no) for r in derived_collections(ledger).collect()}
    first = {(branch, min(dates), kind) for (branch, kind), dates in following.items()}
    assert paid == {key for key in seen if key[:3] not in first}


def test_later_reports_change_no_earlier_chance(ledger, forecast):
    """Only the last remaining report looks ahead by the horizon instead."""
    last = max(key[1] for key in forecast)
    cut = ledger.replaced(
        documents=ledger.documents.filter(F.col("snapshot_date") < last), winners=ledger.winners.filter(F.col("snapshot_date") < last))
    rows = payment_forecast(cut).collect()
    same = [row for row in rows if row.days_ahead == forecast[tuple(row[c] for c in SNAPSHOT + DOC_KEY)].days_ahead]
    assert same
    for row in same:
        assert row.chance == forecast[tuple(row[c] for c in SNAPSHOT + DOC_KEY)].chance


def test_no_documents_give_no_forecast(ledger):
    assert payment_forecast(ledger.replaced(documents=ledger.documents.limit(0))).count() == 0
