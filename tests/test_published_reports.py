"""Reports over published runs, from stored tables alone."""

import pytest

from duebook import jobs
from duebook.feed import Feed, Ledger
from duebook.plans.reports import Reports
from duebook.plans.warehouse import Warehouse

CONFIGURATION = ("rule_catalog", "scope_settings", "rule_exceptions", "category_overrides", "category_pairs")
REPORTS = [
    "violation_view", "violation_search", "violation_totals", "dashboard_run", "dashboard_by_rule", "dashboard_risk_share",
    "dashboard_totals", "top_salesmen", "top_customers", "salesmen_summary", "salesmen_search", "customer_documents",
    "customer_violations", "run_diff",
]


@pytest.fixture(scope="module")
def both(spark, tables_root, tmp_path_factory):
    path, root = str(tables_root / "sf0.001"), str(tmp_path_factory.mktemp("warehouse"))
    evaluated = Reports(Ledger(Feed.from_dir(spark, path), materialize=True))
    wh = Warehouse(spark, root)
    wh.load(evaluated.ledger)
    wh.publish_runs(evaluated.runs)
    # Without report lines and requests: what is read can only come from the warehouse.
    published = wh.runs(Feed(spark, {name: spark.read.parquet(f"{path}/{name}.parquet") for name in CONFIGURATION}))
    return evaluated, Reports(published.ledger, published)


@pytest.mark.parametrize("name", REPORTS)
def test_published_runs_give_the_same_reports(both, name):
    evaluated, published = (getattr(reports, name)() for reports in both)
    assert published.dtypes == evaluated.dtypes
    want = sorted(map(repr, evaluated.collect()))
    assert want and sorted(map(repr, published.collect())) == want


def test_jobs_read_the_runs_of_a_warehouse(spark, tables_root, both):
    path, root = str(tables_root / "sf0.001"), both[1].runs.tables["runs"].inputFiles()[0].split("/runs/")[0]
    assert jobs.dashboard_totals(spark, path, root=root).count() == both[0].runs.runs.count()
