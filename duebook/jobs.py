"""Named jobs: each takes a Spark session and the folder holding the input
tables (``{folder}/{table}.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs that serve a
page (one run, one customer) take their parameters as keyword arguments and
fall back to the newest run and the busiest customer of that run.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.feed import Feed, Ledger
from duebook.operators import dimensions, loading, params, sales
from duebook.operators.loading import SNAPSHOT
from duebook.operators.rules import RULES
from duebook.plans import audit, changes, followup, forecast, payments, receivables, refresh, replay
from duebook.plans.reports import Reports
from duebook.plans.rulebook import RuleBook
from duebook.plans.runs import Runs
from duebook.plans.warehouse import Warehouse, purge_published_runs, read_violations_csv, write_violations_csv
from duebook.session import checkpoint_dir
from duebook.sources import reports as report_source


def ledger(spark: SparkSession, path: str, materialize: bool = True) -> Ledger:
    return Ledger(Feed.from_dir(spark, path), materialize=materialize)


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/duebook-{name}-{uuid4().hex}"


def warehouse(spark: SparkSession, root: str | None, name: str) -> Warehouse:
    """The warehouse at ``root``, or a new one for this call."""
    return Warehouse(spark, root or fresh_root(spark, name))


# -- report files ------------------------------------------------------------------
def report_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Per arrived file: header line, print stamp, report date, status, data lines."""
    lg = ledger(spark, path, materialize=False)
    inv = lg.inventory
    data_lines = lg.bound.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    return inv.join(data_lines, "file_name", "left").select(
        "file_name", "branch_code", "snapshot_type", "header_line", "printed_at", "as_on", "status",
        F.when(F.col("status") == "ok", F.coalesce("data_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("data_lines"),
    )


def report_header_map(spark: SparkSession, path: str) -> DataFrame:
    """Each header cell of each file mapped to a canonical column name."""
    lg = ledger(spark, path, materialize=False)
    return report_source.header_map(lg.headers)


def report_rows_typed(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of every loadable file as one typed row."""
    return ledger(spark, path, materialize=False).typed


def dropped_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines without customer code or document number (quarantine)."""
    return report_source.dropped_lines(ledger(spark, path, materialize=False).bound)


def duplicate_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines that lost to a later line with the same document key in a file."""
    return loading.duplicate_lines(ledger(spark, path, materialize=False).typed)


def superseded_files(spark: SparkSession, path: str) -> DataFrame:
    """Files refused, or replaced by a later-received file of their snapshot."""
    lg = ledger(spark, path, materialize=False)
    return loading.superseded_files(lg.inventory, lg.winners)


def load_reports(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load all files into the warehouse at ``root``, dimensions and sales too.

    Returns the document fact: one row per document of each snapshot's current file."""
    wh = warehouse(spark, root, "reports")
    wh.load(ledger(spark, path))
    return wh.documents


def publish_warehouse(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Store documents, dimensions, snapshots and sales; what each stored table holds."""
    wh = warehouse(spark, root, "reports")
    wh.load(ledger(spark, path))
    return wh.contents()


def daily_warehouse_update(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load what has arrived into the warehouse; what each file changed in each table."""
    lg = ledger(spark, path)
    warehouse(spark, root, "reports").load(lg)
    return changes.load_changes(lg)


# -- dimensions and sales ----------------------------------------------------------
def salesman_dimension(spark: SparkSession, path: str) -> DataFrame:
    return ledger(spark, path, materialize=False).salesmen


def beat_dimension(spark: SparkSession, path: str) -> DataFrame:
    return ledger(spark, path, materialize=False).beats


def customer_dimension(spark: SparkSession, path: str) -> DataFrame:
    return ledger(spark, path, materialize=False).customers


def derive_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return ledger(spark, path, materialize=False).derived_sales


def merge_monthly_sales(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Uploaded sales over derived ones, merged into the stored sales."""
    wh, lg = warehouse(spark, root, "sales"), ledger(spark, path, materialize=False)
    wh.merge({"uploaded_sales": lg.feed.sales_uploads, "derived_sales": lg.file_rows})
    return wh.table("monthly_sales")


def customer_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.customer_sales(ledger(spark, path, materialize=False).sales)


def salesman_category_map(spark: SparkSession, path: str) -> DataFrame:
    return ledger(spark, path, materialize=False).categories


def category_map(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path, materialize=False)
    return dimensions.category_map(lg.feed.category_pairs, lg.categories)


# -- snapshots -----------------------------------------------------------------------
def snapshot_list(spark: SparkSession, path: str) -> DataFrame:
    return audit.snapshot_list(ledger(spark, path, materialize=False))


def load_summary(spark: SparkSession, path: str) -> DataFrame:
    return audit.load_summary(ledger(spark, path, materialize=False))


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return audit.latest_snapshot(ledger(spark, path, materialize=False))


def data_quality_checks(spark: SparkSession, path: str) -> DataFrame:
    return audit.data_quality_checks(ledger(spark, path, materialize=False))


def reconcile_ignore_flag(spark: SparkSession, path: str) -> DataFrame:
    return audit.reconcile_ignore_flag(ledger(spark, path, materialize=False))


def customer_first_seen_asof(spark: SparkSession, path: str) -> DataFrame:
    return audit.customer_first_seen_asof(ledger(spark, path, materialize=False))


# -- scope and rules ---------------------------------------------------------------
def scope_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents rules may look at, with their effective overdue days."""
    lg = ledger(spark, path)
    return lg.scope_of(lg.documents)


def effective_rule_params(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path, materialize=False)
    return params.effective_params(lg.feed.rule_catalog, lg.feed.scope_settings)


def rule_list(spark: SparkSession, path: str) -> DataFrame:
    return audit.rule_list(ledger(spark, path, materialize=False))


def exception_list(spark: SparkSession, path: str) -> DataFrame:
    return audit.exception_list(ledger(spark, path))


def rule_rows(spark: SparkSession, path: str, code: str) -> DataFrame:
    """One rule's violations over every snapshot, after its exceptions."""
    book = RuleBook(ledger(spark, path))
    return book.rule_rows(code)


def r01_dbn_overdue(spark, path):
    """Debit notes and DR-numbered bills pending beyond the tolerated age."""
    return rule_rows(spark, path, "R01_DBN_OVERDUE")


def r02_same_salesman_double_bill(spark, path):
    """Pending bills of shop-salesman pairs that keep billing with bills open."""
    return rule_rows(spark, path, "R02_SAME_SALESMAN_DOUBLE_BILL")


def r03_cross_salesman_credit(spark, path):
    """Fresh invoices while another salesman's bills at the shop are badly overdue."""
    return rule_rows(spark, path, "R03_CROSS_SALESMAN_CREDIT_BLOCK")


def r04_stock_dumping(spark, path):
    """Recent invoices far above the outlet's usual monthly purchases."""
    return rule_rows(spark, path, "R04_STOCK_DUMPING")


def r05_underperforming_salesman(spark, path):
    """Uncollected invoices at shops another salesman billed very recently."""
    return rule_rows(spark, path, "R05_UNDERPERFORMING_SALESMAN")


def r06_lost_potential_sale(spark, path):
    """Outlets buying a category recently but never its partner category."""
    return rule_rows(spark, path, "R06_LOST_POTENTIAL_SALE")


def r07_low_outstanding_ratio(spark, path):
    """Almost fully paid invoices with a small open tail."""
    return rule_rows(spark, path, "R07_LOW_OUTSTANDING_RATIO")


def r08_chronic_default(spark, path):
    """Shops where every salesman has exactly one long-overdue stuck bill."""
    return rule_rows(spark, path, "R08_CHRONIC_DEFAULT_CUSTOMER")


def r09_over_30_day_invoice(spark, path):
    """The credit-control list: documents past the overdue threshold."""
    return rule_rows(spark, path, "R09_OVER_30_DAY_INVOICE")


def r14_high_uncollected_ratio(spark, path):
    """Shop-salesman pairs whose old invoices are almost all uncollected."""
    return rule_rows(spark, path, "R14_HIGH_UNCOLLECTED_RATIO")


def r15_dormant_customer(spark, path):
    """Outlets without fresh billing for weeks."""
    return rule_rows(spark, path, "R15_DORMANT_CUSTOMER")


def r16_sudden_drop(spark, path):
    """Outlets whose sales this month fell far below their own average."""
    return rule_rows(spark, path, "R16_SUDDEN_DROP")


def r17_beat_coverage_gap(spark, path):
    """Outlets skipped for weeks on a recently served beat."""
    return rule_rows(spark, path, "R17_BEAT_COVERAGE_GAP")


def r18_new_customer_risk(spark, path):
    """Invoices of recently acquired outlets that are already overdue."""
    return rule_rows(spark, path, "R18_NEW_CUSTOMER_RISK")


def backfill_rule_book(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The whole rule book over every loaded snapshot in one job.

    A backfill into the same ``root`` evaluates only new snapshots."""
    return warehouse(spark, root, "backfill").backfill(RuleBook(ledger(spark, path)))


def exception_effect(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path)
    book = RuleBook(lg)
    codes = [c for c in RULES if c != "R18_NEW_CUSTOMER_RISK" or lg.snapshot_count >= 2]
    cand = book.candidates(codes=codes).filter(F.col("honours_exceptions"))
    from duebook.operators.exceptions import exception_matches

    return exception_matches(cand, lg.feed.rule_exceptions)


def reconcile_rules(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path)
    return audit.reconcile_rules(lg, RuleBook(lg).violations())


def rule_hits_trend(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path)
    return audit.rule_hits_trend(lg, RuleBook(lg).violations())


def approx_customer_reach(spark: SparkSession, path: str) -> DataFrame:
    lg = ledger(spark, path)
    return audit.approx_customer_reach(lg.stage(RuleBook(lg).violations(), "violations"))


# -- runs ---------------------------------------------------------------------------
def runs(spark: SparkSession, path: str) -> Runs:
    return Runs(ledger(spark, path))


def published_runs(spark: SparkSession, path: str, root: str | None = None) -> Warehouse:
    """A warehouse that holds the run of every request."""
    wh = warehouse(spark, root, "runs")
    wh.publish_runs(runs(spark, path))
    return wh


def run_rule_book(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Publish the run of every request; their violations, tagged with the request."""
    return published_runs(spark, path, root).published("violations")


def run_detail_log(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """When and with which parameters each rule of each published run ran."""
    return published_runs(spark, path, root).run_detail_log()


def rule_gate_report(spark: SparkSession, path: str) -> DataFrame:
    return runs(spark, path).gate_report()


def run_list(spark: SparkSession, path: str) -> DataFrame:
    return runs(spark, path).run_list()


def latest_run(spark: SparkSession, path: str) -> DataFrame:
    return Runs(ledger(spark, path, materialize=False)).latest_run()


def run_for_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return Runs(ledger(spark, path, materialize=False)).run_for_snapshot()


def purge_old_runs(spark: SparkSession, path: str, now=None, root: str | None = None) -> DataFrame:
    """Retire published runs older than six months; the runs that remain."""
    wh = published_runs(spark, path, root)
    purge_published_runs(wh, now=now)
    return wh.published("runs").select("request_id", "requested_at", "violations")


# -- read-side reports -----------------------------------------------------------------
# With ``root``, a warehouse that ``load_reports`` and ``run_rule_book`` have filled,
# they read its published runs; without it, the runs are evaluated for the call.
def _reports(spark: SparkSession, path: str, root: str | None = None) -> Reports:
    if root is None:
        return Reports(ledger(spark, path))
    published = Warehouse(spark, root).runs(Feed.from_dir(spark, path))
    return Reports(published.ledger, published)


def violation_view(spark, path, root=None):
    """Violations with the names and types of what they are about."""
    return _reports(spark, path, root).violation_view()


def violation_search(spark, path, root=None, **filters):
    """One page of a run's violations, largest balances first."""
    return _reports(spark, path, root).violation_search(**filters)


def violation_totals(spark, path, root=None, **filters):
    """Number and balance of all violations that a search finds."""
    return _reports(spark, path, root).violation_totals(**filters)


def export_violations_csv(spark, path, folder=None, request_id=None, rule_code=None, root=None, **filters):
    """Write one run's violations to a CSV file below ``folder``; the file's rows."""
    page = _reports(spark, path, root).of(request_id)
    rows = page.export_rows(rule_code=rule_code, **filters)
    run = request_id or next(iter(page.runs.latest_run().first() or ()), "none")
    file = write_violations_csv(rows, folder or fresh_root(spark, "exports"), run, rule_code)
    return read_violations_csv(spark, file, rows.schema)


def dashboard_run(spark, path, root=None):
    """Runs with their snapshot, its source file and the documents in scope."""
    return _reports(spark, path, root).dashboard_run()


def dashboard_by_rule(spark, path, root=None):
    """Per run and rule of the catalogue: status, hits, customers and exposure."""
    return _reports(spark, path, root).dashboard_by_rule()


def dashboard_risk_share(spark, path, root=None):
    """Each rule's exposure in percent of the run's largest."""
    return _reports(spark, path, root).dashboard_risk_share()


def dashboard_totals(spark, path, root=None):
    """Violations, customers, salesmen and exposure per run."""
    return _reports(spark, path, root).dashboard_totals()


def top_salesmen(spark, path, root=None):
    """The ten salesmen with the largest exposure in each run."""
    return _reports(spark, path, root).top_salesmen()


def top_customers(spark, path, root=None):
    """The ten customers with the largest exposure in each run."""
    return _reports(spark, path, root).top_customers()


def salesmen_summary(spark, path, root=None):
    """Flags and exposure of every salesman in every run."""
    return _reports(spark, path, root).salesmen_summary()


def salesmen_search(spark, path, request_id=None, q: str = "", root=None):
    """Salesmen of one run whose name or type contains ``q``."""
    return _reports(spark, path, root).salesmen_search(request_id, q)


def customer_documents(spark, path, request_id=None, customer_code=None, root=None):
    """All documents of one customer in a run's snapshot."""
    return _reports(spark, path, root).customer_documents(request_id, customer_code)


def customer_violations(spark, path, request_id=None, customer_code=None, root=None):
    """All violations of one customer in a run."""
    return _reports(spark, path, root).customer_violations(request_id, customer_code)


def run_diff(spark, path, old_request=None, new_request=None, root=None):
    """Violations that appeared, went or stayed between two runs."""
    return _reports(spark, path, root).run_diff(old_request, new_request)


# -- continuous loading, serving and replay ------------------------------------------------
def stream_report_loads(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load every arrived report file as a stream; the loaded documents."""
    from duebook.streaming.loads import stream_report_loads as run

    docs = run(spark, path, root or fresh_root(spark, "report-loads"))
    return docs.select(
        *SNAPSHOT, "file_name", "row_no", "customer_code", "document_type", "document_no", "document_date",
        "amount", "balance", "due_days", "overdue_days", "source_ignored",
    )


def stream_run_requests(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Serve every run request as a stream; the published violations."""
    from duebook.streaming.requests import stream_run_requests as run

    rows = run(spark, path, root or fresh_root(spark, "run-requests"))
    return rows.select(
        "request_id", "rule_code", *SNAPSHOT, "customer_code", "salesman_name", "document_type", "document_no",
        "balance", "overdue_days", "reason",
    )


def load_and_run(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Replay the arrival log file by file, running the rule book on each
    loaded snapshot as the warehouse stood then; the runs kept at the end."""
    return replay.load_and_run(ledger(spark, path), warehouse(spark, root, "load-and-run"))


def salesman_aging_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Open balance per snapshot and salesman by effective-overdue bucket."""
    return audit.salesman_aging_buckets(ledger(spark, path))


# -- receivables over time, and what becomes of flags ------------------------------------
def receivables_rollforward(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's receivables from one report to the next."""
    return receivables.receivables_rollforward(ledger(spark, path, materialize=False))


def derived_collections(spark: SparkSession, path: str) -> DataFrame:
    """Payments on documents, as two consecutive reports show them."""
    return receivables.derived_collections(ledger(spark, path, materialize=False))


def customer_credit_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Open balances against credit terms, ranked for a credit hold."""
    return receivables.customer_credit_exposure(ledger(spark, path, materialize=False))


def category_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Product categories that outlets buy together."""
    lg = ledger(spark, path)
    return sales.category_affinity(lg.stage(lg.sales, "sales"), lg.categories, lg.feed.category_pairs)


def salesman_worklists(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """One list of flagged bills and shops per branch and salesman, written to ``folder``."""
    return followup.salesman_worklists(ledger(spark, path), folder or fresh_root(spark, "worklists"))


def rule_flag_persistence(spark: SparkSession, path: str) -> DataFrame:
    """How many flags of a snapshot are still open in the next one."""
    return followup.rule_flag_persistence(ledger(spark, path))


def rule_what_if(spark: SparkSession, path: str, rules: dict | None = None, settings: dict | None = None) -> DataFrame:
    """Hits and exposure under the stored thresholds and under changed ones."""
    return followup.rule_what_if(ledger(spark, path), rules, settings)


def payment_forecast(spark: SparkSession, path: str, horizon_days: int = 14) -> DataFrame:
    """How likely each open document is paid before the next report."""
    return forecast.payment_forecast(ledger(spark, path), horizon_days)


def salesman_collection_rate(spark: SparkSession, path: str) -> DataFrame:
    """Collected amounts per salesman and month against the balance at its start."""
    return payments.salesman_collection_rate(ledger(spark, path))


def credit_term_breach_history(spark: SparkSession, path: str) -> DataFrame:
    """Since when customers have been beyond their credit terms, and earlier breaches."""
    return payments.credit_term_breach_history(ledger(spark, path))


def frequent_small_payments(spark: SparkSession, path: str, min_payments: int = 2) -> DataFrame:
    """Customers that keep paying in small amounts."""
    return payments.frequent_small_payments(ledger(spark, path), min_payments)


# -- kept results, brought up to date --------------------------------------------------------
def refresh_outdated_runs(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Bring runs made on arrival up to date with later files; flags removed and added."""
    return refresh.refresh_outdated_runs(ledger(spark, path), warehouse(spark, root, "load-and-run"))


def flagged_customers_by_period(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Distinct customers that each rule flagged over any span of months, from stored sketches."""
    return refresh.flagged_customers_by_period(ledger(spark, path), warehouse(spark, root, "flagged"))
