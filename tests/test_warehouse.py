"""Sinks and streams: round trips, idempotence and resume on the smallest set."""

import pyarrow.parquet as pq

from duebook import jobs
from duebook.feed import Feed, Ledger
from duebook.plans.rulebook import RuleBook
from duebook.plans.runs import RUN_COLUMNS, Runs
from duebook.plans.warehouse import Warehouse, purge_published_runs, write_violations_csv


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_publish_runs_round_trip_and_purge(spark, tables_root, tmp_path):
    path = str(tables_root / "sf0.001")
    runs = Runs(Ledger(Feed.from_dir(spark, path), materialize=True))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.publish_runs(runs)
    cols = [c for c in RUN_COLUMNS if c != "request_id"]
    published = wh.published("violations")
    assert rows(published, cols) == rows(runs.rows, cols)
    wh.publish_runs(runs)  # publishing again replaces, never doubles
    assert wh.published("violations").count() == runs.rows.count()
    purge_published_runs(wh, months=6)
    kept = {r["request_id"] for r in runs.purge_old_runs().collect()}
    left = {r["request_id"] for r in wh.published("runs").select("request_id").distinct().collect()}
    assert left == kept


def test_backfill_resumes_without_doubling(spark, tables_root, tmp_path):
    path = str(tables_root / "sf0.001")
    book = RuleBook(Ledger(Feed.from_dir(spark, path), materialize=True))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = wh.backfill(book).count()
    again = wh.backfill(book).count()
    assert first == again == book.violations().count()


def test_backfills_are_stored_by_snapshot_and_rule(spark, tables_root, tmp_path):
    root = tmp_path / "wh"
    found = jobs.backfill_rule_book(spark, str(tables_root / "sf0.001"), root=str(root))
    keys = ["branch_code", "snapshot_date", "snapshot_type", "rule_code"]
    folders = {tuple(part.split("=")[1] for part in file.parts[-5:-1]) for file in (root / "backfill").glob("pass=*/*/*/*/*/*.parquet")}
    assert folders == {tuple(map(str, row)) for row in found.select(*keys).distinct().collect()}


def test_documents_of_a_customer_lie_together(spark, tables_root, tmp_path):
    root = tmp_path / "wh"
    jobs.load_reports(spark, str(tables_root / "sf0.001"), root=str(root))
    files = list((root / "documents").rglob("*.parquet"))
    assert files
    for file in files:
        stored = pq.ParquetFile(file)
        customers = stored.read(["customer_code"])["customer_code"].to_pylist()
        assert customers == sorted(customers)


def test_stream_loads_equal_batch_and_replay_is_idempotent(spark, tables_root, tmp_path):
    path = str(tables_root / "sf0.001")
    root = str(tmp_path / "stream")
    cols = ["branch_code", "snapshot_date", "snapshot_type", "customer_code", "document_type", "document_no",
            "balance", "row_no", "file_name"]
    streamed = rows(jobs.stream_report_loads(spark, path, root), cols)
    assert streamed == rows(jobs.load_reports(spark, path), cols)
    # A fresh checkpoint over the same warehouse processes every file again.
    from duebook.streaming.loads import ReportLoader

    files = spark.read.parquet(f"{path}/report_files.parquet")
    lines = spark.read.parquet(f"{path}/report_lines.parquet")
    ReportLoader(spark, lines, Warehouse(spark, root)).apply(files, 99)
    assert rows(Warehouse(spark, root).documents, cols) == streamed


def test_csv_export(spark, tables_root, tmp_path):
    path = str(tables_root / "sf0.001")
    export = jobs.export_violations_csv(spark, path)
    out = write_violations_csv(export, str(tmp_path), request_id="latest")
    back = spark.read.option("header", True).csv(out)
    assert back.columns == export.columns
    assert back.count() == export.count()


def manifest(spark, path):
    return spark.read.parquet(f"{path}/report_files.parquet"), spark.read.parquet(f"{path}/report_lines.parquet")


def test_documents_of_a_write_cut_short_are_stored_again(spark, tables_root, tmp_path):
    from duebook.streaming.loads import ReportLoader

    path, wh = str(tables_root / "sf0.001"), Warehouse(spark, str(tmp_path / "wh"))
    files, lines = manifest(spark, path)
    part = jobs.load_reports(spark, path).limit(30)
    part.write.partitionBy("branch_code", "snapshot_date", "snapshot_type", "file_name").parquet(wh.path("documents/batch=lost"))
    ReportLoader(spark, lines, wh).apply(files, 0)
    cols = ["file_name", "row_no", "document_no", "balance"]
    assert rows(wh.documents, cols) == rows(jobs.load_reports(spark, path), cols)


def test_files_wait_for_their_lines_and_refused_files_may_come_first(spark, tables_root, tmp_path):
    from duebook.streaming.loads import ReportLoader

    path, wh = str(tables_root / "sf0.001"), Warehouse(spark, str(tmp_path / "wh"))
    files, lines = manifest(spark, path)
    refused = Ledger(Feed.from_dir(spark, path)).inventory.filter("status != 'ok'").select("file_name")
    ReportLoader(spark, lines, wh).apply(files.join(refused, "file_name", "left_semi").select(*files.columns), 0)
    assert wh.documents.count() == 0
    ReportLoader(spark, lines.limit(0), wh).apply(files, 1)
    assert wh.documents.count() == 0
    ReportLoader(spark, lines, wh).apply(files.limit(0), 2)
    cols = ["file_name", "row_no", "document_no", "balance"]
    assert rows(wh.documents, cols) == rows(jobs.load_reports(spark, path), cols)


def test_csv_quotes_are_doubled(spark, tmp_path):
    import csv

    texts = [('Shop "A", North',), ("plain",), ("it's",)]
    out = write_violations_csv(spark.createDataFrame(texts, "customer_name string"), str(tmp_path), request_id=1)
    with open(out, newline="") as lines:
        assert list(csv.reader(lines)) == [["customer_name"], *map(list, texts)]


def test_whole_rule_exceptions_and_sales_columns(spark, tables_root):
    from duebook.operators.exceptions import apply_exceptions

    found = spark.createDataFrame([("R1", "a", "x"), ("R2", "a", None)], "rule_code string, customer_code string, salesman_name string")
    silent = spark.createDataFrame([(1, "R1", None, None, True)], "exception_id long, rule_code string, customer_code string, salesman_name string, is_active boolean")
    assert [tuple(r) for r in apply_exceptions(found, silent).collect()] == [("R2", "a", None)]
    assert "document_date" not in jobs.r04_stock_dumping(spark, str(tables_root / "sf0.001")).columns


def test_stored_tables_are_complete_and_the_same_after_loading_again(spark, tables_root, tmp_path):
    path, root = str(tables_root / "sf0.001"), str(tmp_path / "wh")
    first = {r["table_name"]: tuple(r) for r in jobs.publish_warehouse(spark, path, root).collect()}
    lg = Ledger(Feed.from_dir(spark, path), materialize=True)
    sizes = {"dim_salesman": lg.salesmen, "dim_beat": lg.beats, "dim_customer": lg.customers, "snapshot": lg.winners,
             "outstanding_document": lg.documents, "monthly_sales": lg.sales}
    assert {name: line[1] for name, line in first.items()} == {name: rows.count() for name, rows in sizes.items()}
    assert first["outstanding_document"][2:] == (lg.documents.agg({"balance": "sum"}).first()[0], 0)
    # A version that a failure cut short.
    lg.sales.limit(1).write.parquet(f"{root}/tables/monthly_sales/v99999999999999999999-lost")
    assert {r["table_name"]: tuple(r) for r in jobs.publish_warehouse(spark, path, root).collect()} == first


def test_run_log_keeps_times_settings_and_parameters(spark, tables_root, tmp_path):
    path, root = str(tables_root / "sf0.001"), str(tmp_path / "wh")
    log = sorted(map(tuple, jobs.run_detail_log(spark, path, root).collect()))
    gates = {(r["request_id"], r["rule_code"]): r for r in jobs.rule_gate_report(spark, path).collect()}
    params = {r["rule_code"]: r["params"] for r in spark.read.parquet(f"{path}/rule_catalog.parquet").collect()}
    rows = Warehouse(spark, root).run_detail_log().collect()
    assert {(r["request_id"], r["rule_code"]) for r in rows} == gates.keys()
    for r in rows:
        gate = gates[r["request_id"], r["rule_code"]]
        assert (r["status"], r["hits"], r["message"], r["params"]) == (gate["status"], gate["hits"], gate["message"], params[r["rule_code"]])
        assert r["started_at"] <= r["finished_at"] and (r["ms"] is None) == (r["status"] == "skipped")
    assert sorted(map(tuple, jobs.run_detail_log(spark, path, root).collect())) == log


def test_served_requests_give_the_runs_of_the_batch(spark, tables_root, tmp_path):
    path = str(tables_root / "sf0.001")
    served = jobs.stream_run_requests(spark, path, str(tmp_path / "wh"))
    assert sorted(map(repr, served.collect())) == sorted(map(repr, jobs.run_rule_book(spark, path).select(*served.columns).collect()))


STORED = ("dim_salesman", "dim_beat", "dim_customer", "snapshot", "monthly_sales")


def stored_rows(wh):
    return {name: sorted(map(repr, wh.table(name).collect())) for name in STORED} | {"documents": sorted(map(repr, wh.documents.collect()))}


def test_loads_in_any_split_and_order_give_the_tables_of_one_load(spark, tables_root, tmp_path):
    feed = Feed.from_dir(spark, str(tables_root / "sf0.001"))
    whole = Warehouse(spark, str(tmp_path / "whole"))
    whole.load(Ledger(feed))
    expected = stored_rows(whole)
    lg = Ledger(feed, materialize=True)
    final = {"dim_salesman": lg.salesmen, "dim_beat": lg.beats, "dim_customer": lg.customers, "monthly_sales": lg.sales}
    assert {name: sorted(map(repr, rows.collect())) for name, rows in final.items()} == {name: expected[name] for name in final}
    halves = ["crc32(cast(file_name as binary)) % 2 = 0", "crc32(cast(file_name as binary)) % 2 = 1"]
    for k, order in enumerate((halves, halves[::-1])):
        wh = Warehouse(spark, str(tmp_path / f"halves{k}"))
        for half in order:
            part = {name: getattr(feed, name).filter(half) for name in ("report_files", "report_lines")}
            wh.load(Ledger(Feed(spark, part | {"sales_uploads": feed.sales_uploads})))
        assert stored_rows(wh) == expected
        assert {row["orphans"] for row in wh.contents().filter("table_name = 'outstanding_document'").collect()} == {0}


def test_lines_cut_anywhere_give_the_same_documents(spark, tables_root, tmp_path):
    """Lines dealt over three deliveries, each before or after the arrival log."""
    path = str(tables_root / "sf0.001")
    files, lines = manifest(spark, path)
    expected = sorted(map(repr, jobs.load_reports(spark, path).collect()))
    for k, cut in enumerate(("line_no % 3", "least(int(line_no / 40), 2)")):
        wh = Warehouse(spark, str(tmp_path / f"cut{k}"))
        for part in (2, 0, 1):
            wh.arrive(files if part == 0 else files.limit(0), lines.filter(f"{cut} = {part}"))
        assert sorted(map(repr, wh.documents.collect())) == expected


def test_streamed_lines_arrive_over_several_runs(spark, tables_root, tmp_path):
    path, tables, root = str(tables_root / "sf0.001"), str(tmp_path / "tables"), str(tmp_path / "wh")
    files, lines = manifest(spark, path)
    files.write.parquet(f"{tables}/report_files.parquet")
    for part in (0, 1):
        lines.filter(f"line_no % 2 = {part}").write.mode("append").parquet(f"{tables}/report_lines.parquet")
        streamed = jobs.stream_report_loads(spark, tables, root)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, jobs.load_reports(spark, path).select(*streamed.columns).collect()))
