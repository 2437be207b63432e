"""Column expressions on hand-made cells, including odd ones."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duebook.functions.beats import beat_code, beat_name, is_pp, location
from duebook.functions.parse import money, report_date, whole_number
from duebook.functions.text import clean_text, csv_cells, csv_record, record_cells
from duebook.sources.reports import canonical_column


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = one_column(spark, ["1234.50", "1,234.50", "₹ 1,234.50", "Rs. 1,234.50", "-928.42", "", None, "abc",
                             "₹ -928.42", " 12.345 ", "1e3"], money)
    assert got == [Decimal("1234.50"), Decimal("1234.50"), Decimal("1234.50"), Decimal("1234.50"),
                   Decimal("-928.42"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("-928.42"),
                   Decimal("12.35"), Decimal("1000.00")]


def test_report_date(spark):
    got = one_column(spark, ["2026-08-01", "2026-08-01 00:00:00", "", "#N/A", None, "2026-02-30", " 2026-01-05 "],
                     report_date)
    assert got == [date(2026, 8, 1), date(2026, 8, 1), None, None, None, None, date(2026, 1, 5)]


def test_whole_number(spark):
    got = one_column(spark, ["7", "30 days", "", None, "-5", "12.9", " 14 ", "-3.7"], whole_number)
    assert got == [7, None, None, None, -5, 12, 14, -3]


def test_clean_text(spark):
    assert one_column(spark, ["  a b  ", "", "   ", None, "\tx "], clean_text) == ["a b", None, None, None, "x"]


def test_csv_cells_and_record_agree(spark):
    # Made-up report lines: a quoted comma, a doubled quote, empty cells.
    lines = ['a,"b, c",d', 'x,"say ""hi""",', ',,']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    split = [r[0] for r in df.select(csv_cells(F.col("line"))).collect()]
    assert split == [["a", "b, c", "d"], ["x", 'say "hi"', ""], ["", "", ""]]
    parsed = df.withColumn("r", csv_record(F.col("line"), 3)).select(record_cells("r", 3)).collect()
    assert [r[0][:2] for r in parsed] == [["a", "b, c"], ["x", 'say "hi"'], [None, None]]


@pytest.mark.parametrize(
    "header,column",
    [("Customer  Code", "customer_code"), ("Amount (₹)", "amount"), ("Amount (?)", "amount"),
     ("Amount(Rs)", "amount"), ("Balance Rs", "balance"), ("Over Due days", "overdue_days"),
     ("Overdue Days", "overdue_days"), ("Document No.", "document_no"), ("Document No", "document_no"),
     ("RULE BOOK", "rule_book"), ("Document Type ", "document_type"), ("Zone", "zone")],
)
def test_canonical_column(spark, header, column):
    assert one_column(spark, [header], canonical_column) == [column]


def test_beats(spark):
    raws = ["164 - 10FPP", "ISS_NORTH 0012", "PACE MILL ROAD", "MT SUPER", "12-DIGITAL EAST", "KEY AC ONE",
            "KEYAC TWO", "R S PURAM", "SPACE CITY", "AMT ROAD", "X-ISS_Y"]
    df = spark.createDataFrame([(v,) for v in raws], "raw string")
    rows = df.select(beat_code(F.col("raw")), beat_name(F.col("raw")).alias("n")).select(
        "*", location(F.col("n")), is_pp(F.col("n"))
    ).collect()
    assert [r[0] for r in rows][:2] == ["164", None]
    assert [r[1] for r in rows][0] == "10FPP"
    assert [r[2] for r in rows] == ["CBE", "ISS_TIRUPPUR", "CBE_PACE", "MODERN_TRADE", "DIGITAL", "KEY_ACCOUNTS",
                                    "KEY_ACCOUNTS", "CBE", "CBE", "CBE", "ISS_TIRUPPUR"]
    assert [r[3] for r in rows][0] is True
