"""Report files as text lines -> header location, column map, typed rows.

A report file is a CSV export of the "outstanding with outlet" report: a
preamble of varying length (with an optional print stamp), one header line,
data lines, a total line.  Header texts vary in case, spacing and currency
marks and the column order differs between files, so the header is found by
its content and every cell is bound to a canonical column by the header of its
own file.

Only lines with ``line_no <= HEADER_SEARCH_LINES`` are examined to locate the
header, so the per-file metadata is computed from a small slice of the line
table; the data lines are then bound by one join with that per-file layout
(one row per file, broadcast by AQE when it is small, otherwise a shuffle join
whose skewed partitions AQE splits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.parse import money, report_date, utc_date, whole_number
from duebook.functions.text import clean_text, csv_cells, csv_record, normalise, record_cells

HEADER_SEARCH_LINES = 40
STAMP_SEARCH_LINES = 3
STAMP_PATTERN = r"at\s+(\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2})"
STAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Normalised header text -> canonical column name.
HEADER_NAMES = {
    "customer code": "customer_code",
    "customer name": "customer_name",
    "channel type": "channel_type",
    "outlet type": "outlet_type",
    "loyalty program": "loyalty_program",
    "credit term": "credit_term",
    "salesman name": "salesman_name",
    "salesman type": "salesman_type",
    "beat": "beat",
    "document type": "document_type",
    "document no": "document_no",
    "document no.": "document_no",
    "document date": "document_date",
    "due days": "due_days",
    "over due days": "overdue_days",
    "overdue days": "overdue_days",
    "invoice status": "invoice_status",
    "rule book": "rule_book",
}
REQUIRED_COLUMNS = ("customer_code", "document_type", "document_no")
REPORT_COLUMNS = (
    "customer_code", "customer_name", "channel_type", "outlet_type", "loyalty_program",
    "credit_term", "salesman_name", "salesman_type", "beat", "document_type", "document_no",
    "document_date", "amount", "balance", "due_days", "overdue_days", "invoice_status",
    "rule_book",
)
TYPED_COLUMNS = (
    "customer_code", "customer_name", "channel_type", "outlet_type", "loyalty_program",
    "credit_term", "salesman_name", "salesman_type", "beat", "document_type", "document_no",
    "document_date", "amount", "balance", "due_days", "overdue_days", "invoice_status",
    "source_ignored",
)


def header_key(cell: Column) -> Column:
    """Normalised header text: normalise, then strip trailing ' ()?₹' characters."""
    return F.regexp_replace(normalise(cell), r"[ ()?₹]+$", "")


def canonical_column(cell: Column) -> Column:
    """Canonical column name of a header cell."""
    key = header_key(cell)
    names = F.create_map(*[F.lit(x) for kv in HEADER_NAMES.items() for x in kv])
    whole = normalise(cell)
    fallback = F.when(whole.startswith("amount"), F.lit("amount")).when(
        whole.startswith("balance"), F.lit("balance")
    ).otherwise(whole)
    return F.coalesce(F.try_element_at(names, key), fallback)


def file_heads(lines: DataFrame) -> DataFrame:
    """One row per file with lines: its header line and raw header cells (null
    without a header) and its print stamp, from one scan of the first
    ``HEADER_SEARCH_LINES`` lines of every file."""
    head = lines.filter(F.col("line_no") <= HEADER_SEARCH_LINES).select(
        "file_name", "line_no", csv_cells(F.col("line")).alias("cells"),
        F.when(
            F.col("line_no") <= STAMP_SEARCH_LINES,
            F.try_to_timestamp(F.nullif(F.regexp_extract("line", STAMP_PATTERN, 1), F.lit("")), F.lit(STAMP_FORMAT)),
        ).alias("ts"),
    )
    norm = F.transform("cells", normalise)
    is_header = F.array_contains(norm, "customer code") & F.exists(norm, lambda c: c.startswith("document type"))
    return (
        head.groupBy("file_name")
        .agg(
            F.min(F.when(is_header, F.struct("line_no", "cells"))).alias("h"),
            F.min(F.when(F.col("ts").isNotNull(), F.struct("line_no", "ts"))).alias("p"),
        )
        .select(
            "file_name",
            F.col("h.line_no").alias("header_line"),
            F.col("h.cells").alias("header_cells"),
            F.col("p.ts").alias("printed_at"),
        )
    )


def inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per arrived file: header line, print stamp, report date, load status and
    the canonical column names of its header (``mapped``)."""
    heads = file_heads(lines)
    mapped = F.transform("header_cells", canonical_column)
    has_required = F.lit(True)
    for c in REQUIRED_COLUMNS:
        has_required = has_required & F.array_contains(F.col("mapped"), c)
    return (
        files.join(heads, "file_name", "left")
        .withColumn("mapped", mapped)
        .withColumn(
            "as_on",
            F.coalesce(F.col("as_on"), F.to_date("printed_at"), utc_date(F.col("received_at"))),
        )
        .withColumn(
            "status",
            F.when(F.col("header_line").isNull(), F.lit("no_header"))
            .when(~has_required, F.lit("missing_columns"))
            .otherwise(F.lit("ok")),
        )
    )


def header_map(headers: DataFrame) -> DataFrame:
    """One row per header cell of every file with a header."""
    return headers.select(
        "file_name", F.posexplode("header_cells").alias("pos", "header_text")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header_text",
        canonical_column(F.col("header_text")).alias("column_name"),
    )


def layouts(inv: DataFrame) -> DataFrame:
    """Per loadable file: header line and the 1-based cell position of each
    canonical column (0 when the header lacks it; the first cell wins when
    two cells map to the same column)."""
    ok = inv.filter(F.col("status") == "ok").select("file_name", "header_line", "mapped")
    cells = ok.select("file_name", "header_line", F.posexplode("mapped").alias("pos", "column_name"))
    return cells.groupBy("file_name", "header_line").agg(
        *[
            F.coalesce(F.min(F.when(F.col("column_name") == c, F.col("pos") + 1)), F.lit(0)).cast("int").alias(f"pos_{c}")
            for c in REPORT_COLUMNS
        ]
    )


def header_width(headers: DataFrame) -> int:
    """The largest number of header cells of any file (at least 1)."""
    w = headers.agg(F.max(F.size("header_cells"))).first()[0]
    return max(int(w or 1), 1)


def bind_cells(lines: DataFrame, layout: DataFrame, width: int) -> DataFrame:
    """Data lines of loadable files with each canonical column's raw cell.

    ``width`` is the widest header: cells beyond it cannot be bound."""
    joined = lines.join(layout, "file_name").filter(F.col("line_no") > F.col("header_line"))
    # Parse once per line; the parsed cells are referenced by every bound
    # column, and the optimizer keeps a non-trivial expression used several
    # times in its own projection rather than inlining it.
    split = joined.withColumn("record", csv_record(F.col("line"), width)).withColumn(
        "cells", record_cells("record", width)
    )
    bound = [
        F.when(F.col(f"pos_{c}") > 0, F.try_element_at("cells", F.col(f"pos_{c}"))).alias(c)
        for c in REPORT_COLUMNS
    ]
    return split.select("file_name", "line_no", "line", *bound)


def typed_columns(bound: DataFrame) -> list[Column]:
    """Typed report columns from bound raw cells."""
    text = {c: clean_text(F.col(c)) for c in REPORT_COLUMNS}
    return [
        text["customer_code"].alias("customer_code"),
        text["customer_name"].alias("customer_name"),
        text["channel_type"].alias("channel_type"),
        text["outlet_type"].alias("outlet_type"),
        text["loyalty_program"].alias("loyalty_program"),
        whole_number(text["credit_term"]).alias("credit_term"),
        text["salesman_name"].alias("salesman_name"),
        text["salesman_type"].alias("salesman_type"),
        text["beat"].alias("beat"),
        F.coalesce(F.upper(text["document_type"]), F.lit("NAN")).alias("document_type"),
        text["document_no"].alias("document_no"),
        report_date(text["document_date"]).alias("document_date"),
        money(F.col("amount")).alias("amount"),
        money(F.col("balance")).alias("balance"),
        whole_number(text["due_days"]).alias("due_days"),
        whole_number(text["overdue_days"]).alias("overdue_days"),
        text["invoice_status"].alias("invoice_status"),
        F.coalesce(F.upper(text["rule_book"]) == F.lit("IGNORE"), F.lit(False)).alias(
            "source_ignored"
        ),
    ]


def _keep_rows(row: Column, keep) -> Column:
    """Rows of a one-element array of structs that pass ``keep``, for ``inline``.

    Filtering inside the generator (instead of a Filter on the typed columns)
    keeps the test from being pushed below the parse, where it would inline
    and repeat the per-line parsing expressions."""
    return F.filter(F.array(row), keep)


def typed_rows(bound: DataFrame) -> DataFrame:
    """One typed row per data line that has a customer code and document number."""
    typed = bound.select("file_name", "line_no", F.struct(*typed_columns(bound)).alias("t"))

    def has_keys(r):
        return r["customer_code"].isNotNull() & r["document_no"].isNotNull()

    return typed.select("file_name", "line_no", F.inline(_keep_rows(F.col("t"), has_keys)))


def dropped_lines(bound: DataFrame) -> DataFrame:
    """Data lines that cannot become documents: no customer code or document number."""
    row = F.struct(
        clean_text(F.col("customer_code")).alias("customer_code"),
        clean_text(F.col("document_no")).alias("document_no"),
    )

    def lacks_keys(r):
        return r["customer_code"].isNull() | r["document_no"].isNull()

    return bound.select("file_name", "line_no", F.inline(_keep_rows(row, lacks_keys)), "line").select(
        "file_name", "line_no", "customer_code", "document_no", "line"
    )
