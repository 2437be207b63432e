"""Snapshot loading: which file is current for each snapshot, and its documents.

A snapshot is (branch_code, snapshot_date, snapshot_type).  Among loadable
files of one snapshot the latest received wins (ties: larger file name); a
refused file never replaces anything.  Inside a file a repeated document key
keeps its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.sources.reports import TYPED_COLUMNS

SNAPSHOT = ["branch_code", "snapshot_date", "snapshot_type"]
DOC_KEY = ["customer_code", "document_type", "document_no"]


def side_keys(table: DataFrame, *columns: str) -> list[str]:
    """The columns to join a side table on: also the snapshot, if it is kept per snapshot."""
    return [c for c in SNAPSHOT if c in table.columns] + list(columns)


def whole_files(lines: DataFrame) -> DataFrame:
    """Names of the files whose lines have all come: none is missing up to the
    total line and the blank one after it that close a report."""
    total_at = F.max(F.when(F.col("line").rlike(r'(?i)^[\s",]*total\b'), F.col("line_no")))
    per_file = lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.max(F.struct("line_no", "line")).alias("last"), total_at.alias("total_at"))
    return per_file.filter(r"lines >= last.line_no and total_at = last.line_no - 1 and last.line rlike '^[\\s\",]*$'").select("file_name")


def loadable_files(inv: DataFrame) -> DataFrame:
    """Loadable files with their snapshot identity and arrival time."""
    return inv.filter(F.col("status") == "ok").select(
        "file_name",
        "branch_code",
        F.col("as_on").alias("snapshot_date"),
        "snapshot_type",
        "received_at",
        "printed_at",
    )


def winning_files(inv: DataFrame) -> DataFrame:
    """One row per snapshot: its current file."""
    ok = loadable_files(inv)
    return (
        ok.groupBy(*SNAPSHOT)
        .agg(F.max(F.struct("received_at", "file_name", "printed_at")).alias("w"))
        .select(
            *SNAPSHOT,
            F.col("w.file_name").alias("file_name"),
            F.col("w.received_at").alias("received_at"),
            F.col("w.printed_at").alias("printed_at"),
        )
    )


def documents(deduped: DataFrame, winners: DataFrame) -> DataFrame:
    """The document fact: rows of each snapshot's current file."""
    cols = [
        *SNAPSHOT, "file_name", "row_no", "customer_code", "customer_name", "channel_type",
        "outlet_type", "loyalty_program", "credit_term", "salesman_name", "salesman_type",
        "beat", "document_type", "document_no", "document_date", "amount", "balance",
        "due_days", "overdue_days", "invoice_status", "source_ignored",
    ]
    return deduped.join(winners.select(*SNAPSHOT, "file_name"), "file_name").select(*cols)


def file_documents(deduped: DataFrame, inv: DataFrame) -> DataFrame:
    """Rows of every loadable file with its snapshot identity (winning or not)."""
    files = loadable_files(inv).select("file_name", *SNAPSHOT)
    return deduped.join(files, "file_name")


def superseded_files(inv: DataFrame, winners: DataFrame) -> DataFrame:
    """Every arrived file that is not current for its snapshot, and why."""
    w = winners.select(
        "branch_code",
        F.col("snapshot_date").alias("as_on"),
        "snapshot_type",
        F.col("file_name").alias("winner_file"),
    )
    return (
        inv.join(w, ["branch_code", "as_on", "snapshot_type"], "left")
        .filter(F.col("winner_file").isNull() | (F.col("winner_file") != F.col("file_name")))
        .select(
            "file_name",
            "branch_code",
            "as_on",
            "snapshot_type",
            F.when(F.col("status") == "ok", F.lit("replaced")).otherwise(F.lit("refused")).alias("outcome"),
            F.when(F.col("status") != "ok", F.col("status")).alias("reason"),
            F.when(F.col("status") == "ok", F.col("winner_file")).alias("winner_file"),
        )
    )


def duplicate_lines(typed: DataFrame) -> DataFrame:
    """Typed rows that lost to a later line with the same key in the same file."""
    payload = [c for c in TYPED_COLUMNS if c not in DOC_KEY]
    kept = (
        typed.groupBy("file_name", *DOC_KEY)
        .agg(F.max(F.struct("line_no", *payload)).alias("k"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"k.{c}"))
    return (
        typed.join(kept, ["file_name", *DOC_KEY])
        .filter(F.col("line_no") < F.col("k.line_no"))
        .select(
            "file_name",
            "line_no",
            *DOC_KEY,
            F.col("k.line_no").alias("kept_line_no"),
            same.alias("same_values"),
        )
    )
