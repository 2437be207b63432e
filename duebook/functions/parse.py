"""Typed readers for report cells: money, dates and whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import strip_ws

MONEY = "decimal(14,2)"


def money(c: Column) -> Column:
    """Amount or balance text as decimal(14,2); empty or unreadable gives 0.

    A leading currency mark (``Rs.`` or the rupee sign) is dropped first, then
    every character other than digits, ``e``, ``E``, ``.``, ``-`` and ``+``.
    """
    s = F.regexp_replace(strip_ws(c), r"^(Rs\.|₹)", "")
    s = F.regexp_replace(s, r"[^0-9eE.+\-]", "")
    return F.coalesce(s.try_cast(MONEY), F.lit(0).cast(MONEY))


def report_date(c: Column) -> Column:
    """A text starting ``yyyy-mm-dd`` (optionally followed by a time) as a date."""
    s = F.regexp_extract(strip_ws(c), r"^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$", 1)
    return F.try_to_date(F.nullif(s, F.lit("")), "yyyy-MM-dd")


def whole_number(c: Column) -> Column:
    """Numeric text truncated toward zero to an int; anything else null."""
    return strip_ws(c).try_cast("decimal(38,9)").try_cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
