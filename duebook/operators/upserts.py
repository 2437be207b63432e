"""Tables that every load updates, kept as one mergeable row per key.

Each value carries the arrival (time received, file name) of the file that
brought it.  Merging takes the greatest or smallest of two such values, so it
doesn't matter in which order files are loaded, over how many loads they are
spread, or whether one is loaded twice: the table is that of a single load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.beats import beat_code, beat_name, is_pp, location
from duebook.operators.sales import SALES_KEY, file_sales, latest_uploads

CUSTOMER_ATTRIBUTES = ("customer_name", "channel_type", "outlet_type", "loyalty_program")


@dataclass(frozen=True)
class Upsert:
    """``offers`` gives one row per key of some new rows, ``merges`` how two
    values of a column become one, and ``table`` what readers see."""

    keys: tuple[str, ...]
    offers: Callable[[DataFrame], DataFrame]
    merges: dict[str, Callable[[str], Column]]
    table: Callable[[DataFrame], DataFrame]

    def merged(self, old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        both = old.unionByName(new)
        if not self.merges:
            return both.distinct()
        return both.groupBy(*self.keys).agg(*(merge(name).alias(name) for name, merge in self.merges.items()))


def _arrival() -> list[Column]:
    return [F.col("received_at"), F.col("file_name")]


def _salesman_offers(rows: DataFrame) -> DataFrame:
    """Per salesman the type in the first row of the latest file that gives one, and the first file.

    ``rows`` are deduplicated rows of loadable files, with received_at."""
    offer = F.when(F.col("salesman_type").isNotNull(), F.struct(*_arrival(), (-F.col("row_no")).alias("neg_row"), F.col("salesman_type")))
    return rows.filter(F.col("salesman_name").isNotNull()).groupBy("salesman_name").agg(
        F.max(offer).alias("offer"), F.min(F.struct(*_arrival())).alias("first"))


def _beats(texts: DataFrame) -> DataFrame:
    name = beat_name(F.col("raw_beat"))
    return texts.select("raw_beat", beat_code(F.col("raw_beat")).alias("beat_code"), name.alias("beat_name"), location(name).alias("location"), is_pp(name).alias("is_pp"))


def _customer_offers(rows: DataFrame) -> DataFrame:
    """Per customer the latest file with its largest credit term (null as 0), each
    attribute's last value with its file, and the first and last document dates."""
    latest = F.struct(*_arrival(), F.coalesce("credit_term", F.lit(0)).alias("credit_term"))
    offers = (F.max(F.when(F.col(a).isNotNull(), F.struct(*_arrival(), F.col("row_no"), F.col(a).alias("value")))).alias(a) for a in CUSTOMER_ATTRIBUTES)
    return rows.groupBy("customer_code").agg(
        F.max(latest).alias("latest"), *offers, F.min("document_date").alias("first_seen_on"), F.max("document_date").alias("last_seen_on"))


def _customers(state: DataFrame) -> DataFrame:
    """The latest file overwrites all attributes, with nulls where it has none."""

    def from_latest(a: str) -> Column:
        same_file = (F.col(f"{a}.received_at") == F.col("latest.received_at")) & (F.col(f"{a}.file_name") == F.col("latest.file_name"))
        return F.when(same_file, F.col(f"{a}.value")).alias(a)

    return state.select("customer_code", *map(from_latest, CUSTOMER_ATTRIBUTES), F.col("latest.credit_term").cast("int").alias("credit_term"), "first_seen_on", "last_seen_on")


def _derived_offers(rows: DataFrame) -> DataFrame:
    """The invoices of the latest file that has the month, customer and salesman."""
    return file_sales(rows).groupBy(*SALES_KEY).agg(F.max(F.struct(*_arrival(), "invoice_count", "total_amount")).alias("latest"))


def _derived(state: DataFrame) -> DataFrame:
    return state.select(
        *SALES_KEY, F.lit(None).cast("string").alias("category"), F.col("latest.invoice_count").alias("invoice_count"),
        F.col("latest.total_amount").cast("decimal(24,2)").alias("total_amount"), F.lit("derived").alias("source"))


def _uploaded(state: DataFrame) -> DataFrame:
    return state.select(*SALES_KEY, *(F.col(f"latest.{name}").alias(name) for name in ("category", "invoice_count", "total_amount")), F.lit("upload").alias("source"))


SALESMEN = Upsert(
    ("salesman_name",), _salesman_offers, {"offer": F.max, "first": F.min},
    lambda state: state.select("salesman_name", F.col("offer.salesman_type").alias("salesman_type"), F.col("first.file_name").alias("first_file")))
BEATS = Upsert(
    ("raw_beat",), lambda rows: rows.select(F.explode("beats_seen").alias("raw_beat")).filter("raw_beat is not null").distinct(), {}, _beats)
CUSTOMERS = Upsert(
    ("customer_code",), _customer_offers,
    {"latest": F.max, **dict.fromkeys(CUSTOMER_ATTRIBUTES, F.max), "first_seen_on": F.min, "last_seen_on": F.max}, _customers)
DERIVED_SALES = Upsert(tuple(SALES_KEY), _derived_offers, {"latest": F.max}, _derived)
UPLOADED_SALES = Upsert(tuple(SALES_KEY), latest_uploads, {"latest": F.max}, _uploaded)
