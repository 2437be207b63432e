"""Text handling for report lines: CSV cells, white-space normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma separates cells only when an even number of double quotes follows it
# on the line.  Possessive quantifiers keep the look-ahead linear on lines with
# unbalanced quotes.
_CSV_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_QUOTED = r'^"(.*)"$'


def csv_cells(line: Column) -> Column:
    """Split one CSV text line into its cells (double-quote quoting)."""
    raw = F.split(line, _CSV_SEPARATOR, -1)
    return F.transform(
        raw,
        lambda c: F.when(
            c.rlike(_QUOTED), F.regexp_replace(F.regexp_extract(c, _QUOTED, 1), '""', '"')
        ).otherwise(c),
    )


# Every character Python's str.isspace() accepts (the set a cell is trimmed of).
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind from both ends."""
    return F.trim(c, F.lit(WHITESPACE))


def csv_record(line: Column, width: int) -> Column:
    """The first ``width`` cells of a CSV line as a struct ``c0 .. c{width-1}``
    (missing cells null).

    Uses Spark's CSV parser with double-quote quoting and doubled quotes as
    the escape, so it is fast enough for every data line.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})


def record_cells(record: str, width: int) -> Column:
    """The fields of a parsed CSV record column as an array."""
    return F.array(*[F.col(f"{record}.c{i}") for i in range(width)])


def clean_text(c: Column) -> Column:
    """Trimmed text, with an empty cell read as null."""
    return F.nullif(strip_ws(c), F.lit(""))


def normalise(c: Column) -> Column:
    """Collapse white-space runs to one space, trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def starts_with_any(c: Column, prefixes) -> Column:
    """True when ``c`` starts with one of ``prefixes`` (literal text)."""
    cond = F.lit(False)
    for p in prefixes or []:
        cond = cond | c.startswith(str(p))
    return cond
