"""Beat text: code/name split and the sales location it encodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import strip_ws

# A "word" starts at the beginning of the text or after a character that is
# not a letter, digit or underscore.
_W = r"(?<![\p{L}\p{N}_])"

# Location patterns on the upper-cased beat name, tried in this order; the
# first match wins and anything else is CBE.
LOCATION_PATTERNS = [
    (_W + r"ISS[_ ]", "ISS_TIRUPPUR"),
    (_W + r"PACE", "CBE_PACE"),
    (_W + r"MT(?![\p{L}\p{N}_])|" + _W + r"MODERN", "MODERN_TRADE"),
    (_W + r"DIGITAL", "DIGITAL"),
    (_W + r"KEY ?AC", "KEY_ACCOUNTS"),
]
DEFAULT_LOCATION = "CBE"


def beat_code(raw: Column) -> Column:
    """Text before the first '-', trimmed; null when there is no '-'."""
    return F.when(F.instr(raw, "-") > 0, strip_ws(F.substring_index(raw, "-", 1)))


def beat_name(raw: Column) -> Column:
    """Text after the first '-', trimmed; the whole trimmed text without a '-'."""
    pos = F.instr(raw, "-")
    rest = raw.substr(pos + F.lit(1), F.lit(1 << 30))
    return F.when(pos > 0, strip_ws(rest)).otherwise(strip_ws(raw))


def location(name: Column) -> Column:
    """Sales location encoded in a beat name."""
    upper = F.upper(name)
    expr = F.lit(DEFAULT_LOCATION)
    for pattern, loc in reversed(LOCATION_PATTERNS):
        expr = F.when(upper.rlike(pattern), F.lit(loc)).otherwise(expr)
    return expr


def is_pp(name: Column) -> Column:
    """True when the upper-cased beat name ends with 'PP'."""
    return F.upper(F.coalesce(name, F.lit(""))).endswith("PP")
