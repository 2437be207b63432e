"""Message formatting: every argument printed as text, null printed empty."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_text(value) -> str:
    """A rule parameter printed the way it is stored."""
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def reason(template: str) -> Column:
    """A message column from a template whose ``{...}`` fields are SQL
    expressions, e.g. ``"{document_type} overdue {eff_overdue} days"``.

    Each field is printed as text and a null field prints empty.  The whole
    message is one SQL expression, built with a single call."""
    parts = []
    pos = 0
    for m in re.finditer(r"\{([^{}]+)\}", template):
        if m.start() > pos:
            parts.append(sql_string(template[pos:m.start()]))
        parts.append(f"coalesce(cast(({m.group(1)}) as string), '')")
        pos = m.end()
    if pos < len(template):
        parts.append(sql_string(template[pos:]))
    return F.expr("concat(" + ", ".join(parts) + ")")
