"""Chat turns with typed content, formatted for training and read back.

A turn's content is a list of parts: text, image, audio or document.  A visitor
turns each part into text: texts are escaped, attachments become numbered
placeholders, with a reference and the tokens that they take once expanded.

The format marks a turn as ``<turn ROLE>``, its content and ``</turn>``, and an
attachment as ``<KIND N>``.  In texts and roles a backslash stands before every
``<``, ``>`` and backslash, so no text can pass for a mark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a part may carry; a part uses the fields of its kind only.
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Tokens that attachments take: one for a square of this many pixels, per second, per page.
PIXELS, PER_SECOND, PER_PAGE = 28, 25, 1500
TURN = re.compile(r"<turn ((?:[^<>\\]++|\\.)*+)>((?:[^<\\]++|\\.|<(?!/turn>))*+)</turn>", re.DOTALL)


def text_part(text: Column) -> Column:
    """A list with one text part; null counts as empty."""
    empty = ", ".join(f"cast(null as {kind}) {name}" for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))
    fields = F.expr(f"struct({empty})")
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *(fields[name].alias(name) for name in ("ref", "width", "height", "seconds", "pages"))))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _squares(side: Column) -> Column:
    return F.ceil(F.coalesce(side, F.lit(0)) / PIXELS)


#: By kind of attachment: the tokens that a part takes once expanded.
EXPANDED = {
    "image": lambda part: _squares(part["width"]) * _squares(part["height"]),
    "audio": lambda part: F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * PER_SECOND),
    "document": lambda part: (F.coalesce(part["pages"], F.lit(0)) * PER_PAGE).cast("long"),
}


def visit(part: Column, number: Column) -> Column:
    """A part as (written, kind, ref, tokens); text has no reference.  A part of
    an unknown kind, or null, is written as text, or as nothing if it has none."""
    plain = F.struct(escaped(F.coalesce(part["text"], F.lit(""))).alias("written"), F.lit("text").alias("kind"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("tokens"))

    def case(rest: Column, kind: str) -> Column:
        mark = F.format_string(f"<{kind} %d>", number)
        found = F.struct(mark.alias("written"), F.lit(kind).alias("kind"), part["ref"].alias("ref"), EXPANDED[kind](part).cast("long").alias("tokens"))
        return F.when(part["kind"] == kind, found).otherwise(rest)

    return reduce(case, EXPANDED, plain)


def formatted(turns: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", trained: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``formatted``, the span
    (``loss_start``, ``loss_end``) of it that is trained on, ``attachments``
    (number, kind, ref, tokens) and ``expanded_tokens``.

    A conversation is its turns' texts one after another.  Only content of the
    role ``trained`` is trained on; other turns have an empty span.  A null role
    counts as an empty one.  Attachments are numbered by their place in a turn.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    seen = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda part, k: visit(part, k + 1)).alias("parts"),
    )
    head, body = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")), F.array_join("parts.written", "")
    attached = F.filter(F.transform("parts", lambda part, k: F.struct((k + 1).alias("number"), part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens"))), lambda part: part["kind"] != "text")
    start = F.length(head)
    return seen.select(
        "conv_id", "turn", F.concat(head, body, F.lit("</turn>")).alias("formatted"),
        start.alias("loss_start"), (start + F.when(F.col("role") == trained, F.length(body)).otherwise(0)).alias("loss_end"),
        attached.alias("attachments"), F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["tokens"]).alias("expanded_tokens"),
    )


def read_back(turns: DataFrame) -> DataFrame:
    """Digests of each conversation, read from what `formatted` wrote.

    Turns stream through a task in order, those of one conversation in one
    task; none of them is held longer than it takes to add it to the digests.
    Turns of the same number are ordered by what is written; those without a
    ``conv_id`` make one conversation.
    """
    kind = dict(turns.dtypes)["conv_id"]
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_attachments", "expanded_tokens"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if state is None or row.conv_id != key:
                    if state is not None:
                        done.append(_closed(key, state))
                    key, state = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
                role, text = TURN.fullmatch(row.formatted).groups()
                trained = unescaped(row.formatted[row.loss_start : row.loss_end])
                state[0] += 1
                state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(trained)
                state[3].update(trained.encode("utf-8", "surrogatepass"))
                state[4] += len(row.formatted)
                state[5] += row.attached
                state[6] += row.expanded_tokens
            yield pd.DataFrame(done, columns=fields)
        if state is not None:
            yield pd.DataFrame([_closed(key, state)], columns=fields)

    rows = turns.select(F.col("conv_id").cast("string"), "turn", "formatted", "loss_start", "loss_end", F.size("attachments").alias("attached"), "expanded_tokens")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    found = ordered.mapInPandas(read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_attachments long, expanded_tokens long")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))


def _closed(key: object, state: list) -> tuple:
    return (key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), *state[4:])
