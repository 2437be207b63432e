"""Secrets in texts: known forms, and strings with too much entropy.

Known forms are found by patterns.  Other candidates are long strings that mix
letters and digits; a window slides over each of them, and the entropy of the
characters in it, counted per character class, is kept up to date by the one
character that leaves and the one that enters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import same_text

#: Kind, pattern, group that holds the secret, characters that it needs.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that may hold a secret: letters and digits mixed.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])(?=[0-9+/_=-]{0,40}[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Character class, its characters and the least entropy in bits that tells a secret:
#: 99 % of random strings of the class have more in a window of 20 characters.
CLASSES = (
    ("hex", "0123456789abcdef", 2.9),
    ("upper hex", "0123456789ABCDEF", 2.9),
    ("lower", "abcdefghijklmnopqrstuvwxyz0123456789", 3.4),
    ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.4),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 3.6),
)
#: Strings that look random but are no secrets: UUIDs, dates and times, digests named as such, sample keys.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"(?i)^(sha[0-9]+|md5)[-_=]",
    r"(?i)example|sample|placeholder|x{6,}",
)


def spans_of(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost matches without overlap as an array of (start, end, found),
    without those whose ``group`` is shorter than ``least``.  Positions count
    code points from 0.

    What stands between the matches gives their positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    between, whole = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), inner.alias("inner"))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda part: F.length(part["between"]) + F.coalesce(F.length(part["whole"]), F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda part, end: F.struct((end - F.length(part["whole"])).alias("start"), end.alias("end"), part["inner"].alias("found")))
        return F.filter(spans, lambda span: F.length(span["found"]) >= least)

    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(numbers: Column, combine: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """Running totals of an array of whole numbers from 0 up.

    Each step copies the totals so far, so they are first taken over blocks and
    then within them: a text with thousands of matches takes no longer per match."""
    steps = lambda values, start: F.slice(F.aggregate(values, F.array(start), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x))), 2, F.size(values))

    def in_blocks(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda k: F.slice(values, k * block + 1, F.lit(block)))
        return bound(blocks, from_starts)

    def from_starts(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), combine))
        starts = F.aggregate(totals, F.array(F.lit(0)), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), steps))

    return bound(numbers, lambda values: F.when(F.size(values) > 0, in_blocks(values)).otherwise(F.array().cast("array<int>")))


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``.

    In the order of their starts, a span is overlapped if one of the others before
    it ends behind its start, or the next one after it starts before its end."""
    far, larger = F.lit(2**31 - 1), lambda a, b: F.greatest(a, b)
    marked = lambda of, mine: F.transform(of, lambda s: F.struct(s["start"].alias("start"), F.lit(mine).alias("mine"), s["end"].alias("end"), s["found"].alias("found")))

    def free(both: Column) -> Column:
        ends = running(F.transform(both, lambda s: F.when(s["mine"], 0).otherwise(s["end"])), larger)
        starts = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(s["mine"], 0).otherwise(far - s["start"]))), larger))
        checked = F.arrays_zip(both.alias("span"), ends.alias("ends"), starts.alias("starts"))
        kept = F.filter(checked, lambda c: c["span"]["mine"] & (c["ends"] <= c["span"]["start"]) & (far - c["starts"] >= c["span"]["end"]))
        return F.transform(kept, lambda c: F.struct(c["span"]["start"].alias("start"), c["span"]["end"].alias("end"), c["span"]["found"].alias("found")))

    return bound(F.array_sort(F.concat(marked(spans, True), marked(others, False))), free)


def _term(count: Column) -> Column:
    """n log2 n, the part of a count in the entropy."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(found: Column, letters: str, width: int) -> Column:
    """The highest entropy in bits of any ``width`` characters in a row, or of
    all characters of a shorter string.  Characters outside ``letters`` end a
    window's claim: they count as the same one character."""
    chars = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(letters), c))
    start = F.struct(
        F.array_repeat(F.lit(0), len(letters) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"),
    )

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"] + 1, move["leaves"] + 1
        left = F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        came = F.element_at(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["sum"] - _term(left) + _term(left - 1) - _term(came) + _term(came + 1)
        counts = F.transform(state["counts"], lambda n, k: n + F.when(k + 1 == enters, 1).otherwise(0) - F.when(k + 1 == leaves, 1).otherwise(0))
        entropy = F.log2(move["size"].cast("double")) - total / move["size"]
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(move["full"], F.greatest(state["best"], entropy)).otherwise(state["best"]).alias("best"))

    full = F.least(F.size(chars), F.lit(width))
    moves = F.transform(chars, lambda c, k: F.struct(
        c.alias("enters"), F.when(k >= width, F.element_at(chars, F.greatest(k - width + 1, F.lit(1)))).otherwise(F.lit(-1)).alias("leaves"),
        F.least(k + 1, F.lit(width)).alias("size"), (k + 1 >= full).alias("full"),
    ))
    return F.aggregate(moves, start, step)["best"]


def secrets(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of (start, end,
    kind, found), by start and then in the order of the kinds.

    Known forms always stay.  A string of high entropy is added unless it
    overlaps one of them or the allow-list knows it.  A null or empty text has
    no spans; repeated rows are scanned each; other columns are ignored.
    """
    text = same_text(text_col)
    known = docs.select(F.col(id_col), text.alias("scanned_text"), *(spans_of(text, pattern, group, least).alias(f"of_{kind}") for kind, pattern, group, least in KNOWN))
    tagged = lambda spans, kind, order: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["found"].alias("found")))
    base = F.concat(*(tagged(F.col(f"of_{kind}"), kind, k) for k, (kind, *_) in enumerate(KNOWN)))
    spotted = known.select(id_col, base.alias("base"), spans_of(F.col("scanned_text"), CANDIDATE).alias("candidates"))

    allowed = lambda found: reduce(Column.__or__, (found.rlike(pattern) for pattern in ALLOWED))
    random = lambda found: reduce(Column.__or__, (
        found.rlike(f"^[{letters.replace('-', '')}-]+$") & (highest_entropy(found, letters, width) >= bits) for _, letters, bits in CLASSES
    ))
    free = apart(F.col("candidates"), F.col("base"))
    extra = F.filter(free, lambda s: ~allowed(s["found"]) & random(s["found"]))
    every = F.array_sort(F.concat("base", tagged(extra, "entropy", len(KNOWN))))
    return spotted.select(id_col, F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"], s["found"])).alias("spans"))
