"""Finding secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to a name like ``password``, access keys that begin
with ``AKIA``, and long runs of hexadecimal digits. Their matches are always reported.

Other candidates are runs of at least ``WINDOW`` characters of one class: hexadecimal
digits, or letters and digits with ``+/_-``. A window of that length slides over the run.
With each step one character enters and one leaves. Only their two counts change, and with
them the sum of count * log2(count). The
Shannon entropy of the window is log2(WINDOW) minus that sum over WINDOW. Windows from the
class's threshold on are merged into one span per run. Harmless parts of a run, such as the
words of a path, count as slashes. That lowers the entropy of windows made of them, but hides
no random string beside them or around a few letters that look harmless by chance.

Spans are (kind, start, end) in code points, end exclusive. Null text counts as empty.
Each row is scanned by itself, so repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import let, read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6

WINDOW = 20
# Class of characters: how a run looks, and the entropy in bits from which a window counts as random.
CLASSES = {
    "random_hex": (r"(?<![A-Za-z0-9+/_-])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![A-Za-z0-9+/_-])", 3.0),
    "random_text": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 3.7),
}
# Runs that look random but as a whole are no secrets: dates and numbers.
ALLOWED = r"^[0-9-]+$"
_SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789abcdef"
# Harmless parts of a run, and the slashes put in their place. What continues with \G takes one character after the other.
HARMLESS = (
    (r"(?<![^/])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![^/])", "/" * 36),  # dashed identifiers
    (r"(?:(?<=/)(?=[a-z]{2,}(?:/|$))|^(?=[a-z]{2,}/)|\G(?!^))[a-z]", "/"),  # words of a path
    ("(?i)(?=abcdefgh)a|(?=0123456789)0|\\G(?!^)(?:" + "|".join(f"(?<={x}){y}" for x, y in zip(_SIGNS, _SIGNS[1:], strict=False)) + ")",
     "/"),  # counted alphabets
    ("(?i)example", "/" * 7),
)


def spans_of(text: Column, pattern: str) -> Column:
    """(start, end, found) of all matches: the text between matches and the matches themselves add up to their places."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def placed(parts: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            start = state.at + F.length(parts.pieces[i])
            span = F.struct(start.alias("start"), (start + F.length(parts.found[i])).alias("end"), parts.found[i].alias("found"))
            return F.struct(span.end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(parts.found) - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s.spans)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("pieces"))
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(none)


def _gain(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_part(run: Column, threshold: float) -> Column:
    """First and last place where a window of the run has at least the threshold's entropy; null if none has."""
    def scan(signs: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            begin = F.greatest(F.lit(0), i + 1 - WINDOW)  # of the new window

            def held(sign: Column) -> Column:
                """How often the part that both windows have in common holds the sign."""
                return F.size(F.filter(F.slice(signs, begin + 1, i - begin), lambda x: x == sign))

            def moved(counts: Column) -> Column:
                total = state.total + _gain(counts.enters + 1) - _gain(counts.enters) + F.when(
                    i >= WINDOW, _gain(counts.leaves) - _gain(counts.leaves + 1)).otherwise(0.0)
                is_random = (i >= WINDOW - 1) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= threshold)
                return F.struct(
                    total.alias("total"), F.when(is_random & state.first.isNull(), begin).otherwise(state.first).alias("first"),
                    F.when(is_random, i + 1).otherwise(state.last).alias("last"))

            return let(F.struct(held(signs[i]).alias("enters"), held(F.get(signs, i - WINDOW)).alias("leaves")), moved)

        nowhere = F.lit(None).cast("int")
        return F.aggregate(F.sequence(F.lit(0), F.size(signs) - 1), F.struct(
            F.lit(0.0).alias("total"), nowhere.alias("first"), nowhere.alias("last")), slide)

    return let(F.split(run, ""), scan)


def without_harmless(run: Column) -> Column:
    """The run, as long as before, with slashes for its harmless parts."""
    for pattern, slashes in HARMLESS:
        run = F.regexp_replace(run, pattern, slashes)
    return run


def _random_spans(text: Column, kind: str) -> Column:
    pattern, threshold = CLASSES[kind]
    runs = F.filter(spans_of(text, pattern), lambda x: ~x.found.rlike(ALLOWED))
    parts = F.transform(runs, lambda x: F.struct(x.start.alias("start"), random_part(without_harmless(x.found), threshold).alias("part")))
    return F.transform(F.filter(parts, lambda x: x.part.first.isNotNull()), lambda x: F.struct(
        (x.start + x.part.first).alias("start"), (x.start + x.part.last).alias("end")))


def scan_table(docs: DataFrame) -> DataFrame:
    """``docs`` with arrays of spans: ``assign``, ``access``, ``hex`` and one column for each class of random strings."""
    text = F.coalesce("text", F.lit(""))
    found = {
        "assign": F.filter(spans_of(text, ASSIGNMENT), lambda x: F.length(F.regexp_extract(x.found, ASSIGNMENT, 2)) >= SHORTEST_VALUE),
        "access": spans_of(text, ACCESS_KEY), "hex": spans_of(text, HEX_RUN),
        **{kind: _random_spans(text, kind) for kind in CLASSES},
    }
    # inline() keeps the optimizer from repeating the scans wherever a later step uses their columns.
    return docs.select("*", F.inline(F.array(F.struct(*(spans.alias(kind) for kind, spans in found.items())))))


def _listed(*kinds: str) -> Column:
    """kind:start:end of all spans by start, then in the order of kinds, joined by commas."""
    def tagged(order: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x.start.alias("start"), F.lit(order).alias("order"), F.concat_ws(":", F.lit(kind), x.start, x.end).alias("text")))

    return F.array_join(F.transform(F.array_sort(F.concat(*(tagged(i, kind) for i, kind in enumerate(kinds)))), lambda x: x.text), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: counts, digest of the known shapes' spans, and all spans."""
    known = ("assign", "access", "hex")
    found = scan_table(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in known),
        F.sha2(_listed(*known), 256).alias("base_sha256"), _listed(*known, *CLASSES).alias("spans"))
