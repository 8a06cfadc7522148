"""Artist credits: splitting, the append-only catalog and per-artist rows.

A raw credit such as ``A feat. B & C`` names several individual artists.
Splitting cuts the credit at every case-insensitive match of a separator
pattern and at every comma, except inside protected names (artists whose
own name contains a separator, such as ``Lina & Lio``). Matches need no
word boundary, so ``Falconvey`` is cut at ``con``; callers who want word
bounds can pass such separators in the rules.

The split is one native regular expression built from the rules: at each
position it first tries to consume a whole protected name, otherwise one
character that does not start a separator, and the part ends at the next
separator or at the end of the text. Parts are stripped, empty parts
dropped, and a part equal to a protected name (ignoring case) takes the
rule's spelling.

Scale notes: splitting runs on distinct credits (one shuffle with map-side
combine), never per track row. The catalog join that expands tracks into
artists is an equi-join on the raw credit; adaptive execution broadcasts
the catalog while it is small and splits skewed credit partitions when it
is not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import strip_outer

# Upper bound on the size of the rules table that is read on the driver.
MAX_RULES = 10_000


@dataclass(frozen=True)
class CreditRules:
    """Separator patterns and protected names, each in rule position order."""

    separators: tuple[str, ...]
    protected: tuple[str, ...] = field(default=())

    @staticmethod
    def from_table(rules: DataFrame) -> "CreditRules":
        """Read the (small, fixed-size) rules table; fails if it is unexpectedly large."""
        rows = rules.select("rule_kind", "position", "value").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"credit_rules has more than {MAX_RULES} rows")
        by_kind: dict[str, dict[int, str]] = {}
        for r in rows:
            by_kind.setdefault(r["rule_kind"], {})[r["position"]] = r["value"]
        ordered = {k: tuple(v[p] for p in sorted(v)) for k, v in by_kind.items()}
        return CreditRules(ordered.get("separator", ()), ordered.get("protected", ()))

    def separator_pattern(self) -> str:
        """Any separator (in rule order) or a comma."""
        return "|".join([f"(?:{s})" for s in self.separators] + [","])

    def split_pattern(self) -> str:
        """Group 1 of each match is one raw part of a credit."""
        protected = "".join(f"{_quote(p)}|" for p in self.protected)
        sep = self.separator_pattern()
        return f"(?iu)((?:{protected}(?!{sep})(?s:.))*+)(?:{sep}|\\z)"

    def cut_pattern(self) -> str:
        """Matches protected names (group 1) or separators (group 2), for locating cuts."""
        protected = "|".join(_quote(p) for p in self.protected) or "(?!)"
        return f"(?iu)({protected})|({self.separator_pattern()})"


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def kept_parts(credit: Column, rules: CreditRules) -> Column:
    """array<string>: the stripped, non-empty parts of a credit, protected spelling restored."""
    raw = F.regexp_extract_all(credit, F.lit(rules.split_pattern()), 1)
    stripped = F.filter(F.transform(raw, lambda p: strip_outer(p)), lambda p: p != "")
    if not rules.protected:
        return stripped
    spelling = F.create_map(*[x for p in rules.protected for x in (F.lit(p.lower()), F.lit(p))])
    return F.transform(stripped, lambda p: F.coalesce(F.try_element_at(spelling, F.lower(p)), p))


def first_occurrences(parts: Column) -> Column:
    """array<struct<artist, position>>: each distinct part at its first 1-based index."""
    numbered = F.transform(parts, lambda p, i: F.struct(p.alias("artist"), (i + 1).alias("position")))
    return F.filter(numbered, lambda e: F.array_position(parts, e["artist"]) == e["position"])


def split_credits(credits: DataFrame, rules: CreditRules, credit_col: str = "credit") -> DataFrame:
    """One row per distinct (credit, artist) of the given distinct credits, with position."""
    parts = credits.select(F.col(credit_col).alias("_c")).withColumn("_parts", kept_parts(F.col("_c"), rules))
    return parts.select(F.col("_c").alias("credit"), F.inline(first_occurrences(F.col("_parts")))).select(
        "credit", "artist", F.col("position").cast("int")
    )


def distinct_credits(tracks: DataFrame) -> DataFrame:
    """Distinct non-null raw credits (``artist``) of published track rows."""
    return tracks.where(F.col("artist").isNotNull()).select(F.col("artist").alias("credit")).distinct()


def find_new_credits(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct non-null credits absent from the catalog (exact), with their track rows."""
    counts = tracks.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("credit")).agg(
        F.count(F.lit(1)).alias("tracks")
    )
    known = catalog.select("credit").where(F.col("credit").isNotNull())
    return counts.join(known, "credit", "left_anti")


def new_catalog_pairs(tracks: DataFrame, catalog: DataFrame, rules: CreditRules) -> DataFrame:
    """(credit, artist) pairs to append: new credits split by the rules."""
    new = find_new_credits(tracks, catalog).select("credit")
    return split_credits(new, rules).select("credit", "artist")


def updated_catalog(catalog: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """The catalog after appending ``new_pairs`` (existing rows unchanged)."""
    return catalog.select("credit", "artist").unionByName(new_pairs.select("credit", "artist"))


def expand_by_artist(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (row, catalog row of its raw credit); artist becomes the catalog artist.

    A null catalog artist keeps the raw credit; rows whose credit has no
    catalog row (a null credit included) give none. Column order is kept.
    """
    cat = catalog.select(F.col("credit").alias("_credit"), F.col("artist").alias("_cat_artist"))
    cols = rows.columns
    joined = rows.join(cat, F.col("artist") == F.col("_credit"), "inner")
    return joined.select(
        *[F.coalesce(F.col("_cat_artist"), F.col("artist")).alias("artist") if c == "artist" else F.col(c) for c in cols]
    )


def suspicious_cuts(credits: DataFrame, rules: CreditRules, credit_col: str = "credit") -> DataFrame:
    """Separator matches that cut a credit inside a word (letter or digit on both sides).

    Cut points are found with the same left-to-right scan as the split:
    at each point a protected name is consumed whole, otherwise a separator
    cuts. ``offset`` is the 1-based character position of the match.
    """
    pat = rules.cut_pattern()
    c = F.col(credit_col)
    matches = F.regexp_extract_all(c, F.lit(pat), 0)
    sep_text = F.regexp_extract_all(c, F.lit(pat), 2)
    gap_len = F.transform(F.split(c, pat, -1), lambda g: F.length(g))
    match_len = F.transform(matches, lambda m: F.length(m))

    def total(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0), lambda acc, x: acc + x)

    info = F.transform(
        matches,
        lambda m, i: F.struct(
            m.alias("matched"),
            (F.element_at(sep_text, i + 1) != "").alias("is_cut"),
            (total(F.slice(gap_len, 1, i + 1)) + total(F.slice(match_len, 1, i)) + 1).alias("offset"),
        ),
    )
    cuts = credits.select(c.alias("_c"), F.inline(info)).withColumnRenamed("_c", "credit").where("is_cut")
    before = F.substring(F.col("credit"), F.col("offset") - 1, 1)
    after = F.substring(F.col("credit"), F.col("offset") + F.length("matched"), 1)
    word_char = r"(?U)^[\p{L}\p{N}]\z"
    inside = (F.col("offset") > 1) & before.rlike(word_char) & after.rlike(word_char)
    return cuts.where(inside).select("credit", F.col("offset").cast("int"), "matched")


def python_split(credit: str, rules: CreditRules) -> list[tuple[str, int]]:
    """The same split written as a plain Python loop, used by the tests to check the regex."""
    protected = [p.lower() for p in rules.protected]
    seps = [re.compile(s, re.I) for s in rules.separators] + [re.compile(",")]
    parts, cur, i, low = [], [], 0, credit.lower()
    while i < len(credit):
        hit = next((p for p in protected if p and low.startswith(p, i)), None)
        if hit:
            cur.append(credit[i:i + len(hit)])
            i += len(hit)
            continue
        m = next((m for m in (s.match(credit, i) for s in seps) if m), None)
        if m is not None:
            parts.append("".join(cur))
            cur = []
            i = m.end() if m.end() > i else i + 1
            continue
        cur.append(credit[i])
        i += 1
    parts.append("".join(cur))
    spell = {p.lower(): p for p in rules.protected}
    out, seen = [], set()
    kept = [spell.get(p.strip().lower(), p.strip()) for p in parts if p.strip()]
    for pos, a in enumerate(kept, 1):
        if a not in seen:
            seen.add(a)
            out.append((a, pos))
    return out
