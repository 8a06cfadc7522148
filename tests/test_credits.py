"""Credit splitting, catalog updates and expansion by artist."""

from __future__ import annotations

import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracksmith.operators import credits as C

RULES = C.CreditRules(
    separators=("feat\\.?", "&", "con", "with", "/", "、"),
    protected=("Lina & Lio", "Harrow, Vale & Quist", "ConfettiRMX", "glasswithteeth"),
)

CASES = {
    "A feat. B with C": [("A", 1), ("B", 2), ("C", 3)],
    "A, B & C": [("A", 1), ("B", 2), ("C", 3)],
    "Ana FEAT Bo": [("Ana", 1), ("Bo", 2)],
    "Ana con Bo": [("Ana", 1), ("Bo", 2)],
    "甲、乙": [("甲", 1), ("乙", 2)],
    "A x B": [("A x B", 1)],
    "Ana & Ana": [("Ana", 1)],
    "&": [],
    "AC/DC": [("AC", 1), ("DC", 2)],
    "Falconvey": [("Fal", 1), ("vey", 2)],
    "A featuring B": [("A", 1), ("uring B", 2)],
    "Harrow, Vale & Quist": [("Harrow, Vale & Quist", 1)],
    "lina & lio feat. B": [("Lina & Lio", 1), ("B", 2)],
    "Lina & Lio, Bo": [("Lina & Lio", 1), ("Bo", 2)],
    "The Lina & Lio Band": [("The Lina & Lio Band", 1)],
    "glasswithteeth with X": [("glasswithteeth", 1), ("X", 2)],
}


def _split(spark, credits):
    df = spark.createDataFrame([(c,) for c in credits], "credit string")
    got = defaultdict(list)
    for r in C.split_credits(df, RULES).collect():
        got[r.credit].append((r.artist, r.position))
    return {c: sorted(v, key=lambda x: x[1]) for c, v in got.items()}


def test_split_cases(spark):
    got = _split(spark, list(CASES))
    for credit, expected in CASES.items():
        assert got.get(credit, []) == expected, credit
        assert C.python_split(credit, RULES) == expected, credit


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab &,/、feaconwithLinLio.X ", min_size=0, max_size=24), min_size=1, max_size=20, unique=True))
def test_split_matches_python_loop(spark, credits):
    got = _split(spark, credits)
    for credit in credits:
        parts = got.get(credit, [])
        assert parts == C.python_split(credit, RULES), credit
        assert all(a.strip() for a, _ in parts)


def test_suspicious_cuts(spark):
    df = spark.createDataFrame([("Falconvey",), ("A feat. B",), ("ConfettiRMX",)], "credit string")
    rows = C.suspicious_cuts(df, RULES).collect()
    assert [(r.credit, r.offset, r.matched) for r in rows] == [("Falconvey", 4, "con")]


def test_new_pairs_and_expansion(spark):
    tracks = spark.createDataFrame(
        [("Ana feat. Bo", 3), ("ana feat. bo", 1), ("Cy", 2), (None, 5), ("&", 1)], "artist string, play_count long"
    )
    # A made-up catalog: an alias, a null artist and a repeated row.
    catalog = spark.createDataFrame(
        [("Cy", "Cy"), ("Cy", "Cy"), ("Cy Band", "Cy"), ("Zed", None)], "credit string, artist string"
    )
    new = C.find_new_credits(tracks, catalog)
    assert sorted((r.credit, r.tracks) for r in new.collect()) == [("&", 1), ("Ana feat. Bo", 1), ("ana feat. bo", 1)]
    pairs = C.new_catalog_pairs(tracks, catalog, RULES)
    assert sorted(map(tuple, pairs.collect())) == [("Ana feat. Bo", "Ana"), ("Ana feat. Bo", "Bo"), ("ana feat. bo", "ana"), ("ana feat. bo", "bo")]
    updated = C.updated_catalog(catalog, pairs)
    assert C.new_catalog_pairs(tracks, updated, RULES).count() == 0
    expanded = C.expand_by_artist(tracks, updated)
    assert expanded.columns == tracks.columns
    rows = sorted((r.artist, r.play_count) for r in expanded.collect())
    assert rows == [("Ana", 3), ("Bo", 3), ("Cy", 2), ("Cy", 2), ("ana", 1), ("bo", 1)]
    assert expanded.where(F.col("artist").isNull()).count() == 0


def _python_cuts(credit: str, rules: C.CreditRules) -> list[tuple[int, str]]:
    """Separator matches of the left-to-right scan, as (1-based offset, text)."""
    protected = [p.lower() for p in rules.protected]
    seps = [re.compile(s, re.I) for s in rules.separators] + [re.compile(",")]
    cuts, i, low = [], 0, credit.lower()
    while i < len(credit):
        hit = next((p for p in protected if p and low.startswith(p, i)), None)
        if hit:
            i += len(hit)
            continue
        m = next((m for m in (s.match(credit, i) for s in seps) if m and m.end() > i), None)
        if m is not None:
            cuts.append((i + 1, m.group(0)))
            i = m.end()
            continue
        i += 1
    return cuts


def test_suspicious_cuts_on_published_credits(spark, small):
    from tracksmith.plans.pipeline import LibraryPipeline

    p = LibraryPipeline(spark, small)
    credits = C.distinct_credits(p.tracks)
    got = sorted((r.credit, r.offset, r.matched) for r in C.suspicious_cuts(credits, p.rules).collect())
    expected = []
    for (credit,) in credits.collect():
        for offset, text in _python_cuts(credit, p.rules):
            before, after = credit[offset - 2: offset - 1], credit[offset - 1 + len(text): offset + len(text)]
            if offset > 1 and before.isalnum() and after.isalnum():
                expected.append((credit, offset, text))
    assert got == sorted(expected)
