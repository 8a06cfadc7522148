"""Top-k, approximate and duplicate reports checked against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tracksmith.plans import jobs, reports
from tracksmith.plans.pipeline import LibraryPipeline

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _norm(x):
    return "" if x is None else x.strip(_WS).lower()


def _key(r):
    """Plays descending with nulls last, then track_id, title, album, path ascending with nulls last."""
    return (
        (r.play_count is None, -(r.play_count or 0)),
        (r.track_id is None, r.track_id or 0),
        (r.title is None, r.title or ""),
        (r.album is None, r.album or ""),
        (r.file_path is None, r.file_path or ""),
    )


def test_top_tracks_and_numbering(spark, small):
    rows = LibraryPipeline(spark, small).tracks.collect()
    by_lib = defaultdict(list)
    for r in rows:
        by_lib[r.library_id].append(r)
    top = {(r.library_id, r.rank): (r.file_path, r.track_id) for r in jobs.top_tracks(spark, small).collect()}
    numbered = {(r.library_id, r.position): (r.file_path, r.track_id) for r in jobs.rank_tracks_by_plays(spark, small).collect()}
    expected_top, expected_all = {}, {}
    for lib, members in by_lib.items():
        ordered = sorted(members, key=_key)
        expected_all.update({(lib, i + 1): (r.file_path, r.track_id) for i, r in enumerate(ordered)})
        rated = [r for r in ordered if r.rating == 100][:25]
        expected_top.update({(lib, i + 1): (r.file_path, r.track_id) for i, r in enumerate(rated)})
    assert top == expected_top
    assert numbered == expected_all


def test_approx_top_credits_bounds(spark, small):
    rows = [r.artist for r in LibraryPipeline(spark, small).library_tracks.collect() if r.artist is not None]
    exact = Counter(rows)
    total = len(rows)
    got = {r.credit: r.approx_rows for r in reports.approx_top_credits(spark, small).collect()}
    for credit, n in exact.items():
        if n >= 0.001 * total:
            assert credit in got
        if n < 0.0005 * total:
            assert credit not in got
    assert all(abs(v - exact[c]) <= 0.0005 * total for c, v in got.items())


def test_duration_quantiles_within_rank_tolerance(spark, small):
    rows = [r for r in LibraryPipeline(spark, small).file_tags.collect() if r.duration_seconds is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[r.genre].append(r.duration_seconds)
    for g in reports.duration_quantiles_by_genre(spark, small).collect():
        values = sorted(groups[g.genre])
        assert g.n == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, got in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_duplicate_audio_files(spark, data_root):
    import os

    root = os.path.join(data_root, "odd")
    rows = LibraryPipeline(spark, root).file_tags.collect()
    groups = defaultdict(list)
    for r in rows:
        key = (r.library_id, _norm(r.title), _norm(r.tag_artist), _norm(r.album), r.duration_seconds)
        if key[1] != "" and r.duration_seconds is not None:
            groups[key].append(r.file_path)
    expected = {}
    for paths in groups.values():
        if len(paths) >= 2:
            for p in paths:
                expected[p] = (len(paths), min(paths))
    got = {r.file_path: (r.copies, r.first_path) for r in reports.duplicate_audio_files(spark, root).collect()}
    assert got == expected
