"""Two-tier matching checked against a plain-Python implementation of the rules."""

from __future__ import annotations

import os
import re
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import functions as F

from tracksmith.operators import matching as M
from tracksmith.plans.pipeline import LibraryPipeline

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _norm(x):
    return "" if x is None else x.strip(_WS).lower()


def _base(path):
    return re.split(r"[/\\]", path)[-1]


def _loc_key(loc):
    if loc is None:
        return ""
    if loc.startswith("file://localhost/"):
        loc = loc[len("file://localhost/"):]
    return _norm(_base(unquote(loc)))


def _expected(files, tracks):
    by3, by1 = {}, {}
    for t in tracks:
        k = (t.library_id, _loc_key(t.location), _norm(t.artist), _norm(t.lib_album))
        by3.setdefault(k, []).append(t.track_id)
        by1.setdefault(k[:2], []).append(t.track_id)
    out = Counter()
    for f in files:
        fk = _norm(_base(f.file_path))
        strict = by3.get((f.library_id, fk, _norm(f.tag_artist), _norm(f.album)), [])
        if strict:
            out.update((f.library_id, f.file_path, t, 1) for t in strict)
            continue
        loose = by1.get((f.library_id, fk), [])
        if loose:
            out.update((f.library_id, f.file_path, t, 2) for t in loose)
        else:
            out[(f.library_id, f.file_path, None, None)] += 1
    return out


def test_build_tracks_matches_python_rules(spark, data_root):
    for folder in ("sf0.01", "odd"):
        p = LibraryPipeline(spark, os.path.join(data_root, folder))
        files = p.file_tags.collect()
        tracks = p.library_tracks.collect()
        got = Counter(
            (r.library_id, r.file_path, r.track_id, r.match_tier)
            for r in p.tracks.select("library_id", "file_path", "track_id", "match_tier").collect()
        )
        assert got == _expected(files, tracks), folder
        # Every file appears at least once and never in both tiers.
        per_file = {}
        for lib, path, _, tier in got:
            per_file.setdefault((lib, path), set()).add(tier)
        assert set(per_file) == {(f.library_id, f.file_path) for f in files}
        assert all(len(t) == 1 for t in per_file.values())


def test_published_columns_and_provenance(spark, small):
    p = LibraryPipeline(spark, small)
    row = p.matched.where("match_tier = 1").first()
    same = (p.matched.file_path == row.file_path) & (p.matched.track_id == row.track_id)
    pub = M.publish_tracks(p.matched.where(same)).first()
    assert pub.title == row.title and pub.album == row.album and pub.artist == row.artist
    assert p.tracks.dtypes[2] == ("match_tier", "int")
    unmatched = p.unmatched
    assert unmatched.where("file_key is null or artist_key is null or album_key is null").count() == 0


def test_a_common_file_name_is_dealt_over_tasks(spark, data_root, monkeypatch):
    """With shares of three files, many names of the sample are common; the rows stay the same."""
    p = LibraryPipeline(spark, os.path.join(data_root, "odd"))
    hot = p.file_tags.withColumn("file_path", F.concat(F.col("file_path"), F.lit("/01 Intro.mp3"))).limit(200)
    files, intro = p.file_tags.unionByName(hot), F.lit("file:///x/01%20intro.mp3")
    tracks = p.library_tracks.withColumn("location", F.when(F.col("track_id") % 7 == 0, intro).otherwise(F.col("location"))).persist()
    whole = Counter(M.build_tracks(files, tracks).collect())
    monkeypatch.setattr(M, "FILES_PER_SHARE", 3)
    assert sum(whole.values()) > 1000 and Counter(M.build_tracks(files, tracks).collect()) == whole
    dealt, _ = M.deal_common_names(M.file_keys(files), M.track_keys(tracks))
    sizes = [r["count"] for r in dealt.groupBy("library_id", "file_key", "share").count().collect()]
    assert max(sizes) < 15
