"""Catalog CSV round trip and playlist file parsing."""

from __future__ import annotations

import plistlib
import tracemalloc
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tracksmith.operators.playlists import dropped_entries
from tracksmith.plans import jobs, reports
from tracksmith.schemas import TRACK_COLUMNS
from tracksmith.sources import playlists
from tracksmith.sources.playlists import parse_playlist, parse_playlist_files, read_playlist_order


def _doc(**extra) -> bytes:
    base = {"Tracks": {"1": {"Track ID": 1, "Name": "Café & Co", "Album": "Uno"}, "2": {"Track ID": 2, "Name": "Dos"}}}
    base.update(extra)
    return plistlib.dumps(base)


def test_parse_playlist_rules():
    name, err, entries = parse_playlist(_doc(Playlists=[{"Name": "Morning"}, {"Name": "Other"}]))
    assert (name, err, len(entries)) == ("Morning", None, 2)
    assert parse_playlist(_doc())[0:2] == (None, None)
    assert parse_playlist(_doc(Playlists=[{"Playlist ID": 3}]))[0:2] == (None, None)
    assert "empty array" in parse_playlist(_doc(Playlists=[]))[1]
    assert parse_playlist(_doc(Playlists={"Name": "Not a list"}))[0:2] == (None, None)
    assert "well-formed" in parse_playlist(_doc()[:-30])[1]
    assert parse_playlist(b"")[1] == "empty file"


def test_playlist_files_job(spark):
    files = [
        (1, "D:/Lists/Morning Mix.XML", bytearray(_doc())),
        (1, "D:/Lists/named.xml", bytearray(_doc(Playlists=[{"Name": "Chill"}]))),
        (1, "D:/Lists/broken.xml", bytearray(b"<plist><dict><key>Tracks")),
        (1, "D:/Lists/list.m3u", bytearray(b"#EXTM3U")),
    ]
    df = spark.createDataFrame(files, "library_id long, path string, content binary")
    parsed = parse_playlist_files(df).collect()
    entries = sorted((r.playlist, r.track_id, r.name) for r in parsed if r.row_kind == "entry")
    assert entries == [("Chill", 1, "Café & Co"), ("Chill", 2, "Dos"), ("Morning Mix", 1, "Café & Co"), ("Morning Mix", 2, "Dos")]
    rejects = [r.path for r in parsed if r.row_kind == "file" and r.error]
    assert rejects == ["D:/Lists/broken.xml"]


@pytest.mark.parametrize("form", [plistlib.FMT_XML, plistlib.FMT_BINARY])
def test_playlists_in_listening_order(spark, form):
    """A repeated song, an unknown one and an element without a Track ID keep their places."""
    tracks = {"a": {"Track ID": 1, "Name": "old"}, "b": {"Track ID": 2, "Name": "Dos"}, "c": {"Track ID": 1, "Name": "Uno & co"}, "d": {"Name": "no ID"}}
    items = [{"Track ID": 2}, {"Track ID": 1}, {"Track ID": 9}, {}, {"Track ID": 2}]
    lists = {
        "Mix.xml": {"Tracks": tracks, "Playlists": [{"Name": "Mix", "Playlist Items": items}, {"Name": "Other", "Playlist Items": items}]},
        "unnamed.XML": {"Tracks": tracks, "Playlists": [{"Playlist Items": items[:1]}]},
        "no items.xml": {"Tracks": tracks, "Playlists": [{"Name": "Mix"}]}, "no lists.xml": {"Tracks": tracks}, "rejected.xml": {"Playlists": []},
    }
    files = [(1, path, bytearray(plistlib.dumps(lists[path], fmt=form))) for path in lists] + [(1, "broken.xml", bytearray(b"<plist>"))]
    rows = read_playlist_order(spark.createDataFrame(files, "library_id long, path string, content binary")).collect()
    assert sorted((r.playlist, r.position, r.track_id, r.name) for r in rows if r.path == "Mix.xml") == [
        ("Mix", 1, 2, "Dos"), ("Mix", 2, 1, "Uno & co"), ("Mix", 3, 9, None), ("Mix", 4, None, None), ("Mix", 5, 2, "Dos")]
    assert [(r.path, r.playlist, r.position, r.name) for r in rows if r.path != "Mix.xml"] == [("unnamed.XML", "unnamed", 1, "Dos")]


def test_listening_order_of_all_files(spark, data_root):
    """Equal to the standard property-list reader."""
    files = pd.read_parquet(f"{data_root}/odd/playlist_files.parquet")
    expected = Counter()
    for library, path, content in zip(files.library_id, files.path, files.content, strict=True):
        try:
            document = plistlib.loads(content) if path.lower().endswith(".xml") else {}
        except Exception:
            continue
        records = {r["Track ID"]: r for r in document.get("Tracks", {}).values()}
        for position, item in enumerate((document.get("Playlists") or [{}])[0].get("Playlist Items", []), 1):
            r = records.get(item["Track ID"], {})
            expected[library, path, position, item["Track ID"], r.get("Name"), r.get("Artist"), r.get("Album Artist"), r.get("Album")] += 1
    rows = jobs.playlist_order(spark, f"{data_root}/odd").drop("playlist").collect()
    assert expected and Counter(map(tuple, rows)) == expected


def test_reasons_of_dropped_entries(spark):
    columns = "library_id long, path string, playlist string, track_id long, name string, artist string, album_artist string, album string"
    listed = [(1, " UNO", "A"), (1, "Uno", "B"), (1, "One", "C"), (2, "Dos", "A"), (3, "Tres", "A"), (None, "Nil", "A")]
    entries = spark.createDataFrame([(1, "p", "l", track, name, "x", None, album) for track, name, album in listed], columns)
    files = [(1, 1, "Uno", None, "A"), (1, 1, "One", None, "B"), (2, 3, "Tres", None, "A")]
    tracks = spark.createDataFrame(files, "library_id long, track_id long, title string, album_artist string, album string")
    tracks = tracks.select(*[c if c in tracks.columns else F.lit(None).alias(c) for c in TRACK_COLUMNS])
    library = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (1, None)], "library_id long, track_id long")
    rows = dropped_entries(entries, tracks, library).collect()
    assert {(r.name, r.reason, r.title_agrees, r.album_artist_agrees, r.album_agrees) for r in rows} == {
        ("Uno", "text_differs", True, True, True), ("One", "text_differs", True, True, False), ("Dos", "no_file", None, None, None),
        ("Tres", "unknown_track", None, None, None), ("Nil", "unknown_track", None, None, None)}


def test_dropped_entries_are_those_of_the_audit(spark, tiny):
    dropped = Counter((r.library_id, r.path) for r in jobs.dropped_playlist_entries(spark, tiny).collect())
    audited = {(r.library_id, r.path): r.dropped_entries for r in reports.playlist_match_audit(spark, tiny).collect() if r.dropped_entries}
    assert dropped and dropped == audited


def test_contents_of_a_batch_are_not_copied_together():
    """200 made-up files of 500 kB arrive at once; Python holds only a few of them."""
    n, content = 200, b"<plist>" + b" " * 500_000
    batch = pa.RecordBatch.from_pydict({"library_id": [1] * n, "path": [f"{i}.xml" for i in range(n)], "content": [content] * n})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in playlists._parse_batches(iter([batch])))
        assert rows == n and tracemalloc.get_traced_memory()[1] < 10 * len(content)
    finally:
        tracemalloc.stop()
