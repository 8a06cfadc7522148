"""Track periods and catalog growth against replays of the exports one by one."""

from __future__ import annotations

import plistlib
import random
from datetime import datetime, timedelta

import pandas as pd
from tracksmith.operators import matching as M
from tracksmith.plans import track_history
from tracksmith.schemas import FILE_TAG_COLUMNS

START = datetime(2024, 1, 1)
FIELDS = ["Track ID", "Name", "Artist", "Album Artist", "Album", "Genre", "Year", "Rating", "Location"]


def _plain(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _replayed(records: pd.DataFrame) -> list[tuple]:
    """The periods, found by going through each library's exports in order."""
    out = []
    for library, rows in records.groupby("library_id"):
        running: dict[str, list] = {}
        for time, export in rows.groupby("snapshot_at"):
            tracks: dict[str, tuple] = {}
            for xml in export.sort_values("record_key", key=lambda keys: keys.str.encode("utf-8")).record_xml:
                try:
                    ((_, record),) = plistlib.loads(f"<plist><dict>{xml}</dict></plist>".encode()).items()
                except Exception:
                    continue
                if "Persistent ID" in record:
                    tracks.setdefault(record["Persistent ID"], tuple(record.get(field) for field in FIELDS))
            time = time.to_pydatetime().replace(tzinfo=None)
            for track in list(running):
                if tracks.get(track) != running[track][1]:
                    since, values = running.pop(track)
                    out.append((library, track, since, time, *values))
            for track, values in tracks.items():
                running.setdefault(track, [time, values])
        out.extend((library, track, since, None, *values) for track, (since, values) in running.items())
    return sorted(out, key=str)


def _found(periods) -> list[tuple]:
    return sorted((tuple(map(_plain, row)) for row in periods.collect()), key=str)


def test_periods_of_the_sample(spark, data_root):
    folder = f"{data_root}/odd"
    assert _found(track_history.library_track_history(spark, folder)) == _replayed(pd.read_parquet(f"{folder}/library_records.parquet"))


def test_tracks_that_leave_and_return(spark):
    """Made-up exports, delivered twice and in random order; some tracks stand twice in one export."""
    draw = random.Random(8)
    rows = []
    for library in range(4):
        for export in range(7):
            rows.append((library, START + timedelta(days=export), "broken", "<key>broken</key><dict>"))
            for key in range(12):
                if draw.random() < 0.7:
                    rating = f"<key>Rating</key><integer>{draw.randint(1, 2) * 20}</integer>" if draw.random() < 0.8 else ""
                    plays = f"<key>Play Count</key><integer>{export}</integer>"
                    identity = f"<key>Persistent ID</key><string>P{key % 9}</string>" if key else ""
                    rows.append((library, START + timedelta(days=export), str(key), f"<key>{key}</key><dict>{identity}{rating}{plays}</dict>"))
    draw.shuffle(rows)
    columns = ["library_id", "snapshot_at", "record_key", "record_xml"]
    records = spark.createDataFrame(rows + rows[::3], "library_id long, snapshot_at timestamp, record_key string, record_xml string")
    periods = track_history.track_periods(records)
    found = _found(periods)
    assert found == _replayed(pd.DataFrame(rows, columns=columns))
    assert any(a[:2] == b[:2] and a[3] < b[2] for a in found for b in found if a[3])  # some tracks left and returned
    day = START + timedelta(days=3, hours=5)
    held = {(r.library_id, r.persistent_id) for r in track_history.tracks_at(periods, day).collect()}
    assert held == {(r[0], f"P{int(r[2]) % 9}") for r in rows if r[1] == START + timedelta(days=3) and r[2] not in ("0", "broken")}


def test_credits_of_an_export_are_those_of_its_match(spark):
    """Many small libraries with few names, so that both matching tiers and their limits occur."""
    draw = random.Random(4)
    pick = draw.choice
    files, tracks = [], []
    for library in range(60):
        for _ in range(draw.randint(0, 5)):
            files.append((library, f"/m/{pick('ab')}.mp3", pick(["x", " X", "y", None]), pick(["k", None])))
        for export in range(draw.randint(1, 3)):
            for _ in range(draw.randint(0, 4)):
                place = pick(["file:///m/a.mp3", "file:///m/B.mp3", None])
                tracks.append((library, START + timedelta(days=export), pick(["x", "X", "y", "z", None]), pick(["k", "l", None]), place, "g"))
    file_tags = spark.createDataFrame(files, "library_id long, file_path string, tag_artist string, album string")
    file_tags = file_tags.selectExpr(*[c if c in file_tags.columns else f"CAST(NULL AS STRING) AS {c}" for c in FILE_TAG_COLUMNS])
    exported = spark.createDataFrame(tracks, "library_id long, snapshot_at timestamp, artist string, lib_album string, location string, genre string")
    found = {tuple(map(_plain, r)) for r in M.published_credits(file_tags, exported).collect()}
    expected = set()
    for time in {t[1] for t in tracks}:
        matched = M.match_files(file_tags, exported.where(exported.snapshot_at == time)).where("match_tier IS NOT NULL")
        expected |= {(r.library_id, time, r.artist) for r in matched.select("library_id", "artist").collect()}
    assert len(expected) > 30 and found == expected
