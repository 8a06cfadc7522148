"""Library export fragments: native parsing checked against the standard plist reader."""

from __future__ import annotations

import os
import plistlib
from datetime import timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracksmith.functions import plist
from tracksmith.schemas import LIBRARY_FIELDS
from tracksmith.sources import library as L
from tracksmith.sources.tables import Tables


def _brute_latest(path: str) -> tuple[dict, int]:
    pdf = pd.read_parquet(path)
    latest = pdf.groupby("library_id").snapshot_at.transform("max")
    pdf = pdf[pdf.snapshot_at == latest].drop_duplicates(["library_id", "snapshot_at", "record_key"])
    out, bad = {}, 0
    for r in pdf.itertuples():
        doc = '<?xml version="1.0"?><plist version="1.0"><dict>' + r.record_xml + "</dict></plist>"
        try:
            ((_, rec),) = plistlib.loads(doc.encode()).items()
        except Exception:
            bad += 1
            continue
        out[(r.library_id, rec.get("Track ID"))] = rec
    return out, bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_read_library_tracks_matches_plistlib(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected, _ = _brute_latest(os.path.join(root, "library_records.parquet"))
    rows = L.read_library_tracks(Tables(spark, root).library_records).collect()
    assert len(rows) == len(expected)
    for row in rows:
        rec = expected[(row.library_id, row.track_id)]
        for key, col, kind in LIBRARY_FIELDS:
            want = rec.get(key)
            got = row[col]
            if kind == "timestamp" and got is not None:
                got = got.replace(tzinfo=None) if got.tzinfo else got
                want = want.replace(tzinfo=None) if want is not None and want.tzinfo else want
            assert got == want, (key, got, want)


def test_fragment_details(spark):
    # Made-up fragments: repeated key (last wins), entities, booleans, a truncated record.
    good = (
        "<key>7</key>\n\t<dict>\n\t\t<key>Track ID</key><integer>7</integer>"
        "<key>Name</key><string>Ana &amp;#38; Bo &#233; &lt;x&gt;</string>"
        "<key>Play Count</key><integer>1</integer><key>Play Count</key><integer>5</integer>"
        "<key>Explicit</key><true/><key>Compilation</key><false/><key>Composer</key><string/>"
        "<key>Play Date UTC</key><date>2025-01-02T03:04:05Z</date>"
        "<key>Comments</key><string>line one\nline two</string>\n\t</dict>"
    )
    truncated = "<key>8</key><dict><key>Track ID</key><integer>8</integer><key>Name</key><str"
    df = spark.createDataFrame([(1, "7", good), (1, "8", truncated)], "library_id long, record_key string, record_xml string")
    df = df.withColumn("snapshot_at", F.current_timestamp()).withColumn("received_at", F.current_timestamp())
    tracks = L.read_library_tracks(df).collect()
    assert len(tracks) == 1
    t = tracks[0]
    assert t.name == "Ana &#38; Bo é <x>"
    assert t.play_count == 5 and t.explicit is True and t.compilation is False and t.composer == ""
    assert t.play_date_utc.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S") == "2025-01-02 03:04:05"
    rejects = L.record_rejects(df).collect()
    assert [r.record_key for r in rejects] == ["8"]
    fields = L.widen_records(df).first()["fields"]
    assert fields["Play Count"] == "5" and fields["Comments"] == "line one\nline two" and fields["Explicit"] == "true"


def test_entity_decoding_is_single_pass(spark):
    df = spark.createDataFrame([("a &amp;amp; b &#x41;&#66; &quot;q&apos;",), ("plain",), (None,)], "s string")
    got = [r[0] for r in df.select(plist.decode_entities("s")).collect()]
    assert got == ["a &amp; b AB \"q'", "plain", None]
