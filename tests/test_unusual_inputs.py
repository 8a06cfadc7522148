"""Inputs that are rare but valid: very long or nested record values, late ties, many genres, odd audio text."""

from __future__ import annotations

import plistlib
import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tracksmith.functions import plist
from tracksmith.plans import learning
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.sources import audio_header, record_xml
from tracksmith.sources import library as L


def test_long_and_nested_record_values(spark):
    nested = "<key>Art</key><array><dict><key>Name</key><string>inner</string></dict></array>"
    fields = f"{nested}<key>Comments</key><string>{'x &amp; ' * 20_000}</string><key>Name</key><string>outer</string>"
    df = spark.createDataFrame([(f"<key>1</key><dict>{fields}</dict>", fields)], "record string, fields string")
    row = df.select(
        F.col("record").rlike(plist.FRAGMENT_PATTERN).alias("valid"),
        F.regexp_extract_all("fields", F.lit(plist.FIELD_PATTERN), F.lit(1)).alias("keys"),
    ).first()
    assert row.valid
    assert row["keys"] == ["Art", "Comments", "Name"]


def _records(spark, fragments: list[str]):
    rows = [(1, datetime(2024, 1, 1), str(i), xml) for i, xml in enumerate(fragments)]
    return spark.createDataFrame(rows, "library_id long, snapshot_at timestamp, record_key string, record_xml string")


def _nested(levels: int) -> str:
    return "<array><dict><key>In &amp; out</key>" * levels + "<true/>" + "</dict></array>" * levels


def test_records_nested_to_any_depth(spark):
    fields = "<key>Track ID</key><integer>7</integer><key>Art</key>{}<key>Name</key><string>A &amp; B</string>"
    deep = f"<key>7</key><dict>{fields.format(_nested(10))}</dict>"
    broken = f"<key>8</key><dict>{fields.format(_nested(10)[:-8])}</dict>"
    records = _records(spark, [deep, broken, f"<key>9</key><dict>{fields.format('<true/>')}</dict>"])
    tracks = L.read_library_tracks(records).orderBy("name").collect()
    assert [(t.track_id, t.name) for t in tracks] == [(7, "A & B")] * 2
    assert [r.record_key for r in L.record_rejects(records).collect()] == ["1"]
    widened = {r.record_key: r.fields for r in L.widen_records(records).collect()}
    assert widened["0"]["Art"] == _nested(10)[len("<array>") : -len("</array>")].replace("&amp;", "&")
    assert widened["2"] == {"Track ID": "7", "Art": "true", "Name": "A & B"}


@pytest.mark.parametrize("body,valid", [
    ("<key>a</key><dict/>", True), ("<key>a</key><dict><!-- note --><key>b</key><string><![CDATA[<x>]]></string></dict>", True),
    ("<key>a</key><dict><key>b</key></dict>", False), ("<key>a</key><dict><key>b</key><integer>x</integer></dict>", False),
    ("<key>a</key><dict><key>b</key><string><true/></string></dict>", False), ("<key>a</key><array/>", False), ("<key>a</key>", False),
    ("<key>a</key><dict/><key>b</key><dict/>", False), ("<key>a</key><dict>text</dict>", False), ("<key>a</key><dict><string/></dict>", False),
    ("<key>a</key><dict/></dict><dict>", False), ("", False),
])
def test_xml_route_accepts_what_the_standard_reader_accepts(body, valid):
    assert (record_xml.read_fields(body) is not None) == valid
    if valid:
        assert len(plistlib.loads(f"<plist><dict>{body}</dict></plist>".encode())) == 1


def test_one_key_written_in_two_ways(spark):
    record = "<key>1</key><dict><key>R&amp;B</key><integer>1</integer><key>R&#38;B</key><integer>2</integer></dict>"
    assert L.widen_records(_records(spark, [record])).first().fields == {"R&B": "2"}


@pytest.mark.parametrize("version", [3, 4])
def test_unsynchronised_tag(version):
    """A zero byte follows every FF of the tag, so that players don't take it for sound."""
    text = b"\x01" + "Ana ÿ".encode("utf-16")
    stuffed = text.replace(b"\xff", b"\xff\x00")
    # Version 2.3 counts a frame's bytes before they are stuffed, version 2.4 after.
    size = struct.pack(">I", len(text)) if version == 3 else bytes([0, 0, 0, len(stuffed)])
    body = b"TIT2" + size + b"\x00\x00" + stuffed
    tag = b"ID3" + bytes([version, 0, 0x80]) + bytes([0, 0, 0, len(body)]) + body
    tags, error = audio_header.parse_header(tag + b"\xff\xfb\x90\x64" + b"\x00" * 40, 5_000)
    assert error is None and tags["title"] == "Ana ÿ"


def test_every_id3_value_may_have_a_byte_order_mark():
    values = "MOOD_DANCEABILITY\x00".encode("utf-16") + "0.5".encode("utf-16")
    assert audio_header._id3_text(b"\x01" + values) == ["MOOD_DANCEABILITY", "0.5"]


def test_new_files_of_an_input_are_seen_in_the_same_session(spark, tiny, tmp_path):
    folder = tmp_path / "music" / "library_records.parquet"
    folder.mkdir(parents=True)
    rows = spark.read.parquet(f"{tiny}/library_records.parquet").toPandas()
    rows.iloc[: len(rows) // 2].to_parquet(folder / "a.parquet", coerce_timestamps="us")
    before = LibraryPipeline(spark, str(tmp_path / "music")).library_tracks.count()
    rows.iloc[len(rows) // 2 :].to_parquet(folder / "b.parquet", coerce_timestamps="us")
    after = LibraryPipeline(spark, str(tmp_path / "music")).library_tracks.count()
    assert 0 < before < after


def test_genres_become_mean_ratings(spark):
    rated = spark.createDataFrame([(f"g{i % 500}", float(i % 500)) for i in range(1000)], "genre_key string, label double")
    rows = spark.createDataFrame([("g7",), ("new",)], "genre_key string")
    found = {r.genre_key: r.f_genre for r in learning._with_genre(rows, rated).collect()}
    assert found == {"g7": 7.0, "new": learning.MISSING}
