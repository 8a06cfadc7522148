"""Published CSV reports: headers, exact text and declared types on the way back."""

from __future__ import annotations

from collections import Counter

from tracksmith.plans.csv_reports import publish_csv_reports
from tracksmith.plans.jobs import top_tracks
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.schemas import TRACK_COLUMNS
from tracksmith.sources.csv_tables import export_csv, read_csv_table, rename_published, select_existing


def test_select_and_rename(spark):
    df = spark.createDataFrame([(1, "a", "x")], "track_id long, title string, extra string")
    picked = select_existing(df, ["title", "missing", "track_id"])
    assert picked.columns == ["title", "track_id"]
    assert rename_published(picked).columns == ["Canción", "Id Pista"]


def test_report_round_trip(spark, small, tmp_path):
    top = top_tracks(spark, small)
    path = str(tmp_path / "top_tracks_csv")
    export_csv(top, path, ["rank", *TRACK_COLUMNS])
    header = spark.read.text(path).first()[0]
    assert header.startswith("rank,library_id,file_path,match_tier,Canción,Artista,Álbum")
    back = read_csv_table(spark, path, top.schema)
    assert back.dtypes == top.dtypes
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, top.collect()))


def test_one_task_never_has_to_read_a_large_report(spark, tmp_path):
    """A report written by one task has several files, each with a header."""
    table = spark.range(0, 250_000, 1, 1).withColumnRenamed("id", "track_id")
    export_csv(table, str(tmp_path / "report"))
    sizes = [len(file.read_text(encoding="utf-8").splitlines()) - 1 for file in (tmp_path / "report").glob("*.csv")]
    assert sum(sizes) == 250_000 and max(sizes) <= 100_000
    back = read_csv_table(spark, str(tmp_path / "report"), table.schema)
    assert back.count() == back.distinct().count() == 250_000


def test_integer_text_forms(spark, tmp_path):
    # Made-up report cells: an integer written with a trailing '.0' and a colour that looks numeric.
    path = tmp_path / "cells.csv"
    path.write_text("Id Pista,Color de beaTunes\n7.0,010303\n,8e7266\n", encoding="utf-8")
    schema = spark.createDataFrame([], "track_id long, color string").schema
    rows = read_csv_table(spark, str(path), schema).collect()
    assert [tuple(r) for r in rows] == [(7, "010303"), (None, "8e7266")]


def test_all_reports_are_read_back_equal(spark, tiny, tmp_path):
    rows = publish_csv_reports(spark, tiny, str(tmp_path)).persist()
    p = LibraryPipeline(spark, tiny)
    expected = {"top_tracks": top_tracks(spark, tiny), "artist_tracks": p.artist_tracks, "playlist_tracks": p.playlist_tracks}
    for name, table in expected.items():
        report = rows.where(rows.report == name).select(*table.columns)
        assert report.dtypes == table.dtypes
        assert Counter(map(tuple, report.collect())) == Counter(map(tuple, table.collect())), name
    assert spark.read.text(f"{tmp_path}/playlist_tracks").first()[0].startswith("playlist,library_id,file_path,match_tier,Canción")
