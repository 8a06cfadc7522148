"""Reports checked against the tables they summarise."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tracksmith.plans import reports as R
from tracksmith.plans.pipeline import LibraryPipeline


def test_match_audit_agrees_with_tracks(spark, small):
    p = LibraryPipeline(spark, small)
    rows = p.tracks.select("library_id", "file_path", "match_tier").collect()
    for a in R.match_audit(spark, small).collect():
        mine = [r for r in rows if r.library_id == a.library_id]
        per_file = Counter(r.file_path for r in mine)
        assert a.output_rows == len(mine)
        assert a.files == len(per_file)
        assert a.strict_rows == sum(r.match_tier == 1 for r in mine)
        assert a.fallback_rows == sum(r.match_tier == 2 for r in mine)
        assert a.unmatched_files == sum(r.match_tier is None for r in mine)
        assert a.max_rows_per_file == max(per_file.values())
        assert a.multi_match_files == sum(v > 1 for v in per_file.values())


def test_playlist_match_audit_agrees_with_enrichment(spark, small):
    p = LibraryPipeline(spark, small)
    audit = R.playlist_match_audit(spark, small)
    total = audit.agg(F.sum("entries"), F.sum("output_rows"), F.sum("dropped_entries")).first()
    assert total[0] == p.playlist_entries.count()
    assert total[1] == p.playlist_tracks.count()
    assert total[2] >= 0


def test_expansion_audit_and_reach(spark, small):
    p = LibraryPipeline(spark, small)
    audit = R.artist_expansion_audit(spark, small).agg(F.sum("rows"), F.sum("output_rows")).first()
    assert audit[0] == p.tracks.count()
    assert audit[1] == p.artist_tracks.count()
    exact = {r.library_id: r.n for r in p.artist_tracks.groupBy("library_id").agg(F.countDistinct("artist").alias("n")).collect()}
    for r in R.approx_distinct_artists(spark, small).collect():
        assert abs(r.approx_artists - exact[r.library_id]) <= 0.05 * exact[r.library_id]


def test_missing_tags_and_spectrum(spark, small):
    p = LibraryPipeline(spark, small)
    files = p.file_tags.count()
    missing = R.missing_tag_report(spark, small)
    assert missing.count() == 13 * p.file_tags.select("library_id").distinct().count()
    genre_missing = missing.where("field = 'genre'").agg(F.sum("missing")).first()[0]
    assert genre_missing == p.file_tags.where("genre is null").count()
    assert missing.agg(F.max("files")).first()[0] <= files
    spectra = R.parse_spectrum(spark, small)
    assert spectra.where("valid").where(F.size("bands") != 24).count() == 0
