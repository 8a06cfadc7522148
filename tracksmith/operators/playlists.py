"""Playlist enrichment: playlist entries joined to published track rows.

An entry matches a published row of its library when title, album artist
and album agree after normalisation (lower-cased, outer white space
removed, null as ''). Title and album of a published row come from the
file's tags and album artist from the library, so an entry whose export
differs from the file's tags drops out; a song held in two files gives two
rows. Unmatched entries are dropped (their count is in the audit).

Scale notes: an equi-join on (library_id, three keys). The audit joins
entries to a per-key row count of the tracks instead of the tracks
themselves, so a hot key (all three keys empty) cannot fan out there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import normalize_key
from tracksmith.schemas import TRACK_COLUMNS
from tracksmith.sources.playlists import ENTRY_COLUMNS

ENRICH_KEYS = ["library_id", "_k_title", "_k_album_artist", "_k_album"]


def _entry_keys(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "_k_title": normalize_key("name"),
            "_k_album_artist": normalize_key("album_artist"),
            "_k_album": normalize_key("album"),
        }
    )


def _track_keys(tracks: DataFrame) -> DataFrame:
    return tracks.withColumns(
        {
            "_k_title": normalize_key("title"),
            "_k_album_artist": normalize_key("album_artist"),
            "_k_album": normalize_key("album"),
        }
    )


def enrich_playlists(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per (entry, matching published row): the playlist name, then the track columns."""
    e = _entry_keys(entries).select(*ENRICH_KEYS, "playlist")
    t = _track_keys(tracks.select(*TRACK_COLUMNS))
    return e.join(t, ENRICH_KEYS, "inner").select("playlist", *TRACK_COLUMNS)


def entry_match_counts(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Entries with ``matches``: how many published rows each one joins (0 if none)."""
    per_key = _track_keys(tracks).groupBy(*ENRICH_KEYS).agg(F.count(F.lit(1)).alias("matches"))
    return (
        _entry_keys(entries)
        .join(per_key, ENRICH_KEYS, "left")
        .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)))
        .drop(*ENRICH_KEYS[1:])
    )


def dropped_entries(entries: DataFrame, tracks: DataFrame, library_tracks: DataFrame) -> DataFrame:
    """Entries that join no published row, each with the first reason that applies.

    ``unknown_track``: the library's latest export has no such track. ``no_file``: it has,
    but no audio file was matched to it. ``text_differs``: files were matched, but none
    agrees on title, album artist and album together. Then three flags tell on which of
    them at least one matched file agrees.
    """
    track = ["library_id", "track_id"]
    published = _track_keys(tracks).where("track_id IS NOT NULL")

    def marked(rows: DataFrame, found: DataFrame, keys: list[str], mark: str) -> DataFrame:
        """``rows`` with ``mark`` telling if ``found`` has their keys; one row per key is joined, so none fans out."""
        return rows.join(found.select(*keys).distinct().withColumn(mark, F.lit(True)), keys, "left")

    rows = _entry_keys(entry_match_counts(entries, tracks).where("matches = 0"))
    rows = marked(rows, library_tracks.where("track_id IS NOT NULL"), track, "_known")
    rows = marked(rows, published, track, "_has_file")
    for key in ENRICH_KEYS[1:]:
        rows = marked(rows, published, [*track, key], f"_same{key}")
    reason = F.when(F.col("_known").isNull(), "unknown_track").when(F.col("_has_file").isNull(), "no_file").otherwise("text_differs")
    flags = {"title_agrees": "_same_k_title", "album_artist_agrees": "_same_k_album_artist", "album_agrees": "_same_k_album"}
    return rows.withColumn("reason", reason).select(
        *ENTRY_COLUMNS, "reason",
        *[F.when(F.col("reason") == "text_differs", F.col(same).isNotNull()).alias(name) for name, same in flags.items()],
    )
