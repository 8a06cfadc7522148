"""The published jobs of a refresh, each a function of (spark, input root).

Each function returns a lazy DataFrame; callers decide whether to show,
write or count it. ``refresh_library`` in :mod:`tracksmith.plans.refresh`
runs the writing jobs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.text import file_key
from tracksmith.operators import credits as C
from tracksmith.operators import matching as M
from tracksmith.operators import playlists as P
from tracksmith.operators.ranking import number_within_groups, top_k_per_group
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.schemas import TRACK_COLUMNS
from tracksmith.session import shared_dir, stored
from tracksmith.sources.catalog import catalog_csv_round_trip
from tracksmith.sources import audio as A
from tracksmith.sources import library as L
from tracksmith.sources import playlists as PL

TOP_TRACKS = 25
TOP_RATING = 100


def play_order() -> list:
    """Order of published rows by popularity; track_id, title, album and path break ties."""
    return [
        F.col("play_count").desc_nulls_last(),
        F.col("track_id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("album").asc_nulls_last(),
        F.col("file_path").asc_nulls_last(),
    ]


# Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state,
# over the input tables registered as views under their own names.
_WS_CLASS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_BASE = r"regexp_extract(path, '[^/\\]*$')"
_EXT = rf"lower(regexp_extract({_BASE}, '\.([^.]*)$', 1))"

SCAN_AUDIO_FILES_SQL = f"""
SELECT library_id, path AS file_path, {_BASE} AS file_name, {_EXT} AS format, length
FROM audio_files
WHERE {_EXT} IN ('mp3', 'm4a')
"""

FILE_NAME_KEYS_SQL = f"""
SELECT library_id, path AS file_path,
       lower(regexp_replace({_BASE}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS file_key
FROM audio_files
WHERE {_EXT} IN ('mp3', 'm4a')
"""

IMPORT_CATALOG_CSV_SQL = "SELECT credit, artist FROM credit_catalog"


# Sources ----------------------------------------------------------------------
def scan_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Every MP3 and M4A file under each library root, with its format and size."""
    return A.scan_audio_files(LibraryPipeline(spark, root).tables.audio_files)


def ingest_audio_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags and duration of every readable MP3 and M4A file."""
    return LibraryPipeline(spark, root).file_tags


def audio_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Candidate audio files that cannot be parsed, with the reason."""
    return LibraryPipeline(spark, root).audio_rejects


def read_library_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per track record of each library's latest export."""
    return LibraryPipeline(spark, root).library_tracks


def library_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Record fragments of any export that are not well-formed entries."""
    return LibraryPipeline(spark, root).record_rejects


def widen_library_records(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed record as a map of all its fields, known or unknown."""
    return L.widen_records(LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID))


def read_playlist_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per exported track record of every playlist file."""
    return LibraryPipeline(spark, root).playlist_entries


def playlist_order(spark: SparkSession, root: str) -> DataFrame:
    """Every playlist in listening order, songs listed more than once included."""
    return PL.read_playlist_order(LibraryPipeline(spark, root).tables.read_spread("playlist_files", ["library_id", "path"]))


def playlist_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Playlist files that cannot be read, with the reason."""
    return LibraryPipeline(spark, root).playlist_rejects


# Keys and matching -----------------------------------------------------------
def file_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """File-name join key of every audio file path."""
    scanned = A.scan_audio_files(LibraryPipeline(spark, root).tables.audio_files)
    return scanned.select("library_id", "file_path", file_key("file_path").alias("file_key"))


def location_keys(spark: SparkSession, root: str) -> DataFrame:
    """The three library-side join keys of every track of the latest exports."""
    return M.location_keys(LibraryPipeline(spark, root).library_tracks)


def match_strict(spark: SparkSession, root: str) -> DataFrame:
    """First tier only: files and tracks agreeing on file name, artist and album."""
    p = LibraryPipeline(spark, root)
    return M.match_strict(p.file_tags, p.library_tracks)


def build_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Files matched to library tracks, strict then by file name, one row per pair."""
    return LibraryPipeline(spark, root).tracks


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Audio files that match no library track in either tier."""
    return LibraryPipeline(spark, root).unmatched


# Published reports -------------------------------------------------------------
def top_tracks_of(tracks: DataFrame, n: int = TOP_TRACKS, rating: int = TOP_RATING) -> DataFrame:
    """Per library, the ``n`` most-played rows rated ``rating``, numbered in ``rank``."""
    rated = tracks.where(F.col("rating") == rating)
    return top_k_per_group(rated, ["library_id"], play_order(), n, "rank").select(
        F.col("rank").cast("int"), *TRACK_COLUMNS
    )


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per library, the 25 most-played tracks rated 100."""
    return top_tracks_of(LibraryPipeline(spark, root).tracks)


def rank_tracks_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every published row of each library numbered by play count, most played first."""
    tracks = LibraryPipeline(spark, root).tracks.select(
        "library_id", "file_path", "track_id", "play_count", "title", "album"
    )
    numbered = number_within_groups(tracks, ["library_id"], play_order(), "position")
    return numbered.select("library_id", "position", "file_path", "track_id", "play_count")


# Credits and catalog -----------------------------------------------------------
def find_new_credits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw credits of published tracks that the catalog does not know."""
    p = LibraryPipeline(spark, root)
    return C.find_new_credits(p.tracks, p.catalog)


def split_artist_credits(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct credit of the published tracks split into individual artists."""
    p = LibraryPipeline(spark, root)
    return C.split_credits(C.distinct_credits(p.tracks), p.rules)


def update_artist_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The (credit, artist) pairs a catalog update appends."""
    return LibraryPipeline(spark, root).new_pairs


def expand_tracks_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """One published row per track and individual artist, from the updated catalog."""
    return LibraryPipeline(spark, root, persist=True).artist_tracks  # the match gives the rows and the credits to split


def suspicious_split_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Credit cuts made inside a word, where a separator was part of a name."""
    p = LibraryPipeline(spark, root)
    return C.suspicious_cuts(C.distinct_credits(p.tracks), p.rules)


def enrich_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries joined to published rows by title, album artist and album."""
    return LibraryPipeline(spark, root).playlist_tracks


def dropped_playlist_entries(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries that ``enrich_playlists`` loses, with the reason and what to repair."""
    p = LibraryPipeline(spark, root)
    tracks = stored(p.tracks.select("library_id", "track_id", "title", "album_artist", "album"), "matched-texts")  # read once per reason
    return P.dropped_entries(p.playlist_entries, tracks, p.library_tracks)


def import_catalog_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The catalog written as header-less CSV in several appends and read back with declared types."""
    target = path or shared_dir(spark, "catalog_csv")
    return catalog_csv_round_trip(LibraryPipeline(spark, root).tables.credit_catalog, target)
