"""The shared dataflow of a library refresh, built lazily.

``LibraryPipeline`` names every intermediate table of a refresh once, so
that each job composes the same definitions:

    audio_files ──parse──> file_tags ────────┐            ┌─> unmatched
                                             ├─ match ────┤
    library_records ──latest, parse──> tracks┘            └─> tracks ─┬─> top tracks
                                                                       ├─> new pairs ─> catalog
    playlist_files ──parse──> entries ─────────── enrich ──────────────┴─> artist / playlist rows

Nothing is computed until an action runs. The parsed inputs (audio
headers, export records, playlist files) are persisted with
``MEMORY_AND_DISK``: the match reads them in several branches (strict
join, anti join, fallback join), and persisting makes every file decode
once instead of once per branch. Identical plans share one cache entry, so
jobs run one after another in a session reuse the parsed inputs. With
``persist=True`` the match itself is persisted as well, for jobs that
write several tables from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tracksmith.operators import credits as C
from tracksmith.operators import matching as M
from tracksmith.operators import playlists as P
from tracksmith.sources import audio as A
from tracksmith.sources import library as L
from tracksmith.sources import playlists as PL
from tracksmith.sources.tables import Tables


class LibraryPipeline:
    """Lazy intermediate tables of a refresh over the inputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, persist: bool = False, catalog: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        spark.catalog.refreshByPath(root)  # a pipeline reads its inputs as they are now, whatever the session has kept
        self.persist = persist
        self._catalog = catalog

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @staticmethod
    def _parsed(df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    # Inputs ---------------------------------------------------------------
    @cached_property
    def rules(self) -> C.CreditRules:
        return C.CreditRules.from_table(self.tables.credit_rules)

    @cached_property
    def catalog(self) -> DataFrame:
        """The artist catalog before this run: (credit, artist, ...)."""
        return self._catalog if self._catalog is not None else self.tables.credit_catalog

    # Audio ----------------------------------------------------------------
    @cached_property
    def parsed_audio(self) -> DataFrame:
        return self._parsed(A.parse_audio_files(self.tables.read_spread("audio_files", ["library_id", "path"])))

    @cached_property
    def file_tags(self) -> DataFrame:
        return A.file_tags_from_parsed(self.parsed_audio)

    @cached_property
    def audio_rejects(self) -> DataFrame:
        return A.rejects_from_parsed(self.parsed_audio)

    # Library exports ------------------------------------------------------
    @cached_property
    def library_tracks(self) -> DataFrame:
        return self._parsed(L.read_library_tracks(self.tables.library_records, self.tables.spread_partitions("library_records")))

    @cached_property
    def record_rejects(self) -> DataFrame:
        return L.record_rejects(self.tables.read_spread("library_records", L.RECORD_ID))

    # Matching -------------------------------------------------------------
    @cached_property
    def matched(self) -> DataFrame:
        return self._keep(M.match_files(self.file_tags, self.library_tracks))

    @cached_property
    def tracks(self) -> DataFrame:
        return M.publish_tracks(self.matched)

    @cached_property
    def unmatched(self) -> DataFrame:
        return M.unmatched_files(self.matched)

    # Credits --------------------------------------------------------------
    @cached_property
    def new_pairs(self) -> DataFrame:
        return C.new_catalog_pairs(self.tracks, self.catalog, self.rules)

    @cached_property
    def catalog_after(self) -> DataFrame:
        return C.updated_catalog(self.catalog, self.new_pairs)

    @cached_property
    def artist_tracks(self) -> DataFrame:
        return C.expand_by_artist(self.tracks, self.catalog_after)

    # Playlists ------------------------------------------------------------
    @cached_property
    def parsed_playlists(self) -> DataFrame:
        return self._parsed(PL.parse_playlist_files(self.tables.read_spread("playlist_files", ["library_id", "path"])))

    @cached_property
    def playlist_entries(self) -> DataFrame:
        return PL.entries_from_parsed(self.parsed_playlists)

    @cached_property
    def playlist_rejects(self) -> DataFrame:
        return PL.rejects_from_parsed(self.parsed_playlists)

    @cached_property
    def playlist_tracks(self) -> DataFrame:
        return P.enrich_playlists(self.playlist_entries, self.tracks)
