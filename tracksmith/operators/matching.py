"""Two-tier matching of audio files to library tracks.

Tier 1 pairs a file with every track of its library that agrees on three
keys: file name, artist and album. A file with no tier-1 partner is
matched on the file name alone (tier 2) against every track of its
library, including tracks already used in tier 1. A file with neither
keeps one row with null track columns and a null tier.

Keys are normalised text (see :mod:`tracksmith.functions.text`); null keys
become '' and match each other, as in the original reports.

Scale notes: both tiers are equi-joins on (library_id, keys) and shuffle on
those keys, so a large library spreads over many partitions. A common file
name shared by many files and tracks (``01 Intro.m4a``) makes tier 2 grow
as the product of both sides, and that output is required. Such names are
counted first. Their files are dealt over shares of bounded size, and their
tracks are repeated for each share, so no name fills a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import file_key, location_file_key, normalize_key
from tracksmith.schemas import FILE_TAG_COLUMNS, TRACK_COLUMNS
from tracksmith.session import stored

KEYS = ["library_id", "file_key", "artist_key", "album_key"]
# Files of one name that are matched in one task, on average.
FILES_PER_SHARE = 10_000


def file_keys(file_tags: DataFrame) -> DataFrame:
    """Audio file rows with their three join keys."""
    return file_tags.withColumns(
        {
            "file_key": file_key("file_path"),
            "artist_key": normalize_key("tag_artist"),
            "album_key": normalize_key("album"),
        }
    )


def track_keys(library_tracks: DataFrame) -> DataFrame:
    """Library track rows with their three join keys (library genre as ``lib_genre``)."""
    return library_tracks.withColumnRenamed("genre", "lib_genre").withColumns(
        {
            "file_key": location_file_key("location"),
            "artist_key": normalize_key("artist"),
            "album_key": normalize_key("lib_album"),
        }
    )


def location_keys(library_tracks: DataFrame) -> DataFrame:
    """The three library-side join keys of every library track."""
    return track_keys(library_tracks).select("library_id", "track_id", "file_key", "artist_key", "album_key")


def match_strict(file_tags: DataFrame, library_tracks: DataFrame) -> DataFrame:
    """Tier 1 alone: (file, track) pairs agreeing on all keys, or a file with a null track."""
    files = file_keys(file_tags).select("library_id", "file_path", "file_key", "artist_key", "album_key")
    tracks = track_keys(library_tracks).select(*KEYS, "track_id")
    return files.join(tracks, KEYS, "left").select(
        "library_id", "file_path", "track_id", "file_key", "artist_key", "album_key"
    )


def deal_common_names(files: DataFrame, tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``share``: each file in one share of its name, each track in all of them.

    The names are counted at once; usually none is common, and then everything is in share 0.
    """
    name = ["library_id", "file_key"]
    counts = files.groupBy(*name).agg(F.ceil(F.count(F.lit(1)) / FILES_PER_SHARE).alias("_shares"))
    common = counts.where("_shares > 1")
    if common.isEmpty():
        return files.withColumn("share", F.lit(0)), tracks.withColumn("share", F.lit(0))
    common, shares = stored(common, "common-names"), F.coalesce("_shares", F.lit(1))
    dealt = files.join(common, name, "left").withColumn("share", F.pmod(F.xxhash64("file_path"), shares))
    repeated = tracks.join(common, name, "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    return dealt.drop("_shares"), repeated.drop("_shares")


def match_files(file_tags: DataFrame, library_tracks: DataFrame) -> DataFrame:
    """Both tiers, keeping every file and track column plus the keys and ``match_tier``.

    File-side keys are kept as ``file_key``, ``artist_key``, ``album_key``.
    """
    files, tracks = deal_common_names(file_keys(file_tags), track_keys(library_tracks).drop("snapshot_at"))
    keys = [*KEYS, "share"]
    strict = files.join(tracks, keys, "inner").withColumn("match_tier", F.lit(1))
    rest = files.join(tracks.select(*keys), keys, "left_anti")
    # Remote tracks have no file; every file has a name, so they match nothing and would only crowd one key.
    by_name = tracks.where("file_key != ''").drop("artist_key", "album_key").withColumn("_hit", F.lit(True))
    fallback = (
        rest.join(by_name, ["library_id", "file_key", "share"], "left")
        .withColumn("match_tier", F.when(F.col("_hit"), F.lit(2)))
        .drop("_hit")
    )
    return strict.unionByName(fallback).drop("share")


def publish_tracks(matched: DataFrame) -> DataFrame:
    """The published track table from :func:`match_files` output."""
    return matched.select(*[F.col(c).cast("int") if c == "match_tier" else F.col(c) for c in TRACK_COLUMNS])


def build_tracks(file_tags: DataFrame, library_tracks: DataFrame) -> DataFrame:
    """One row per (file, matched track), strict then by file name alone."""
    return publish_tracks(match_files(file_tags, library_tracks))


def unmatched_files(matched: DataFrame) -> DataFrame:
    """Files that match no track in either tier, with their tags and keys."""
    return matched.where(F.col("match_tier").isNull()).select(
        *FILE_TAG_COLUMNS, "file_key", "artist_key", "album_key"
    )


def published_credits(file_tags: DataFrame, exported_tracks: DataFrame) -> DataFrame:
    """The distinct credits that matching all files with each export alone would publish.

    ``exported_tracks`` holds the tracks of any number of exports per library; the result has
    (library_id, snapshot_at, credit). Files aren't paired with tracks for this. A track is
    matched if a file has its keys, or if its file name has a file whose keys no track of that
    export has, as such a file falls back to the name. Counting distinct keys tells both.
    """
    name, export = ["library_id", "file_key"], ["library_id", "snapshot_at", "file_key"]
    files = file_keys(file_tags).select(*KEYS).distinct()
    files_of_name = files.groupBy(*name).agg(F.count(F.lit(1)).alias("_files"))
    tracks = track_keys(exported_tracks).where("file_key != ''").select(*KEYS, "snapshot_at", F.col("artist").alias("credit")).distinct()
    exported = tracks.select(*KEYS, "snapshot_at").distinct().join(files.withColumn("_strict", F.lit(True)), KEYS, "left")
    taken = exported.groupBy(*export).agg(F.count("_strict").alias("_taken"))
    return (
        tracks.join(files_of_name, name)
        .join(taken, export)
        .join(files.withColumn("_strict", F.lit(True)), KEYS, "left")
        .where("_strict OR _files > _taken")
        .select("library_id", "snapshot_at", "credit").distinct()
    )
