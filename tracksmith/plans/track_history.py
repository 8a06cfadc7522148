"""The past of every library track, as periods in which its metadata stayed the same.

A library's exports are numbered in time. A period is a longest run of consecutive
exports that hold the track with equal values; a change of a value, or an export without
the track, ends it. Play counts change all the time and are not compared.

Scale notes: the exports are one small table; tracks are joined to it and then ordered per
track, which has as many rows as its library has exports. The order and number of deliveries
don't matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.sources import library as L

TRACK = ["library_id", "persistent_id"]
COMPARED = ["track_id", "name", "artist", "album_artist", "lib_album", "genre", "year", "rating", "location"]


def track_periods(records: DataFrame) -> DataFrame:
    """One row per period of a track: its values, ``valid_from`` and ``valid_to`` (null while it lasts).

    A period begins with its first export and ends with the next export that it isn't part of.
    If an export holds a track twice, the record with the smallest key counts.
    """
    exports = Window.partitionBy("library_id").orderBy("snapshot_at")
    numbered = records.select("library_id", "snapshot_at").distinct().select(
        "*", F.row_number().over(exports).alias("number"), F.lead("snapshot_at").over(exports).alias("next_at"))
    tracks = L.parsed_tracks(records).where("persistent_id IS NOT NULL").groupBy(*TRACK, "snapshot_at").agg(
        F.min_by(F.struct(*COMPARED), "record_key").alias("values"))
    track = Window.partitionBy(*TRACK).orderBy("number")
    goes_on = (F.lag("number").over(track) == F.col("number") - 1) & F.lag("values").over(track).eqNullSafe(F.col("values"))
    marked = tracks.join(numbered, ["library_id", "snapshot_at"]).withColumn("begins", F.when(goes_on, 0).otherwise(1))
    return (
        marked.withColumn("period", F.sum("begins").over(track))
        .groupBy(*TRACK, "period")
        .agg(F.min("snapshot_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"), F.max_by("values", "number").alias("values"))
        .select(*TRACK, "valid_from", "valid_to", "values.*")
    )


def tracks_at(periods: DataFrame, time: datetime) -> DataFrame:
    """The libraries as their exports showed them at a time."""
    return periods.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def library_track_history(spark: SparkSession, root: str) -> DataFrame:
    """Every track of every library with all its periods."""
    return track_periods(LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID))
