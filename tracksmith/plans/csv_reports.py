"""The published tables as CSV reports with their original headers, for readers outside Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.plans.jobs import top_tracks_of
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.schemas import TRACK_COLUMNS
from tracksmith.session import shared_dir
from tracksmith.sources.csv_tables import export_csv, read_csv_table


def publish_reports(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each table to ``out`` under its name and return the reports as read back, with the tables' types.

    A report has the published columns that its table has, its own ones first.
    """
    reports = {}
    for name, table in tables.items():
        own = [column for column in table.columns if column not in TRACK_COLUMNS]
        export_csv(table, f"{out}/{name}", [*own, *TRACK_COLUMNS])
        schema = table.select(*own, *[column for column in TRACK_COLUMNS if column in table.columns]).schema
        reports[name] = read_csv_table(table.sparkSession, f"{out}/{name}", schema)
    return reports


def publish_csv_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the top tracks, the tracks by artist and the playlists as CSV reports; return the rows of all three as read back.

    Reports go to ``out``, by default a fresh folder below the shared checkpoint folder. ``report``
    names the report of a row; columns that it lacks are null.
    """
    p = LibraryPipeline(spark, root, persist=True)
    tables = {"top_tracks": top_tracks_of(p.tracks), "artist_tracks": p.artist_tracks, "playlist_tracks": p.playlist_tracks}
    reports = publish_reports(tables, out or shared_dir(spark, "csv_reports"))
    named = [report.select(F.lit(name).alias("report"), "*") for name, report in reports.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
