"""Incremental audio ingest: re-scan folders and parse only what changed.

Each run compares the current listing of candidate files with the
(library_id, file_path, modification_time) triples processed by the last
committed run. This comparison reads no file contents. Only new or changed
files are fetched, from the part of the table that holds their times, and
parsed; rows of changed or vanished files are dropped; everything else is
carried over. The tags,
the rejects and the processed listing are committed together as one
version (see :class:`tracksmith.sources.versioned.VersionedTable`), so a run
stopped half way is simply run again and the result equals a full ingest
of the latest listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.schemas import FILE_TAG_COLUMNS
from tracksmith.sources import audio as A
from tracksmith.sources.tables import as_instants, instant_literal
from tracksmith.sources.versioned import VersionedTable

FILE_ID = ["library_id", "file_path"]
REJECT_COLUMNS = ["library_id", "file_path", "length", "reason"]


def fetch_changed(audio_files: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``audio_files``, contents included, whose (library_id, file_path) is in ``changed``.

    Parts of the table without a time between the first and last change are not read.
    """
    bounds = changed.agg(*[f(F.unix_micros("modification_time")) for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return audio_files.limit(0)
    first, last = (instant_literal(audio_files, "modification_time", micros) for micros in bounds)
    wanted = changed.select("library_id", F.col("file_path").alias("path"))
    return audio_files.where(F.col("modification_time").between(first, last)).join(wanted, ["library_id", "path"], "left_semi")


def ingest_audio_run(spark: SparkSession, audio_files: DataFrame, state_dir: str) -> int:
    """One incremental run over the current ``audio_files`` listing; returns the committed version."""
    table = VersionedTable(spark, state_dir)
    version, _ = table.latest()
    seen = as_instants(audio_files.where(A.is_candidate("path")).select("library_id", F.col("path").alias("file_path"), "modification_time"))
    if version is None:
        todo = audio_files
        kept_tags = kept_rejects = None
    else:
        processed = table.read("processed", version)
        todo = fetch_changed(audio_files, seen.join(processed, [*FILE_ID, "modification_time"], "left_anti").persist())
        still_valid = seen.join(processed, [*FILE_ID, "modification_time"], "left_semi").select(*FILE_ID)
        kept_tags = table.read("tags", version).join(still_valid, FILE_ID, "left_semi")
        kept_rejects = table.read("rejects", version).join(still_valid, FILE_ID, "left_semi")
    parsed = A.parse_audio_files(todo).persist()
    tags = A.file_tags_from_parsed(parsed)
    rejects = A.rejects_from_parsed(parsed)
    if kept_tags is not None:
        tags = kept_tags.unionByName(tags)
        rejects = kept_rejects.unionByName(rejects)
    tags = tags.select(*FILE_TAG_COLUMNS)
    rejects = rejects.select(*REJECT_COLUMNS)
    committed = table.commit({"tags": tags, "rejects": rejects, "processed": seen})
    parsed.unpersist()
    return committed


def read_ingested(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(tags, rejects) of the newest committed run."""
    table = VersionedTable(spark, state_dir)
    return table.read("tags"), table.read("rejects")
