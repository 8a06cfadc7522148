"""Audio files: listing, tag ingest and rejects.

``audio_files`` holds one row per file under a library's media root with
its leading bytes. Candidates are ``.mp3`` / ``.m4a`` names in any case
(hidden and ``_`` names included). Their headers are decoded by an
Arrow-batched pandas UDF; only the bytes and the length cross into Python,
and every typed conversion afterwards is a native expression. Every
candidate lands in exactly one of the tag rows or the rejects.

Scale notes: this is a narrow, map-only stage (no shuffle); parallelism is
the number of input splits, and ``spark.sql.files.maxPartitionBytes`` bounds
the bytes per task. Arrow batches bound the Python worker's memory.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksmith.functions.text import base_name, extension
from tracksmith.schemas import FILE_TAG_COLUMNS
from tracksmith.sources import audio_header
from tracksmith.sources.audio_header import TAG_FIELDS, parse_header

# Ship the header reader with each task so executors need no install of this package.
cloudpickle.register_pickle_by_value(audio_header)

AUDIO_FORMATS = ("mp3", "m4a")

_PARSED = T.StructType(
    [T.StructField(f, T.StringType()) for f in TAG_FIELDS]
    + [T.StructField("duration_seconds", T.DoubleType()), T.StructField("error", T.StringType())]
)


@F.pandas_udf(_PARSED)
def _parse_headers(head: pd.Series, length: pd.Series) -> pd.DataFrame:
    records = []
    for buf, size in zip(head, length):
        tags, err = parse_header(buf, None if pd.isna(size) else int(size))
        rec = dict.fromkeys(TAG_FIELDS)
        if tags is not None:
            rec.update({k: tags.get(k) for k in TAG_FIELDS})
            rec["duration_seconds"] = tags.get("duration_seconds")
        else:
            rec["duration_seconds"] = None
        rec["error"] = err
        records.append(rec)
    return pd.DataFrame.from_records(records, columns=[f.name for f in _PARSED.fields])


def is_candidate(path: Column | str) -> Column:
    """True for a base name ending in .mp3 or .m4a, in any letter case."""
    return extension(path).isin(*AUDIO_FORMATS)


def scan_audio_files(audio_files: DataFrame) -> DataFrame:
    """Every MP3 and M4A file of every library with its format and size."""
    return audio_files.where(is_candidate("path")).select(
        "library_id",
        F.col("path").alias("file_path"),
        base_name("path").alias("file_name"),
        extension("path").alias("format"),
        "length",
    )


def parse_audio_files(audio_files: DataFrame) -> DataFrame:
    """Candidates with their decoded header: tag columns plus ``error``."""
    cands = audio_files.where(is_candidate("path")).select(
        "library_id", F.col("path").alias("file_path"), "length", "head_bytes"
    )
    parsed = cands.select(
        "library_id", "file_path", "length", _parse_headers("head_bytes", "length").alias("h")
    )
    return parsed.select(
        "library_id",
        base_name("file_path").alias("file_name"),
        "file_path",
        "length",
        *[F.col(f"h.{f}").alias(f) for f in ("title", "tag_artist", "album", "tag_album_artist", "genre", "release_date")],
        F.round(F.col("h.duration_seconds"), 2).alias("duration_seconds"),
        F.col("h.bpm").try_cast("double").alias("bpm"),
        *[F.col(f"h.{f}").alias(f) for f in ("tempo_color", "spectrum", "color", "tempo_timbre_color")],
        F.col("h.danceability").try_cast("double").alias("danceability"),
        F.col("h.tuning").try_cast("double").alias("tuning"),
        F.col("h.error").alias("error"),
    )


def file_tags_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(*FILE_TAG_COLUMNS)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select(
        "library_id", "file_path", "length", F.col("error").alias("reason")
    )


def ingest_audio_tags(audio_files: DataFrame) -> DataFrame:
    """One typed row of tags and duration per readable MP3 / M4A file."""
    return file_tags_from_parsed(parse_audio_files(audio_files))


def audio_ingest_rejects(audio_files: DataFrame) -> DataFrame:
    """Candidates whose bytes cannot be parsed, with the reason."""
    return rejects_from_parsed(parse_audio_files(audio_files))


# Ship this module's UDF with each task as well.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
