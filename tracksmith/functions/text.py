"""Text normalisation and join keys, as native Column expressions.

All keys used to match files, library tracks and playlist entries are built
here so that every job compares text the same way: lower-cased, outer
white space removed (Unicode white space plus the information separators
U+001C..U+001F, as Python's ``str.strip`` does), inner spaces and accents
kept, and null turned into the empty string so that missing values match
each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: Unicode White_Space plus U+001C..U+001F.
_OUTER_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Everything after the last forward or backward slash.
_BASE_NAME = r"[^/\\]*\z"
# A percent sign that does not start a two-digit hex escape.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
_URL_PREFIX = "file://localhost/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def normalize_key(c: Column | str) -> Column:
    """Join key of a text value: stripped, lower-cased, null as ''."""
    return F.coalesce(F.lower(strip_outer(c)), F.lit(""))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last '/' or '\\' (both count everywhere)."""
    return F.regexp_extract(_col(c), _BASE_NAME, 0)


def file_key(path: Column | str) -> Column:
    """File-name join key of an audio path: base name, stripped, lower-cased."""
    return normalize_key(base_name(path))


def percent_decode(c: Column | str) -> Column:
    """Percent-decode as UTF-8 keeping '+' and stray '%' literal."""
    guarded = F.regexp_replace(F.replace(_col(c), F.lit("+"), F.lit("%2B")), _STRAY_PERCENT, "%25")
    return F.try_url_decode(guarded)


def location_file_key(location: Column | str) -> Column:
    """File-name join key of a library Location URL.

    A leading ``file://localhost/`` is removed, the rest is percent-decoded
    (so an encoded slash also cuts) and then treated like a file path.
    """
    loc = _col(location)
    trimmed = F.when(loc.startswith(_URL_PREFIX), F.substring(loc, len(_URL_PREFIX) + 1, 1 << 30)).otherwise(loc)
    return F.when(loc.isNull(), F.lit("")).otherwise(file_key(percent_decode(trimmed)))


def extension(path: Column | str) -> Column:
    """Lower-cased extension of a path's base name, without the dot ('' if none)."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^.]*)\z", 1))


def stem(path: Column | str) -> Column:
    """Base name of a path without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")
