"""Playlist exports: one property-list file per playlist.

Each ``.xml`` file (any case) is decoded on the executors inside
``mapInArrow`` with the standard library's C XML parser (binary property
lists with its property-list reader); a file that is not a
well-formed property list, or whose ``Playlists`` is an empty array, is
rejected with a reason instead of failing the job. The playlist is named
after the first element of ``Playlists``, or the file's stem when that or
its ``Name`` is absent. One row is produced per value of the ``Tracks``
dictionary (:func:`read_playlist_entries`), or per element of the first
playlist's ``Playlist Items`` in listening order, repeats included
(:func:`read_playlist_order`).

Scale notes: a map-only stage; each file is parsed once in one task. Contents
are taken out of their batch one by one, rows leave in batches of bounded size,
and only the fields asked for leave Python. Files are never shuffled as bytes.
"""

from __future__ import annotations

import plistlib
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import extension, stem

PARSED_SCHEMA = (
    "library_id bigint, path string, row_kind string, playlist_name string, error string, "
    "track_id bigint, name string, artist string, album_artist string, album string"
)
ENTRY_COLUMNS = ["library_id", "path", "playlist", "track_id", "name", "artist", "album_artist", "album"]
ORDER_SCHEMA = (
    "library_id bigint, path string, playlist_name string, position bigint, "
    "track_id bigint, name string, artist string, album_artist string, album string"
)
ORDER_COLUMNS = ["library_id", "path", "playlist", "position", "track_id", "name", "artist", "album_artist", "album"]
# Rows of a batch that leaves Python.
BATCH_ROWS = 10_000

_ENTRY_FIELDS = [("Name", "name"), ("Artist", "artist"), ("Album Artist", "album_artist"), ("Album", "album")]
_VALUE_TAGS = {"string", "integer", "real", "true", "false", "date", "data", "array", "dict"}


def _text(v) -> str | None:
    return None if v is None else str(v)


def _as_int(v) -> int | None:
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


class _Malformed(Exception):
    """The document is XML but not a property list of the expected shape."""


class Playlist(NamedTuple):
    """What one file holds: its records in file order, and the Track ID of each list element in listening order."""

    name: str | None
    error: str | None
    entries: list[dict]
    items: list[int | None]


def _rejected(reason: str) -> Playlist:
    return Playlist(None, reason, [], [])


def _pairs(d: ET.Element):
    """(key text, value element) pairs of a plist <dict> element."""
    children = list(d)
    if len(children) % 2:
        raise _Malformed("dict with a key and no value")
    for key, value in zip(children[::2], children[1::2]):
        if key.tag != "key" or value.tag not in _VALUE_TAGS:
            raise _Malformed(f"unexpected <{key.tag}> / <{value.tag}> in a dict")
        yield key.text or "", value


def _scalar(el: ET.Element):
    """Python value of a scalar plist element (containers are not converted here)."""
    tag = el.tag
    if tag == "string":
        return el.text or ""
    if tag == "integer":
        return int((el.text or "").strip())
    if tag in ("true", "false"):
        return tag == "true"
    if tag == "real":
        return float((el.text or "").strip())
    if tag in ("date", "data"):
        return (el.text or "").strip()
    return None


def _check_tree(el: ET.Element) -> None:
    """Raise if a container holds anything but plist elements (keys only in dicts)."""
    for child in el:
        if child.tag not in _VALUE_TAGS and not (el.tag == "dict" and child.tag == "key"):
            raise _Malformed(f"unexpected <{child.tag}>")


def _items(playlist: ET.Element) -> list[int | None]:
    """The Track ID of each element of a playlist's items, null for an element without one."""
    listed = dict(_pairs(playlist)).get("Playlist Items")
    if listed is None or listed.tag != "array":
        return []
    _check_tree(listed)
    found = (dict(_pairs(item)).get("Track ID") if item.tag == "dict" else None for item in listed)
    return [None if track_id is None else _as_int(_scalar(track_id)) for track_id in found]


def read_playlist(content: bytes | None) -> Playlist:
    """The records and the listening order of one file's bytes, or why it can't be read.

    The XML is parsed by the C parser of ``xml.etree``; only the values the
    jobs need are converted to Python objects. Entities are decoded by the
    XML parser, so text is exactly as exported.
    """
    if content is None or len(content) == 0:
        return _rejected("empty file")
    raw = bytes(content)
    try:
        if raw.startswith(b"bplist"):
            return _from_document(plistlib.loads(raw))
        root = ET.fromstring(raw)
        if root.tag != "plist" or len(root) != 1 or root[0].tag != "dict":
            raise _Malformed("top level is not a dictionary")
        top = dict(_pairs(root[0]))
        name, items = None, []
        lists = top.get("Playlists")
        if lists is not None and lists.tag == "array":
            # An empty array is rejected; a value that is not an array counts as absent.
            if len(lists) == 0:
                return _rejected("Playlists is an empty array")
            _check_tree(lists)
            first = lists[0]
            if first.tag == "dict":
                found = dict(_pairs(first)).get("Name")
                name = None if found is None else str(_scalar(found))
                items = _items(first)
        entries = []
        tracks = top.get("Tracks")
        if tracks is not None and tracks.tag == "dict":
            for _, rec in _pairs(tracks):
                if rec.tag != "dict":
                    continue
                fields = dict(_pairs(rec))
                e = {col: _text(_scalar(fields[key])) if key in fields else None for key, col in _ENTRY_FIELDS}
                tid = fields.get("Track ID")
                e["track_id"] = _as_int(_scalar(tid)) if tid is not None else None
                entries.append(e)
        return Playlist(name, None, entries, items)
    except (ET.ParseError, _Malformed, ValueError) as e:
        return _rejected(f"not a well-formed property list: {type(e).__name__}: {e}"[:300])
    except Exception as e:  # any other decoder failure means the file is unreadable
        return _rejected(f"not a well-formed property list: {type(e).__name__}")


def parse_playlist(content: bytes | None) -> tuple[str | None, str | None, list[dict]]:
    """(playlist name or None, error or None, entries) for one file's bytes."""
    playlist = read_playlist(content)
    return playlist.name, playlist.error, playlist.entries


def _from_document(doc) -> Playlist:
    """The same fields from an already decoded (binary) property list."""
    if not isinstance(doc, dict):
        return _rejected("top level is not a dictionary")
    name, items = None, []
    lists = doc.get("Playlists")
    if isinstance(lists, list):
        if not lists:
            return _rejected("Playlists is an empty array")
        if isinstance(lists[0], dict):
            name = _text(lists[0].get("Name"))
            listed = lists[0].get("Playlist Items")
            listed = listed if isinstance(listed, list) else []
            items = [_as_int(item.get("Track ID")) if isinstance(item, dict) else None for item in listed]
    entries = []
    tracks = doc.get("Tracks") or {}
    if isinstance(tracks, dict):
        for rec in tracks.values():
            if isinstance(rec, dict):
                e = {col: _text(rec.get(key)) for key, col in _ENTRY_FIELDS}
                e["track_id"] = _as_int(rec.get("Track ID"))
                entries.append(e)
    return Playlist(name, None, entries, items)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, bytes | None]]:
    """(library_id, path, content) of one file after another, so that only one file's content is copied at a time."""
    for batch in batches:
        for row in zip(*(batch[name] for name in ("library_id", "path", "content"))):
            yield tuple(value.as_py() for value in row)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for lib, path, content in _files(batches):
            name, err, entries = parse_playlist(content)
            yield lib, path, "file", name, err, None, None, None, None, None
            for e in entries:
                yield lib, path, "entry", name, None, e["track_id"], e["name"], e["artist"], e["album_artist"], e["album"]

    yield from _batches(rows(), _arrow_schema(PARSED_SCHEMA))


def _order_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for lib, path, content in _files(batches):
            playlist = read_playlist(content)
            records = {e["track_id"]: e for e in playlist.entries if e["track_id"] is not None}  # the last record of an ID counts
            for position, track_id in enumerate(playlist.items, 1):
                e = records.get(track_id, {})
                yield (lib, path, playlist.name, position, track_id, *(e.get(column) for _, column in _ENTRY_FIELDS))

    yield from _batches(rows(), _arrow_schema(ORDER_SCHEMA))


def _arrow_schema(schema: str) -> pa.Schema:
    columns = (column.split() for column in schema.split(", "))
    return pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in columns])


def parse_playlist_files(playlist_files: DataFrame) -> DataFrame:
    """One ``file`` row per .xml file (with error) and one ``entry`` row per track record."""
    return _named(_xml_files(playlist_files).mapInArrow(_parse_batches, PARSED_SCHEMA))


def _xml_files(playlist_files: DataFrame) -> DataFrame:
    return playlist_files.where(extension("path") == "xml").select("library_id", "path", "content")


def _named(parsed: DataFrame) -> DataFrame:
    """Playlists without a name are called after their file."""
    return parsed.withColumn("playlist", F.coalesce(F.col("playlist_name"), stem("path"))).drop("playlist_name")


def read_playlist_order(playlist_files: DataFrame) -> DataFrame:
    """One row per element of each file's first playlist, numbered from 1 in listening order.

    A song that is listed twice has two rows. An element whose record is missing
    from the file keeps its row, with null name, artist and albums; a record that no
    element names has none. Unreadable files and files without a list give no rows.
    """
    return _named(_xml_files(playlist_files).mapInArrow(_order_batches, ORDER_SCHEMA)).select(*ORDER_COLUMNS)


def entries_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("row_kind") == "entry").select(*ENTRY_COLUMNS)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("row_kind") == "file") & F.col("error").isNotNull()).select(
        "library_id", "path", F.col("error").alias("reason")
    )


def files_read_from_parsed(parsed: DataFrame) -> DataFrame:
    """Files read without rejection: (library_id, path, playlist)."""
    return parsed.where((F.col("row_kind") == "file") & F.col("error").isNull()).select(
        "library_id", "path", "playlist"
    )


def read_playlist_entries(playlist_files: DataFrame) -> DataFrame:
    return entries_from_parsed(parse_playlist_files(playlist_files))


def playlist_file_rejects(playlist_files: DataFrame) -> DataFrame:
    return rejects_from_parsed(parse_playlist_files(playlist_files))


# Ship this module's parser with each task so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
