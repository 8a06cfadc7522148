"""Library exports: property-list track records to typed library tracks.

``library_records`` holds one row per entry of the ``Tracks`` dictionary of
one export (``snapshot_at``) of one library. The raw fragment is parsed in
the JVM (see :mod:`tracksmith.functions.plist`); the few fragments that its
expressions don't accept, such as deeply nested ones, are read with an XML
parser (see :mod:`tracksmith.sources.record_xml`). Fragments that are not a
well-formed key plus dict go to a rejects table instead of failing the job.

Scale notes: the latest snapshot of each library is found with a grouped
max (one row per library) joined back with a semi join, which adaptive
execution broadcasts when it is small. Repeated deliveries are removed by
a shuffle on the fragment identity (library_id, snapshot_at, record_key),
which has no hot keys. Parsing happens before that shuffle so that only
the typed columns, not the raw XML, cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions import plist
from tracksmith.schemas import LIBRARY_FIELDS, LIBRARY_TRACK_COLUMNS
from tracksmith.sources import record_xml

RECORD_ID = ["library_id", "snapshot_at", "record_key"]

_CONVERTERS = {
    "string": plist.as_string,
    "bigint": plist.as_long,
    "boolean": plist.as_bool,
    "timestamp": plist.as_timestamp,
}


def latest_snapshot(records: DataFrame) -> DataFrame:
    """Rows of each library's greatest snapshot_at."""
    latest = records.groupBy("library_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    return records.join(latest, ["library_id", "snapshot_at"], "left_semi")


def well_formed(records: DataFrame) -> DataFrame:
    """Well-formed fragments with ``_fields``: key/type/value triples in document order."""
    accepted = plist.is_well_formed("record_xml")
    flat = records.where(accepted).withColumn("_fields", plist.fields("record_xml"))
    return flat.unionByName(_read_as_xml(records.where(~accepted)).where("_fields IS NOT NULL"))


def _read_as_xml(records: DataFrame) -> DataFrame:
    return records.withColumn("_fields", record_xml.fields("record_xml"))


def with_field_map(parsed: DataFrame) -> DataFrame:
    """Add ``_map``: each key's last (type, decoded value), built once per record."""
    return parsed.withColumn("_map", plist.field_map(F.col("_fields")))


def typed_fields(map_col: str = "_map", wanted: list[tuple[str, str, str]] | None = None) -> list:
    """Typed columns for the known plist keys, read from the record's field map."""
    out = []
    for key, name, kind in wanted or LIBRARY_FIELDS:
        entry = plist.lookup(F.col(map_col), key)
        out.append(_CONVERTERS[kind](entry).alias(name))
    return out


def typed_records(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed fragments of ``records`` as typed rows, as often as they were delivered."""
    keep = list(dict.fromkeys(RECORD_ID + (extra or [])))
    return with_field_map(well_formed(records.select(*keep, "record_xml"))).select(*keep, *typed_fields())


def parsed_tracks(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed fragments of ``records`` as typed rows, one per distinct fragment.

    ``extra`` names further input columns to carry (for example
    ``received_at`` or ``record_key``).
    """
    return typed_records(records, extra).dropDuplicates(RECORD_ID)


def read_library_tracks(records: DataFrame, spread_to: int | None = None) -> DataFrame:
    """One typed row per well-formed record of each library's latest export.

    ``spread_to`` hash-spreads the latest rows over that many partitions
    before parsing (for inputs stored with fewer splits than cores).
    """
    latest = latest_snapshot(records)
    if spread_to:
        latest = latest.repartition(spread_to, *RECORD_ID)
    return parsed_tracks(latest).select(*LIBRARY_TRACK_COLUMNS)


def record_rejects(records: DataFrame) -> DataFrame:
    """Fragments (any snapshot, repeats once) that are not well-formed entries."""
    return rejected_records(records).dropDuplicates(RECORD_ID)


def rejected_records(records: DataFrame) -> DataFrame:
    """Fragments that are not well-formed entries, with the reason, as often as they were delivered."""
    return (
        _read_as_xml(records.select(*RECORD_ID, "record_xml").where(~plist.is_well_formed("record_xml")))
        .where("_fields IS NULL")
        .select(*RECORD_ID, plist.reject_reason("record_xml").alias("reason"))
    )


def widen_records(records: DataFrame) -> DataFrame:
    """Every distinct well-formed fragment as a map of all its fields as text."""
    parsed = well_formed(records.select(*RECORD_ID, "record_xml"))
    # Keys are decoded first: one key may be written in several ways.
    named = F.transform("_fields", lambda e: F.struct(plist.decode_entities(e["k"]).alias("k"), e["t"].alias("t"), e["v"].alias("v")))
    parsed = with_field_map(parsed.withColumn("_fields", named))
    as_text = F.transform_values(F.col("_map"), lambda k, v: plist.value_text(v))
    return parsed.select(*RECORD_ID, as_text.alias("fields")).dropDuplicates(RECORD_ID)
