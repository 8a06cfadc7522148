"""Record-level reports checked against the standard plist reader on the odd sample."""

from __future__ import annotations

import os
import plistlib
import re
from collections import Counter

import pandas as pd
import pytest

from tracksmith.plans import history, reports

_TYPE = {str: "string", int: "integer", bool: None, float: "real", bytes: "data", list: "array", dict: "dict"}


def _records(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "library_records.parquet"))


def _parse(xml: str):
    doc = '<?xml version="1.0"?><plist version="1.0"><dict>' + xml + "</dict></plist>"
    try:
        ((_, rec),) = plistlib.loads(doc.encode()).items()
        return rec
    except Exception:
        return None


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_discover_library_keys(spark, odd):
    pdf = _records(odd)
    latest = pdf[pdf.snapshot_at == pdf.groupby("library_id").snapshot_at.transform("max")]
    latest = latest.drop_duplicates(["library_id", "snapshot_at", "record_key"])
    expected = Counter()
    for xml in latest.record_xml:
        if _parse(xml) is None:
            continue
        # Element names of every value, per key, once per record (a repeated key counts once).
        body = xml[xml.index("<dict>"):]
        pairs = set(re.findall(r"<key>([^<]*)</key>\s*<(\w+)", body))
        for key, kind in pairs:
            expected[(plistlib.loads(f'<plist><string>{key}</string></plist>'.encode()), kind)] += 1
    got = Counter({(r.key_name, r.value_type): r.records for r in reports.discover_library_keys(spark, odd).collect()})
    assert got == expected


def test_duplicate_record_audit(spark, odd):
    pdf = _records(odd)
    got = {(r.library_id, r.snapshot_at.replace(tzinfo=None)): r for r in history.duplicate_record_audit(spark, odd).collect()}
    for (lib, snap), g in pdf.groupby(["library_id", "snapshot_at"]):
        row = got[(lib, snap.to_pydatetime())]
        distinct = g.drop_duplicates(["record_key"])
        assert row.rows == len(g) and row.distinct_rows == len(distinct)
        repeated = mismatched = 0
        for key, xml in zip(distinct.record_key, distinct.record_xml):
            rec = _parse(xml)
            if rec is None:
                continue
            keys = re.findall(r"<key>([^<]*)</key>", xml[xml.index("<dict>"):])
            repeated += len(keys) != len(set(keys))
            tid = rec.get("Track ID")
            mismatched += tid is not None and str(tid) != key
        assert (row.repeated_field_records, row.key_mismatches) == (repeated, mismatched)


def test_rating_and_decade_distributions(spark, odd):
    pdf = _records(odd)
    latest = pdf[pdf.snapshot_at == pdf.groupby("library_id").snapshot_at.transform("max")]
    latest = latest.drop_duplicates(["library_id", "snapshot_at", "record_key"])
    ratings, decades = Counter(), Counter()
    for lib, xml in zip(latest.library_id, latest.record_xml):
        rec = _parse(xml)
        if rec is None:
            continue
        ratings[(lib, rec.get("Rating"))] += 1
        year = rec.get("Year")
        decades[(lib, None if year is None else year - year % 10)] += 1
    got_r = Counter({(r.library_id, r.rating): r.tracks for r in reports.rating_distribution(spark, odd).collect()})
    got_d = Counter({(r.library_id, r.decade): r.tracks for r in reports.decade_distribution(spark, odd).collect()})
    assert got_r == ratings and got_d == decades
