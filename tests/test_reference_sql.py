"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from tracksmith.plans import history, jobs, reports

CASES = [
    ("scan_audio_files", jobs.scan_audio_files, jobs.SCAN_AUDIO_FILES_SQL),
    ("file_name_keys", jobs.file_name_keys, jobs.FILE_NAME_KEYS_SQL),
    ("import_catalog_csv", jobs.import_catalog_csv, jobs.IMPORT_CATALOG_CSV_SQL),
    ("late_record_audit", history.late_record_audit, history.LATE_RECORD_AUDIT_SQL),
    ("duplicate_record_audit", history.duplicate_record_audit, history.DUPLICATE_RECORD_AUDIT_SQL),
    ("rating_distribution", reports.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    ("decade_distribution", reports.decade_distribution, reports.DECADE_DISTRIBUTION_SQL),
]


def _plain(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in ("libraries", "library_records", "audio_files", "playlist_files", "credit_catalog", "credit_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return Counter(tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    root = os.path.join(data_root, folder)
    got = Counter(tuple(_plain(v) for v in row) for row in job(spark, root).collect())
    assert got == _duck(root, sql), name
