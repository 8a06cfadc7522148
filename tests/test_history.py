"""Export history: the incremental current-track merge and delivery audits."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tracksmith.plans import history as H
from tracksmith.sources.tables import Tables


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_merge_equals_batch_definition(spark, small, tmp_path):
    records = Tables(spark, small).library_records
    batch = H.current_tracks(records)
    state = str(tmp_path / "state")
    micros = records.agg(F.percentile_approx(F.unix_micros("received_at"), [0.1, 0.3, 0.6]).alias("q")).first()["q"]
    # Batches in received order at arbitrary boundaries (rows of older exports arrive late
    # in this data), a run that finds nothing new, and a repeated final run.
    for cut in [micros[0], micros[1], micros[1], micros[2], None, None]:
        H.upsert_batch(spark, records, state, cut)
    final = H.read_current_tracks(spark, state)
    cols = H.CURRENT_COLUMNS
    assert _rows(final, cols) == _rows(batch, cols)
    assert batch.groupBy("library_id", "persistent_id").count().where("count > 1").count() == 0


def test_late_record_audit_matches_pandas(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = {(r.library_id, r.snapshot_at.replace(tzinfo=None)): (r.rows, r.late_rows) for r in H.late_record_audit(spark, root).collect()}
    pdf = pd.read_parquet(os.path.join(root, "library_records.parquet")).drop_duplicates(["library_id", "snapshot_at", "record_key"])
    expected = {}
    for (lib, snap), g in pdf.groupby(["library_id", "snapshot_at"]):
        newer = pdf[(pdf.library_id == lib) & (pdf.snapshot_at > snap)]
        bound = newer.received_at.min() if len(newer) else None
        late = int((g.received_at > bound).sum()) if bound is not None else 0
        expected[(lib, snap.to_pydatetime())] = (len(g), late)
    assert got == expected
