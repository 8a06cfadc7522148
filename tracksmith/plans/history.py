"""Export history: snapshots over time, late deliveries and the current track table.

A library is exported repeatedly (``snapshot_at``) and the rows of an export
may arrive months later (``received_at``). These jobs compare consecutive
exports, audit deliveries, and keep one current row per track
(``persistent_id``) that never lets an older export overwrite a newer one.

Scale notes: consecutive snapshots are paired through a small table of
(library, snapshot, previous snapshot), so record-level joins are keyed by
(library, persistent_id) and a large library spreads over many tasks.
The current-track merge is a ``max_by`` aggregate, which combines map-side
and is independent of the order and grouping of batches, so re-running a
batch or receiving a row twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.functions import plist
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.sources import library as L
from tracksmith.sources.tables import as_instants, instant_literal, instant_micros
from tracksmith.sources.versioned import VersionedTable

CURRENT_COLUMNS = [
    "library_id", "persistent_id", "track_id", "name", "artist", "album_artist", "lib_album",
    "location", "play_count", "play_date_utc", "rating", "last_seen_at", "removed",
]
VALUE_COLUMNS = CURRENT_COLUMNS[2:11]


def _count():
    return F.count(F.lit(1))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def track_records(records: DataFrame) -> DataFrame:
    """Well-formed fragments of any export that carry a Persistent ID, parsed, repeats once."""
    parsed = L.parsed_tracks(records, extra=["received_at"])
    return parsed.where(F.col("persistent_id").isNotNull())


def snapshot_pairs(records: DataFrame) -> DataFrame:
    """(library_id, snapshot_at, previous_snapshot_at) for every export of every library."""
    snaps = records.select("library_id", "snapshot_at").distinct()
    w = Window.partitionBy("library_id").orderBy("snapshot_at")
    return snaps.withColumn("previous_snapshot_at", F.lag("snapshot_at").over(w))


# Current tracks -------------------------------------------------------------------
def _latest_values(recs: DataFrame) -> DataFrame:
    """One row per (library_id, persistent_id): the values of its newest record."""
    newest = F.max_by(
        F.struct(*[F.col(c) for c in VALUE_COLUMNS], F.col("snapshot_at").alias("last_seen_at")),
        F.struct("snapshot_at", "record_key"),
    )
    return recs.groupBy("library_id", "persistent_id").agg(newest.alias("_v")).select(
        "library_id", "persistent_id", "_v.*"
    )


def _with_removed(current: DataFrame, library_latest: DataFrame) -> DataFrame:
    out = current.join(library_latest, "library_id", "left")
    return out.withColumn("removed", F.coalesce(F.col("last_seen_at") < F.col("latest_snapshot_at"), F.lit(False))).select(
        *CURRENT_COLUMNS
    )


def newest_tracks(recs: DataFrame, library_latest: DataFrame) -> DataFrame:
    """One current row per track from any of its records, its newest one included."""
    return _with_removed(_latest_values(recs), library_latest)


def current_tracks(records: DataFrame) -> DataFrame:
    """One current row per library track across all exports (the batch definition)."""
    latest = records.groupBy("library_id").agg(F.max("snapshot_at").alias("latest_snapshot_at"))
    return newest_tracks(track_records(records), latest)


def merge_current_tracks(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge newly received record rows into a state of newest values per track.

    ``state`` holds rows shaped like ``_latest_values`` plus ``record_key``;
    the merge keeps, per track, the value with the greatest
    (snapshot_at, record_key), so any batch order gives the same result.
    """
    recs = track_records(batch).select("library_id", "persistent_id", "snapshot_at", "record_key", *VALUE_COLUMNS)
    if state is not None:
        old = state.select(
            "library_id", "persistent_id", F.col("last_seen_at").alias("snapshot_at"), "record_key", *VALUE_COLUMNS
        )
        recs = old.unionByName(recs)
    newest = F.max_by(
        F.struct(*[F.col(c) for c in VALUE_COLUMNS], F.col("snapshot_at").alias("last_seen_at"), "record_key"),
        F.struct("snapshot_at", "record_key"),
    )
    return recs.groupBy("library_id", "persistent_id").agg(newest.alias("_v")).select("library_id", "persistent_id", "_v.*")


def merge_library_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    latest = batch.groupBy("library_id").agg(F.max("snapshot_at").alias("latest_snapshot_at"))
    if state is not None:
        latest = state.unionByName(latest).groupBy("library_id").agg(F.max("latest_snapshot_at").alias("latest_snapshot_at"))
    return latest


def received_between(records: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """Records that arrived in a span of time (microseconds since 1970, both ends included).

    Rows that tie with a run's last one may arrive after it, so the next run starts with them again. Merging twice is harmless.
    """
    if since is not None:
        records = records.where(F.col("received_at") >= instant_literal(records, "received_at", since))
    if until is not None:
        records = records.where(F.col("received_at") <= instant_literal(records, "received_at", until))
    return records


def upsert_batch(spark: SparkSession, records: DataFrame, state_dir: str, received_until_micros: int | None = None) -> int:
    """Merge rows received since the last committed run (and up to ``received_until_micros``).

    Pass ``records`` as stored (:meth:`Tables.read_raw`): the time filter then reaches the scan.

    State lives in a versioned table under ``state_dir``: the newest values
    per track, the newest snapshot per library, and the received_at
    watermark (epoch microseconds). A stopped run leaves no commit and is
    simply run again. Returns the committed version (-1 if nothing yet).
    """
    table = VersionedTable(spark, state_dir)
    version, meta = table.latest()
    batch = received_between(records, meta.get("watermark"), received_until_micros)
    new_mark = batch.agg(F.max(instant_micros(batch, "received_at")).alias("m")).collect()[0]["m"]
    if new_mark is None:
        return -1 if version is None else version
    batch = as_instants(batch)
    merged = merge_current_tracks(table.read("tracks", version), batch)
    latest = merge_library_latest(table.read("library_latest", version), batch)
    return table.commit({"tracks": merged, "library_latest": latest}, {"watermark": int(new_mark)})


def read_current_tracks(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-track table of the newest committed state."""
    table = VersionedTable(spark, state_dir)
    tracks = table.read("tracks")
    if tracks is None:
        raise RuntimeError(f"no committed state under {state_dir}")
    return _with_removed(tracks.drop("record_key"), table.read("library_latest"))


def upsert_library_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One current row per library track across all exports."""
    return current_tracks(LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID))


# Comparisons between exports ---------------------------------------------------------
def play_count_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Plays gained by each track between consecutive exports of its library."""
    records = LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID)
    recs = track_records(records).select(
        "library_id", "persistent_id", "snapshot_at", F.coalesce("play_count", F.lit(0)).alias("play_count")
    ).dropDuplicates(["library_id", "persistent_id", "snapshot_at"])
    pairs = snapshot_pairs(records).where(F.col("previous_snapshot_at").isNotNull())
    cur = recs.join(pairs, ["library_id", "snapshot_at"], "inner")
    prev = recs.select(
        "library_id", "persistent_id",
        F.col("snapshot_at").alias("previous_snapshot_at"), F.col("play_count").alias("previous_play_count"),
    )
    out = cur.join(prev, ["library_id", "persistent_id", "previous_snapshot_at"], "inner")
    return out.select(
        "library_id", "persistent_id", "snapshot_at", "previous_snapshot_at", "play_count", "previous_play_count",
        (F.col("play_count") - F.col("previous_play_count")).alias("plays_added"),
    )


def library_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per library export: tracks, and tracks added, removed and re-rated since the previous one."""
    records = LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID)
    recs = track_records(records).select("library_id", "persistent_id", "snapshot_at", "rating").dropDuplicates(
        ["library_id", "persistent_id", "snapshot_at"]
    )
    pairs = snapshot_pairs(records)
    nexts = pairs.where(F.col("previous_snapshot_at").isNotNull()).select(
        "library_id", F.col("previous_snapshot_at").alias("_prev"), F.col("snapshot_at").alias("_next")
    )
    cur = recs.select("library_id", "persistent_id", "snapshot_at", F.col("rating").alias("_cur_rating"), F.lit(True).alias("_in_cur"))
    prev = (
        recs.join(nexts, (recs.library_id == nexts.library_id) & (recs.snapshot_at == nexts._prev), "inner")
        .select(recs.library_id, "persistent_id", F.col("_next").alias("snapshot_at"), F.col("rating").alias("_prev_rating"), F.lit(True).alias("_in_prev"))
    )
    both = cur.join(prev, ["library_id", "persistent_id", "snapshot_at"], "full")
    stats = both.groupBy("library_id", "snapshot_at").agg(
        _count_if(F.col("_in_cur")).alias("tracks"),
        _count_if(F.col("_in_cur") & F.col("_in_prev").isNull()).alias("added"),
        _count_if(F.col("_in_prev") & F.col("_in_cur").isNull()).alias("removed"),
        _count_if(F.col("_in_cur") & F.col("_in_prev") & ~F.col("_cur_rating").eqNullSafe(F.col("_prev_rating"))).alias("rerated"),
    )
    out = pairs.select("library_id", "snapshot_at").join(stats, ["library_id", "snapshot_at"], "left")
    return out.select("library_id", "snapshot_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tracks", "added", "removed", "rerated")])


# Delivery audits ----------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the duplicate audit: the native parser's
# well-formedness pattern, keys in document order and the last Track ID value.
_FRAGMENT_SQL = plist.FLAT_FRAGMENT_SQL
DUPLICATE_RECORD_AUDIT_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (library_id, snapshot_at, record_key) library_id, snapshot_at, record_key, record_xml
  FROM library_records
), ok AS (
  SELECT library_id, snapshot_at, record_key,
         regexp_extract_all(substr(record_xml, strpos(record_xml, '<dict')), '<key[ \\t\\r\\n]*>([^<]*)</key', 1) AS keys,
         trim(regexp_extract(list_last(regexp_extract_all(record_xml,
           '<key[ \\t\\r\\n]*>Track ID</key[ \\t\\r\\n]*>[ \\t\\r\\n]*(<[a-z]+[ \\t\\r\\n]*/>|<[a-z]+[ \\t\\r\\n]*>[^<]*</[a-z]+[ \\t\\r\\n]*>)', 1)),
           '>([^<]*)<', 1)) AS track_id_text
  FROM d WHERE regexp_full_match(record_xml, '{_FRAGMENT_SQL}')
), flags AS (
  SELECT library_id, snapshot_at,
         count(*) FILTER (WHERE len(keys) > len(list_distinct(keys))) AS repeated_field_records,
         count(*) FILTER (WHERE track_id_text IS NOT NULL AND track_id_text <> record_key) AS key_mismatches
  FROM ok GROUP BY library_id, snapshot_at
), totals AS (
  SELECT library_id, snapshot_at, count(*) AS rows, count(DISTINCT record_key) AS distinct_rows
  FROM library_records GROUP BY library_id, snapshot_at
)
SELECT t.library_id, t.snapshot_at, CAST(t.rows AS BIGINT) AS rows, CAST(t.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(t.rows - t.distinct_rows AS BIGINT) AS repeated_rows,
       CAST(coalesce(f.repeated_field_records, 0) AS BIGINT) AS repeated_field_records,
       CAST(coalesce(f.key_mismatches, 0) AS BIGINT) AS key_mismatches
FROM totals t LEFT JOIN flags f ON t.library_id = f.library_id AND t.snapshot_at = f.snapshot_at
"""

# Reference SQL (DuckDB dialect) for the late-delivery audit over library_records.
LATE_RECORD_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT library_id, snapshot_at, record_key, received_at FROM library_records
), s AS (
  SELECT library_id, snapshot_at, min(received_at) AS first_received FROM r GROUP BY library_id, snapshot_at
), b AS (
  SELECT s1.library_id, s1.snapshot_at,
         (SELECT min(s2.first_received) FROM s s2
          WHERE s2.library_id = s1.library_id AND s2.snapshot_at > s1.snapshot_at) AS later_min
  FROM s s1
)
SELECT r.library_id, r.snapshot_at,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE r.received_at > b.later_min) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(r.received_at) - epoch_us(r.snapshot_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM r JOIN b ON r.library_id = b.library_id AND r.snapshot_at = b.snapshot_at
GROUP BY r.library_id, r.snapshot_at
"""


def late_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export: distinct rows, rows that arrived after rows of a newer export, and the largest delay."""
    rows = LibraryPipeline(spark, root).tables.library_records.select(*L.RECORD_ID, "received_at").dropDuplicates(L.RECORD_ID)
    per_snap = rows.groupBy("library_id", "snapshot_at").agg(F.min("received_at").alias("_min_received"))
    later = Window.partitionBy("library_id").orderBy(F.col("snapshot_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_snap.withColumn("_later_min", F.min("_min_received").over(later)).drop("_min_received")
    joined = rows.join(bounds, ["library_id", "snapshot_at"], "inner")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("snapshot_at")) / 1_000_000).cast("bigint")
    return joined.groupBy("library_id", "snapshot_at").agg(
        _count().alias("rows"),
        _count_if(F.col("received_at") > F.col("_later_min")).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


def duplicate_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export: repeated deliveries, records with a repeated key, and dictionary keys that disagree with Track ID."""
    records = LibraryPipeline(spark, root).tables.read_spread("library_records", L.RECORD_ID)
    totals = records.groupBy("library_id", "snapshot_at").agg(
        _count().alias("rows"), F.countDistinct("record_key").alias("distinct_rows")
    )
    parsed = L.well_formed(records.select(*L.RECORD_ID, "record_xml")).dropDuplicates(L.RECORD_ID)
    track_id_text = F.trim(plist.last_field(F.col("_fields"), "Track ID")["v"])
    flags = parsed.select(
        "library_id", "snapshot_at",
        plist.has_repeated_key(F.col("_fields")).alias("_rep"),
        (track_id_text.isNotNull() & (track_id_text != F.col("record_key"))).alias("_mis"),
    ).groupBy("library_id", "snapshot_at").agg(
        _count_if(F.col("_rep")).alias("repeated_field_records"), _count_if(F.col("_mis")).alias("key_mismatches")
    )
    out = totals.join(flags, ["library_id", "snapshot_at"], "left")
    return out.select(
        "library_id", "snapshot_at", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.coalesce("repeated_field_records", F.lit(0)).cast("bigint").alias("repeated_field_records"),
        F.coalesce("key_mismatches", F.lit(0)).cast("bigint").alias("key_mismatches"),
    )
