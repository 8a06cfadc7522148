"""Audits and summaries over the published tables.

Every report is a grouped aggregation or a join against pre-aggregated
counts. Where a report needs to know how many rows a key fans out to, it
joins per-key counts rather than the rows themselves, so hot keys never
multiply the data, and grouped aggregations combine map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.text import extension, location_file_key, normalize_key
from tracksmith.operators import credits as C
from tracksmith.operators import playlists as P
from tracksmith.operators.ranking import top_k_per_group
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.sources import library as L
from tracksmith.sources import playlists as PL

TOP_ARTISTS = 25
TAG_FIELDS_REPORTED = [
    "title", "tag_artist", "album", "tag_album_artist", "genre", "release_date", "bpm",
    "tempo_color", "spectrum", "color", "tempo_timbre_color", "danceability", "tuning",
]
# Share of all library tracks above which a credit is reported as frequent.
FREQUENT_CREDIT_SHARE = 0.001
# Relative standard deviation of the distinct-artist sketch.
DISTINCT_ARTISTS_RSD = 0.01
# Accuracy of the duration quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000

COLOUR = r"^[0-9A-Fa-f]{6}\z"
RELEASE_DATE = r"^[0-9]{4}(-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?)?\z"
SPECTRUM_BANDS = 24


def _plays() -> Column:
    return F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint")


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast of exactly one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


# Matching audits -------------------------------------------------------------
def match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per library: files, tracks, output rows by tier, unmatched files and fan-out."""
    p = LibraryPipeline(spark, root)
    m = p.matched
    per_file = m.groupBy("library_id", "file_path").agg(
        _count().alias("n"),
        _count_if(F.col("match_tier") == 1).alias("strict"),
        _count_if(F.col("match_tier") == 2).alias("fallback"),
        _count_if(F.col("match_tier").isNull()).alias("unmatched"),
    )
    per_lib = per_file.groupBy("library_id").agg(
        _count().alias("files"),
        F.sum("n").alias("output_rows"),
        F.sum("strict").alias("strict_rows"),
        F.sum("fallback").alias("fallback_rows"),
        _count_if(F.col("unmatched") > 0).alias("unmatched_files"),
        _count_if(F.col("n") > 1).alias("multi_match_files"),
        F.max("n").alias("max_rows_per_file"),
    )
    used = m.where(F.col("track_id").isNotNull()).select("library_id", "track_id").distinct()
    tracks = p.library_tracks.groupBy("library_id").agg(_count().alias("tracks"))
    orphan = (
        p.library_tracks.join(used, ["library_id", "track_id"], "left_anti")
        .groupBy("library_id")
        .agg(_count().alias("tracks_without_file"))
    )
    out = per_lib.join(tracks, "library_id", "left").join(orphan, "library_id", "left")
    return out.select(
        "library_id",
        F.col("files").cast("bigint"),
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        *[F.col(c).cast("bigint") for c in ("output_rows", "strict_rows", "fallback_rows", "unmatched_files", "multi_match_files", "max_rows_per_file")],
        F.coalesce("tracks_without_file", F.lit(0)).cast("bigint").alias("tracks_without_file"),
    )


def ambiguous_fallback_matches(spark: SparkSession, root: str) -> DataFrame:
    """Files whose file-name fallback matched more than one library track."""
    m = LibraryPipeline(spark, root).matched
    return (
        m.where(F.col("match_tier") == 2)
        .groupBy("library_id", "file_path", "file_key")
        .agg(_count().alias("candidates"))
        .where(F.col("candidates") > 1)
    )


def tracks_without_files(spark: SparkSession, root: str) -> DataFrame:
    """Library tracks no audio file matched: remote (no location) or missing file."""
    p = LibraryPipeline(spark, root)
    used = p.matched.where(F.col("track_id").isNotNull()).select("library_id", "track_id").distinct()
    lonely = p.library_tracks.join(used, ["library_id", "track_id"], "left_anti")
    return lonely.select(
        "library_id",
        "track_id",
        "name",
        "location",
        location_file_key("location").alias("file_key"),
        F.when(F.col("location").isNull(), F.lit("no_location")).otherwise(F.lit("no_file")).alias("reason"),
    )


def tag_library_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Matched files whose tags disagree with their library track."""
    m = LibraryPipeline(spark, root).matched.where(F.col("match_tier").isin(1, 2))

    def differs(a: str, b: str) -> Column:
        return normalize_key(a) != normalize_key(b)

    diff_ms = (F.round(F.col("duration_seconds") * 1000).cast("bigint") - F.col("total_time_ms")).alias("duration_diff_ms")
    out = m.select(
        "library_id",
        "file_path",
        "track_id",
        F.col("match_tier").cast("int"),
        differs("title", "name").alias("title_differs"),
        differs("tag_artist", "artist").alias("artist_differs"),
        differs("album", "lib_album").alias("album_differs"),
        diff_ms,
    )
    return out.where(
        F.col("title_differs") | F.col("artist_differs") | F.col("album_differs")
        | (F.abs(F.col("duration_diff_ms")) > 1000)
    )


def duplicate_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Library tracks that appear in more than one published row."""
    t = LibraryPipeline(spark, root).tracks.where(F.col("track_id").isNotNull())
    return (
        t.groupBy("library_id", "track_id")
        .agg(_count().alias("rows"), F.countDistinct("file_path").alias("files"))
        .where(F.col("rows") > 1)
    )


# Audio file reports ----------------------------------------------------------------
def missing_tag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per library and tag field, readable files that lack the field."""
    f = LibraryPipeline(spark, root).file_tags
    agg = f.groupBy("library_id").agg(
        _count().alias("files"), *[_count_if(F.col(c).isNull()).alias(c) for c in TAG_FIELDS_REPORTED]
    )
    long = agg.unpivot(["library_id", "files"], TAG_FIELDS_REPORTED, "field", "missing")
    return long.select("library_id", "field", F.col("missing").cast("bigint"), F.col("files").cast("bigint"))


def spectrum_bands(spectrum: Column) -> tuple[Column, Column]:
    """(bands as array<double>, valid) for a spectrum text of numbers ending in ';'."""
    pieces = F.split(spectrum, ";", -1)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    bands = F.transform(trimmed, lambda x: x.try_cast("double"))
    valid = (
        (F.size(trimmed) == SPECTRUM_BANDS)
        & F.forall(bands, lambda b: b.isNotNull())
        & spectrum.endswith(";")
    )
    return bands, valid


def parse_spectrum_of(file_tags: DataFrame) -> DataFrame:
    s = file_tags.where(F.col("spectrum").isNotNull())
    bands, valid = spectrum_bands(F.col("spectrum"))
    return s.select("library_id", "file_path", bands.alias("bands"), valid.alias("valid"))


def parse_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Each file's spectrum as an array of numbers, with a validity flag."""
    return parse_spectrum_of(LibraryPipeline(spark, root).file_tags)


def validate_tag_values(spark: SparkSession, root: str) -> DataFrame:
    """Tag values that break the published formats: colours, dates and spectrum."""
    f = LibraryPipeline(spark, root).file_tags
    _, spectrum_ok = spectrum_bands(F.col("spectrum"))
    checks = {
        "tempo_color": F.col("tempo_color").rlike(COLOUR),
        "color": F.col("color").rlike(COLOUR),
        "tempo_timbre_color": F.col("tempo_timbre_color").rlike(COLOUR),
        "release_date": F.col("release_date").rlike(RELEASE_DATE),
        "spectrum": spectrum_ok,
    }
    problems = F.filter(
        F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).alias("value"), ok.alias("ok")) for k, ok in checks.items()]),
        lambda e: e["value"].isNotNull() & ~e["ok"],
    )
    return f.select("library_id", "file_path", F.inline(problems)).select("library_id", "file_path", "field", "value")


def duplicate_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of a library that are copies by title, artist, album and duration."""
    f = LibraryPipeline(spark, root).file_tags
    keyed = f.select(
        "library_id",
        "file_path",
        normalize_key("title").alias("_t"),
        normalize_key("tag_artist").alias("_a"),
        normalize_key("album").alias("_b"),
        F.col("duration_seconds").alias("_d"),
    ).where((F.col("_t") != "") & F.col("_d").isNotNull())
    key = ["library_id", "_t", "_a", "_b", "_d"]
    groups = keyed.groupBy(*key).agg(_count().alias("copies"), F.min("file_path").alias("first_path")).where(
        F.col("copies") >= 2
    )
    return keyed.join(groups, key, "inner").select("library_id", "file_path", "copies", "first_path")


def format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per library and audio format: files, bytes, rejected files and listening hours."""
    parsed = LibraryPipeline(spark, root).parsed_audio
    return parsed.groupBy("library_id", extension("file_path").alias("format")).agg(
        _count().alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        _count_if(F.col("error").isNotNull()).alias("rejected"),
        (F.coalesce(F.sum(F.when(F.col("error").isNull(), F.col("duration_seconds"))), F.lit(0.0)) / 3600.0).alias("hours"),
    )


def duration_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per genre tag."""
    f = LibraryPipeline(spark, root).file_tags.where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = f.groupBy("genre").agg(_count().alias("n"), q.alias("_q"))
    return agg.select("genre", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Library reports -------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the latest-export track reports: the same
# well-formedness pattern as the native parser, and each field's last value.
def _sql_last_value(key: str) -> str:
    return (
        f"list_last(regexp_extract_all(record_xml, '<key[ \\t\\r\\n]*>{key}</key[ \\t\\r\\n]*>[ \\t\\r\\n]*"
        f"(<[a-z]+[ \\t\\r\\n]*/>|<[a-z]+[ \\t\\r\\n]*>[^<]*</[a-z]+[ \\t\\r\\n]*>)', 1))"
    )


def _sql_long(key: str) -> str:
    v = _sql_last_value(key)
    return f"CASE WHEN starts_with({v}, '<integer') THEN CAST(trim(regexp_extract({v}, '>([^<]*)<', 1)) AS BIGINT) END"


_LATEST_TRACKS_SQL = f"""
WITH latest AS (
  SELECT r.library_id, r.snapshot_at, r.record_key, r.record_xml FROM library_records r
  JOIN (SELECT library_id, max(snapshot_at) AS m FROM library_records GROUP BY library_id) x
    ON r.library_id = x.library_id AND r.snapshot_at = x.m
), d AS (
  SELECT DISTINCT ON (library_id, snapshot_at, record_key) * FROM latest
), t AS (
  SELECT library_id, {_sql_long('Rating')} AS rating, {_sql_long('Year')} AS year,
         {_sql_long('Play Count')} AS play_count,
         coalesce(starts_with({_sql_last_value('Rating Computed')}, '<true'), false) AS rating_computed
  FROM d WHERE regexp_full_match(record_xml, '{L.plist.FLAT_FRAGMENT_SQL}')
)
"""

RATING_DISTRIBUTION_SQL = _LATEST_TRACKS_SQL + """
SELECT library_id, rating, CAST(count(*) AS BIGINT) AS tracks,
       CAST(count(*) FILTER (WHERE rating_computed) AS BIGINT) AS computed,
       CAST(count(*) FILTER (WHERE play_count > 0) AS BIGINT) AS played
FROM t GROUP BY library_id, rating
"""

DECADE_DISTRIBUTION_SQL = _LATEST_TRACKS_SQL + """
SELECT library_id, year - year % 10 AS decade, CAST(count(*) AS BIGINT) AS tracks,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays
FROM t GROUP BY library_id, year - year % 10
"""


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per library and rating: tracks, computed ratings and played tracks."""
    t = LibraryPipeline(spark, root).library_tracks
    return t.groupBy("library_id", "rating").agg(
        _count().alias("tracks"),
        _count_if(F.col("rating_computed")).alias("computed"),
        _count_if(F.col("play_count") > 0).alias("played"),
    )


def decade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per library and release decade: tracks and plays."""
    t = LibraryPipeline(spark, root).library_tracks
    decade = (F.col("year") - F.col("year") % 10).alias("decade")
    return t.groupBy("library_id", decade).agg(_count().alias("tracks"), _plays().alias("plays"))


def cross_library_popular_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Songs (artist and name) held by several libraries, with reach and plays."""
    t = LibraryPipeline(spark, root).library_tracks
    keyed = t.select("library_id", "play_count", normalize_key("artist").alias("artist_key"), normalize_key("name").alias("name_key"))
    return (
        keyed.where(F.col("name_key") != "")
        .groupBy("artist_key", "name_key")
        .agg(F.countDistinct("library_id").alias("libraries"), _count().alias("tracks"), _plays().alias("plays"))
        .where(F.col("libraries") >= 2)
    )


def approx_top_credits(spark: SparkSession, root: str) -> DataFrame:
    """Raw credits holding at least 0.1% of all library tracks, with their counts.

    Counts are exact: a grouped count combines map-side, so each task ships
    one partial count per credit it saw, which is cheaper and more precise
    than a sketch at this cardinality.
    """
    t = LibraryPipeline(spark, root).library_tracks.where(F.col("artist").isNotNull())
    counts = t.groupBy(F.col("artist").alias("credit")).agg(_count().alias("n"))
    total = t.agg(_count().alias("_total"))
    return (
        _with_total(counts, total)
        .where(F.col("n") >= F.col("_total") * FREQUENT_CREDIT_SHARE)
        .select("credit", F.col("n").cast("double").alias("approx_rows"))
    )


def decode_play_dates(spark: SparkSession, root: str) -> DataFrame:
    """Local play times (seconds since 1904) decoded and checked against UTC and the owner's offset."""
    p = LibraryPipeline(spark, root)
    t = p.library_tracks.where(F.col("play_date").isNotNull())
    libs = p.tables.libraries.select("library_id", F.col("utc_offset_minutes").alias("library_offset")).dropDuplicates(["library_id"])
    local = F.expr("timestampadd(SECOND, play_date, TIMESTAMP_NTZ'1904-01-01 00:00:00')")
    seconds_1904_to_1970 = 2082844800
    offset = F.when(
        F.col("play_date_utc").isNotNull(),
        F.floor((F.col("play_date") - seconds_1904_to_1970 - F.unix_seconds("play_date_utc")) / 60).cast("bigint"),
    )
    out = t.select("library_id", "track_id", local.alias("play_date_local"), "play_date_utc", offset.alias("offset_minutes"))
    out = out.join(libs, "library_id", "left")
    consistent = F.when(
        F.col("offset_minutes").isNotNull() & F.col("library_offset").isNotNull(),
        F.col("offset_minutes") == F.col("library_offset"),
    )
    return out.select("library_id", "track_id", "play_date_local", "play_date_utc", "offset_minutes", "library_offset", consistent.alias("consistent"))


def discover_library_keys(spark: SparkSession, root: str) -> DataFrame:
    """Field names of the latest exports, with value type and how many records carry them."""
    records = L.latest_snapshot(LibraryPipeline(spark, root).tables.library_records)
    parsed = L.well_formed(records.select(*L.RECORD_ID, "record_xml")).dropDuplicates(L.RECORD_ID)
    pairs = F.array_distinct(F.transform(F.col("_fields"), lambda e: F.struct(e["k"].alias("k"), e["t"].alias("t"))))
    exploded = parsed.select(F.inline(pairs))
    return exploded.groupBy(
        L.plist.decode_entities(F.col("k")).alias("key_name"), F.col("t").alias("value_type")
    ).agg(_count().alias("records"))


def library_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per library: files, tracks, matches, plays, hours, playlists, snapshots."""
    p = LibraryPipeline(spark, root)
    ids = (
        p.tables.libraries.select("library_id")
        .unionByName(p.tables.library_records.select("library_id"))
        .unionByName(p.tables.audio_files.select("library_id"))
        .distinct()
    )
    parts = [
        p.tables.library_records.groupBy("library_id").agg(F.countDistinct("snapshot_at").alias("snapshots")),
        p.library_tracks.groupBy("library_id").agg(_count().alias("tracks"), _plays().alias("plays")),
        p.file_tags.groupBy("library_id").agg(
            _count().alias("files"), (F.coalesce(F.sum("duration_seconds"), F.lit(0.0)) / 3600.0).alias("audio_hours")
        ),
        p.unmatched.groupBy("library_id").agg(_count().alias("unmatched_files")),
        PL.files_read_from_parsed(p.parsed_playlists).groupBy("library_id").agg(_count().alias("playlists")),
    ]
    out = ids
    for part in parts:
        out = out.join(part, "library_id", "left")
    counts = ["snapshots", "tracks", "files", "unmatched_files", "plays", "playlists"]
    return out.select(
        "library_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:5]],
        F.coalesce(F.col("audio_hours"), F.lit(0.0)).alias("audio_hours"),
        F.coalesce(F.col("playlists"), F.lit(0)).cast("bigint").alias("playlists"),
    )


# Published track reports ---------------------------------------------------------
def genre_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per library and genre tag: published rows, plays and mean rating."""
    t = LibraryPipeline(spark, root).tracks
    return t.groupBy("library_id", "genre").agg(
        _count().alias("tracks"), _plays().alias("plays"), F.avg("rating").alias("mean_rating")
    )


def artist_play_totals_of(artist_tracks: DataFrame) -> DataFrame:
    return artist_tracks.groupBy("library_id", "artist").agg(
        _count().alias("tracks"),
        _plays().alias("plays"),
        _count_if(F.col("rating") == 100).alias("rated_100"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).alias("total_seconds"),
    )


def artist_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per library and individual artist: tracks, plays, top-rated tracks, listening time."""
    return artist_play_totals_of(LibraryPipeline(spark, root, persist=True).artist_tracks)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per library, the 25 individual artists with the most plays."""
    totals = artist_play_totals_of(LibraryPipeline(spark, root, persist=True).artist_tracks)
    order = [F.col("plays").desc(), F.col("tracks").desc(), F.col("artist").asc_nulls_last()]
    return top_k_per_group(totals, ["library_id"], order, TOP_ARTISTS, "rank").select(
        "library_id", F.col("rank").cast("int"), "artist", "plays", "tracks"
    )


def cross_library_artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per individual artist: libraries holding it, rows and plays."""
    a = LibraryPipeline(spark, root, persist=True).artist_tracks
    return a.groupBy("artist").agg(
        F.countDistinct("library_id").alias("libraries"), _count().alias("tracks"), _plays().alias("plays")
    )


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per library, a sketch estimate (1% standard error) of distinct individual artists."""
    a = LibraryPipeline(spark, root, persist=True).artist_tracks
    return a.groupBy("library_id").agg(
        F.approx_count_distinct("artist", DISTINCT_ARTISTS_RSD).cast("double").alias("approx_artists")
    )


def artist_expansion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per library: published rows, null credits, uncatalogued credits and expanded rows."""
    p = LibraryPipeline(spark, root)
    per_credit = p.tracks.groupBy("library_id", "artist").agg(_count().alias("n"))
    fanout = p.catalog_after.where(F.col("credit").isNotNull()).groupBy(F.col("credit").alias("artist")).agg(
        _count().alias("catalog_rows")
    )
    joined = per_credit.join(fanout, "artist", "left")
    return joined.groupBy("library_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("artist").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_credit_rows"),
        F.coalesce(F.sum(F.when(F.col("artist").isNotNull() & F.col("catalog_rows").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("uncatalogued_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("catalog_rows")), F.lit(0)).cast("bigint").alias("output_rows"),
    )


def credit_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Published credits with no catalog row, or only rows with a null artist, after the update."""
    p = LibraryPipeline(spark, root)
    credits = p.tracks.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("credit")).agg(_count().alias("tracks"))
    cat = p.catalog_after.groupBy("credit").agg(_count().alias("_rows"), F.count("artist").alias("_named"))
    joined = credits.join(cat, "credit", "left").where(F.col("_rows").isNull() | (F.col("_named") == 0))
    status = F.when(F.col("_rows").isNull(), F.lit("missing")).otherwise(F.lit("null_artist"))
    return joined.select("credit", status.alias("status"), "tracks")


def catalog_alias_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalog pairs whose artist is not a part the splitting rules give for that credit."""
    p = LibraryPipeline(spark, root)
    pairs = p.catalog.groupBy("credit", "artist").agg(F.min("source").alias("source"))
    split = C.split_credits(p.catalog.select("credit").where(F.col("credit").isNotNull()).distinct(), p.rules)
    return pairs.join(split.select("credit", "artist"), ["credit", "artist"], "left_anti")


def catalog_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Catalog artist names that differ only in case or outer white space."""
    cat = LibraryPipeline(spark, root).catalog_after.where(F.col("artist").isNotNull())
    grouped = cat.groupBy(normalize_key("artist").alias("name_key")).agg(
        F.sort_array(F.collect_set("artist")).alias("spellings"), F.countDistinct("credit").alias("credits")
    )
    return grouped.where(F.size("spellings") >= 2)


def collaboration_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of individual artists credited together, with credits and published rows."""
    p = LibraryPipeline(spark, root)
    credit_rows = p.tracks.where(F.col("artist").isNotNull()).groupBy(F.col("artist").alias("credit")).agg(
        _count().alias("rows")
    )
    members = (
        p.catalog_after.where(F.col("artist").isNotNull())
        .select("credit", "artist")
        .distinct()
        .join(credit_rows, "credit", "inner")
    )
    a = members.select("credit", F.col("artist").alias("artist_a"), "rows")
    b = members.select("credit", F.col("artist").alias("artist_b"))
    pairs = a.join(b, "credit").where(F.col("artist_a") < F.col("artist_b"))
    return pairs.groupBy("artist_a", "artist_b").agg(_count().alias("credits"), F.sum("rows").cast("bigint").alias("tracks"))


# Playlist reports -------------------------------------------------------------------
def playlist_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist file read: entries, matched and dropped entries, published rows."""
    p = LibraryPipeline(spark, root)
    counted = P.entry_match_counts(p.playlist_entries, p.tracks)
    per_file = counted.groupBy("library_id", "path").agg(
        _count().alias("entries"),
        _count_if(F.col("matches") > 0).alias("matched_entries"),
        F.sum("matches").cast("bigint").alias("output_rows"),
    )
    files = PL.files_read_from_parsed(p.parsed_playlists)
    out = files.join(per_file, ["library_id", "path"], "left")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    matched = F.coalesce(F.col("matched_entries"), F.lit(0)).cast("bigint")
    return out.select(
        "library_id", "path", "playlist", entries.alias("entries"), matched.alias("matched_entries"),
        (entries - matched).alias("dropped_entries"),
        F.coalesce(F.col("output_rows"), F.lit(0)).cast("bigint").alias("output_rows"),
    )


def playlist_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per published playlist: rows, distinct tracks and credits, total length and plays."""
    t = LibraryPipeline(spark, root).playlist_tracks
    return t.groupBy("library_id", "playlist").agg(
        _count().alias("rows"),
        F.countDistinct("track_id").alias("distinct_tracks"),
        F.countDistinct("artist").alias("distinct_credits"),
        F.sum("duration_seconds").alias("total_seconds"),
        _plays().alias("plays"),
    )


def playlist_artist_rows(p: LibraryPipeline) -> DataFrame:
    """Published playlist rows expanded to individual artists with the updated catalog."""
    return C.expand_by_artist(p.playlist_tracks, p.catalog_after)


def artist_playlist_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per library and individual artist, distinct playlists containing the artist."""
    rows = playlist_artist_rows(LibraryPipeline(spark, root))
    return rows.groupBy("library_id", "artist").agg(
        F.countDistinct("playlist").alias("playlists"), _count().alias("rows")
    )
