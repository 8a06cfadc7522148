"""Models and similarity search over audio features and listening history.

* ``predict_genre``: a random forest on tempo, danceability, tuning, duration,
  the 24 spectrum bands and the three colours (as red, green and blue)
  fills in missing genre tags.
* ``predict_rating``: a shallow random forest (many depth-3 trees, which
  generalise from small libraries) on listening behaviour suggests ratings
  for unrated tracks, clipped to [0, 100].
* ``similar_tracks_by_spectrum``: the ten nearest files of the same library
  by Euclidean distance over the spectrum. Each library is cut into blocks of
  bounded size, and a file is compared with every block that can hold one of
  its nearest files, so the result is exact for libraries of any size.
* ``spectrum_clusters``: a sound profile per file from k-means on scaled
  spectrum and audio features.
* ``fuzzy_match_unmatched``: a third matching tier pairing still-unmatched
  files with unused library tracks of similar title, artist and duration,
  blocked on duration so only tracks within a few seconds are compared.

All training and scoring runs in Spark ML. Training input is
checkpointed first, with one partition per core, so the many passes of
tree learning read compact feature rows instead of re-running the parsing
lineage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.functions.text import normalize_key
from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.plans.reports import spectrum_bands

SEED = 7
BANDS = 24
NEIGHBOURS = 10
BLOCK = 4000  # files compared with each other at once
ROWS_AT_ONCE = 250
MISSING = -1.0


def _training_input(df: DataFrame) -> DataFrame:
    """Materialise training rows once, spread over the cluster's cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism).checkpoint()


# Features ----------------------------------------------------------------------------
def _hex_byte(c: Column, i: int) -> Column:
    ok = c.rlike(r"^[0-9A-Fa-f]{6}\z")
    return F.when(ok, F.conv(F.substring(c, 2 * i + 1, 2), 16, 10).cast("double"))


def audio_features(file_tags: DataFrame) -> tuple[DataFrame, list[str]]:
    """File rows with numeric feature columns (missing as -1) and their names."""
    bands, valid = spectrum_bands(F.col("spectrum"))
    cols: dict[str, Column] = {
        "f_bpm": F.col("bpm"),
        "f_dance": F.col("danceability"),
        "f_tuning": F.col("tuning"),
        "f_duration": F.col("duration_seconds"),
    }
    for i in range(BANDS):
        cols[f"f_band{i}"] = F.when(valid, bands[i])
    for name in ("tempo_color", "color", "tempo_timbre_color"):
        for i, ch in enumerate("rgb"):
            cols[f"f_{name}_{ch}"] = _hex_byte(F.col(name), i)
    df = file_tags.withColumns({k: F.coalesce(v.cast("double"), F.lit(MISSING)) for k, v in cols.items()})
    return df, list(cols)


def _genre_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestClassifier(numTrees=60, maxDepth=12, seed=SEED, featureSubsetStrategy="sqrt"),
        ]
    )


def genre_model_holdout(spark: SparkSession, root: str) -> tuple[float, float]:
    """(held-out accuracy, accuracy of the most frequent genre) on a random fifth of tagged files."""
    tags, features = audio_features(LibraryPipeline(spark, root).file_tags)
    tagged = _training_input(tags.where(F.col("genre").isNotNull()))
    train, test = tagged.randomSplit([0.8, 0.2], seed=SEED)
    model = _genre_pipeline(features).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    predicted = scored.withColumn("_pred", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1))
    acc = scored.count() and predicted.agg(F.avg((F.col("_pred") == F.col("genre")).cast("double"))).collect()[0][0]
    top = train.groupBy("genre").count().orderBy(F.col("count").desc(), "genre").first()["genre"]
    base = test.agg(F.avg((F.col("genre") == F.lit(top)).cast("double"))).collect()[0][0]
    return float(acc or 0.0), float(base or 0.0)


def predict_genre(spark: SparkSession, root: str) -> DataFrame:
    """A predicted genre for every readable file without a genre tag."""
    tags, features = audio_features(LibraryPipeline(spark, root).file_tags)
    model = _genre_pipeline(features).fit(_training_input(tags.where(F.col("genre").isNotNull())))
    labels = model.stages[0].labels
    scored = model.transform(tags.where(F.col("genre").isNull()))
    to_genre = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels)
    return to_genre.transform(scored).select("library_id", "file_path", "predicted_genre")


def rating_features(tracks: DataFrame) -> tuple[DataFrame, list[str]]:
    days_since_play = F.timestamp_diff("DAY", F.col("play_date_utc"), F.col("snapshot_at"))
    cols = {
        "f_plays": F.coalesce(F.col("play_count"), F.lit(0)),
        "f_days_since_play": days_since_play,
        "f_year": F.col("year"),
        "f_total_time": F.col("total_time_ms"),
        "f_bit_rate": F.col("bit_rate"),
        "f_album_rating": F.col("album_rating"),
    }
    df = tracks.withColumns({k: F.coalesce(v.cast("double"), F.lit(MISSING)) for k, v in cols.items()})
    df = df.withColumn("genre_key", F.coalesce(F.col("genre"), F.lit("")))
    return df, list(cols) + ["f_genre"]


def _rating_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestRegressor(labelCol="label", numTrees=100, maxDepth=3, minInstancesPerNode=5, seed=SEED),
        ]
    )


def _with_genre(rows: DataFrame, rated: DataFrame) -> DataFrame:
    """``rows`` with their genre as a number: the mean rating it has among the rated tracks, however many genres there are."""
    means = rated.groupBy("genre_key").agg(F.avg("label").alias("genre_mean"))
    return rows.join(means, "genre_key", "left").withColumn("f_genre", F.coalesce("genre_mean", F.lit(MISSING))).drop("genre_mean")


def _rated(tracks: DataFrame) -> DataFrame:
    return tracks.where(F.col("rating").isNotNull() & ~F.coalesce(F.col("rating_computed"), F.lit(False))).withColumn(
        "label", F.col("rating").cast("double")
    )


def rating_model_holdout(spark: SparkSession, root: str) -> tuple[float, float]:
    """(held-out mean absolute error, error of predicting the training mean)."""
    tracks, features = rating_features(LibraryPipeline(spark, root).library_tracks)
    train, test = _training_input(_rated(tracks)).randomSplit([0.8, 0.2], seed=SEED)
    train, test = _with_genre(train, train), _with_genre(test, train)
    model = _rating_pipeline(features).fit(train)
    mean = train.agg(F.avg("label")).collect()[0][0]
    scored = model.transform(test)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    mae = scored.agg(F.avg(F.abs(clipped - F.col("label")))).collect()[0][0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("label")))).collect()[0][0]
    return float(mae or 0.0), float(base or 0.0)


def predict_rating(spark: SparkSession, root: str) -> DataFrame:
    """A suggested rating in [0, 100] for every library track without one."""
    tracks, features = rating_features(LibraryPipeline(spark, root).library_tracks)
    rated = _training_input(_rated(tracks))
    model = _rating_pipeline(features).fit(_with_genre(rated, rated))
    scored = model.transform(_with_genre(tracks.where(F.col("rating").isNull()), rated))
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    return scored.select("library_id", "track_id", clipped.alias("predicted_rating"))


# Spectrum neighbours --------------------------------------------------------------------
def valid_spectra(file_tags: DataFrame) -> DataFrame:
    bands, valid = spectrum_bands(F.col("spectrum"))
    return file_tags.where(F.col("spectrum").isNotNull() & valid).select("library_id", "file_path", bands.alias("bands"))


def _nearest(asking: pa.Table, files: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``files`` for each asking file, ties by path."""
    files = files.sort_by("file_path")
    theirs, x, y = files["file_path"].to_pylist(), *(
        np.array(t["bands"].combine_chunks().flatten()).reshape(-1, BANDS) for t in (asking, files))
    place, rows = {path: i for i, path in enumerate(theirs)}, []
    for begin in range(0, len(x) if theirs else 0, ROWS_AT_ONCE):
        part = x[begin : begin + ROWS_AT_ONCE]
        squares = np.zeros((len(part), len(y)))
        for band in range(BANDS):
            squares += (part[:, band, None] - y[None, :, band]) ** 2
        names = asking["file_path"][begin : begin + len(part)].to_pylist()
        for i, name in enumerate(names):
            if name in place:
                squares[i, place[name]] = np.inf
        furthest = np.partition(squares, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1]
        for name, row, most in zip(names, squares, furthest, strict=True):
            near = np.flatnonzero((row <= most) & (row < np.inf))
            near = near[np.argsort(row[near], kind="stable")][:k]
            rows.extend((name, theirs[j], d) for j, d in zip(near.tolist(), np.sqrt(row[near]).tolist(), strict=True))
    name, neighbour, distance = zip(*rows, strict=True) if rows else ((), (), ())
    library = asking["library_id"][0].as_py() if rows else None
    return pa.table({"library_id": pa.array([library] * len(rows), pa.int64()), "file_path": pa.array(name, pa.string()),
                     "neighbor_path": pa.array(neighbour, pa.string()), "distance": pa.array(distance, pa.float64())})


def spectrum_neighbours(points: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """For each point, its ``k`` nearest points of the same library.

    The level, the sum of the bands over the root of their number, differs between two
    points by no more than their distance. Each library is cut into blocks along it. A point
    is compared with its own block first, then with all blocks that its k-th distance reaches.
    """
    columns = "library_id long, file_path string, neighbor_path string, distance double"
    total = F.aggregate("bands", F.lit(0.0), lambda total, band: total + band)
    points = points.select(F.col("library_id").cast("long").alias("library_id"), "file_path", "bands", (total / math.sqrt(BANDS)).alias("level"))
    points = points.repartitionByRange("library_id", "level").withColumn("part", F.spark_partition_id()).checkpoint()
    number = F.row_number().over(Window.partitionBy("part", "library_id").orderBy("level", "file_path"))
    points = points.withColumn("home", F.concat_ws(":", "library_id", "part", F.floor((number - 1) / block))).drop("part").checkpoint()

    def compared(asking: DataFrame, files: DataFrame) -> DataFrame:
        """Points with the columns ``home`` and ``block`` against the files of that block."""
        keys, sent = ("home", "block"), ("home", "block", "library_id", "file_path", "bands")
        theirs = files.select(*(F.col(name).alias(name) for name in sent))  # columns of their own, as both come from the same points
        return asking.select(*sent).groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInArrow(
            lambda left, right: _nearest(left, right, k), columns)

    near = points.select("home", "library_id", "file_path", "bands").groupBy("home").applyInArrow(
        lambda group: _nearest(group, group, k), columns).checkpoint()
    reach = near.groupBy("library_id", "file_path").agg(F.count("*").alias("n"), F.max("distance").alias("furthest"))
    blocks = points.groupBy("library_id", F.col("home").alias("block")).agg(F.min("level").alias("low"), F.max("level").alias("high"))
    # A little more than the distance, for rounding.
    far = F.when(F.col("n") >= k, F.col("furthest") * (1 + 1e-9) + 1e-9).otherwise(float("inf"))
    asking = points.join(reach, ["library_id", "file_path"], "left").withColumn("far", far).join(blocks, "library_id").where(
        (F.col("block") != F.col("home")) & (F.col("low") <= F.col("level") + F.col("far")) & (F.col("high") >= F.col("level") - F.col("far")))
    pairs = asking.select("home", "block").distinct()
    files = points.withColumnRenamed("home", "block").join(pairs, "block")
    w = Window.partitionBy("library_id", "file_path").orderBy("distance", "neighbor_path")
    return near.union(compared(asking, files)).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def similar_tracks_by_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Each file's ten nearest files of its library by spectrum."""
    return spectrum_neighbours(valid_spectra(LibraryPipeline(spark, root).file_tags))


def spectrum_clusters(spark: SparkSession, root: str, profiles: int = 8) -> DataFrame:
    """A sound profile per file from k-means on scaled spectrum and audio features."""
    tags, features = audio_features(LibraryPipeline(spark, root).file_tags.where(F.col("spectrum").isNotNull()))
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(tags)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=profiles, seed=SEED, maxIter=30).fit(scaled)
    return model.transform(scaled).select("library_id", "file_path", F.col("prediction").cast("int").alias("profile"))


# Third matching tier ---------------------------------------------------------------------
DURATION_TOLERANCE_S = 2.0
MIN_SIMILARITY = 0.8


def _similarity(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - F.levenshtein(a, b) / longest)


def fuzzy_match_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched files paired with the most similar unused library track of their library.

    Candidates share the library and lie within two seconds of duration
    (blocked on whole seconds, so each file meets only tracks of nearby
    length); title and artist must each be at least 80% similar by edit
    distance. Each file keeps its best candidate.
    """
    p = LibraryPipeline(spark, root)
    files = p.unmatched.where(F.col("duration_seconds").isNotNull()).select(
        "library_id", "file_path", "duration_seconds",
        normalize_key("title").alias("_ft"), normalize_key("tag_artist").alias("_fa"),
        F.explode(F.sequence(F.floor(F.col("duration_seconds") - DURATION_TOLERANCE_S).cast("bigint"),
                             F.ceil(F.col("duration_seconds") + DURATION_TOLERANCE_S).cast("bigint"))).alias("_sec"),
    )
    used = p.matched.where(F.col("track_id").isNotNull()).select("library_id", "track_id").distinct()
    tracks = p.library_tracks.where(F.col("total_time_ms").isNotNull()).join(used, ["library_id", "track_id"], "left_anti").select(
        "library_id", "track_id", (F.col("total_time_ms") / 1000.0).alias("_secs"),
        normalize_key("name").alias("_tt"), normalize_key("artist").alias("_ta"),
        F.floor(F.col("total_time_ms") / 1000.0).cast("bigint").alias("_sec"),
    )
    pairs = files.join(tracks, ["library_id", "_sec"]).where(F.abs(F.col("duration_seconds") - F.col("_secs")) <= DURATION_TOLERANCE_S)
    scored = pairs.select(
        "library_id", "file_path", "track_id",
        _similarity(F.col("_ft"), F.col("_tt")).alias("title_similarity"),
        _similarity(F.col("_fa"), F.col("_ta")).alias("artist_similarity"),
        (F.col("duration_seconds") - F.col("_secs")).alias("duration_diff_seconds"),
    ).where((F.col("title_similarity") >= MIN_SIMILARITY) & (F.col("artist_similarity") >= MIN_SIMILARITY))
    scored = scored.withColumn("score", (F.col("title_similarity") + F.col("artist_similarity")) / 2)
    w = Window.partitionBy("library_id", "file_path").orderBy(F.col("score").desc(), F.abs("duration_diff_seconds"), "track_id")
    best = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return best.withColumn("match_tier", F.lit(3))
