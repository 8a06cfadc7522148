"""Jobs that run again and again as data arrives: changed and removed files, stopped runs, pushed filters."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracksmith.plans import history, incremental
from tracksmith.sources import audio as A
from tracksmith.sources.tables import Tables, instant_micros


def _bag(df) -> Counter:
    return Counter(map(str, df.collect()))


def _scans(df) -> list[str]:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")  # show all pushed filters
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in line]


def test_incremental_ingest_after_changes(spark, data_root, tmp_path):
    """Files are changed, removed and added between runs; one run stops before its commit."""
    state, listing = str(tmp_path / "state"), str(tmp_path / "audio")
    audio = Tables(spark, os.path.join(data_root, "odd")).read_raw("audio_files")
    part = F.pmod(F.xxhash64("path"), F.lit(5))
    later = F.expr("modification_time + INTERVAL 400 DAYS")
    contents = audio.where("path ILIKE '%.mp3'").select("head_bytes").first()[0]
    changed = audio.where(part == 1).withColumn("modification_time", later).withColumn("head_bytes", F.lit(bytes(contents)))
    for number, files in enumerate([audio.where(part < 3), audio.where(part == 0).union(changed).union(audio.where(part == 4)), audio.where(part == 9)]):
        files.write.parquet(f"{listing}/{number}")
        files = spark.read.parquet(f"{listing}/{number}")
        files.limit(3).write.mode("overwrite").parquet(f"{state}/v{number:08d}/tags")  # as a run leaves it that stops before its commit
        assert incremental.ingest_audio_run(spark, files, state) == number
        tags, rejects = incremental.read_ingested(spark, state)
        assert _bag(tags) == _bag(A.ingest_audio_tags(files)) and _bag(rejects) == _bag(A.audio_ingest_rejects(files))


def test_only_changed_files_are_fetched(spark, tiny):
    audio = Tables(spark, tiny).read_raw("audio_files")
    changed = audio.select("library_id", F.col("path").alias("file_path"), F.col("modification_time").cast("timestamp")).orderBy(F.desc("modification_time")).limit(3)
    fetched = incremental.fetch_changed(audio, changed.persist())
    with_contents = [scan for scan in _scans(fetched) if "head_bytes" in scan]
    assert fetched.count() == 3 and len(with_contents) == 1
    assert "GreaterThanOrEqual(modification_time" in with_contents[0] and "LessThanOrEqual(modification_time" in with_contents[0]


def test_time_filter_of_a_merge_reaches_the_scan(spark, tiny):
    records = Tables(spark, tiny).read_raw("library_records")
    middle = records.agg(F.percentile_approx(instant_micros(records, "received_at"), 0.5)).first()[0]
    late, early = history.received_between(records, middle + 1, None), history.received_between(records, None, middle)
    assert "GreaterThanOrEqual(received_at" in _scans(late)[0]
    assert late.count() + early.count() == records.count() and late.count() and early.count()
