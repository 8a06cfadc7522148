"""Join keys: normalisation, file-name keys and Location URLs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracksmith.functions.text import file_key, location_file_key, normalize_key

CASES = [
    (normalize_key, None, ""),
    (normalize_key, "\tÁNA  Bo\u3000", "ána  bo"),
    (normalize_key, "\x1cX\x1f", "x"),
    (file_key, "D:/Music\\Ana\\01 Song.MP3", "01 song.mp3"),
    (file_key, "/Users/a/Music/Bo/ 02 Tune.m4a ", "02 tune.m4a"),
    (location_file_key, "file://localhost/D:/M/01%20Caf%C3%A9.mp3", "01 café.mp3"),
    (location_file_key, "file://localhost/D:/M/a+b.mp3", "a+b.mp3"),
    (location_file_key, "file://localhost/D:/M/100%.mp3", "100%.mp3"),
    (location_file_key, "file://localhost/D:/M/a%2Fb.mp3", "b.mp3"),
    (location_file_key, "file:///Users/x/Music/03%20Intro.M4A", "03 intro.m4a"),
    (location_file_key, None, ""),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_key(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn(F.col("v")).alias("k")).first()["k"] == expected
