"""The document tables of a corpus, and tables kept between the steps of a job."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.session import shared_dir

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


_ARCHIVE = "tracksmith-package"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for the functions that run there."""
    if not any(_ARCHIVE in file for file in spark.sparkContext.listFiles):
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{_ARCHIVE}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Unlike a cached table it survives the loss of executors, and later steps
    start from the files instead of from the whole plan.
    """
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space); none for null or blank text."""
    tidy = F.trim(F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES)))
    return F.when(tidy == "", F.array().cast("array<string>")).otherwise(F.split(tidy, " +"))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]
