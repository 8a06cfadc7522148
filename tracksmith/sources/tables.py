"""Access to the raw input tables of a deployment.

Inputs are Parquet tables in one folder, one directory or file per table:
``libraries``, ``library_records``, ``audio_files``, ``playlist_files``,
``credit_catalog`` and ``credit_rules``. Readers select only the columns a
job needs so that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TABLE_NAMES = (
    "libraries", "library_records", "audio_files", "playlist_files", "credit_catalog", "credit_rules",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``name.parquet`` if it exists, else ``name``)."""
    with_ext = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(with_ext):
        return with_ext
    return os.path.join(root, name)


def utc_instant(wall_clock: Column) -> Column:
    """A UTC wall-clock time as an instant, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_clock))


def as_instants(df: DataFrame) -> DataFrame:
    """Convert every ``timestamp_ntz`` column (UTC wall clock) to ``timestamp``."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    return df.withColumns({c: utc_instant(F.col(c)) for c in ntz}) if ntz else df


def instant_literal(df: DataFrame, column: str, micros: int) -> Column:
    """An instant (microseconds since 1970) in the type of a stored time column.

    Comparing the column itself with it lets the scan skip files and row groups, which comparing a converted column doesn't.
    """
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return F.expr(f"timestampadd(MICROSECOND, {int(micros)}L, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return F.timestamp_micros(F.lit(int(micros)))


def instant_micros(df: DataFrame, column: str) -> Column:
    """A stored time column, whatever its type, in microseconds since 1970."""
    ntz = isinstance(df.schema[column].dataType, TimestampNTZType)
    return F.unix_micros(utc_instant(F.col(column)) if ntz else F.col(column))


class Tables:
    """Lazy readers for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        """The table with UTC wall-clock columns (``timestamp_ntz``) as instants (``timestamp``)."""
        return as_instants(self.read_raw(name))

    def read_raw(self, name: str) -> DataFrame:
        """The table as stored, for jobs that filter on its times before they convert them."""
        return self.spark.read.parquet(table_path(self.root, name))

    def spread_partitions(self, name: str) -> int | None:
        """Partitions to spread ``name`` over before per-row parsing, or None if it needs none.

        A large input already has far more splits than cores; a small one
        stored as a single row group would otherwise be parsed by one task.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return cores if self.read(name).rdd.getNumPartitions() < cores else None

    def read_spread(self, name: str, keys: list[str]) -> DataFrame:
        """The table, hash-spread on its row identity ``keys`` when it has too few splits."""
        df = self.read(name)
        n = self.spread_partitions(name)
        return df.repartition(n, *keys) if n else df

    @property
    def libraries(self) -> DataFrame:
        return self.read("libraries")

    @property
    def library_records(self) -> DataFrame:
        return self.read("library_records")

    @property
    def audio_files(self) -> DataFrame:
        return self.read("audio_files")

    @property
    def playlist_files(self) -> DataFrame:
        return self.read("playlist_files")

    @property
    def credit_catalog(self) -> DataFrame:
        return self.read("credit_catalog")

    @property
    def credit_rules(self) -> DataFrame:
        return self.read("credit_rules")
