"""Per-group ranking that does not put a whole group in one task.

``top_k_per_group`` is a ``row_number() <= k`` filter over a window. Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
map task sends at most k rows per group and a library holding a tenth of
all tracks still costs k rows per map task, not a tenth of the data in one
task.

``number_within_groups`` numbers every row of each group 1..n without gaps.
A window partitioned by the group would sort a whole group in one task, so
instead the rows are range-partitioned by (group, order) (a hot group spans
many partitions), each row's index inside its partition is read from
``monotonically_increasing_id`` (whose low 33 bits are the row's index in
its partition), and a small per-(partition, group) table of counts gives
each partition's offset within the group. The sorted rows are persisted
so the offsets and the numbering read one sort, and the offsets (one row
per partition and group) are broadcast under a checked row bound.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_33_BITS = (1 << 33) - 1
# Largest offset table (one row per partition and group) that is broadcast; beyond it, a shuffle join.
MAX_BROADCAST_OFFSETS = 1_000_000


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_within_groups(df: DataFrame, group_cols: list[str], order: list[Column], pos_col: str = "position") -> DataFrame:
    """Number every row of each group 1..n by ``order`` (which must be total)."""
    sort_keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    tagged = (
        df.orderBy(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    per_part = tagged.groupBy("_part", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # The sorted rows are already grouped by partition; joining the offsets by a
    # shuffle would move them all again, so the offsets are broadcast when their
    # row count (at most partitions + groups) is under the bound.
    offsets = offsets.persist(StorageLevel.MEMORY_AND_DISK)
    small = offsets.limit(MAX_BROADCAST_OFFSETS + 1).count() <= MAX_BROADCAST_OFFSETS
    joined = tagged.join(F.broadcast(offsets) if small else offsets, ["_part", *group_cols], "inner")
    return joined.withColumn(pos_col, F.col("_idx") - F.col("_first") + F.col("_offset") + 1).drop(
        "_part", "_idx", "_first", "_offset"
    )
