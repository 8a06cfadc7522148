"""Session settings and shared storage locations.

Jobs that keep state between runs (catalog appends, incremental ingest,
streaming checkpoints) write below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. It is read from the session and never replaced:
a cluster names a folder every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; applied by ``configure`` where unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session does not set explicitly."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder below the shared checkpoint folder for ``name`` (a fresh one if ``unique``)."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{checkpoint_root(spark)}/tracksmith/{name}{suffix}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint folder and read back, so later steps have a short plan."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
