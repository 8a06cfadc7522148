"""Exact duplicates found by a stream that remembers every text it has seen.

Texts are equal when they agree after all ASCII white space is deleted. The
documents arrive as a stream. Its state, kept on disk by the state store and in the
checkpoint folder, holds for each digest how many documents had it, and the best of
them: its length, its doc_id, and where its content lies (file and row). The state
has no expiry, so a copy is recognised however late it comes. Copies are combined
before they are shuffled; a text with millions of copies is a row per task.

A digest seen before is a hit, not yet a proof. All documents of digests with hits are
compared byte by byte, by grouping on the text itself, so texts that only share a digest
part again.

Of equal texts the document with the most characters stays, then the smallest doc_id, then
the first row in file order. Null text counts as empty. Every row gets a result, also
rows that repeat a doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import SPACES, stored
from tracksmith.session import shared_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's store would otherwise reserve megabytes of disk in advance, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def bare_text(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def text_digest(text: Column) -> Column:
    return F.sha2(bare_text(text), 256)


def _place() -> Column:
    """What decides between equal texts: long ones first, then doc_id, then where the row lies."""
    return F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("shortness"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def follow_stream(spark: SparkSession, path: str, digest=text_digest) -> DataFrame:
    """Run the documents at ``path`` through the stream; per digest: n (documents that had it) and ``best`` of them."""
    state, updates = shared_dir(spark, "seen-texts"), shared_dir(spark, "seen-updates")
    schema = spark.read.parquet(path).schema
    either = f"{path[:-1]}[{path[-1]}]"  # as a pattern, the path may name a single file or a folder of files
    arriving = spark.readStream.schema(schema).parquet(either).select(digest(F.col("text")).alias("digest"), _place().alias("place"))
    seen = arriving.groupBy("digest").agg(F.count("*").alias("n"), F.min("place").alias("best"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = seen.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", state).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
    if query.lastProgress is None or not _written(spark, updates):
        return spark.createDataFrame([], "digest string, n long, best struct<shortness:int,doc_id:long,file:string,row:long>")
    latest = spark.read.parquet(updates).groupBy("digest").agg(F.max_by(F.struct("n", "best"), "batch").alias("last"))
    return latest.select("digest", "last.*")


def _written(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def duplicates_at(spark: SparkSession, path: str, digest=text_digest) -> DataFrame:
    """Per row of the documents at ``path``: doc_id, keep_id, group_size, kept, text_sha256."""
    seen = stored(follow_stream(spark, path, digest), "seen")
    docs = spark.read.parquet(path)
    hits = seen.where("n > 1").select("digest")
    compared = docs.select(digest(F.col("text")).alias("digest"), bare_text(F.col("text")).alias("bare"), _place().alias("place")).join(hits, "digest")
    groups = compared.groupBy("bare").agg(F.first("digest").alias("digest"), F.count("*").alias("n"), F.min("place").alias("best"))
    # The digest stands for the text unless several texts share it; only then is the text itself named, by a second digest.
    proven = groups.select("digest", F.xxhash64("bare").alias("check"), "n", "best").unionByName(
        seen.where("n = 1").select("digest", F.lit(None).cast("long").alias("check"), "n", "best"))
    rows = docs.select(F.col("doc_id"), digest(F.col("text")).alias("digest"), F.xxhash64(bare_text(F.col("text"))).alias("own"),
                       F.sha2(bare_text(F.col("text")), 256).alias("text_sha256"), _place().alias("place"))
    proven = stored(proven, "proven-texts")
    same = (rows.digest == proven.digest) & (proven.check.isNull() | (rows.own == proven.check))
    return rows.join(proven, same).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("place") == F.col("best")).alias("kept"), "text_sha256")


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the ``documents`` table."""
    return duplicates_at(spark, f"{folder.rstrip('/')}/documents.parquet")
