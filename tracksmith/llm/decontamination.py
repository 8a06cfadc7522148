"""Finding benchmark passages in a corpus: SimHash over item-sized windows.

An item's shingles are its runs of ``SHINGLE`` words in lower case. A document
holds an item if a window as long as the item has at least 80% weighted similarity
to it: common over joint shingles, repeats counted.

1. Such a window shares at least 80% of the item's shingles, in any order. All windows
   are looked at in which so many places hold a shingle of the item.
2. Window and item get a 64-bit SimHash each. Fingerprints that differ in at most
   ``RADIUS`` bits agree in one of ``RADIUS + 1`` blocks at least, so an equality join on
   item, block and its bits finds all of them. At 80% similarity the distance is
   about 10 bits with a deviation of 3.
3. The exact similarity of the shingles decides.

Only texts with such windows are moved between executors; all others are read where they are.

Documents are identified by their text's digest while they are searched, so null
or repeated doc_ids don't matter and copies share their windows. Items of fewer
than ``SHINGLE`` words have no shingle and match nothing, as do null and blank texts.
A document shorter than an item is one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import let, read_table, stored, words

SHINGLE = 5
LEAST_SIMILARITY = 0.8
RADIUS = 19
# Up to so many benchmark shingles (40 bytes each) are sent to all executors; more are joined by a shuffle.
MOST_SENT_SHINGLES = 500_000
# Up to so many digests of texts (about 100 bytes each) are sent to all executors to choose texts where they are.
MOST_SENT_KEYS = 1_000_000


def _shingles(tokens: Column) -> Column:
    """Hashes of all runs of SHINGLE words, in order; none for a shorter text."""
    def hashed(found: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(found) - SHINGLE)
        each = F.transform(places, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(SHINGLE))))
        return F.when(F.size(found) >= SHINGLE, each).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashed)


def _digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority of that bit among the shingles."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, b).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks of nearly equal width."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(edges, edges[1:], strict=False)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common over joint shingles of two lists, each shingle as often as it occurs."""
    def times(x: Column, value: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == value))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def _starts(places: Column, n_words: Column) -> Column:
    """Where windows of ``n_words`` begin that hold enough of the (sorted) places for LEAST_SIMILARITY."""
    n_shingles = n_words - SHINGLE + 1
    least = F.ceil(n_shingles * LEAST_SIMILARITY - 1e-6).cast("int")

    def around(first: Column, i: Column) -> Column:
        begin = F.greatest(F.lit(0), F.get(places, i + least - 1) - n_shingles + 1)
        return F.when(begin <= first, F.sequence(begin, first)).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.flatten(F.transform(F.slice(places, 1, F.greatest(F.lit(0), F.size(places) - least + 1)), around)))


def _sent(keys: DataFrame) -> DataFrame:
    """Stored digests, to be sent to all executors unless there are too many, so that a join moves no other texts."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT_KEYS else keys


def texts_with_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """text_key, text and windows of the documents whose text_key is in ``windows`` (stored, one row per text_key)."""
    texts = docs.select(_digest(F.col("text")).alias("text_key"), "text")
    return texts.join(_sent(windows.select("text_key")), "text_key", "left_semi").join(windows, "text_key")


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per text and item it holds: text_key (digest of the text), item_id, first_word, similarity of the best window."""
    tokens = words(F.lower("text"))
    items = benchmark.select("item_id", F.size(tokens).alias("n_words"), _shingles(tokens).alias("item")).where(F.size("item") > 0)
    items = stored(items.withColumn("item_print", simhash(F.col("item"))), "benchmark-items")
    places = items.select("item_id", "n_words", F.explode(F.array_distinct("item")).alias("shingle"))
    if places.count() <= MOST_SENT_SHINGLES:
        places = F.broadcast(places)

    keyed = docs.select(_digest(F.col("text")).alias("text_key"), _shingles(tokens).alias("all"))
    hits = keyed.select("text_key", F.posexplode("all").alias("place", "shingle")).join(places, "shingle")
    shared = hits.groupBy("text_key", "item_id", "n_words").agg(F.sort_array(F.collect_set("place")).alias("places"))
    shared = shared.withColumn("starts", _starts(F.col("places"), F.col("n_words"))).where(F.size("starts") > 0)
    each = F.transform("starts", lambda start: F.struct(start.alias("start"), "n_words", "item_id"))
    windows = stored(shared.groupBy("text_key").agg(F.flatten(F.collect_list(each)).alias("windows")), "benchmark-windows")

    cut = F.transform("windows", lambda w: F.struct(
        w.start.alias("start"), w.n_words.alias("n_words"), w.item_id.alias("item_id"),
        F.slice("all", F.least(w.start, F.greatest(F.lit(0), F.size("all") - w.n_words + SHINGLE - 1)) + 1, w.n_words - SHINGLE + 1).alias("window")))
    found = texts_with_windows(docs, windows).select("text_key", "windows", _shingles(tokens).alias("all")).select("text_key", F.inline(cut)).distinct()
    prints = stored(found.withColumn("window_print", simhash(F.col("window"))), "benchmark-prints")

    left = prints.select("*", F.posexplode(_blocks(F.col("window_print"))).alias("block", "bits"))
    right = items.drop("n_words").select("*", F.posexplode(_blocks(F.col("item_print"))).alias("block", "bits"))
    near = left.join(right, ["item_id", "block", "bits"]).where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    pairs = near.dropDuplicates(["text_key", "start", "item_id"]).withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    best = pairs.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy("text_key", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
    return stored(best.select("text_key", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity"), "benchmark-found")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and ``benchmark`` item it holds: where the item begins (words before it) and how similar the window is."""
    docs = read_table(spark, folder, "documents")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", _digest(F.col("text")).alias("text_key")).join(found, "text_key").drop("text_key")


def clean_table(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = _sent(find_items(docs, benchmark).select("text_key").distinct())
    return docs.withColumn("_key", _digest(F.col("text"))).join(found, F.col("_key") == found.text_key, "left_anti").drop("_key")
