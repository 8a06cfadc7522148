"""Mixing the sources of a corpus to target weights by dependent rounding.

Every source gets a share of the wanted words. A document of a source is then
due the same fractional number of copies, ``target / source size``. Rounding
each document by itself would miss the target by chance; here documents trade
words instead. Two documents with fractional copies are paired, and words move
from one to the other until one of them has a whole number of copies. The
direction is drawn so that every document keeps its expected copies, and the
words of the pair stay the same. What is left of a pair meets the next document.

The trades form a tree: groups of about ``GROUP`` documents are resolved side
by side, each leaves one fractional document, and those are grouped again, until
one is left per source. So a source of any size is spread over many tasks, and
its taken words differ from its target by less than one document's words.

All draws come from hashes of the documents, so reruns agree. Rows that agree
in doc_id, source and size get the same copies. Documents without words take no
words; they get the whole part of their due copies. Null sources are one source,
placed last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.tables import let, read_table, stored, words

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
GROUP = 64
SEED = 17


def source_targets(sized: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """Per source: its words, its number of documents, and the words the mix should take from it.

    A target is ``level * weight`` but at most ``most_copies`` times the source's
    words. With the sources in order of cap / weight, ``open`` is the level that
    holds if all earlier sources are capped and no later one is. It rises while
    sources are capped and falls afterwards, so its maximum is the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = sources.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1), "cap": most_copies * F.col("source_size"),
    })
    wanted = total_share * F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    levels = sources.withColumn("open", (wanted - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    target = F.least("cap", F.col("weight") * F.max("open").over(Window.partitionBy(F.lit(0))))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def _trade(state: Column, item: Column) -> Column:
    """Let the open document and the next one trade words until one of them is whole."""
    drawn = F.pmod(F.xxhash64(F.lit(SEED), state.open.draw, item.draw), F.lit(1 << 40)) / float(1 << 40)

    def has(x: Column) -> Column:
        return x.words * x.part

    def room(x: Column) -> Column:
        return x.words * (1 - x.part)

    def moved(m: Column) -> Column:
        forward = drawn * (m.ahead + m.back) < m.back
        return F.struct(
            F.when(forward, state.open).otherwise(item).alias("giver"), F.when(forward, item).otherwise(state.open).alias("taker"),
            F.when(forward, m.ahead).otherwise(m.back).alias("words"),
        )

    def with_part(x: Column, part: Column) -> Column:
        return F.struct(x.draw.alias("draw"), x.id.alias("id"), x.words.alias("words"), part.alias("part"))

    def settled(m: Column) -> Column:
        emptied = has(m.giver) <= room(m.taker)
        left = F.when(emptied, with_part(m.taker, m.taker.part + m.words / m.taker.words)).otherwise(
            with_part(m.giver, m.giver.part - m.words / m.giver.words))
        whole = F.when(emptied, F.struct(m.giver.id.alias("id"), F.lit(0).alias("extra"))).otherwise(
            F.struct(m.taker.id.alias("id"), F.lit(1).alias("extra")))
        return F.struct(left.alias("open"), F.concat(state.done, F.array(whole)).alias("done"))

    amounts = F.struct(F.least(has(state.open), room(item)).alias("ahead"), F.least(has(item), room(state.open)).alias("back"))
    return let(let(amounts, moved), settled)


def _resolve(items: DataFrame) -> DataFrame:
    """Settle all but one document of each (source, bucket): the open one, and ``done`` with 0 or 1 extra copies."""
    item = F.struct((-F.col("words")).alias("order"), F.struct("draw", "id", "words", "part").alias("item"))
    ordered = F.transform(F.array_sort(F.collect_list(item)), lambda x: x.item)  # long ones first: what is left over is short
    groups = items.groupBy("source", "bucket").agg(ordered.alias("all"))
    none = F.array().cast("array<struct<id:struct<doc_id:bigint,size:bigint>,extra:int>>")
    start = F.struct(F.col("all")[0].alias("open"), none.alias("done"))
    return groups.select("source", "bucket", F.aggregate(F.slice("all", 2, F.size("all")), start, _trade).alias("x")).select(
        "source", "bucket", "x.open", "x.done")


def copies_to_take(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Per distinct (doc_id, source, size): n_rows, source_size, target (of the source) and whole ``copies`` of each row."""
    size = F.size(words(F.col("text"))).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size"))
    sized = stored(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "mix-sizes")
    each_row = sized.withColumn("size", F.col("size") * F.col("n_rows"))
    targets = stored(source_targets(each_row, weights, total_share, most_copies), "mix-targets")

    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source).withColumns({
        "whole": F.floor(due), "part": due - F.floor(due), "words": F.col("size") * F.col("n_rows") * 1.0,
        "draw": F.xxhash64(F.lit(SEED), "doc_id", "size"), "id": F.struct("doc_id", "size"),
    })
    buckets = F.ceil(F.col("n_docs") / GROUP)
    level = placed.where("part > 0 and words > 0").select(
        "source", F.pmod(F.xxhash64("draw"), buckets).alias("bucket"), "draw", "id", "words", "part")
    n_buckets = -(-(targets.agg(F.max("n_docs")).first()[0] or 1) // GROUP)
    settled = []
    while True:
        resolved = stored(_resolve(level), "mix-level")
        settled.append(resolved.select("source", F.inline("done")))
        if n_buckets <= 1:
            break
        n_buckets = -(-n_buckets // GROUP)
        level = resolved.select("source", F.floor(F.col("bucket") / GROUP).alias("bucket"), "open.*")
    drawn = F.pmod(F.xxhash64(F.lit(SEED + 1), "open.draw"), F.lit(1 << 40)) / float(1 << 40)
    settled.append(resolved.select("source", "open.id", (drawn < F.col("open.part")).cast("int").alias("extra")))
    extra = reduce(DataFrame.unionByName, settled).select(
        F.col("source").alias("_source"), F.col("id.doc_id").alias("_doc"), F.col("id.size").alias("_size"), "extra")
    same = placed.doc_id.eqNullSafe(extra._doc) & placed.source.eqNullSafe(extra._source) & (placed.size == extra._size)
    return placed.join(extra, same, "left").select(
        "doc_id", placed.source, placed.size, "n_rows", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: its size in words, its source's target and the words the mix takes."""
    decided = copies_to_take(read_table(spark, folder, "documents"))
    each = F.explode(F.sequence(F.lit(1), F.col("n_rows")))
    return decided.withColumn("_", each).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_table(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it."""
    decided = copies_to_take(docs).select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    sized = docs.withColumn("_words", F.size(words(F.col("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    taken = sized.join(decided.where("_copies > 0"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
