"""Graph jobs over artists: communities, playlist centrality and alias chains.

Artist graphs here are defined by co-membership (two artists share a credit,
or share a playlist). Materialising every pair of a group would grow with
the square of the group, so each algorithm works on the bipartite
membership table (artist, group) instead:

* connected components alternate "group label = min over its artists" and
  "artist label = min over its groups" until no label changes;
* PageRank over pair weights w(a, b) = number of groups holding both uses
  sum_b r(b) w(b, a) / W(b) = sum_{g containing a} (S_g - r(a) / W(a)), with
  S_g the sum of r(b) / W(b) over the members of g and W(a) = sum_g (|g| - 1).

Each iteration is a few keyed aggregations and joins; every step is
materialised with ``checkpoint()`` in the cluster's shared checkpoint
folder, which keeps plans small and lets a lost executor's work be read
back instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.plans.pipeline import LibraryPipeline
from tracksmith.plans.reports import playlist_artist_rows

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9
PAGERANK_MAX_ITERATIONS = 200


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and cut the lineage of an iterative step (reliable checkpoint)."""
    return df.checkpoint(eager=True)


def connected_components(memberships: DataFrame, node: str = "artist", group: str = "group") -> DataFrame:
    """(node, component_id, size): component_id is the smallest node reachable through shared groups.

    Each round propagates the smallest label through the groups and then
    jumps pointers (a node takes its label's label), so labels travel
    exponentially far per round instead of one group per round.
    """
    edges = _cut(memberships.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct())
    labels = _cut(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        group_label = edges.join(labels, "node").groupBy("grp").agg(F.min("label").alias("glabel"))
        proposed = edges.join(group_label, "grp").groupBy("node").agg(F.min("glabel").alias("new"))
        step = labels.join(proposed, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("new", "label")).alias("next")
        )
        hop = step.select(F.col("node").alias("_n"), F.col("next").alias("_hop"))
        jumped = step.join(hop, step.next == hop._n, "left").select(
            "node", "label", F.least("next", F.coalesce("_hop", "next")).alias("next")
        )
        jumped = _cut(jumped)
        changed = jumped.where(F.col("next") != F.col("label")).limit(1).count()
        labels = _cut(jumped.select("node", F.col("next").alias("label")))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node), F.col("label").alias("component_id"), "size"
    )


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Individual artists grouped into communities linked by shared credits."""
    cat = LibraryPipeline(spark, root).catalog_after.where(F.col("artist").isNotNull())
    return connected_components(cat.select("artist", F.col("credit").alias("group")))


def co_membership_pagerank(memberships: DataFrame, node: str = "artist", damping: float = DAMPING) -> DataFrame:
    """(node, rank): PageRank of the weighted graph of nodes sharing groups (see module notes).

    Iterates from r = 1/N until the L1 change falls below the tolerance;
    the mass of nodes without links is spread evenly, as in the definition.
    """
    m = _cut(memberships.select(F.col(node).alias("node"), "group").distinct())
    group_size = m.groupBy("group").agg(F.count(F.lit(1)).alias("gsize"))
    nodes = _cut(
        m.join(group_size, "group")
        .groupBy("node")
        .agg(F.sum(F.col("gsize") - 1).alias("w"), F.count(F.lit(1)).alias("k"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias(node), F.lit(0.0).alias("rank"))
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    for _ in range(PAGERANK_MAX_ITERATIONS):
        share = ranks.select("node", F.when(F.col("w") > 0, F.col("rank") / F.col("w")).otherwise(F.lit(0.0)).alias("share"))
        per_group = m.join(share, "node").groupBy("group").agg(F.sum("share").alias("s"))
        incoming = (
            m.join(per_group, "group").groupBy("node").agg(F.sum("s").alias("s_total"))
        )
        dangling = ranks.agg(F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("rank"))), F.lit(0.0)).alias("_d"))
        new = (
            ranks.join(incoming, "node", "left")
            .join(F.broadcast(dangling), how="cross")
            .select(
                "node", "w", "k", "rank",
                (
                    F.lit(base)
                    + F.lit(damping)
                    * (
                        F.coalesce("s_total", F.lit(0.0))
                        - F.when(F.col("w") > 0, F.col("k") * F.col("rank") / F.col("w")).otherwise(F.lit(0.0))
                        + F.col("_d") / F.lit(n)
                    )
                ).alias("new_rank"),
            )
        )
        new = _cut(new)
        delta = new.agg(F.sum(F.abs(F.col("new_rank") - F.col("rank"))).alias("d")).collect()[0]["d"] or 0.0
        ranks = new.select("node", "w", "k", F.col("new_rank").alias("rank"))
        if delta < PAGERANK_TOLERANCE:
            break
    return ranks.select(F.col("node").alias(node), "rank")


def artist_rank_by_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by PageRank in the graph of artists sharing playlists."""
    rows = playlist_artist_rows(LibraryPipeline(spark, root))
    memberships = rows.select("artist", F.struct("library_id", "playlist").alias("group"))
    return co_membership_pagerank(memberships)


def alias_targets(catalog: DataFrame) -> DataFrame:
    """(name, target): a credit whose non-null artists are one other name points to it."""
    named = catalog.where(F.col("artist").isNotNull())
    grouped = named.groupBy("credit").agg(F.countDistinct("artist").alias("_n"), F.min("artist").alias("target"))
    return grouped.where((F.col("_n") == 1) & (F.col("target") != F.col("credit"))).select(
        F.col("credit").alias("name"), "target"
    )


def resolve_aliases(catalog: DataFrame) -> DataFrame:
    """(credit, artist, resolved, hops): each catalog artist followed through alias targets."""
    pairs = catalog.where(F.col("artist").isNotNull()).select("credit", "artist").distinct()
    targets = alias_targets(catalog).cache()
    active = pairs.select(F.col("artist").alias("start")).distinct().select(
        "start", F.col("start").alias("cur"), F.array("start").alias("seen"), F.lit(0).alias("hops")
    )
    done = None
    while True:
        step = active.join(targets, active.cur == targets.name, "left")
        moves = F.col("target").isNotNull() & ~F.array_contains("seen", F.col("target"))
        advanced = step.where(moves).select(
            "start", F.col("target").alias("cur"), F.array_append("seen", F.col("target")).alias("seen"), (F.col("hops") + 1).alias("hops")
        )
        finished = step.where(~moves | F.col("target").isNull()).select("start", "cur", "hops")
        done = _cut(finished if done is None else done.unionByName(finished))
        active = _cut(advanced)
        if active.limit(1).count() == 0:
            break
    resolved = done.select("start", F.col("cur").alias("resolved"), F.col("hops").cast("int"))
    return pairs.join(resolved, pairs.artist == resolved.start).select("credit", "artist", "resolved", "hops")


def resolve_alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog credit mapped through alias chains to its final artist name."""
    return resolve_aliases(LibraryPipeline(spark, root).tables.credit_catalog)
