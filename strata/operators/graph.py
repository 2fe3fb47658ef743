"""Iterative graph algorithms on DataFrame edge lists: connected components of a bipartite
graph, weighted PageRank and cores.

Each round is a join of the current labels or ranks with the edges and an aggregation, planned
by Catalyst like any other query. The iteration state is checkpointed to the shared checkpoint
folder every few rounds, which keeps plans short and lets a lost executor's work be recomputed
from the last checkpoint instead of from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_path, shared_dir

CHECKPOINT_EVERY = 5
MOST_BROADCAST = 20_000


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Every few rounds a reliable checkpoint; in between, a cached copy that the caller
    releases once the next round is computed."""
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def bipartite_components(edges: DataFrame, left: str, right: str, max_rounds: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Connected components of the graph whose edges join `left` nodes to numeric `right`
    nodes. Returns (left labels, right labels), each node labelled by the smallest `right`
    value in its component. Labels are propagated right -> left -> right, with pointer jumping
    among `right` labels, until none changes."""
    shared_dir(edges.sparkSession)
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    links = links.checkpoint(eager=True)
    right_labels = links.select(right).distinct().withColumn("label", F.col(right))
    for round_no in range(1, max_rounds + 1):
        left_labels = links.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
        new_right = links.join(left_labels, left).groupBy(right).agg(F.min("label").alias("label"))
        # Pointer jumping: a node also takes its label's label, which stays in the component
        # and roughly halves the remaining distance to the component minimum each round.
        hops = new_right.select(F.col(right).alias("label"), F.col("label").alias("_hop"))
        new_right = new_right.join(hops, "label", "left").select(
            right, F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        )
        new_right = _cut(new_right, round_no)
        changed = new_right.join(right_labels.withColumnRenamed("label", "old"), right).where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        right_labels.unpersist()
        right_labels = new_right
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    left_labels = links.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
    return left_labels, right_labels


def _stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back. Unlike a checkpoint, it has its real size when the next
    round is planned, not one estimated from all rounds before."""
    path = fresh_path(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cores(links: DataFrame) -> DataFrame:
    """(node, links, core) for the graph of `links` (a, b): how many nodes each one is linked to, and the largest k for
    which it belongs to a set of nodes that are each linked to k others of the set. Repeats and the order of a
    and b don't matter; NULLs and links of a node to itself are left out.

    Every node starts from its number of links. It can't keep more than the largest h for which h of its neighbours
    have h or more, so it is lowered to that, until no node changes; what is left are the cores. A round only
    looks at nodes next to one that changed. Neighbours are counted by value before they meet, so a
    node with very many of them loads no task.

    Only up to MOST_BROADCAST changed nodes are broadcast. Files of nodes are far smaller than the nodes in memory, so
    Spark, left to choose, would send large tables through the driver in every round."""
    pairs = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
    pairs = _stored(pairs.where("a is not null and b is not null and a != b").distinct())
    degrees = _stored(pairs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links")))
    state = degrees.withColumnRenamed("links", "core")
    changed = state
    while many := changed.count():
        way = "broadcast" if many <= MOST_BROADCAST else "merge"
        around = pairs.join(changed.select(F.col("node").alias("b")).hint(way), "b", "left_semi").select(F.col("a").alias("node")).distinct()
        own = state.join(around.hint("merge"), "node", "left_semi")
        beside = pairs.join(own.select(F.col("node").alias("a"), "core").hint("merge"), "a").join(
            state.select(F.col("node").alias("b"), F.col("core").alias("_c")).hint("merge"), "b"
        )
        counted = beside.groupBy("a", "core", F.least("core", "_c").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("value")))
        kept = counted.withColumn("_kept", F.least("value", at_least)).groupBy(F.col("a").alias("node"), "core").agg(F.max("_kept").alias("_new"))
        changed = _stored(kept.where(F.col("_new") < F.col("core")).select("node", "_new"))
        state = _stored(state.join(changed.hint("merge"), "node", "left").select("node", F.coalesce("_new", "core").alias("core")))
    return degrees.join(state.hint("merge"), "node")


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 10_000,
    check_every: int = 5,
) -> DataFrame:
    """PageRank over directed weighted edges (give both directions for an undirected graph).
    Each node passes its rank to its out-neighbours in proportion to edge weight; teleport is
    uniform; nodes are those with an out-edge. Iterates until no rank moves by more than
    `tolerance`. Returns (node, rank)."""
    spark = edges.sparkSession
    shared_dir(spark)
    out_weight = edges.groupBy(src).agg(F.sum(weight).alias("_w"))
    links = (
        edges.join(out_weight, src)
        .select(F.col(src).alias("node"), F.col(dst).alias("to"), (F.col(weight) / F.col("_w")).alias("share"))
        .checkpoint(eager=True)
    )
    nodes = links.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    teleport = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        passed = links.join(current, "node").groupBy("to").agg(F.sum(F.col("rank") * F.col("share")).alias("r"))
        return nodes.join(passed, nodes["node"] == passed["to"], "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("r", F.lit(0.0))).alias("rank")
        )

    # Rounds run in groups; only the last round of a group is compared with the one before it,
    # which saves a job per round. Each group ends in a checkpoint that cuts the lineage.
    rounds = 0
    while rounds < max_rounds:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        before = ranks.checkpoint(eager=True)
        ranks = step(before).checkpoint(eager=True)
        rounds += check_every
        moved = ranks.join(before.withColumnRenamed("rank", "old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        if moved is None or moved <= tolerance:
            return ranks
    raise RuntimeError(f"ranks still moved by more than {tolerance} after {max_rounds} rounds")
