"""Connected components of very large graphs of links between numbers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

MOST_ROUNDS = 100


def thinned(links: DataFrame) -> DataFrame:
    """Links (a, b) that join the same nodes: each task keeps a star for every group of nodes that
    its own links connect, so a dense group of n nodes leaves n links instead of all pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
        pairs = [(find(x), x) for x in list(root)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return links.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link. `links` has
    the columns a and b.

    Rounds of large-star and small-star steps: every node hands its larger, then its smaller
    neighbours to the smallest one. The number of links never grows, and the rounds needed are
    logarithmic in the longest path."""
    now = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    for _ in range(MOST_ROUNDS):
        sums = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sums == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = sums
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        now = saved(small.select("x.*").where("u != v").distinct(), "links")
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
