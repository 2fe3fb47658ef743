"""Neighbours by overlap of sets: exact Jaccard similarity above a threshold, without comparing all sets
that share an item.

Items are ordered from rare to common. Two sets similar enough must share one of their first few items in
that order (the rest of either is too small to hold all the overlap they need), so only these are joined on.
Equal sets are compared once, as a class; of each class only its first names can be neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _least_overlap(size: Column, threshold: float, least_size: int) -> Column:
    """How many items a set of `size` shares with any other that is similar enough: the fewest with the
    smallest such set. A margin keeps rounding from asking for one item more."""
    other = F.greatest(F.ceil(size * threshold - 1e-9), F.lit(least_size))
    return F.ceil((size + other) * threshold / (1 + threshold) - 1e-9)


def similar_sets(members: DataFrame, owner: str, item: str, threshold: float = 0.3, least_size: int = 5, most: int = 5) -> DataFrame:
    """For each owner with `least_size` items or more, its `most` nearest others: (owner, rank, neighbour, shared,
    similarity), by similarity, then name. `members` has one row per owner and item; repeats and NULLs don't count."""
    pairs = members.select(F.col(owner).alias("owner"), F.col(item).alias("item")).where("owner is not null and item is not null").distinct()
    commonness = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", "item")))
    sets = pairs.join(commonness, "item").groupBy("owner").agg(F.transform(by_rarity, lambda x: x["item"]).alias("items"))
    sets = sets.where(F.size("items") >= least_size)

    # One more name than is asked for, as an owner is no neighbour of its own.
    name_order = Window.partitionBy("items").orderBy("owner")
    names = sets.withColumn("_at", F.row_number().over(name_order)).where(F.col("_at") <= most + 1)
    classes = names.groupBy("items").agg(F.array_sort(F.collect_list("owner")).alias("names"))
    size = F.size("items")
    first = F.slice("items", F.lit(1), (size - _least_overlap(size, threshold, least_size) + 1).cast("int"))
    keyed = classes.withColumn("first", first).withColumn("key", F.explode("first"))
    left, right = (keyed.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("items", "names", "first")]) for side in "ab")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    sizes = F.size("a_items") + F.size("b_items")
    # Classes that share several first items meet at each of them, and count at the first.
    near = left.join(right, "key").where(F.get(F.array_intersect("a_first", "b_first"), F.lit(0)) == F.col("key"))
    near = near.withColumn("shared", shared.cast("long")).withColumn("similarity", F.col("shared") / (sizes - F.col("shared")))
    near = near.where(F.col("similarity") >= threshold).select("a_items", "shared", "similarity", F.explode("b_names").alias("neighbour"))
    order = [F.desc("similarity"), F.asc("neighbour")]
    best = near.withColumn("_at", F.row_number().over(Window.partitionBy("a_items").orderBy(*order))).where(F.col("_at") <= most + 1)
    own = sets.join(best, F.col("items") == F.col("a_items")).where("owner != neighbour")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("owner").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("owner", "rank", "neighbour", "shared", "similarity")
