"""Graph reports over the silver tables: reviewer-title components and title PageRank over
co-favorites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import bipartite_components, weighted_pagerank


def reviewer_title_components(reviews: DataFrame) -> DataFrame:
    """One row per profile and title node of the review graph, with its component (smallest
    title id in it) and the component's node count."""
    profiles, titles = bipartite_components(reviews, "profile", "anime_id")
    nodes = profiles.select(
        F.lit("profile").alias("node_type"), F.col("profile").alias("node"), F.col("label").alias("component")
    ).unionByName(
        titles.select(
            F.lit("title").alias("node_type"), F.col("anime_id").cast("string").alias("node"), F.col("label").alias("component")
        )
    )
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "component").select("node_type", "node", "component", "size")


def cofavorite_edges(favorites: DataFrame, titles: DataFrame) -> DataFrame:
    """Weighted title pairs (both directions): profiles listing both titles. Pairs are formed
    within each profile's distinct known favorites, whose number is bounded by its list text."""
    known = (
        favorites.where(F.col("profile").isNotNull())
        .select("profile", "anime_id")
        .distinct()
        .join(titles.select("anime_id"), "anime_id", "left_semi")
    )
    a = known.select("profile", F.col("anime_id").alias("src"))
    b = known.select("profile", F.col("anime_id").alias("dst"))
    pairs = a.join(b, "profile").where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def title_rank_from_cofavorites(favorites: DataFrame, titles: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of titles over the co-favorite graph, with each node's degree."""
    edges = cofavorite_edges(favorites, titles).checkpoint(eager=True)
    ranks = weighted_pagerank(edges)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    return ranks.join(degree, ranks["node"] == degree["src"]).select(
        F.col("node").alias("anime_id"), "rank", "degree"
    )
