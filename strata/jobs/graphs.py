"""Graph jobs over the silver tables built from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.medallion import silver_tables
from strata.operators.graph import cores
from strata.operators.references import enforce_references
from strata.operators.similar_sets import similar_sets
from strata.plans import graphs


def reviewer_title_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.reviewer_title_components(silver_tables(spark, source_dir)["reviews_transformed"])


def title_rank_from_cofavorites(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return graphs.title_rank_from_cofavorites(s["animes_favorites_users"], s["animes_transformed"])


def profile_taste_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profiles whose favorite titles overlap each profile's own most."""
    s = silver_tables(spark, source_dir)
    known = enforce_references(s["animes_favorites_users"], [(s["animes_transformed"], "anime_id", "anime_id")])
    return similar_sets(known, "profile", "anime_id").withColumnRenamed("owner", "profile")


def reviewer_title_core(spark: SparkSession, source_dir: str) -> DataFrame:
    """How tightly each profile and title is tied into groups that review the same titles."""
    reviews = silver_tables(spark, source_dir)["reviews_transformed"]
    node = lambda kind, name: F.struct(F.lit(kind).alias("node_type"), F.col(name).cast("string").alias("node"))
    found = cores(reviews.select(node("profile", "profile").alias("a"), node("title", "anime_id").alias("b")))
    return found.select("node.node_type", "node.node", "links", "core")
