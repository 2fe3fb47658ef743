"""Approximate and sampled summary jobs over the silver tables built from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.medallion import silver_tables
from strata.plans import estimates as e


def distinct_reviewers_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return e.distinct_reviewers_per_title(silver_tables(spark, source_dir)["reviews_transformed"])


def distinct_favoriters_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return e.distinct_favoriters_per_genre(s["animes_favorites_users"], s["animes_genres"])


def score_quantiles_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return e.score_quantiles_per_title(silver_tables(spark, source_dir)["reviews_transformed"])


def heavy_hitter_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return e.heavy_hitter_titles(silver_tables(spark, source_dir)["reviews_transformed"])


def sampled_genre_score_means(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return e.sampled_genre_means(s["animes_genres"], s["reviews_transformed"])
