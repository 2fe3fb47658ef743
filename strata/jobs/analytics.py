"""Analytics jobs over the silver tables built from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.medallion import silver_tables
from strata.plans import analytics as a


def top_titles_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.top_titles_per_genre(s["animes_genres"], s["reviews_transformed"], s["animes_transformed"])


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.genre_cooccurrence(silver_tables(spark, source_dir)["animes_genres"])


def favorite_genre_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.favorite_genre_affinity(
        s["animes_favorites_users"], s["animes_transformed"], s["animes_genres"]
    )


def airing_year_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.airing_year_trends(s["animes_transformed"], s["reviews_transformed"])


def genre_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.genre_year_rollup(s["animes_genres"], s["animes_transformed"], s["reviews_transformed"])


def score_histogram_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.score_histogram(silver_tables(spark, source_dir)["reviews_transformed"])


def title_score_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.title_score_gap(s["animes_transformed"], s["reviews_transformed"])


def reviewer_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.reviewer_ranking(silver_tables(spark, source_dir)["reviews_transformed"])


def age_gender_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.age_gender_engagement(s["profiles_transformed"], s["reviews_transformed"])


def title_favorite_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.title_favorite_reach(
        s["animes_transformed"], s["animes_favorites_users"], s["reviews_transformed"]
    )


def subscore_correlations_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.subscore_correlations_by_genre(s["animes_genres"], s["reviews_transformed"])


def review_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.review_length_stats(silver_tables(spark, source_dir)["reviews_transformed"])


def review_word_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.word_frequencies(silver_tables(spark, source_dir)["reviews_transformed"])


def title_review_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.title_keywords(silver_tables(spark, source_dir)["reviews_transformed"])


def inactive_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.inactive_profiles(
        s["profiles_transformed"], s["reviews_transformed"], s["animes_favorites_users"]
    )


def repeat_reviewers_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.repeat_reviewers(silver_tables(spark, source_dir)["reviews_transformed"])


def title_name_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.title_name_duplicates(silver_tables(spark, source_dir)["animes_transformed"])


def exact_duplicate_review_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.exact_duplicate_texts(silver_tables(spark, source_dir)["reviews_transformed"])


def review_count_percentile_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return a.review_count_percentile_by_year(s["animes_transformed"], s["reviews_transformed"])


def near_duplicate_review_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.near_duplicate_review_pairs(silver_tables(spark, source_dir)["reviews_transformed"])
