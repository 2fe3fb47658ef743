"""Gold layer: per-title KPIs, the per-genre summary and per-profile engagement.

Reviews are aggregated per title or per profile before any join, so no reviews x genres or
reviews x favorites intermediate is ever built. Means that combine partial aggregates are
summed scores over summed non-NULL counts, never a mean of means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.metrics import attach_metrics, enrich, overlap_count

KPI_MEASURES = {
    "avg_score": "review_score",
    "avg_overall": "score_overall",
    "avg_story": "score_story",
    "avg_animation": "score_animation",
    "avg_sound": "score_sound",
    "avg_character": "score_character",
    "avg_enjoyment": "score_enjoyment",
}


def anime_kpis(reviews: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per reviewed title: review count and seven means, with title attributes."""
    per_title = reviews.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        *[F.avg(src).alias(name) for name, src in KPI_MEASURES.items()],
    )
    return enrich(per_title, titles, ["anime_id"], ["title", "popularity", "ranked"])


def review_totals_per_title(reviews: DataFrame) -> DataFrame:
    """Per title: reviews, summed review_score and non-NULL review_score count."""
    return reviews.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("review_score").alias("sum_score"),
        F.count("review_score").alias("n_scored"),
    )


def genre_trends(genres: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per genre: titles listing it, reviews of those titles (once per listing) and the
    review-weighted mean score."""
    listings = genres.groupBy("genre", "anime_id").agg(F.count(F.lit(1)).alias("listed"))
    joined = listings.join(review_totals_per_title(reviews), "anime_id", "left")
    return joined.groupBy("genre").agg(
        F.count("anime_id").alias("anime_count"),
        F.coalesce(F.sum(F.col("listed") * F.col("n_reviews")), F.lit(0)).alias("review_count"),
        F.try_divide(
            F.sum(F.col("listed") * F.col("sum_score")), F.sum(F.col("listed") * F.col("n_scored"))
        ).alias("avg_score"),
    )


def user_engagement(profiles: DataFrame, reviews: DataFrame, favorites: DataFrame) -> DataFrame:
    """One row per profile: reviews written (0 when none), mean score given, distinct favorites
    and distinct favorites also reviewed (both NULL, not 0, when there are none).

    Totals are summed per profile directly: a task then holds an entry for each of its profiles, not
    for each (profile, title), of which there are nearly as many as reviews."""
    written = reviews.groupBy("profile").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.try_divide(F.sum("review_score"), F.count("review_score")).alias("avg_given_score"),
    )
    favored = (
        favorites.where(F.col("profile").isNotNull())
        .groupBy("profile")
        .agg(F.count_distinct("anime_id").alias("favorites_count"))
    )
    reviewed_favorites = overlap_count(
        favorites, reviews.select("profile", "anime_id").distinct(), "profile", "anime_id", "reviewed_favorites_count"
    )
    out = attach_metrics(profiles.select("profile"), [written, favored, reviewed_favorites], "profile")
    return out.select(
        "profile",
        F.coalesce("total_reviews", F.lit(0)).alias("total_reviews"),
        "avg_given_score",
        "favorites_count",
        "reviewed_favorites_count",
    )


GOLD_TABLES = ["anime_kpis", "genre_trends", "user_engagement"]


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "anime_kpis": anime_kpis(silver["reviews_transformed"], silver["animes_transformed"]),
        "genre_trends": genre_trends(silver["animes_genres"], silver["reviews_transformed"]),
        "user_engagement": user_engagement(
            silver["profiles_transformed"],
            silver["reviews_transformed"],
            silver["animes_favorites_users"],
        ),
    }
