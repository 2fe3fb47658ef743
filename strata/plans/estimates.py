"""Approximate and sampled summaries of the silver tables, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sketches import approx_distinct, bernoulli_sample, distinct_sketch, merge_sketches
from strata.session import shared_dir


def distinct_reviewers_per_title(reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per reviewed title (relative standard error about 1.6%)."""
    return approx_distinct(reviews, ["anime_id"], "profile", "reviewers_est")


def distinct_favoriters_per_genre(favorites: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimated distinct profiles favoriting at least one title of each genre: one sketch of
    favoriters per title, unioned per genre."""
    per_title = favorites.groupBy("anime_id").agg(distinct_sketch("profile").alias("sketch"))
    tagged = genres.select("genre", "anime_id").distinct().join(per_title, "anime_id")
    return merge_sketches(tagged, ["genre"], "sketch", "favoriters_est")


def score_quantiles_per_title(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per title with scores: n, and the median and 90th percentile as given scores whose rank
    is within n/accuracy of the target rank."""
    scored = reviews.where(F.col("review_score").isNotNull())
    q = F.percentile_approx("review_score", [0.5, 0.9], accuracy)
    return scored.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "anime_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def heavy_hitter_titles(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least `share` of all reviews, with their counts.

    Map-side partial aggregation already reduces every task to one row per title before the
    shuffle, so the counts are exact at the cost a frequency sketch would have. The per-title
    counts are checkpointed once and the total is summed from them."""
    shared_dir(reviews.sparkSession)
    counts = reviews.groupBy("anime_id").agg(F.count(F.lit(1)).alias("count_est")).checkpoint(eager=True)
    total = counts.agg(F.sum("count_est")).first()[0] or 0
    return counts.where(F.col("count_est") >= F.lit(share * total))


def sampled_genre_means(
    genres: DataFrame, reviews: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Mean review score per genre over a seeded Bernoulli sample of reviews, with its standard
    error. Sampled reviews are summarised per title (count, sum, sum of squares) before the
    join to the genre bridge."""
    sample = bernoulli_sample(
        reviews.where(F.col("review_score").isNotNull()), fraction, seed, ["review_id", "profile", "anime_id"]
    )
    per_title = sample.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("review_score").alias("s"),
        F.sum(F.col("review_score") * F.col("review_score")).alias("ss"),
    )
    per_genre = genres.join(per_title, "anime_id").groupBy("genre").agg(
        F.sum("n").alias("pairs"), F.sum("s").alias("s"), F.sum("ss").alias("ss")
    )
    mean = F.col("s") / F.col("pairs")
    variance = (F.col("ss") - F.col("s") * F.col("s") / F.col("pairs")) / (F.col("pairs") - 1)
    return per_genre.where(F.col("pairs") >= 2).select(
        "genre",
        "pairs",
        mean.alias("mean_est"),
        (F.sqrt(F.greatest(variance, F.lit(0.0))) / F.sqrt(F.col("pairs"))).alias("std_err"),
    )
