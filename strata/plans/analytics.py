"""Analytics over the silver tables: rankings, distributions, co-occurrence, trends by airing
year, reach, correlations and text statistics.

Every report aggregates reviews per title or per profile before joining to the bridges, and
ranks inside bounded groups: a global ranking is computed over the distinct values being
ranked, never by pulling all rows into one partition.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.text import letter_words, whitespace_words
from strata.plans.gold import review_totals_per_title
from strata.session import shared_dir


def _mean(sum_col: str, count_col: str) -> Column:
    return F.try_divide(F.col(sum_col), F.col(count_col))


def title_review_stats(reviews: DataFrame) -> DataFrame:
    """Per title: reviews, summed non-NULL scores and their count (from gold)."""
    return review_totals_per_title(reviews)


def top_titles_per_genre(
    genres: DataFrame, reviews: DataFrame, titles: DataFrame, k: int = 10
) -> DataFrame:
    """The k most-reviewed titles of each genre (ties by smaller anime_id), with review count
    and mean score; a genre keeps fewer when it has fewer titles."""
    listed = genres.where(F.col("anime_id").isNotNull()).select("genre", "anime_id").distinct()
    stats = title_review_stats(reviews)
    ranked = (
        listed.join(stats, "anime_id", "left")
        .select(
            "genre",
            "anime_id",
            F.coalesce("n_reviews", F.lit(0)).alias("review_count"),
            _mean("sum_score", "n_scored").alias("avg_score"),
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("genre").orderBy(F.col("review_count").desc(), F.col("anime_id").asc())
            ),
        )
        .where(F.col("rank") <= k)
    )
    return ranked.join(titles.select("anime_id", "title"), "anime_id", "left").select(
        "genre", "rank", "anime_id", "title", "review_count", "avg_score"
    )


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Per unordered pair of different genres, the distinct titles listing both."""
    tags = (
        genres.where(F.col("anime_id").isNotNull() & (F.col("genre") != ""))
        .select("anime_id", "genre")
        .distinct()
    )
    a = tags.withColumnRenamed("genre", "genre_a")
    b = tags.withColumnRenamed("genre", "genre_b")
    pairs = a.join(b, "anime_id").where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


def favorite_genre_affinity(favorites: DataFrame, titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Per profile and genre: known favorite titles carrying the genre and their share of the
    profile's known favorites."""
    known = (
        favorites.select("profile", "anime_id")
        .distinct()
        .join(titles.select("anime_id"), "anime_id", "left_semi")
    )
    per_profile = known.groupBy("profile").agg(F.count(F.lit(1)).alias("known"))
    tagged = known.join(genres.select("anime_id", "genre").distinct(), "anime_id")
    counts = tagged.groupBy("profile", "genre").agg(F.count(F.lit(1)).alias("titles"))
    return counts.join(per_profile, counts["profile"].eqNullSafe(per_profile["profile"])).select(
        counts["profile"], "genre", "titles", (F.col("titles") / F.col("known")).alias("share")
    )


def airing_year_trends(titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per year of first airing: titles, reviewed titles, reviews and the two mean scores."""
    stats = title_review_stats(reviews)
    dated = titles.where(F.col("aired_start_date").isNotNull()).select(
        "anime_id", F.year("aired_start_date").alias("year"), "score"
    )
    joined = dated.join(stats, "anime_id", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("n_reviews") > 0, 1)).alias("reviewed_titles"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("sum_score"), F.sum("n_scored")).alias("avg_review_score"),
        F.avg("score").alias("avg_catalog_score"),
    )


def genre_year_rollup(genres: DataFrame, titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review pairs and mean score per genre and airing year, per genre, and overall."""
    listings = genres.groupBy("genre", "anime_id").agg(F.count(F.lit(1)).alias("listed"))
    stats = title_review_stats(reviews)
    years = titles.select("anime_id", F.year("aired_start_date").alias("year"))
    paired = (
        listings.join(stats, "anime_id")
        .join(years, "anime_id", "left")
        .select(
            "genre",
            "year",
            (F.col("listed") * F.col("n_reviews")).alias("pairs"),
            (F.col("listed") * F.col("sum_score")).alias("sum_score"),
            (F.col("listed") * F.col("n_scored")).alias("n_scored"),
        )
    )
    rolled = paired.rollup("genre", "year").agg(
        F.grouping_id().alias("gid"),
        F.sum("pairs").alias("reviews"),
        F.try_divide(F.sum("sum_score"), F.sum("n_scored")).alias("avg_score"),
    )
    level = (
        F.when(F.col("gid") == 0, "genre_year").when(F.col("gid") == 1, "genre").otherwise("all")
    )
    return rolled.select(level.alias("level"), "genre", "year", "reviews", "avg_score")


def score_histogram(reviews: DataFrame) -> DataFrame:
    """Per reviewed title, reviews per given score 0 to 10 and the rest."""
    score = F.col("review_score")
    bins = [F.count(F.when(score == k, 1)).alias(f"s{k}") for k in range(11)]
    other = F.count(F.when(score.isNull() | ~score.isin(*[float(k) for k in range(11)]), 1))
    return reviews.groupBy("anime_id").agg(*bins, other.alias("s_other"))


def title_score_gap(titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalog score against the mean given score, for titles with both."""
    stats = title_review_stats(reviews).where(F.col("n_scored") > 0)
    scored = titles.where(F.col("score").isNotNull()).select("anime_id", F.col("score").alias("catalog_score"))
    joined = scored.join(stats, "anime_id")
    avg = _mean("sum_score", "n_scored")
    return joined.select(
        "anime_id",
        "catalog_score",
        avg.alias("avg_review_score"),
        (avg - F.col("catalog_score")).alias("gap"),
        F.col("n_scored").alias("reviews"),
    )


def reviewer_ranking(reviews: DataFrame) -> DataFrame:
    """Reviewers with their reviews, dense rank (most first) and share of all reviews.

    Per-profile counts are checkpointed once; the total is summed from them and the dense rank
    is computed over the distinct review counts (at most sqrt(2N) values for N reviews) and
    joined back by count, so no step pulls every profile into one partition."""
    shared_dir(reviews.sparkSession)
    per_profile = reviews.groupBy("profile").agg(F.count(F.lit(1)).alias("reviews")).checkpoint(eager=True)
    total = per_profile.agg(F.sum("reviews")).first()[0] or 0
    levels = per_profile.select("reviews").distinct()
    ranks = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("reviews").desc())))
    return per_profile.join(ranks, "reviews").select(
        "profile", "reviews", "rank", (F.col("reviews") / F.lit(total)).alias("share")
    )


def age_band(age: Column) -> Column:
    """'unknown', '<18' (negative ages included), '18-24', '25-34', '35-44' or '45+'."""
    return (
        F.when(age.isNull(), "unknown")
        .when(age < 18, "<18")
        .when(age <= 24, "18-24")
        .when(age <= 34, "25-34")
        .when(age <= 44, "35-44")
        .otherwise("45+")
    )


def age_gender_engagement(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per gender and age band: profiles, active reviewers, reviews and mean score given."""
    per_profile = reviews.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("s"), F.count("review_score").alias("c")
    )
    joined = profiles.select("profile", "gender", age_band(F.col("age")).alias("age_band")).join(
        per_profile, "profile", "left"
    )
    return joined.groupBy("gender", "age_band").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.when(F.col("n") > 0, 1)).alias("reviewers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_given_score"),
    )


def title_favorite_reach(titles: DataFrame, favorites: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per title: distinct profiles favoriting it, reviewing it, and doing both."""
    fav = favorites.where(F.col("profile").isNotNull()).select(
        "anime_id", "profile", F.lit(1).alias("fav"), F.lit(0).alias("rev")
    )
    rev = reviews.where(F.col("profile").isNotNull()).select(
        "anime_id", "profile", F.lit(0).alias("fav"), F.lit(1).alias("rev")
    )
    both = (
        fav.unionByName(rev)
        .join(titles.select("anime_id"), "anime_id", "left_semi")
        .groupBy("anime_id", "profile")
        .agg(F.max("fav").alias("fav"), F.max("rev").alias("rev"))
    )
    return both.groupBy("anime_id").agg(
        F.sum("fav").cast("bigint").alias("favoriters"),
        F.sum("rev").cast("bigint").alias("reviewers"),
        F.sum(F.col("fav") * F.col("rev")).cast("bigint").alias("both"),
    )


SUBSCORES = ["story", "animation", "sound", "character", "enjoyment"]


def subscore_correlations_by_genre(genres: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per genre, Pearson correlation of the overall sub-score with each other sub-score over
    review pairs (a review counted once per listing of the genre on its title).

    Sufficient statistics (n, sums, sums of squares and products) are summed per title first
    and then per genre, so reviews are never joined to the bridge row by row."""
    x = F.col("score_overall")
    stats = [F.count(F.lit(1)).alias("pairs")]
    for name in SUBSCORES:
        y = F.col(f"score_{name}")
        both = x.isNotNull() & y.isNotNull()
        xb = F.when(both, x.cast("double"))
        yb = F.when(both, y.cast("double"))
        stats += [
            F.count(F.when(both, 1)).alias(f"{name}_n"),
            F.sum(xb).alias(f"{name}_sx"),
            F.sum(yb).alias(f"{name}_sy"),
            F.sum(xb * xb).alias(f"{name}_sxx"),
            F.sum(yb * yb).alias(f"{name}_syy"),
            F.sum(xb * yb).alias(f"{name}_sxy"),
        ]
    per_title = reviews.groupBy("anime_id").agg(*stats)
    listings = genres.groupBy("genre", "anime_id").agg(F.count(F.lit(1)).alias("listed"))
    joined = listings.join(per_title, "anime_id")
    sums = [F.sum(F.col("listed") * F.col("pairs")).alias("reviews")]
    for name in SUBSCORES:
        for part in ["n", "sx", "sy", "sxx", "syy", "sxy"]:
            sums.append(F.sum(F.col("listed") * F.col(f"{name}_{part}")).alias(f"{name}_{part}"))
    per_genre = joined.groupBy("genre").agg(*sums)
    out = [F.col("genre"), F.col("reviews")]
    for name in SUBSCORES:
        n, sx, sy = F.col(f"{name}_n"), F.col(f"{name}_sx"), F.col(f"{name}_sy")
        sxx, syy, sxy = F.col(f"{name}_sxx"), F.col(f"{name}_syy"), F.col(f"{name}_sxy")
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        corr = F.when((n >= 2) & (vx > 0) & (vy > 0), (n * sxy - sx * sy) / F.sqrt(vx * vy))
        out.append(corr.alias(f"corr_{name}"))
    return per_genre.select(*out)


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed title: reviews, mean and longest length in characters, mean words."""
    text = F.col("text")
    words = F.when(text.isNotNull(), F.size(whitespace_words(text)))
    return reviews.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.length(text)).alias("mean_chars"),
        F.max(F.length(text)).alias("max_chars"),
        F.avg(words).alias("mean_words"),
    )


def word_frequencies(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent letter words over all review texts, with occurrences and the number
    of reviews containing each; ties by word. Top-k runs per partition before one merge."""
    words = reviews.select(letter_words("text").alias("words"))
    occurrences = words.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    containing = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    top = occurrences.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    ranked = top.join(containing, "word").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("word").asc()))
    )
    return ranked.select("rank", "word", "occurrences", "reviews")


def title_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k words that most set each title's reviews apart: the title's reviews containing the
    word, weighed by how few titles have it. Ties by word; words that all titles have are left out.

    A common word has a row for nearly every title, and they meet in one task. That task only looks
    up the word's spread; rows are sorted after they are dealt out by title."""
    titles = reviews.select("anime_id").distinct().count()
    counts = (
        reviews.select("anime_id", F.explode(F.array_distinct(letter_words("text"))).alias("word"))
        .groupBy("anime_id", "word").agg(F.count(F.lit(1)).alias("reviews"))
    )
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    weight = F.round(F.col("reviews") * F.log(F.lit(float(titles)) / F.col("titles")), 6)
    weighed = counts.join(spread.hint("shuffle_hash"), "word").withColumn("weight", weight).where("weight != 0")
    best = Window.partitionBy("anime_id").orderBy(F.col("weight").desc(), "word")
    return weighed.repartition("anime_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "anime_id", "rank", "word", "reviews", "weight"
    )


def inactive_profiles(profiles: DataFrame, reviews: DataFrame, favorites: DataFrame) -> DataFrame:
    """Silver profiles with no review and no favorite."""
    return (
        profiles.join(reviews.select("profile"), "profile", "left_anti")
        .join(favorites.select("profile"), "profile", "left_anti")
        .select("profile", "gender", "age")
    )


def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """Profile and title pairs holding more than one review."""
    return (
        reviews.groupBy("profile", "anime_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("review_id").alias("first_review_id"),
            F.max("review_id").alias("last_review_id"),
            (F.max("review_score") - F.min("review_score")).alias("score_spread"),
        )
        .where(F.col("reviews") > 1)
    )


def exact_duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Non-empty review texts held by more than one review, with titles and profiles spanned.

    Rows are grouped by a SHA-256 digest of the text rather than the text itself: the distinct
    counts make Spark repeat each row's group key once per counted column before the shuffle,
    and a 32-byte digest keeps those copies small; the text is carried once per group."""
    texts = reviews.where(F.col("text").isNotNull() & (F.col("text") != ""))
    grouped = texts.groupBy(F.sha2(F.col("text"), 256).alias("_digest")).agg(
        F.first("text").alias("text"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("anime_id").alias("titles"),
        F.count_distinct("profile").alias("profiles"),
    )
    return grouped.where(F.col("reviews") > 1).select("text", "reviews", "titles", "profiles")


def review_count_percentile_by_year(titles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each dated title's share of same-year titles with fewer reviews.

    Titles are first counted per (year, review count); the running count of smaller values is
    a window over those few levels per year, joined back to the titles."""
    counts = reviews.groupBy("anime_id").agg(F.count(F.lit(1)).alias("n"))
    dated = (
        titles.where(F.col("aired_start_date").isNotNull() & F.col("anime_id").isNotNull())
        .select("anime_id", F.year("aired_start_date").alias("year"))
        .join(counts, "anime_id", "left")
        .withColumn("review_count", F.coalesce("n", F.lit(0)))
        .drop("n")
    )
    levels = dated.groupBy("year", "review_count").agg(F.count(F.lit(1)).alias("c"))
    below = Window.partitionBy("year").orderBy("review_count").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("year")
    levels = levels.select(
        "year",
        "review_count",
        F.coalesce(F.sum("c").over(below), F.lit(0)).alias("smaller"),
        F.sum("c").over(whole).alias("in_year"),
    )
    pct = F.when(F.col("in_year") > 1, F.col("smaller") / (F.col("in_year") - 1)).otherwise(F.lit(0.0))
    return dated.join(levels, ["year", "review_count"]).select(
        "anime_id", F.col("year").cast("int").alias("year"), "review_count", pct.alias("pct")
    )


def normal_title(titles: Column) -> Column:
    """Unicode NFKC, full case folding, and white-space runs collapsed to one space with outer
    spaces removed. Spark has no NFKC or case-folding expression, so this one step runs as an
    Arrow-batched pandas function; everything around it stays in the JVM."""
    return _normal_title(titles)


@F.pandas_udf(StringType())
def _normal_title(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: None if v is None else " ".join(unicodedata.normalize("NFKC", v).casefold().split())
    )


def title_name_duplicates(titles: DataFrame) -> DataFrame:
    """Normal forms of titles shared by more than one distinct title id."""
    named = titles.where(F.col("title").isNotNull()).select("anime_id", normal_title(F.col("title")).alias("name"))
    return (
        named.groupBy("name")
        .agg(F.count_distinct("anime_id").alias("ids"), F.min("anime_id").alias("first_id"))
        .where(F.col("ids") > 1)
    )


__all__ = [
    "normal_title",
    "title_name_duplicates",
    "age_gender_engagement",
    "airing_year_trends",
    "exact_duplicate_texts",
    "favorite_genre_affinity",
    "genre_cooccurrence",
    "genre_year_rollup",
    "inactive_profiles",
    "repeat_reviewers",
    "review_count_percentile_by_year",
    "review_length_stats",
    "reviewer_ranking",
    "score_histogram",
    "subscore_correlations_by_genre",
    "title_favorite_reach",
    "title_score_gap",
    "top_titles_per_genre",
    "word_frequencies",
]


def near_duplicate_review_pairs(reviews: DataFrame) -> DataFrame:
    """Review pairs whose texts are near copies by 5-word shingle Jaccard (at least 0.5)."""
    from strata.operators.minhash import near_duplicate_pairs

    words = reviews.select("review_id", F.transform(whitespace_words("text"), F.lower).alias("words"))
    return near_duplicate_pairs(words, "review_id", "words")
