"""Silver layer: one typed, deduplicated row per title, profile and review, plus the title-genre
and profile-favorite bridges.

Deduplication is deterministic: among repeats of a key the newest load wins, then the row
smallest in its remaining raw columns (ascending, NULLs last, text by code point, NaN above
numbers). The bridges are built from the same surviving rows as the dimensions, and reviews are
deduplicated before their profile and title are checked, so another repeat cannot slip through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import age_in_years, date_range_texts, parse_strict_date
from strata.functions.dicts import parse_dict_text, whole_number
from strata.functions.text import normalize_category
from strata.operators.dedup import keep_first_per_key, value_order
from strata.operators.explode import explode_ids, explode_tags
from strata.operators.references import enforce_references
from strata.plans.schemas import SUBSCORE_COLUMNS

# The fixed as-of date used by the registered jobs for ages.
DEFAULT_AS_OF = dt.date(2021, 2, 28)

TITLE_COLUMNS = ["title", "synopsis", "genre", "aired", "episodes", "popularity", "ranked", "score"]
PROFILE_COLUMNS = ["gender", "birthday", "favorites_anime"]
REVIEW_COLUMNS = ["profile", "anime_id", "text", "score", "scores"]


def _newest_then_smallest(df: DataFrame, columns: list[str]):
    order = value_order(columns)
    if "ingestion_date" in df.columns:
        order = [F.col("ingestion_date").desc_nulls_last(), *order]
    return order


def surviving_titles(bronze: DataFrame) -> DataFrame:
    """One bronze title row per anime_id."""
    return keep_first_per_key(bronze, ["anime_id"], _newest_then_smallest(bronze, TITLE_COLUMNS))


def surviving_profiles(bronze: DataFrame) -> DataFrame:
    """One bronze profile row per profile name after trimming (case matters)."""
    trimmed = bronze.withColumn("profile", F.trim("profile"))
    return keep_first_per_key(trimmed, ["profile"], _newest_then_smallest(trimmed, PROFILE_COLUMNS))


def surviving_reviews(bronze: DataFrame) -> DataFrame:
    """One bronze review row per review_id, chosen on raw values."""
    return keep_first_per_key(bronze, ["review_id"], _newest_then_smallest(bronze, REVIEW_COLUMNS))


def silver_titles(survivors: DataFrame) -> DataFrame:
    start_text, end_text = date_range_texts("aired")
    return survivors.select(
        "anime_id",
        F.trim("title").alias("title"),
        "synopsis",
        F.col("episodes").try_cast("int").alias("episodes"),
        "popularity",
        F.col("ranked").try_cast("int").alias("ranked"),
        "score",
        parse_strict_date(start_text).alias("aired_start_date"),
        parse_strict_date(end_text).alias("aired_end_date"),
    )


def silver_profiles(survivors: DataFrame, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    birthday = parse_strict_date("birthday")
    return survivors.select(
        "profile",
        normalize_category("gender").alias("gender"),
        birthday.alias("birthday_date"),
        age_in_years(birthday, as_of).alias("age"),
    )


def with_subscores(df: DataFrame, scores: str = "scores") -> DataFrame:
    """Replaces dict text column `scores` by the six integer sub-score columns.

    The dict is parsed into one struct column first and the fields are read in a second
    projection, so each text is parsed once rather than once per key."""
    parsed = df.withColumn("_subscores", parse_dict_text(scores, list(SUBSCORE_COLUMNS)))
    others = [c for c in df.columns if c != scores]
    return parsed.select(
        *others,
        *[
            whole_number(F.col("_subscores")[key], "int").alias(name)
            for key, name in SUBSCORE_COLUMNS.items()
        ],
    )


def cleaned_reviews(survivors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated reviews with trimmed text and parsed sub-scores, before the reference check.
    Columns named in `keep` are carried through unchanged after the silver columns."""
    base = survivors.select(
        "review_id",
        F.trim("profile").alias("profile"),
        "anime_id",
        F.trim("text").alias("text"),
        F.col("score").cast("double").alias("review_score"),
        "scores",
        *keep,
    )
    return with_subscores(base)


def silver_reviews(cleaned: DataFrame, profiles: DataFrame, titles: DataFrame) -> DataFrame:
    """Reviews whose profile and title both exist in silver."""
    return enforce_references(
        cleaned, [(profiles, "profile", "profile"), (titles, "anime_id", "anime_id")]
    )


def genre_bridge(title_survivors: DataFrame) -> DataFrame:
    """One row per title and element of its genre list, blanks and repeats kept."""
    return explode_tags(title_survivors, ["anime_id"], "genre", "genre")


def favorites_bridge(profile_survivors: DataFrame) -> DataFrame:
    """One row per profile and whole-number element of its favorites list; unknown ids stay."""
    return explode_ids(profile_survivors, ["profile"], "favorites_anime", "anime_id")


SILVER_TABLES = [
    "animes_transformed",
    "profiles_transformed",
    "reviews_transformed",
    "animes_genres",
    "animes_favorites_users",
]


def build_silver(
    titles: DataFrame,
    profiles: DataFrame,
    reviews: DataFrame,
    as_of: dt.date | None = DEFAULT_AS_OF,
    title_survivors: DataFrame | None = None,
    profile_survivors: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The five silver tables from the three bronze tables. Pass materialised survivors to share
    one deduplication result between the dimensions, the bridges and the review check."""
    t_surv = title_survivors if title_survivors is not None else surviving_titles(titles)
    p_surv = profile_survivors if profile_survivors is not None else surviving_profiles(profiles)
    s_titles = silver_titles(t_surv)
    s_profiles = silver_profiles(p_surv, as_of)
    s_reviews = silver_reviews(cleaned_reviews(surviving_reviews(reviews)), s_profiles, s_titles)
    return {
        "animes_transformed": s_titles,
        "profiles_transformed": s_profiles,
        "reviews_transformed": s_reviews,
        "animes_genres": genre_bridge(t_surv),
        "animes_favorites_users": favorites_bridge(p_surv),
    }
