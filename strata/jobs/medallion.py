"""The batch medallion jobs over the exports: ingests, the five silver tables, the three gold
tables, and the parsing and deduplication steps on their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import age_in_years, date_range_texts, parse_strict_date
from strata.operators.dedup import keep_first_per_key, number_per_key, value_order
from strata.operators.paths import three_step_paths
from strata.plans import bronze, gold, silver
from strata.plans.sources import load_events, load_export
from strata.session import fresh_path
from strata.sources.tables import replace_table

LOAD_TIME = bronze.DEFAULT_LOAD_TIME
AS_OF = silver.DEFAULT_AS_OF


def ingest_titles(spark: SparkSession, source_dir: str, at: dt.datetime = LOAD_TIME, fmt: str = "parquet") -> DataFrame:
    """Bronze titles: every exported record, uid renamed to anime_id, one load time."""
    return bronze.bronze_titles(load_export(spark, source_dir, "animes", fmt), at)


def ingest_profiles(spark: SparkSession, source_dir: str, at: dt.datetime = LOAD_TIME, fmt: str = "parquet") -> DataFrame:
    """Bronze profiles: every exported record without its link, one load time."""
    return bronze.bronze_profiles(load_export(spark, source_dir, "profiles", fmt), at)


def ingest_reviews(spark: SparkSession, source_dir: str, at: dt.datetime = LOAD_TIME, fmt: str = "parquet") -> DataFrame:
    """Bronze reviews: every exported record, ids renamed, one load time."""
    return bronze.bronze_reviews(load_export(spark, source_dir, "reviews", fmt), at)


def bronze_tables(spark: SparkSession, source_dir: str, at: dt.datetime = LOAD_TIME, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {
        "animes": ingest_titles(spark, source_dir, at, fmt),
        "profiles": ingest_profiles(spark, source_dir, at, fmt),
        "reviews": ingest_reviews(spark, source_dir, at, fmt),
    }


def silver_tables(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """The five silver tables computed from the exports (not written)."""
    b = bronze_tables(spark, source_dir)
    return silver.build_silver(b["animes"], b["profiles"], b["reviews"], as_of)


def gold_tables(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """The three gold tables computed from the exports (not written)."""
    return gold.build_gold(silver_tables(spark, source_dir, as_of))


def titles_transformed(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tables(spark, source_dir)["animes_transformed"]


def profiles_transformed(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tables(spark, source_dir)["profiles_transformed"]


def reviews_transformed(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tables(spark, source_dir)["reviews_transformed"]


def title_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tables(spark, source_dir)["animes_genres"]


def profile_favorites(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_tables(spark, source_dir)["animes_favorites_users"]


def title_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.anime_kpis(s["reviews_transformed"], s["animes_transformed"])


def genre_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.genre_trends(s["animes_genres"], s["reviews_transformed"])


def profile_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.user_engagement(
        s["profiles_transformed"], s["reviews_transformed"], s["animes_favorites_users"]
    )


def aired_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exported airing text as a start and an end date."""
    raw = load_export(spark, source_dir, "animes")
    start_text, end_text = date_range_texts("aired")
    return raw.select(
        "uid",
        "aired",
        parse_strict_date(start_text).alias("aired_start_date"),
        parse_strict_date(end_text).alias("aired_end_date"),
    )


def review_subscores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exported sub-score dict text as six integer columns."""
    raw = load_export(spark, source_dir, "reviews")
    kept = raw.select("uid", "scores", F.col("scores").alias("_text"))
    return silver.with_subscores(kept, "_text")


def profile_ages(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every exported birthday as a date and an age in completed years on `as_of`."""
    raw = load_export(spark, source_dir, "profiles")
    birthday = parse_strict_date("birthday")
    return raw.select(
        "profile", "birthday", birthday.alias("birthday_date"), age_in_years(birthday, as_of).alias("age")
    )


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver profiles per normalised gender."""
    profiles = silver_tables(spark, source_dir)["profiles_transformed"]
    return profiles.groupBy("gender").agg(F.count(F.lit(1)).alias("profiles"))


def event_order() -> list:
    """Newest first with NULL times last, then the remaining columns ascending, NULLs last."""
    return [F.col("ts").desc_nulls_last(), *value_order(["event_id", "event_type", "value", "props"])]


def latest_event_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest event of each user, ties broken on the remaining columns."""
    events = load_events(spark, source_dir)
    return keep_first_per_key(events, ["user_id"], event_order())


def events_newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's events numbered from newest to oldest, NULL times last."""
    events = load_events(spark, source_dir)
    return number_per_key(events, ["user_id"], event_order()).select("event_id", "user_id", "ts", "rn")


def publish(df: DataFrame, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Writes `df` as a guarded full replacement of table `layer.name` at a new location under
    the shared directory, registered by name, and returns the table read back."""
    spark = df.sparkSession
    table = f"{layer}.{name}"
    replace_table(df, table, f"{fresh_path(spark, 'tables')}/{layer}/{name}", fmt)
    return spark.table(table)


def publish_bronze_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(ingest_titles(spark, source_dir), "bronze", "animes")


def publish_bronze_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(ingest_profiles(spark, source_dir), "bronze", "profiles")


def publish_bronze_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(ingest_reviews(spark, source_dir), "bronze", "reviews")


def publish_silver_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(titles_transformed(spark, source_dir), "silver", "animes_transformed")


def publish_silver_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(profiles_transformed(spark, source_dir), "silver", "profiles_transformed")


def publish_silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(reviews_transformed(spark, source_dir), "silver", "reviews_transformed")


def publish_title_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(title_genres(spark, source_dir), "silver", "animes_genres")


def publish_profile_favorites(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(profile_favorites(spark, source_dir), "silver", "animes_favorites_users")


def publish_title_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(title_kpis(spark, source_dir), "gold", "anime_kpis")


def publish_genre_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(genre_summary(spark, source_dir), "gold", "genre_trends")


def publish_profile_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(profile_engagement(spark, source_dir), "gold", "user_engagement")


def purchase_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths on which users came from a view through a click to a purchase within a day."""
    found = three_step_paths(load_events(spark, source_dir), ("view", "click", "purchase"))
    names = {"purchase": "end", "click": "middle", "view": "start"}
    columns = [c for name, step in names.items() for c in (F.col(f"{step}.event_id").alias(f"{name}_id"), F.col(f"{step}.ts").alias(f"{name}_at"))]
    return found.select("user_id", *columns)
