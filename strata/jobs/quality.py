"""Data-quality report jobs over the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import date_range_texts, parse_strict_date
from strata.jobs.medallion import AS_OF, LOAD_TIME, bronze_tables, publish
from strata.plans import quality, release, silver
from strata.plans.bronze import bronze_reviews
from strata.plans.schemas import REVIEWS_EXPORT
from strata.plans.sources import load_exports
from strata.session import fresh_path
from strata.sources.strict import load_strictly


def _silver_parts(spark: SparkSession, source_dir: str):
    b = bronze_tables(spark, source_dir)
    t_surv = silver.surviving_titles(b["animes"])
    p_surv = silver.surviving_profiles(b["profiles"])
    r_surv = silver.surviving_reviews(b["reviews"])
    return b, t_surv, p_surv, r_surv


def orphan_reviews_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated reviews dropped by the silver reference check, with the reason, written to
    the quarantine table `quarantine.orphan_reviews` and read back."""
    _, t_surv, p_surv, r_surv = _silver_parts(spark, source_dir)
    orphans = quality.orphan_reviews(
        silver.cleaned_reviews(r_surv), silver.silver_profiles(p_surv, AS_OF), silver.silver_titles(t_surv)
    )
    return publish(orphans, "quarantine", "orphan_reviews")


def conflicting_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repeated in the exports with their record and version counts."""
    raw = load_exports(spark, source_dir)
    return quality.conflicting_duplicates(
        {
            "animes": (raw["animes"], "uid", False),
            "profiles": (raw["profiles"], "profile", True),
            "reviews": (raw["reviews"], "uid", False),
        }
    )


def favorites_unknown_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Favorited ids that name no title, with the profiles listing them."""
    _, t_surv, p_surv, _ = _silver_parts(spark, source_dir)
    return quality.unknown_favorites(silver.favorites_bridge(p_surv), silver.silver_titles(t_surv))


def parse_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parsed field, present inputs and failures after deduplication."""
    _, t_surv, p_surv, r_surv = _silver_parts(spark, source_dir)
    start_text, end_text = date_range_texts("aired")
    titles_parsed = t_surv.select(
        "aired",
        F.col("episodes").alias("raw_episodes"),
        F.col("ranked").alias("raw_ranked"),
        F.col("episodes").try_cast("int").alias("episodes"),
        F.col("ranked").try_cast("int").alias("ranked"),
        parse_strict_date(start_text).alias("aired_start_date"),
        parse_strict_date(end_text).alias("aired_end_date"),
    )
    profiles_parsed = p_surv.select("birthday", parse_strict_date("birthday").alias("birthday_date"))
    reviews_parsed = silver.with_subscores(
        r_surv.select("scores", F.col("scores").alias("_text")), "_text"
    )
    return quality.parse_failures(titles_parsed, profiles_parsed, reviews_parsed)


def bronze_table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct keys, NULL keys and exact repeats per bronze table; fails on an empty one."""
    b = bronze_tables(spark, source_dir)
    summary = quality.table_summary(
        {
            "animes": (b["animes"], "anime_id"),
            "profiles": (b["profiles"], "profile"),
            "reviews": (b["reviews"], "review_id"),
        }
    )
    rows = summary.collect()
    empty = [r["table_name"] for r in rows if r["rows"] == 0]
    if empty:
        raise ValueError(f"load failed: empty bronze tables {empty}")
    return spark.createDataFrame(rows, summary.schema)


def profile_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """User names colliding after trimming, and names differing only in letter case."""
    return quality.name_collisions(load_exports(spark, source_dir)["profiles"])


def silver_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules over silver and gold tables as written by a run, a row for each; raises when any fails."""
    written = release.build_tables(load_exports(spark, source_dir), fresh_path(spark, "checked-tables"), LOAD_TIME, AS_OF)
    checks = quality.integrity_checks(written["silver"], written["gold"])
    return spark.createDataFrame(quality.enforce_integrity(checks), checks.schema)


def ingest_reviews_strictly(spark: SparkSession, path: str) -> DataFrame:
    """Loads a CSV review export: sound records into `bronze.reviews`, damaged ones with their reason into
    `quarantine.review_export`, which is returned."""
    accepted, rejected = load_strictly(spark, path, REVIEWS_EXPORT)
    publish(bronze_reviews(accepted, LOAD_TIME), "bronze", "reviews")
    return publish(rejected, "quarantine", "review_export")
