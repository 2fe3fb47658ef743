"""Jobs over the reviews' history: the version table, weekly standings and reviewer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.medallion import ingest_reviews, publish, titles_transformed
from strata.plans import history, silver
from strata.plans.sources import load_feed


def version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every version of each review to the table `silver.review_history`."""
    exported = silver.surviving_reviews(ingest_reviews(spark, source_dir))
    return publish(history.review_versions(exported, load_feed(spark, source_dir)), "silver", "review_history")


def _short_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions with digests for texts, where these only tell versions apart."""
    exported, digest = silver.surviving_reviews(ingest_reviews(spark, source_dir)), F.sha2("text", 256)
    return history.review_versions(exported.withColumn("text", digest), load_feed(spark, source_dir).withColumn("text", digest))


def score_weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles' weekly standing."""
    versions = _short_versions(spark, source_dir)
    return history.weekly_trend(versions, load_feed(spark, source_dir), titles_transformed(spark, source_dir))


def score_vs_standing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed review's score against what its title's reviews stood at when it was written."""
    return history.score_against_standing(_short_versions(spark, source_dir), load_feed(spark, source_dir))


def reviewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.weekly_retention(load_feed(spark, source_dir))
