"""Refresh runs as jobs: each writes its tables under a fresh folder in the shared directory
and returns what it wrote, read back from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.medallion import silver_tables
from strata.plans import analyst_tables, pipeline, silver
from strata.plans.bronze import DEFAULT_LOAD_TIME, bronze_titles
from strata.plans.sources import load_export
from strata.session import fresh_path
from strata.sources import grouped
from strata.sources.tables import replace_table


def refresh_config(spark: SparkSession, source_dir: str, **overrides) -> pipeline.RefreshConfig:
    """A refresh of the exports in `source_dir` into a new output root, with a fixed clock."""
    clock = {"load_time": DEFAULT_LOAD_TIME, "as_of": silver.DEFAULT_AS_OF}
    return pipeline.RefreshConfig(source_dir=source_dir, output_root=fresh_path(spark, "tables"), **clock | overrides)


def transform_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, then the bronze-to-silver stage; returns rows per silver table."""
    cfg = refresh_config(spark, source_dir)
    pipeline.run_ingest(spark, cfg)
    pipeline.run_transform(spark, cfg)
    return pipeline.table_counts(spark, cfg, ["silver"]).select("table_name", "row_count")


def load_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest and transform, then the silver-to-gold stage; returns rows per gold table."""
    cfg = refresh_config(spark, source_dir)
    pipeline.run_ingest(spark, cfg)
    pipeline.run_transform(spark, cfg)
    pipeline.run_load(spark, cfg)
    return pipeline.table_counts(spark, cfg, ["gold"]).select("table_name", "row_count")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh; returns (layer, table_name, row_count) for all eleven tables."""
    return pipeline.run_full_refresh(spark, refresh_config(spark, source_dir))


def publish_silver_titles(
    spark: SparkSession, source_dir: str, table: str, location: str, fmt: str = "parquet"
) -> DataFrame:
    """Builds silver titles from the title export and replaces `table` at `location` with them,
    refusing a changed schema; returns the table read back."""
    titles = silver.silver_titles(silver.surviving_titles(bronze_titles(load_export(spark, source_dir, "animes"))))
    replace_table(titles, table, location, fmt)
    return spark.table(table)


def silver_tables_by_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores silver profiles, reviews and favorites in groups by profile, as tables of the database
    `silver_by_profile`; returns what each group holds."""
    tables, location = silver_tables(spark, source_dir), fresh_path(spark, "by-profile")
    names = ["profiles_transformed", "reviews_transformed", "animes_favorites_users"]
    for name in names:
        grouped.store_by_key(tables[name], f"silver_by_profile.{name}", f"{location}/{name}", "profile")
    return grouped.rows_per_group(spark, *[f"silver_by_profile.{name}" for name in names])


def analyst_release(spark: SparkSession, source_dir: str, secret: bytes) -> DataFrame:
    """Replaces the analysts' tables of the database `analysts` (people, scores and favorites without names) with
    ones from the exports; returns the people. The same secret gives the same ids again."""
    location = fresh_path(spark, "analysts")
    for name, table in analyst_tables.released_tables(silver_tables(spark, source_dir), secret).items():
        replace_table(table, f"analysts.{name}", f"{location}/{name}")
    return spark.table("analysts.people")
