"""Loading the exports and the feed from a folder that holds them as `<name>.parquet` (or
`<name>.csv` folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.schemas import EVENTS, EXPORTS, REVIEW_FEED
from strata.sources.exports import read_export


def export_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def load_export(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One export (animes, profiles or reviews) with its declared schema."""
    schema, multiline = EXPORTS[name]
    return read_export(spark, export_path(source_dir, name, fmt), schema, fmt, multiline)


def load_exports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: load_export(spark, source_dir, name, fmt) for name in EXPORTS}


def load_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed review feed as one table."""
    return read_export(spark, export_path(source_dir, "review_feed"), REVIEW_FEED)


def load_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event table with its declared schema."""
    return read_export(spark, export_path(source_dir, "events"), EVENTS)


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any other Parquet table of the folder, as stored."""
    return spark.read.parquet(export_path(source_dir, name))
