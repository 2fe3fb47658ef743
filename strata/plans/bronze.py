"""Bronze layer: the exports as loaded, with link-type columns dropped, ids renamed and one load
time stamped on every row. Nothing is filtered or merged; repeats stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fixed load time used by the registered jobs, so their output is reproducible.
DEFAULT_LOAD_TIME = dt.datetime(2021, 2, 28, 0, 0, 0)


def _stamp(at: dt.datetime | None) -> Column:
    """One load time per run: the given one, or the query's current time (constant in a query)."""
    if at is None:
        return F.current_timestamp().alias("ingestion_date")
    return F.lit(at.isoformat(sep=" ")).cast("timestamp").alias("ingestion_date")


def bronze_titles(raw: DataFrame, at: dt.datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    return raw.select(
        F.col("uid").alias("anime_id"),
        "title",
        "synopsis",
        "genre",
        "aired",
        "episodes",
        "popularity",
        "ranked",
        "score",
        _stamp(at),
    )


def bronze_profiles(raw: DataFrame, at: dt.datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    return raw.select("profile", "gender", "birthday", "favorites_anime", _stamp(at))


def bronze_reviews(raw: DataFrame, at: dt.datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    return raw.select(
        F.col("uid").alias("review_id"),
        "profile",
        F.col("anime_uid").alias("anime_id"),
        "text",
        "score",
        "scores",
        _stamp(at),
    )
