"""Declared schemas of the exports and the review feed, in export column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TITLES_EXPORT = StructType(
    [
        StructField("uid", LongType()),
        StructField("title", StringType()),
        StructField("synopsis", StringType()),
        StructField("genre", StringType()),
        StructField("aired", StringType()),
        StructField("episodes", DoubleType()),
        StructField("members", IntegerType()),
        StructField("popularity", IntegerType()),
        StructField("ranked", DoubleType()),
        StructField("score", DoubleType()),
        StructField("img_url", StringType()),
        StructField("link", StringType()),
    ]
)

PROFILES_EXPORT = StructType(
    [
        StructField("profile", StringType()),
        StructField("gender", StringType()),
        StructField("birthday", StringType()),
        StructField("favorites_anime", StringType()),
        StructField("link", StringType()),
    ]
)

REVIEWS_EXPORT = StructType(
    [
        StructField("uid", LongType()),
        StructField("profile", StringType()),
        StructField("anime_uid", LongType()),
        StructField("text", StringType()),
        StructField("score", IntegerType()),
        StructField("scores", StringType()),
        StructField("link", StringType()),
    ]
)

REVIEW_FEED = StructType(
    REVIEWS_EXPORT.fields
    + [
        StructField("written_at", TimestampNTZType()),
        StructField("batch_id", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

# Export name -> (schema, CSV dialect is multiline)
EXPORTS = {
    "animes": (TITLES_EXPORT, True),
    "profiles": (PROFILES_EXPORT, False),
    "reviews": (REVIEWS_EXPORT, True),
}

# Sub-score keys of the review dict text and the silver columns they become.
SUBSCORE_COLUMNS = {
    "Overall": "score_overall",
    "Story": "score_story",
    "Animation": "score_animation",
    "Sound": "score_sound",
    "Character": "score_character",
    "Enjoyment": "score_enjoyment",
}
