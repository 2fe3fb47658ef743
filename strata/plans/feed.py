"""Batch jobs over the landed review feed: late arrivals, batch audits, quarantine, writing
sessions, daily genre activity, the day-partitioned archive and the merged silver reviews.

A uid lands at most once per batch, but about one batch in fifty lands twice with identical
rows, so every job first keeps one row per (uid, batch_id)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.functions.dicts import parse_dict_text, whole_number
from strata.operators.dedup import keep_first_per_key
from strata.operators.references import enforce_references
from strata.plans import silver
from strata.plans.schemas import REVIEW_FEED, SUBSCORE_COLUMNS

DAY_MICROS = 24 * 3600 * 1_000_000
SESSION_GAP_MINUTES = 30


def distinct_versions(feed: DataFrame) -> DataFrame:
    """One row per (uid, batch_id); rows sharing both are copies of one landed row."""
    return feed.dropDuplicates(["uid", "batch_id"])


def _late(written: Column, landed: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", written, landed) > F.lit(DAY_MICROS)


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Versions that landed more than a day after they were written, with the delay in whole
    seconds."""
    rows = distinct_versions(feed).where(_late(F.col("written_at"), F.col("landed_at")))
    return rows.select(
        "uid",
        "batch_id",
        "anime_uid",
        "written_at",
        "landed_at",
        F.timestamp_diff("SECOND", F.col("written_at"), F.col("landed_at")).alias("delay_seconds"),
    )


def _overall_missing() -> Column:
    parsed = parse_dict_text(F.col("scores"), list(SUBSCORE_COLUMNS))
    return whole_number(parsed["Overall"], "int").isNull()


def batch_audit(feed: DataFrame, profiles: DataFrame, titles: DataFrame) -> DataFrame:
    """Per landed batch: rows, distinct uids, repeated delivery, and distinct uids with an
    unknown profile, an unknown title, unreadable scores or a late writing time."""
    copies = feed.groupBy("batch_id", "uid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("landed_at").alias("landed_at"),
        F.first("profile").alias("profile"),
        F.first("anime_uid").alias("anime_uid"),
        F.first("scores").alias("scores"),
        F.first("written_at").alias("written_at"),
    )
    known_profiles = profiles.select(F.col("profile").alias("_p"), F.lit(True).alias("p_ok")).where(
        F.col("_p").isNotNull()
    )
    known_titles = titles.select(F.col("anime_id").alias("_t"), F.lit(True).alias("t_ok")).where(
        F.col("_t").isNotNull()
    )
    flagged = (
        copies.withColumn("_trimmed", F.trim("profile"))
        .join(known_profiles, F.col("_trimmed") == F.col("_p"), "left")
        .join(known_titles, F.col("anime_uid") == F.col("_t"), "left")
    )
    return flagged.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_uids"),
        (F.max("copies") > 1).alias("delivered_twice"),
        F.count(F.when(F.col("p_ok").isNull(), 1)).alias("unknown_profile"),
        F.count(F.when(F.col("t_ok").isNull(), 1)).alias("unknown_title"),
        F.count(F.when(_overall_missing(), 1)).alias("bad_scores"),
        F.count(F.when(_late(F.col("written_at"), F.col("landed_at")), 1)).alias("late"),
    )


def quarantine_reason() -> Column:
    """The first rule a landed version fails, or NULL when it passes all."""
    profile = F.trim("profile")
    score = F.col("score")
    return (
        F.when(profile.isNull() | (profile == ""), "profile")
        .when(F.col("anime_uid").isNull() | (F.col("anime_uid") <= 0), "title")
        .when(score.isNull() | (score < 0) | (score > 10), "score")
        .when(_overall_missing(), "scores")
        .when(F.col("written_at").isNull() | (F.col("written_at") > F.col("landed_at")), "time")
    )


def with_quarantine_reason(feed: DataFrame) -> DataFrame:
    """Distinct landed versions with their first failed rule (NULL when valid)."""
    return distinct_versions(feed).withColumn("reason", quarantine_reason())


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with their reason); together they are every distinct
    landed version exactly once."""
    checked = with_quarantine_reason(feed)
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def writing_sessions(feed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per profile, runs of versions whose writing times are at most `gap_minutes` apart.

    Rows are sessionised inside (profile, writing day) first, so a very active profile is
    spread over many tasks; the short list of per-day sessions is then stitched across day
    boundaries per profile, and rows are aggregated by their final session."""
    gap = gap_minutes * 60 * 1_000_000
    rows = (
        distinct_versions(feed)
        .withColumn("profile", F.trim("profile"))
        .where(F.col("written_at").isNotNull() & F.col("profile").isNotNull() & (F.col("profile") != ""))
        .select("profile", "written_at", "anime_uid", F.to_date("written_at").alias("day"))
    )
    in_day = Window.partitionBy("profile", "day").orderBy("written_at")
    step = F.timestamp_diff("MICROSECOND", F.lag("written_at").over(in_day), F.col("written_at"))
    rows = rows.withColumn("_new", F.when(step.isNull() | (step > gap), 1).otherwise(0))
    rows = rows.withColumn("local", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    local = rows.groupBy("profile", "day", "local").agg(
        F.min("written_at").alias("first_at"), F.max("written_at").alias("last_at")
    )
    by_profile = Window.partitionBy("profile").orderBy("first_at")
    prev_last = F.lag("last_at").over(by_profile)
    local = local.withColumn(
        "_open",
        F.when(prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("first_at")) > gap), 1).otherwise(0),
    ).withColumn("session", F.sum("_open").over(by_profile.rowsBetween(Window.unboundedPreceding, 0)))

    labelled = rows.join(local.select("profile", "day", "local", "session"), ["profile", "day", "local"])
    return labelled.groupBy("profile", "session").agg(
        F.min("written_at").alias("session_start"),
        (F.max("written_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("anime_uid").alias("titles"),
    ).drop("session")


def daily_genre_activity(feed: DataFrame, genres: DataFrame, window_days: int = 7) -> DataFrame:
    """Versions per genre and writing day, with the trailing `window_days`-day average (days
    without versions count as 0). Versions are counted per title and day before the join."""
    per_title_day = (
        distinct_versions(feed)
        .where(F.col("written_at").isNotNull())
        .groupBy("anime_uid", F.to_date("written_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paired = per_title_day.join(genres, per_title_day["anime_uid"] == genres["anime_id"])
    daily = paired.groupBy("genre", "day").agg(F.sum("n").alias("versions"))
    trailing = (
        Window.partitionBy("genre")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(window_days - 1), 0)
    )
    return daily.select(
        "genre", "day", "versions", (F.sum("versions").over(trailing) / F.lit(window_days)).alias("avg_7d")
    )


def with_landing_day(feed: DataFrame) -> DataFrame:
    return distinct_versions(feed).withColumn("landing_day", F.to_date("landed_at"))


def write_archive(feed: DataFrame, path: str) -> None:
    """Writes distinct versions under `path`, one folder per landing day, replacing only the
    days present in `feed`."""
    (
        with_landing_day(feed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_day")
        .parquet(path)
    )


def read_archive(spark, path: str) -> DataFrame:
    schema = StructType([*REVIEW_FEED.fields, StructField("landing_day", DateType())])
    return spark.read.schema(schema).parquet(path)


def current_versions(export_survivors: DataFrame, feed: DataFrame) -> DataFrame:
    """Each review's current raw version: its feed row with the highest batch_id, or its
    deduplicated export row when the feed never holds it. Columns as bronze reviews."""
    landed = distinct_versions(feed).select(
        F.col("uid").alias("review_id"),
        "profile",
        F.col("anime_uid").alias("anime_id"),
        "text",
        "score",
        "scores",
        F.col("batch_id").alias("_version"),
    )
    exported = export_survivors.select(
        "review_id", "profile", "anime_id", "text", "score", "scores", F.lit(-1).cast("bigint").alias("_version")
    )
    both = exported.unionByName(landed)
    return keep_first_per_key(both, ["review_id"], [F.col("_version").desc()]).drop("_version")


def merged_silver_reviews(
    export_survivors: DataFrame, feed: DataFrame, profiles: DataFrame, titles: DataFrame
) -> DataFrame:
    """Silver reviews after every landed batch has been merged: current versions cleaned and
    checked exactly as silver reviews."""
    cleaned = silver.cleaned_reviews(current_versions(export_survivors, feed))
    return enforce_references(cleaned, [(profiles, "profile", "profile"), (titles, "anime_id", "anime_id")])


def merge_log(export_survivors: DataFrame, feed: DataFrame, profiles: DataFrame, titles: DataFrame) -> DataFrame:
    """Per landed batch, what merging it does to silver reviews: versions that insert a review
    (none was present before), replace a present one, remove one (the new version fails the
    profile or title check) or are rejected (neither present). The version in effect before a
    batch is the review's latest earlier version: an earlier batch or the export."""
    landed = distinct_versions(feed).select(
        F.col("uid").alias("review_id"), "profile", "anime_uid", "batch_id", "landed_at"
    )
    versions = export_survivors.where(F.col("review_id").isNotNull()).select(
        "review_id", "profile", F.col("anime_id").alias("anime_uid"), F.lit(-1).cast("bigint").alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    ).unionByName(landed)
    known_p = profiles.select(F.col("profile").alias("_p")).where(F.col("_p").isNotNull()).withColumn("_pk", F.lit(1))
    known_t = titles.select(F.col("anime_id").alias("_t")).where(F.col("_t").isNotNull()).withColumn("_tk", F.lit(1))
    flagged = (
        versions.withColumn("_trimmed", F.trim("profile"))
        .join(known_p, F.col("_trimmed") == F.col("_p"), "left")
        .join(known_t, F.col("anime_uid") == F.col("_t"), "left")
        .withColumn("present", F.col("_pk").isNotNull() & F.col("_tk").isNotNull())
    )
    before = F.lag("present").over(Window.partitionBy("review_id").orderBy("batch_id"))
    steps = flagged.withColumn("was", F.coalesce(before, F.lit(False))).where(F.col("batch_id") >= 0)
    return steps.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.when(~F.col("was") & F.col("present"), 1)).alias("inserted"),
        F.count(F.when(F.col("was") & F.col("present"), 1)).alias("replaced"),
        F.count(F.when(F.col("was") & ~F.col("present"), 1)).alias("removed"),
        F.count(F.when(~F.col("was") & ~F.col("present"), 1)).alias("rejected"),
    )
