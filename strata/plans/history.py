"""Reviews over time: every version with the time it was in force, titles' weekly standing, and how
many reviewers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.asof import totals_before
from strata.plans.feed import distinct_versions

CONTENT = ["profile", "anime_uid", "text", "score", "scores"]


def week_of(time: str) -> Column:
    """The Monday of the week that holds `time`."""
    return F.trunc(F.to_date(time), "week")


def review_versions(export_survivors: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per review and version, numbered from 1: its content as it came, and the landing
    times between which it was in force.

    The exported row comes first, with no start time; then the landed rows in landing order. A row
    with the same content as the one before it is no new version. Reviews without an id are left
    out. A review lands once a batch at most, so no review's rows are many."""
    exported = export_survivors.where("review_id is not null").select(
        F.col("review_id").alias("uid"), "profile", F.col("anime_id").alias("anime_uid"), "text", "score", "scores",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("bigint").alias("batch_id"),
    )
    landed = distinct_versions(feed).select("uid", *CONTENT, F.col("landed_at").alias("valid_from"), "batch_id")
    in_order = Window.partitionBy("uid").orderBy(F.col("batch_id").isNotNull(), "valid_from", "batch_id")
    content = F.struct(*CONTENT)
    changed = exported.unionByName(landed).withColumn("_same", F.lag(content).over(in_order).eqNullSafe(content)).where("not _same")
    return changed.select(
        "uid", F.row_number().over(in_order).alias("version"), *CONTENT, "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def weekly_trend(versions: DataFrame, feed: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title and week in which reviews landed: how many reviews stood at the week's end, their
    mean score, and its change since the title's row before.

    A version adds to its title in the week it came into force and is taken off again in the week
    it was replaced, so each is read once, however many weeks it stood."""
    # One date for each week of the feed's history.
    weeks = sorted(row[0] for row in feed.select(week_of("landed_at").alias("week")).where("week is not null").distinct().collect())
    first = F.lit(weeks[0] if weeks else None).cast("date")

    def changes(time: str, sign: int) -> Column:
        return F.struct(F.coalesce(week_of(time), first).alias("week"), F.lit(sign).alias("sign"))

    moves = versions.where("anime_uid is not null").select(
        F.col("anime_uid").alias("anime_id"), "score",
        F.explode(F.when(F.col("is_current"), F.array(changes("valid_from", 1))).otherwise(
            F.array(changes("valid_from", 1), changes("valid_to", -1)))).alias("move"),
    )
    net = moves.groupBy("anime_id", F.col("move.week").alias("week")).agg(
        F.sum("move.sign").alias("n"),
        F.sum(F.when(F.col("score").isNotNull(), F.col("move.sign")).otherwise(0)).alias("scored"),
        F.sum(F.coalesce(F.col("score"), F.lit(0)) * F.col("move.sign")).alias("total"),
    ).join(titles.select("anime_id").where("anime_id is not null").distinct(), "anime_id", "left_semi")
    by_week = Window.partitionBy("anime_id").orderBy("week")
    running = by_week.rowsBetween(Window.unboundedPreceding, 0)
    standing = net.select(
        "anime_id", "week", F.lead("week").over(by_week).alias("until"),
        *[F.sum(name).over(running).alias(name) for name in ("n", "scored", "total")],
    ).where("n > 0")
    all_weeks = F.array(*map(F.lit, weeks)).cast("array<date>")
    stands = F.filter(all_weeks, lambda w: (w >= F.col("week")) & (F.col("until").isNull() | (w < F.col("until"))))
    rows = standing.select(
        F.explode(stands).alias("week_start"), "anime_id", F.col("n").alias("review_count"),
        F.try_divide("total", "scored").alias("avg_score"),
    )
    before = F.lag("avg_score").over(Window.partitionBy("anime_id").orderBy("week_start"))
    return rows.withColumn("score_change", F.col("avg_score") - before)


def score_against_standing(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """Each landed row of a known title and writing time, with how many versions of the title's reviews were in
    force when it was written, their mean score, and how far its own score lies above it.

    A version adds to its title when it comes into force and is taken off when it is replaced; what stood at
    a moment is the sum of all earlier changes. Both count from just after their time."""
    score, scored = F.coalesce("score", F.lit(0)).cast("long"), F.col("score").isNotNull().cast("long")

    def change(time: str, sign: int) -> Column:
        return F.struct(F.col(time).alias("written_at"), F.lit(sign).alias("n"), (sign * scored).alias("scored"), (sign * score).alias("total"))

    steps = F.when(F.col("is_current"), F.array(change("valid_from", 1))).otherwise(F.array(change("valid_from", 1), change("valid_to", -1)))
    changes = versions.where("anime_uid is not null").select("anime_uid", F.explode(steps).alias("x")).select("anime_uid", "x.*")
    rows = distinct_versions(feed).where("anime_uid is not null and written_at is not null")
    stood = totals_before(rows.select("uid", "batch_id", "anime_uid", "score", "written_at"), changes, "anime_uid", "written_at", ["n", "scored", "total"])
    mean = F.try_divide("total", "scored")
    return stood.select(
        "uid", "batch_id", "anime_uid", "score", "written_at", F.col("n").cast("long").alias("standing_count"),
        mean.alias("standing_mean"), (F.col("score") - mean).alias("gap"),
    )


def weekly_retention(feed: DataFrame) -> DataFrame:
    """Profiles by the week they first wrote in, and how many of them wrote in each later week.

    Rows without a writing time or a profile name are skipped. Each task reduces a profile to the
    weeks it was active in before the shuffle."""
    active = (
        feed.select(F.trim("profile").alias("profile"), week_of("written_at").alias("week"))
        .where("week is not null and profile != ''")
        .groupBy("profile").agg(F.collect_set("week").alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )
