"""Paths of three steps in each user's events: a first kind, then a second, then a third, within a time limit.

A window over all events of a user would put a busy user in one task. Here events are cut into slices of
days. A path is no longer than a slice, so the events of a slice and of the one before it hold every path
that ends in it; what earlier slices leave open comes from one short row for each user and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _endings(events: DataFrame, steps: tuple[str, str, str], hours: int) -> DataFrame:
    """For each last event with the two steps before it in time: start, middle and end, with the slice of the end.
    Of the ends with the same start only the first can complete a path."""
    kind, place = F.col("event_type"), F.struct("ts", "event_id", "event_type")
    cut = F.floor(F.unix_date(F.to_date("ts")) / -(-hours // 24))
    rows = events.select("user_id", "ts", "event_id", "event_type").where(kind.isin(*steps)).dropna().distinct()
    # First and second steps also stand in the next slice, where a path may end.
    sliced = rows.withColumn("slice", F.explode(F.when(kind == steps[2], F.array(cut)).otherwise(F.array(cut, cut + 1))))
    before = Window.partitionBy("user_id", "slice").orderBy("ts", "event_id", "event_type").rowsBetween(Window.unboundedPreceding, -1)
    latest = lambda step, value: F.last(F.when(kind == step, value), ignorenulls=True).over(before)
    return (
        sliced.withColumn("start", latest(steps[0], place))
        .withColumn("steps", latest(steps[1], F.struct("start", place.alias("middle"))))
        .where((kind == steps[2]) & (F.col("ts") <= F.col("steps.start.ts") + F.expr(f"INTERVAL {int(hours)} HOURS")))
        .groupBy("user_id", F.col("steps.start").alias("start"))
        .agg(F.min(F.struct(place.alias("end"), "steps.middle", "slice")).alias("path"))
        .select("user_id", "start", "path.*")
    )


def three_step_paths(events: DataFrame, steps: tuple[str, str, str], hours: int = 24) -> DataFrame:
    """One row per completed path: user_id and the structs start, middle and end (ts, event_id, event_type).

    `events` has user_id, ts, event_id and event_type; rows with a NULL in these are skipped and equal ones are one
    event. Events are ordered by these columns. Each event of the third kind takes the last one of the second
    kind before it, and the last one of the first kind before that. It completes a path if that start is at
    most `hours` earlier and comes after the end of the user's previous path. The three kinds differ.

    A candidate can only overlap the one just before it, never an earlier one: another start needs another
    middle, which comes after the end before last. So in a run of candidates that overlap one by
    one, every other one completes a path, beginning with the first."""
    in_slice = Window.partitionBy("user_id", "slice").orderBy("end")
    local = (
        _endings(events, steps, hours)
        .withColumn("n", F.row_number().over(in_slice))
        .withColumn("free", F.when(F.lag("end").over(in_slice) < F.col("start"), F.col("n")))
        .withColumn("run", F.max("free").over(in_slice))
    )
    by_slice = Window.partitionBy("user_id").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        local.groupBy("user_id", "slice")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("start").alias("first_start"), F.max("end").alias("last_end"), F.max("free").alias("last_free"))
        .withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .withColumn("opens", F.when(F.coalesce(F.lag("last_end").over(by_slice) < F.col("first_start"), F.lit(True)), F.lit(1)))
        .withColumn("carried", F.last(F.col("offset") + F.coalesce("last_free", "opens"), ignorenulls=True).over(earlier))
        .select("user_id", "slice", "offset", "opens", "carried")
    )
    run = F.coalesce(F.col("offset") + F.coalesce("run", "opens"), "carried")
    return local.join(slices, ["user_id", "slice"]).where((F.col("offset") + F.col("n") - run) % 2 == 0).select("user_id", "start", "middle", "end")
