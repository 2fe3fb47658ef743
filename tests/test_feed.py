"""Feed jobs on made-up landed rows, checked against brute force."""

import datetime as dt
import random

from strata.plans.feed import daily_genre_activity, late_arrivals, with_quarantine_reason, writing_sessions
from strata.plans.schemas import REVIEW_FEED

T0 = dt.datetime(2021, 1, 10, 23, 0, 0)
FULL = "{'Overall': '8', 'Story': '7', 'Animation': '6', 'Sound': '5', 'Character': '4', 'Enjoyment': '3'}"


def feed_row(uid, profile, minutes, batch=1, anime=1, score=7, scores=FULL, landed_minutes=None):
    written = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    landed = T0 + dt.timedelta(minutes=landed_minutes if landed_minutes is not None else 5000)
    return (uid, profile, anime, "text", score, scores, "link", written, batch, landed)


def brute_sessions(rows, gap=30):
    by_profile = {}
    seen = set()
    for r in rows:
        if (r[0], r[8]) in seen:
            continue
        seen.add((r[0], r[8]))
        p = r[1].strip(" ") if r[1] is not None else None
        if not p or r[7] is None:
            continue
        by_profile.setdefault(p, []).append((r[7], r[2]))
    out = set()
    for p, items in by_profile.items():
        items.sort()
        start, last, titles, n = items[0][0], items[0][0], {items[0][1]}, 1
        for ts, anime in items[1:]:
            if ts - last > dt.timedelta(minutes=gap):
                out.add((p, start, last + dt.timedelta(minutes=gap), n, len(titles)))
                start, titles, n = ts, set(), 0
            last = ts
            titles.add(anime)
            n += 1
        out.add((p, start, last + dt.timedelta(minutes=gap), n, len(titles)))
    return out


def test_sessions_cross_midnight_and_exact_gaps(spark):
    # Made-up feed rows: sessions over midnight and over several days, gaps of exactly 30
    # minutes, repeated deliveries, padded and blank profiles, NULL times.
    rows = [
        feed_row(1, "ann", 0), feed_row(2, "ann", 30), feed_row(3, "ann", 60), feed_row(4, "ann", 91),
        feed_row(4, "ann", 91), feed_row(5, " ann ", 100, anime=2),
        feed_row(6, "bob", 55), feed_row(7, "bob", 80), feed_row(8, "bob", 110, anime=3),
        feed_row(9, "cy", 0), feed_row(10, "cy", 1440 * 2),
        feed_row(11, "  ", 5), feed_row(12, None, 5), feed_row(13, "dee", None),
    ]
    rng = random.Random(5)
    minute = 0
    for uid in range(100, 400):
        minute += rng.choice([1, 5, 29, 30, 31, 300, 700])
        rows.append(feed_row(uid, rng.choice(["eve", "fay", "Eve"]), minute, anime=rng.randint(1, 4)))
    df = spark.createDataFrame(rows, REVIEW_FEED)
    got = {tuple(r) for r in writing_sessions(df).collect()}
    assert got == brute_sessions(rows)


def test_late_rows_and_quarantine(spark):
    # Made-up feed rows covering each quarantine rule and lateness edge cases.
    rows = [
        feed_row(1, "ann", 0, landed_minutes=1440 + 1),
        feed_row(2, "ann", 0, landed_minutes=1440),
        feed_row(3, "ann", 2000, landed_minutes=1000),
        feed_row(4, "ann", None),
        feed_row(5, " ", 0, landed_minutes=10),
        feed_row(6, "ann", 0, anime=0, landed_minutes=10),
        feed_row(7, "ann", 0, score=11, landed_minutes=10),
        feed_row(8, "ann", 0, scores="{'Overall': 'it's'}", landed_minutes=10),
        feed_row(9, None, None, anime=None),
        feed_row(1, "ann", 0, landed_minutes=1440 + 1),
    ]
    df = spark.createDataFrame(rows, REVIEW_FEED)
    late = {(r["uid"], r["delay_seconds"]) for r in late_arrivals(df).collect()}
    assert late == {(1, 86460)}
    reasons = {r["uid"]: r["reason"] for r in with_quarantine_reason(df).collect()}
    assert reasons == {1: None, 2: None, 3: "time", 4: "time", 5: "profile", 6: "title", 7: "score", 8: "scores", 9: "profile"}


def test_daily_genre_average_counts_missing_days_as_zero(spark):
    # Made-up rows: one title in two genres, versions on days 1, 2 and 9.
    rows = [feed_row(i, "ann", m) for i, m in [(1, 120), (2, 130), (3, 1560), (4, 11640)]]
    df = spark.createDataFrame(rows, REVIEW_FEED)
    genres = spark.createDataFrame([(1, "Action"), (1, "Drama"), (2, "Comedy")], "anime_id bigint, genre string")
    got = {(r["genre"], str(r["day"])): (r["versions"], round(r["avg_7d"], 9)) for r in daily_genre_activity(df, genres).collect()}
    assert got[("Action", "2021-01-11")] == (2, round(2 / 7, 9))
    assert got[("Action", "2021-01-12")] == (1, round(3 / 7, 9))
    assert got[("Action", "2021-01-19")] == (1, round(1 / 7, 9))
    assert ("Comedy", "2021-01-11") not in got and len(got) == 6


def test_archive_rewrites_only_the_days_written(spark, data_dir):
    from pyspark.sql import functions as F

    from strata.plans.feed import read_archive, write_archive
    from strata.plans.sources import load_feed
    from strata.session import fresh_path

    feed = load_feed(spark, str(data_dir / "sf0.01"))
    path = fresh_path(spark, "archive")
    write_archive(feed, path)
    before = read_archive(spark, path)
    days = sorted(r[0] for r in before.select("landing_day").distinct().collect())
    assert len(days) >= 2 and before.count() == feed.dropDuplicates(["uid", "batch_id"]).count()
    target = days[0]
    changed = feed.where(F.to_date("landed_at") == F.lit(target)).withColumn("text", F.lit("rewritten")).limit(3)
    write_archive(changed, path)
    after = read_archive(spark, path)
    assert after.where(F.col("landing_day") == F.lit(target)).count() == 3
    assert after.where(F.col("landing_day") == F.lit(target)).where(F.col("text") != "rewritten").count() == 0
    others_before = before.where(F.col("landing_day") != F.lit(target))
    others_after = after.where(F.col("landing_day") != F.lit(target))
    assert others_before.exceptAll(others_after).count() == 0 and others_after.exceptAll(others_before).count() == 0
