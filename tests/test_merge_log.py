"""The merge's logs: steps leave earlier files alone, and a stop between two writes loses nothing.
The reviews are made up for the test."""

from datetime import datetime
from pathlib import Path

import pytest

from strata.plans.schemas import REVIEW_FEED
from strata.session import fresh_path
from strata.streaming import merge

EXPORT = "review_id long, profile string, anime_id long, text string, score int, scores string"


def batch(spark, batch_id, rows):
    when = datetime(2021, 1, 4, batch_id)
    values = [
        dict(uid=uid, profile=profile, anime_uid=title, text="text", score=score, scores="{'Overall': '5'}", link=None,
             written_at=when, batch_id=batch_id, landed_at=when)
        for uid, profile, title, score in rows
    ]
    return spark.createDataFrame([tuple(v[f.name] for f in REVIEW_FEED) for v in values], REVIEW_FEED)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder.removeprefix("file:")).rglob("*.parquet")}


def test_steps_append_and_survive_a_stop(spark, monkeypatch):
    profiles = spark.createDataFrame([("ann",), ("bob",)], "profile string")
    titles = spark.createDataFrame([(7, "Seven", 1, 1), (8, "Eight", 2, 2)], "anime_id long, title string, popularity int, ranked int")
    export = spark.createDataFrame([(1, "ann", 7, "a", 4, None), (2, "bob", 7, "b", 8, None)], EXPORT)
    targets = merge.MergeTargets(fresh_path(spark, "silver"), fresh_path(spark, "kpis"))
    merge.seed(export, profiles, titles, targets)
    merge.merge_batch(batch(spark, 1, [(3, "ann", 8, 6)]), 0, profiles, titles, targets)
    earlier = files(targets.silver_path) | files(targets.kpi_path)

    # Review 1 moves to another title, and review 2 to a profile that doesn't exist.
    second = batch(spark, 2, [(1, "ann", 8, 10), (2, "nobody", 7, 8)])
    append = merge._append

    def stop_before_kpis(df, path, epoch):
        if path == targets.kpi_path:
            raise RuntimeError("stopped")
        append(df, path, epoch)

    monkeypatch.setattr(merge, "_append", stop_before_kpis)
    with pytest.raises(RuntimeError, match="stopped"):
        merge.merge_batch(second, 1, profiles, titles, targets)
    monkeypatch.setattr(merge, "_append", append)
    merge.merge_batch(second, 1, profiles, titles, targets)

    now = files(targets.silver_path) | files(targets.kpi_path)
    assert earlier.items() <= now.items()
    reviews = {r.review_id: (r.anime_id, r.review_score) for r in merge.read_silver(spark, targets).collect()}
    assert reviews == {1: (8, 10.0), 3: (8, 6.0)}
    kpis = {r.anime_id: (r.review_count, r.avg_score) for r in merge.read_kpis(spark, targets, titles).collect()}
    assert kpis == {8: (2, 8.0)}
