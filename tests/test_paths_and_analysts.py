"""Three-step paths against a plain loop over each user's events, and the analysts' tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.jobs import medallion, runs
from strata.jobs.reference_sql import reference_sql
from strata.operators.paths import three_step_paths
from strata.plans.analyst_tables import without_rare_groups
from strata.plans.sources import load_events
from tests.compare import assert_same

STEPS = ("view", "click", "purchase")
EVENTS = "user_id long, ts timestamp_ntz, event_id long, event_type string"
SECRET = b"made up for the tests"


def walked(rows, hours=24):
    """One user's path after the other, event by event."""
    out, seen = [], {}
    for user, *event in sorted({tuple(r) for r in rows if None not in tuple(r)}):
        view, click, last = seen.get(user, (None, None, None))
        if event[2] == "view":
            view = event
        elif event[2] == "click":
            click = (view, event)
        elif event[2] == "purchase" and click and click[0]:
            start = click[0]
            if (last is None or start > last) and event[0] - start[0] <= dt.timedelta(hours=hours):
                out.append((user, start[1], click[1][1], event[1]))
                last = event
        seen[user] = view, click, last
    return sorted(out)


def found(events, hours=24):
    return sorted(map(tuple, three_step_paths(events, STEPS, hours).select("user_id", "start.event_id", "middle.event_id", "end.event_id").collect()))


@pytest.mark.parametrize("hours", [24, 30])
def test_paths_equal_a_walk_over_the_events(spark, hours):
    draw, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(None, start, 1, "view"), (1, None, 2, "click"), (1, start, 3, None), (1, start, None, "purchase")]
    for user, gap in enumerate([1, 20, 60, 200, 400, 900]):  # minutes between events, so that paths cross days or not
        at = start
        for i in range(700):
            at += dt.timedelta(minutes=draw.choice([0, gap, 2 * gap]))
            rows.append((user, at, draw.randrange(400), draw.choice([*STEPS, "View", "error"])))
    # Overlaps one by one over many days: every other purchase completes a path.
    chain = ["view", "click"] + ["view", "purchase", "click"] * 60 + ["purchase"]
    rows += [(99, start + dt.timedelta(hours=5 * i), i, kind) for i, kind in enumerate(chain)]
    want = walked(rows, hours)
    assert found(spark.createDataFrame(rows + rows[::3], EVENTS), hours) == want
    assert len(want) > 200 and sum(user == 99 for user, *_ in want) > 25
    assert found(spark.createDataFrame([], EVENTS), hours) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_paths_of_the_event_table(spark, data_dir, folder):
    rows = load_events(spark, str(data_dir / folder)).select("user_id", "ts", "event_id", "event_type").collect()
    got = medallion.purchase_paths(spark, str(data_dir / folder)).select("user_id", "view_id", "click_id", "purchase_id").collect()
    assert sorted(map(tuple, got)) == walked(rows)


def test_rare_groups(spark):
    def groups(sizes):
        rows = [(g, a) for (g, a), n in sizes.items() for _ in range(n)]
        out = without_rare_groups(spark.createDataFrame(rows, "gender string, age_band int"), ["gender", "age_band"])
        return {(r.gender, r.age_band): r["count"] for r in out.groupBy("gender", "age_band").count().collect()}

    assert groups({("f", 20): 5, ("m", 20): 6}) == {("f", 20): 5, ("m", 20): 6}
    assert groups({("f", 20): 4, ("m", 20): 3, ("m", 30): 5}) == {(None, None): 7, ("m", 30): 5}
    assert groups({("f", 20): 1, ("m", None): 5, ("m", 30): 5, ("x", 10): 9}) == {(None, None): 6, ("m", None): 5, ("x", 10): 9}
    assert groups({("f", 20): 2}) == {(None, None): 2} and groups({}) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analyst_tables(spark, data_dir, folder):
    source = str(data_dir / folder)
    people = runs.analyst_release(spark, source, SECRET)
    assert_same(people.drop("person_id"), source, reference_sql("released_people"))
    ids = {r.person_id for r in people.collect()}
    silver = medallion.silver_tables(spark, source)
    names = [r.profile for r in silver["profiles_transformed"].where("profile is not null").collect()]
    assert len(ids) == len(names) and not ids & set(names)
    scores, favorites = spark.table("analysts.scores"), spark.table("analysts.favorites")
    assert scores.count() == silver["reviews_transformed"].count() and {r.person_id for r in scores.collect()} <= ids
    assert {r.person_id for r in favorites.collect()} <= ids
    assert not {"profile", "text", "birthday_date", "review_id"} & {*people.columns, *scores.columns, *favorites.columns}
    again = runs.analyst_release(spark, source, SECRET)
    assert {r.person_id for r in again.collect()} == ids
    assert not ids & {r.person_id for r in runs.analyst_release(spark, source, SECRET[::-1]).collect()}
    with pytest.raises(ValueError, match="16 bytes"):
        runs.analyst_release(spark, source, b"short")
    assert "made up" not in people.select(F.col("person_id"))._jdf.queryExecution().toString()
