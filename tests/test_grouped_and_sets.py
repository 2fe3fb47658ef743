"""Similar sets and totals at a time against brute force, and tables stored by a join key."""

import datetime as dt
import random

from strata.jobs.medallion import silver_tables
from strata.jobs.runs import silver_tables_by_profile
from strata.operators.asof import totals_before
from strata.operators.similar_sets import similar_sets


def nearest(sets, threshold, least, most):
    out = []
    for name, own in sets.items():
        scored = [(-len(own & other) / len(own | other), o, len(own & other)) for o, other in sets.items() if o != name and len(other) >= least]
        near = sorted(s for s in scored if -s[0] >= threshold)[:most] if len(own) >= least else []
        out += [(name, i, other, shared, -similarity) for i, (similarity, other, shared) in enumerate(near, 1)]
    return sorted(out)


def test_similar_sets_equal_brute_force(spark):
    draw = random.Random(2)
    # Common items are in most sets; some sets share only those, and one set is there many times.
    sets = {f"p{i:03}": set(draw.sample(range(40), draw.randint(1, 14))) | set(draw.sample(range(4), 2)) for i in range(150)}
    sets |= {f"q{i:03}": {0, 1, 2, 3, 50 + i} for i in range(12)} | {f"r{i:03}": {0, 1, 2, 3, 4, 5} for i in range(30)}
    rows = [(name, item) for name, items in sets.items() for item in items] * 2 + [(None, 1), ("p000", None)]
    df = spark.createDataFrame(rows, "who string, what long")
    for threshold in (0.3, 0.5, 1.0):
        found = similar_sets(df, "who", "what", threshold=threshold)
        assert sorted(tuple(r) for r in found.collect()) == nearest(sets, threshold, 5, 5)
    assert similar_sets(df.limit(0), "who", "what").count() == 0


def test_totals_before_equal_brute_force(spark):
    draw = random.Random(1)
    start = dt.datetime(2021, 1, 1)
    when = lambda: start + dt.timedelta(hours=draw.randrange(0, 200, 6))
    changes = [(draw.randrange(3), draw.choice([None, when()]), draw.randrange(-3, 9)) for _ in range(200)]
    rows = [(i, draw.randrange(4), when()) for i in range(300)]
    found = totals_before(
        spark.createDataFrame(rows, "i int, k int, t timestamp_ntz"), spark.createDataFrame(changes, "k int, t timestamp_ntz, v int"), "k", "t", ["v"]
    )
    want = [(i, k, t, sum(v for c, at, v in changes if c == k and (at is None or at < t))) for i, k, t in rows]
    assert found.columns == ["i", "k", "t", "v"] and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_stored_tables_join_by_profile_without_a_shuffle(spark, data_dir):
    source = str(data_dir / "sf0.01")
    groups, silver = silver_tables_by_profile(spark, source).collect(), silver_tables(spark, source)
    assert [g.group_no for g in sorted(groups)] == list(range(16)) and all(g.reviewers == g.matched_reviewers for g in groups)
    names = {"profiles": "profiles_transformed", "reviews": "reviews_transformed", "favorites": "animes_favorites_users"}
    stored = {count: spark.table(f"silver_by_profile.{name}") for count, name in names.items()}
    for count, name in names.items():
        assert sum(g[count] for g in groups) == silver[name].count()
        assert stored[count].exceptAll(silver[name]).isEmpty() and stored[count].columns == silver[name].columns
    assert sum(g.reviewers for g in groups) == silver["reviews_transformed"].select("profile").distinct().count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = stored["profiles"].join(stored["reviews"], "profile").join(stored["favorites"], "profile")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
