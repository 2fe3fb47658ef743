"""One case per edge-case rule of the layers, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import bronze, gold, silver
from strata.plans.schemas import PROFILES_EXPORT, REVIEWS_EXPORT, TITLES_EXPORT
from strata.session import fresh_path
from strata.sources.exports import read_csv


def title(uid, name, genre="['Action']", episodes=1.0, score=5.0, aired="Jan 1, 2000"):
    return (uid, name, "syn", genre, aired, episodes, 1, 10, 1.0, score, "i", "l")


def test_conflicting_repeats_keep_the_smallest_raw_row(spark):
    rows = [title(1, "Beta", score=9.0), title(1, "Alpha", score=1.0), title(1, "Alpha", score=None), title(1, None)]
    t = silver.surviving_titles(bronze.bronze_titles(spark.createDataFrame(rows, TITLES_EXPORT)))
    got = t.collect()
    assert len(got) == 1 and (got[0]["title"], got[0]["score"]) == ("Alpha", 1.0)


def test_padded_profile_names_collide_after_trimming(spark):
    profiles = spark.createDataFrame(
        [(" ann", "male", None, "['1']", "l"), ("ann", "female", None, "['2']", "l"), ("Ann", None, None, None, "l")],
        PROFILES_EXPORT,
    )
    reviews = spark.createDataFrame([(10, "ann ", 1, "t", 5, None, "l")], REVIEWS_EXPORT)
    titles = spark.createDataFrame([title(1, "A")], TITLES_EXPORT)
    s = silver.build_silver(
        bronze.bronze_titles(titles), bronze.bronze_profiles(profiles), bronze.bronze_reviews(reviews), dt.date(2021, 2, 28)
    )
    names = sorted(r["profile"] for r in s["profiles_transformed"].collect())
    assert names == ["Ann", "ann"]
    assert {r["gender"] for r in s["profiles_transformed"].where("profile = 'ann'").collect()} == {"Female"}
    assert [r["anime_id"] for r in s["animes_favorites_users"].where("profile = 'ann'").collect()] == [2]
    assert s["reviews_transformed"].count() == 1
    eng = {r["profile"]: r["total_reviews"] for r in gold.build_gold(s)["user_engagement"].collect()}
    assert eng == {"ann": 1, "Ann": 0}


def test_null_keys_are_one_key(spark):
    titles = spark.createDataFrame([title(None, "X"), title(None, "Y"), title(2, "Z")], TITLES_EXPORT)
    t = silver.silver_titles(silver.surviving_titles(bronze.bronze_titles(titles)))
    assert sorted((r["anime_id"] is None, r["title"]) for r in t.collect()) == [(False, "Z"), (True, "X")]
    reviews = spark.createDataFrame(
        [(None, "a", 2, "t", 5, None, "l"), (None, "a", 2, "u", 6, None, "l"), (7, None, 2, "t", 5, None, "l")],
        REVIEWS_EXPORT,
    )
    r = silver.surviving_reviews(bronze.bronze_reviews(reviews))
    assert sorted((x["review_id"], x["text"]) for x in r.collect() if x["review_id"] is None) == [(None, "t")]


def test_nan_and_overflow_give_null_and_fractions_truncate(spark):
    rows = [title(1, "A", episodes=float("nan")), title(2, "B", episodes=3e10), title(3, "C", episodes=12.7), title(4, "D", episodes=-0.5)]
    t = silver.silver_titles(silver.surviving_titles(bronze.bronze_titles(spark.createDataFrame(rows, TITLES_EXPORT))))
    got = {r["anime_id"]: r["episodes"] for r in t.collect()}
    assert got == {1: None, 2: None, 3: 12, 4: 0}


def test_genre_listed_twice_counts_reviews_twice_and_title_once(spark):
    titles = spark.createDataFrame([title(1, "A", genre="['Action', 'Action']"), title(2, "B", genre="['Action']")], TITLES_EXPORT)
    reviews = spark.createDataFrame(
        [(10, "ann", 1, "t", 8, None, "l"), (11, "ann", 2, "t", 2, None, "l")], REVIEWS_EXPORT
    )
    profiles = spark.createDataFrame([("ann", None, None, None, "l")], PROFILES_EXPORT)
    s = silver.build_silver(bronze.bronze_titles(titles), bronze.bronze_profiles(profiles), bronze.bronze_reviews(reviews))
    row = gold.build_gold(s)["genre_trends"].first()
    assert (row["genre"], row["anime_count"], row["review_count"]) == ("Action", 2, 3)
    assert abs(row["avg_score"] - 6.0) < 1e-12


def test_ragged_csv_pads_and_nulls(spark):
    # Made-up CSV text: a short record, an extra field, a bad number and a quoted newline.
    path = fresh_path(spark, "ragged").removeprefix("file:")
    import os

    os.makedirs(path)
    with open(f"{path}/reviews.csv", "w") as out:
        out.write('uid,profile,anime_uid,text,score,scores,link\n')
        out.write('1,ann,5,"two\nlines, and ""quotes""",7,x,l\n')
        out.write('2,bob\n')
        out.write('x3,cy,6,t,6.0,s,l,extra\n')
    got = read_csv(spark, path, REVIEWS_EXPORT, multiline=True).orderBy("profile").collect()
    assert [tuple(r) for r in got] == [
        (1, "ann", 5, 'two\nlines, and "quotes"', 7, "x", "l"),
        (2, "bob", None, None, None, None, None),
        (None, "cy", 6, "t", None, "s", "l"),
    ]


def test_version_counting_treats_nan_zero_and_nulls_like_grouping(spark):
    from strata.plans.quality import conflicting_duplicates

    # Made-up records: repeated NaN, signed zeros, NULLs in different columns, and a real change.
    rows = [
        (1, float("nan"), "a", None), (1, float("nan"), "a", None),
        (2, 0.0, "a", None), (2, -0.0, "a", None),
        (3, 1.0, None, "a"), (3, 1.0, "a", None),
        (4, 1.0, "a", None), (4, 2.0, "a", None), (4, 2.0, "a", None),
        (5, 1.0, "x", None),
    ]
    df = spark.createDataFrame(rows, "uid bigint, v double, s string, t string")
    got = {r["key_text"]: (r["records"], r["versions"]) for r in conflicting_duplicates({"t": (df, "uid", False)}).collect()}
    assert got == {"1": (2, 1), "2": (2, 1), "3": (2, 2), "4": (3, 2)}
