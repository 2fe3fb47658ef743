"""The golden dataset through bronze, silver and gold, checked value by value."""

import datetime as dt

import pytest

from strata.plans import bronze, gold, silver
from tests.golden import exports


@pytest.fixture(scope="module")
def layers(spark):
    raw = exports(spark)
    b = {
        "animes": bronze.bronze_titles(raw["animes"]),
        "profiles": bronze.bronze_profiles(raw["profiles"]),
        "reviews": bronze.bronze_reviews(raw["reviews"]),
    }
    s = silver.build_silver(b["animes"], b["profiles"], b["reviews"], dt.date(2021, 2, 28))
    return b, s, gold.build_gold(s)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_bronze_keeps_every_record(layers):
    b, _, _ = layers
    assert [b[n].count() for n in ["animes", "profiles", "reviews"]] == [6, 4, 7]
    stamps = {r[0] for r in b["reviews"].select("ingestion_date").collect()}
    assert stamps == {dt.datetime(2021, 2, 28)}


def test_silver_titles(layers):
    _, s, _ = layers
    t = by_key(s["animes_transformed"], "anime_id")
    assert sorted(t) == [1, 2, 3, 4, 5]
    assert t[1]["title"] == "Alpha" and t[1]["episodes"] == 26 and t[1]["ranked"] == 5
    assert (t[1]["aired_start_date"], t[1]["aired_end_date"]) == (dt.date(1998, 4, 3), dt.date(1999, 4, 24))
    assert (t[2]["aired_start_date"], t[2]["aired_end_date"]) == (dt.date(1999, 10, 20), None)
    assert (t[3]["aired_start_date"], t[3]["aired_end_date"]) == (dt.date(2001, 7, 20), None)
    assert (t[4]["episodes"], t[4]["aired_start_date"], t[4]["aired_end_date"]) == (12, None, dt.date(2006, 3, 1))
    assert (t[5]["aired_start_date"], t[5]["aired_end_date"], t[2]["episodes"]) == (None, None, None)


def test_silver_profiles(layers):
    _, s, _ = layers
    p = by_key(s["profiles_transformed"], "profile")
    assert p["ann"] == {"profile": "ann", "gender": "Female", "birthday_date": dt.date(2000, 2, 29), "age": 21}
    assert p["bob"] == {"profile": "bob", "gender": "Unknown", "birthday_date": None, "age": None}
    assert p["cy"] == {"profile": "cy", "gender": "Non-binary", "birthday_date": dt.date(1990, 3, 1), "age": 30}
    assert p["dee"]["gender"] == "Male" and p["dee"]["age"] is None


def test_silver_reviews(layers):
    _, s, _ = layers
    r = by_key(s["reviews_transformed"], "review_id")
    assert sorted(r) == [10, 11, 12, 13]
    assert [r[12][c] for c in ["score_overall", "score_story", "score_enjoyment"]] == [None, None, None]
    assert (r[11]["score_overall"], r[11]["score_story"], r[11]["score_sound"]) == (7, 0, None)
    assert r[13]["review_score"] is None and r[13]["score_overall"] == 6


def test_bridges(layers):
    _, s, _ = layers
    genres = sorted((r[0], r[1]) for r in s["animes_genres"].collect())
    assert genres == [(1, "Action"), (1, "Drama"), (2, "Action"), (3, ""), (4, "Comedy")]
    favs = sorted((r[0], r[1]) for r in s["animes_favorites_users"].collect())
    assert favs == [("ann", 1), ("ann", 2), ("ann", 2), ("ann", 99), ("cy", 3)]


def test_gold_kpis(layers):
    _, _, g = layers
    k = by_key(g["anime_kpis"], "anime_id")
    assert sorted(k) == [1, 2, 3]
    one = k[1]
    assert (one["review_count"], one["avg_score"], one["avg_overall"], one["avg_story"]) == (2, 8.0, 8.0, 4.0)
    assert (one["avg_animation"], one["avg_sound"], one["avg_character"], one["avg_enjoyment"]) == (7.0, 6.0, 5.0, 4.0)
    assert (one["title"], one["popularity"], one["ranked"]) == ("Alpha", 10, 5)
    assert (k[2]["review_count"], k[2]["avg_score"], k[2]["avg_overall"]) == (1, 4.0, None)
    assert (k[3]["avg_score"], k[3]["avg_overall"], k[3]["ranked"]) == (None, 6.0, None)


def test_gold_genre_trends(layers):
    _, _, g = layers
    t = by_key(g["genre_trends"], "genre")
    assert (t[""]["anime_count"], t[""]["review_count"], t[""]["avg_score"]) == (1, 1, None)
    assert (t["Action"]["anime_count"], t["Action"]["review_count"]) == (2, 3)
    assert t["Action"]["avg_score"] == pytest.approx(20 / 3)
    assert (t["Comedy"]["anime_count"], t["Comedy"]["review_count"], t["Comedy"]["avg_score"]) == (1, 0, None)
    assert (t["Drama"]["review_count"], t["Drama"]["avg_score"]) == (2, 8.0)


def test_gold_user_engagement(layers):
    _, _, g = layers
    u = by_key(g["user_engagement"], "profile")
    row = lambda p: tuple(u[p][c] for c in ["total_reviews", "avg_given_score", "favorites_count", "reviewed_favorites_count"])
    assert row("ann") == (2, 8.0, 3, 1)
    assert row("bob") == (2, 4.0, None, None)
    assert row("cy") == (0, None, 1, None)
    assert row("dee") == (0, None, None, None)
