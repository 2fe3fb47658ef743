"""Approximate and sampled summaries checked against exact answers within their stated bounds."""

import math

from pyspark.sql import functions as F

from strata.jobs import estimates, medallion
from strata.plans import estimates as e


def test_distinct_reviewers_within_bounds(spark, data_dir):
    source = str(data_dir / "sf0.1")
    reviews = medallion.silver_tables(spark, source)["reviews_transformed"]
    exact = {r[0]: r[1] for r in reviews.groupBy("anime_id").agg(F.count_distinct("profile")).collect()}
    est = {r[0]: r[1] for r in e.distinct_reviewers_per_title(reviews).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v > 0]
    assert all(est[k] == v for k, v in exact.items() if v <= 100)
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_distinct_favoriters_per_genre(spark, data_dir):
    s = medallion.silver_tables(spark, str(data_dir / "sf0.1"))
    fav, genres = s["animes_favorites_users"], s["animes_genres"]
    exact = {
        r[0]: r[1]
        for r in fav.join(genres, "anime_id").groupBy("genre").agg(F.count_distinct(fav["profile"])).collect()
    }
    est = {r[0]: r[1] for r in e.distinct_favoriters_per_genre(fav, genres).collect()}
    assert {k for k, v in exact.items() if v > 0} == set(est)
    for k, v in exact.items():
        if v <= 100:
            assert est[k] == v
        assert abs(est[k] - v) <= 0.15 * v


def test_quantile_ranks(spark, data_dir):
    reviews = medallion.silver_tables(spark, str(data_dir / "sf0.01"))["reviews_transformed"]
    scores = {}
    for r in reviews.where(F.col("review_score").isNotNull()).select("anime_id", "review_score").collect():
        scores.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in e.score_quantiles_per_title(reviews).collect()}
    assert set(got) == set(scores)
    for key, values in scores.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters(spark, data_dir):
    reviews = medallion.silver_tables(spark, str(data_dir / "sf0.1"))["reviews_transformed"]
    n = reviews.count()
    exact = {r[0]: r[1] for r in reviews.groupBy("anime_id").count().collect()}
    got = {r[0]: r[1] for r in e.heavy_hitter_titles(reviews).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_sample_is_fixed_and_unbiased(spark, data_dir):
    source = str(data_dir / "sf0.1")
    a = estimates.sampled_genre_score_means(spark, source)
    b = estimates.sampled_genre_score_means(spark, source)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    s = medallion.silver_tables(spark, source)
    pairs = s["animes_genres"].join(s["reviews_transformed"].where(F.col("review_score").isNotNull()), "anime_id")
    exact = {r[0]: (r[1], r[2]) for r in pairs.groupBy("genre").agg(F.avg("review_score"), F.count(F.lit(1))).collect()}
    rows = a.collect()
    assert rows
    big = [r for r in rows if r["pairs"] >= 400]
    ok = [abs(r["mean_est"] - exact[r["genre"]][0]) <= 3 * r["std_err"] for r in big]
    assert sum(ok) >= 0.95 * len(ok)
    for r in rows:
        assert r["pairs"] <= exact[r["genre"]][1]
