"""Laws of the layers and the shape of their physical plans."""

import re

from pyspark.sql import functions as F

from strata.jobs import medallion
from strata.operators.dedup import keep_first_per_key
from strata.plans import analytics, gold, silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_ignores_order_and_partitioning_and_is_idempotent(spark, data_dir):
    source = str(data_dir / "odd")
    bronze = medallion.ingest_reviews(spark, source)
    a = silver.surviving_reviews(bronze)
    b = silver.surviving_reviews(bronze.repartition(7, "text").orderBy(F.rand(3)))
    c = silver.surviving_reviews(a)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() == 0 and c.count() == a.count()


def test_latest_event_is_idempotent(spark, data_dir):
    source = str(data_dir / "odd")
    once = medallion.latest_event_per_user(spark, source)
    twice = keep_first_per_key(once, ["user_id"], medallion.event_order())
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()


def test_layer_laws(spark, data_dir):
    s = medallion.silver_tables(spark, str(data_dir / "odd"))
    reviews, profiles, titles = s["reviews_transformed"], s["profiles_transformed"], s["animes_transformed"]
    assert reviews.join(profiles, "profile", "left_anti").count() == 0
    assert reviews.join(titles, "anime_id", "left_anti").count() == 0
    kpis = gold.anime_kpis(reviews, titles)
    assert kpis.agg(F.sum("review_count")).first()[0] == reviews.count()
    eng = gold.user_engagement(profiles, reviews, s["animes_favorites_users"])
    assert eng.where(F.col("reviewed_favorites_count") > F.col("favorites_count")).count() == 0
    hist = analytics.score_histogram(reviews)
    total = sum(F.col(f"s{k}") for k in range(11)) + F.col("s_other")
    assert hist.agg(F.sum(total)).first()[0] == reviews.count()


def test_plans_stay_in_the_jvm(spark, data_dir):
    source = str(data_dir / "sf0.01")
    for df in [medallion.title_kpis(spark, source), medallion.profile_engagement(spark, source),
               medallion.genre_summary(spark, source)]:
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan_text(medallion.reviews_transformed(spark, source)).count("from_json(") == 1


def test_scan_prunes_columns(spark, data_dir):
    df = medallion.title_kpis(spark, str(data_dir / "sf0.01"))
    plan = plan_text(df)
    assert "link" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_keywords_never_sort_all_rows_of_a_common_word_in_one_task(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reviews = spark.createDataFrame([(1, "sea storm storm"), (1, "sea calm"), (2, "sea fog"), (3, "fog")], "anime_id long, text string")
        found = analytics.title_keywords(reviews)
        assert "SortMergeJoin" not in plan_text(found)
        assert [(r.anime_id, r.rank, r.word, r.reviews) for r in found.orderBy("anime_id", "rank").collect()] == [
            (1, 1, "calm", 1), (1, 2, "storm", 1), (1, 3, "sea", 2), (2, 1, "fog", 1), (2, 2, "sea", 1), (3, 1, "fog", 1)
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_engagement_holds_totals_for_each_profile_only(spark):
    profiles = spark.createDataFrame([("ann",), ("bob",), ("eve",)], "profile string")
    rows = [("ann", 1, 8.0), ("ann", 1, 5.0), ("ann", 2, None), ("bob", 1, None)]
    reviews = spark.createDataFrame(rows, "profile string, anime_id long, review_score double")
    favorites = spark.createDataFrame([("ann", 1), ("ann", 3), ("eve", 2)], "profile string, anime_id long")
    found = gold.user_engagement(profiles, reviews, favorites)
    assert sorted(map(tuple, found.collect())) == [("ann", 3, 6.5, 2, 1), ("bob", 1, None, None, None), ("eve", 0, None, 1, None)]
    sums = re.findall(r"keys=\[([^\]]*)\], functions=\[[^\]]*sum\(", plan_text(found))
    assert sums and all("anime_id" not in keys for keys in sums)
