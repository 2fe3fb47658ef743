"""Generic operators on made-up rows with NULL keys, repeated dimension keys and NaN."""

from pyspark.sql import functions as F

from strata.operators import (
    enforce_references,
    explode_ids,
    explode_tags,
    keep_first_per_key,
    number_per_key,
    overlap_count,
    reference_failures,
    value_order,
)


def test_keep_first_orders_nulls_last_and_nan_above_numbers(spark):
    rows = [
        (1, None, "b"), (1, 2.0, "z"), (1, float("nan"), "a"),
        (2, float("nan"), "a"), (2, None, "a"),
        (None, 5.0, "x"), (None, 1.0, "y"),
        (3, 1.0, None), (3, 1.0, "a"),
    ]
    df = spark.createDataFrame(rows, "k bigint, v double, t string")
    got = {r["k"]: (r["v"], r["t"]) for r in keep_first_per_key(df, ["k"], value_order(["v", "t"])).collect()}
    assert got[1] == (2.0, "z")
    assert got[2][1] == "a" and got[2][0] != got[2][0]
    assert got[None] == (1.0, "y")
    assert got[3] == (1.0, "a")
    numbered = number_per_key(df, ["k"], value_order(["v", "t"])).where(F.col("k") == 1).orderBy("rn")
    assert [r["t"] for r in numbered.collect()] == ["z", "a", "b"]


def test_reference_checks_with_null_and_repeated_keys(spark):
    fact = spark.createDataFrame(
        [(1, "ann", 10), (2, "bob", 11), (3, None, 10), (4, "ann", None), (5, "zed", 99)],
        "id bigint, profile string, title bigint",
    )
    profiles = spark.createDataFrame([("ann",), ("ann",), ("bob",), (None,)], "profile string")
    titles = spark.createDataFrame([(10,), (10,), (11,), (None,)], "title bigint")
    kept = enforce_references(fact, [(profiles, "profile", "profile"), (titles, "title", "title")])
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
    failed = reference_failures(
        fact, [(profiles, "profile", "profile", "profile"), (titles, "title", "title", "title")]
    )
    got = {r["id"]: r["_missing"] for r in failed.collect()}
    assert got == {3: ["profile"], 4: ["title"], 5: ["profile", "title"]}


def test_explode_lists_keep_blanks_and_repeats(spark):
    # Made-up list texts in the exports' format, including broken ones.
    df = spark.createDataFrame(
        [("a", "['1', '2', '2', 'x']"), ("b", "[]"), ("c", None), ("d", "['Cooking, Food', ' Drama ']")],
        "k string, items string",
    )
    ids = sorted((r[0], r[1]) for r in explode_ids(df, ["k"], "items", "id").collect())
    assert ids == [("a", 1), ("a", 2), ("a", 2)]
    tags = sorted((r[0], r[1]) for r in explode_tags(df, ["k"], "items", "tag").collect())
    assert tags == [("a", "1"), ("a", "2"), ("a", "2"), ("a", "x"), ("b", ""), ("d", "Cooking"), ("d", "Drama"), ("d", "Food")]


def test_overlap_counts_distinct_items(spark):
    a = spark.createDataFrame([("p", 1), ("p", 1), ("p", 2), ("q", 3), (None, 1)], "k string, i bigint")
    b = spark.createDataFrame([("p", 1), ("p", 1), ("p", 5), ("q", 4), (None, 1)], "k string, i bigint")
    got = {r[0]: r[1] for r in overlap_count(a, b, "k", "i").collect()}
    assert got == {"p": 1}


def test_numbering_of_a_dominant_key_matches_row_number(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(3)
    # Made-up events: key 1 holds most rows; repeated times, NULL times and a NULL key.
    rows = [(1, rng.choice([None, *range(50)]), rng.randint(0, 3)) for _ in range(3000)]
    rows += [(k, rng.randint(0, 9), 0) for k in range(2, 40) for _ in range(5)] + [(None, 1, 0), (None, 2, 1)]
    df = spark.createDataFrame(rows, "k bigint, ts int, v int").repartition(16)
    order = [F.col("ts").desc_nulls_last(), F.col("v").asc_nulls_last()]
    got = number_per_key(df, ["k"], order)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbering_many_wide_rows_with_and_without_exchange_reuse(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("k"), F.xxhash64("id").alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            numbered = number_per_key(rows, ["k"], [F.col("ts").desc()])
            per_key = numbered.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rn").alias("d"), F.max("rn").alias("m"))
            assert per_key.agg(F.sum("n")).first()[0] == 300_000
            assert per_key.where("n != d or n != m").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
