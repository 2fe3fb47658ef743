"""Whitening and hard negatives against plain computations on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives, whitening

# Rows made up for the tests: missing, empty, short and broken vectors, and columns with clashing names.
NAN, INF = float("nan"), float("inf")
BROKEN = [(901, None), (902, [1.0, None, 2.0]), (903, [NAN, 1.0, 1.0]), (904, [INF, 1.0, 1.0])]


def table(spark, rows, kind):
    return spark.createDataFrame([(i, v, 1, 2.0, 3) for i, v in rows], f"vec_id long, x array<{kind}>, n int, deviation double, component int")


def whole(rows):
    return [(i, [int(x) for x in v]) for i, v in rows]


@pytest.mark.parametrize("spread", [(9, 7, 5, 3, 1, 0), (4, 4, 4, 4, 4, 4)])
def test_whitened_vectors_have_unit_covariance(spark, spread):
    draw = np.random.default_rng(3)
    x = np.rint(draw.standard_normal((300, 6)) * 50 * np.array(spread)).astype(int) + 1_000_000
    rows = whole(enumerate(x)) + whole([(300, x[0]), (301, x[0]), (301, x[0])])
    found = whitening.whitened_components(table(spark, rows + [(901, None), (902, [1, None, 2])], "long")).toPandas()
    rank = sum(s > 0 for s in spread)
    assert len(found) == 303 * rank and set(found["n"]) == {300}
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 300)
    variances, directions = variances[::-1][:rank], directions[:, ::-1][:, :rank]
    got = found[found["vec_id"] < 300].sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(300, rank)
    assert np.allclose(np.abs(got), np.abs(centred @ directions / np.sqrt(variances)), atol=1e-8)
    assert np.allclose(got.T @ got / 300, np.eye(rank), atol=1e-9) and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), variances / variances.sum())
    exact = {i: int(((300 * r - x.sum(axis=0)) ** 2).sum()) for i, r in enumerate(x)}
    assert all(exact[i] == d for i, d in zip(found["vec_id"], found["deviation"]) if i < 300)


def test_directions_of_equal_spread_are_all_found(spark):
    corners = [(i, [3 if j == i // 2 else 0 for j in range(5)] if i % 2 else [-3 if j == i // 2 else 0 for j in range(5)]) for i in range(10)]
    found = whitening.whitened_components(table(spark, corners, "long")).toPandas()
    assert set(found["component"]) == {1, 2, 3, 4, 5} and np.allclose(found["explained"], 0.2)


def test_each_product_is_one_stage_with_few_tasks(spark):
    rows = table(spark, [(i, [i, i * i % 7]) for i in range(200)], "long").select("x").repartition(60)
    blocks = whitening._centred(rows, 200, np.array([19900, 0]))
    context = spark.sparkContext
    context.setJobGroup("whitening-sum", "")
    try:
        assert whitening._summed(blocks, lambda x: np.array([len(x)])) == [200]
        status = context.statusTracker()
        stages = [s for job in status.getJobIdsForGroup("whitening-sum") for s in status.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert blocks.getNumPartitions() <= context.defaultParallelism
    assert len(stages) == 2  # the one that deals out the rows, and the sum


def test_tables_without_spread_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [5, 5]), (2, [5, 5])], [(1, [])]):
        assert whitening.whitened_components(table(spark, rows, "long")).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 65, 40), (100, 64, 129)])
@pytest.mark.parametrize("size", [10, 2**29])
def test_product_is_exact(shape, size):
    draw = np.random.default_rng(1)
    m, k, n = shape
    a, b = draw.integers(-size, size, (m, k)), draw.integers(-size, size, (k, n))
    assert (hard_negatives.strassen(a, b, leaf=4) == a @ b).all()


def mined(rows, positives=5, negatives=5):
    """Straight from the definition."""
    out = []
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted(((-int(np.dot(v, w)), i, l) for i, l, w in rows if i != a))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [(s, j) for s, j, l in scored if l != label and -80 * p <= -100 * s <= -100 * p][:negatives]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_IN_CELL", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_CELL", 7)
    draw = np.random.default_rng(5)
    # Few different values, so that many scores tie.
    rows = [(i, int(draw.integers(3)), draw.integers(-2, 4, 5).tolist()) for i in range(200)]
    rows += [(i, 1, [2, 2, 2, 2, 2]) for i in range(200, 260)]
    given = [(i, l, [x / 4 + 0.1 for x in v]) for i, l, v in rows + rows[:30]]
    given += [(i, 1, v) for i, v in BROKEN] + [(None, 1, [1.0] * 5), (910, None, [1.0] * 5)]
    df = spark.createDataFrame(given, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit(1)).withColumn("rank", F.lit(1))
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, scale=4)
    assert sorted(tuple(r) for r in found.collect()) == mined(rows)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
