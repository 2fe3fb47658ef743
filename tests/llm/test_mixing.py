"""Source mixing: seats by highest quotients, targets after resharing, and words near them."""

import heapq

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import apportion, mix_sources
from tests.llm.conftest import ODD


def seats_one_by_one(weights, seats):
    won = {name: 0 for name in weights}
    queue = [(-w, name) for name, w in weights.items() if w > 0]
    heapq.heapify(queue)
    for _ in range(seats if queue else 0):
        _, name = heapq.heappop(queue)
        won[name] += 1
        heapq.heappush(queue, (-weights[name] / (2 * won[name] + 1), name))
    return won


@pytest.mark.parametrize("seats", [0, 1, 3, 17, 1000, 54_321])
def test_seats_go_to_the_highest_quotients(spark, seats):
    groups = {
        "even": {f"p{i:02}": 10 for i in range(9)},
        "steep": {f"p{i:02}": 3**i for i in range(14)},
        "small": {"big": 1_000_003} | {f"p{i:02}": 49 + i for i in range(40)},
        "none": {"a": 0, "b": 0},
        "one": {"a": 7, "b": 0},
    }
    rows = [(g, name, w, seats) for g, weights in groups.items() for name, w in weights.items()]
    found = apportion(spark.createDataFrame(rows, "g string, name string, w long, seats long"), ["g"], "name", "w", "seats").collect()
    want = {(g, name): q for g, weights in groups.items() for name, q in seats_one_by_one(weights, seats).items()}
    assert {(r.g, r.name): r.quota for r in found} == want


def shared(sizes, weights, limit=3):
    """Shares out the words by weight, again and again, until no source is above its limit."""
    left, full, target = sum(sizes.values()), set(), {}
    while len(full) < len(sizes):
        unit = (left - sum(limit * sizes[s] for s in full)) / sum(weights[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and unit * weights[s] > limit * sizes[s]}
        if not above:
            break
        full |= above
    return {s: limit * sizes[s] if s in full else unit * weights[s] for s in sizes}


def test_words_come_near_the_targets(spark):
    # The first source is short, one holds a third of all words, one has no name and one no words.
    rows = [(i, "a", "w " * 20) for i in range(10)] + [(i, "hot", "w " * (i % 50)) for i in range(100, 900)]
    rows += [(i, f"s{i % 5}", "one two\tthree\nfour " * (i % 30)) for i in range(1000, 1900)] + [(i, None, "w " * 9) for i in range(2000, 2050)]
    rows += [(3000, "zero", None), (3001, "zero", " "), (None, "s1", "no id"), (None, "s1", "no id"), (1001, "s1", "again here")]
    rows += [(i, "odd", text) for i, text in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x")).withColumn("shard", F.lit(1))
    mix = mix_sources(docs, shard_docs=100).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] <= 3 * mix["size"]).all()
    assert mix["size"].sum() == sum(len((text or "").split()) for _, _, text in rows)
    mix["source"] = mix["source"].astype(object).where(mix["source"].notna(), None)
    by_source = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    names = sorted((s for s in {r[1] for r in rows} if s is not None)) + [None]
    sizes = {s: int(mix[mix["source"].isna() if s is None else mix["source"] == s]["size"].sum()) for s in names}
    targets = shared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for s in names:
        row = mix[mix["source"].isna() if s is None else mix["source"] == s]
        assert row["target"].iloc[0] == pytest.approx(targets[s]) and abs(row["taken"].sum() - targets[s]) <= 64
    assert len(by_source) == len(names)
    again = mix_sources(docs.repartition(7), shard_docs=100).toPandas()
    key = lambda m: sorted(map(str, zip(m["doc_id"], m["size"], m["taken"])))
    assert key(again) == key(mix)


def test_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
