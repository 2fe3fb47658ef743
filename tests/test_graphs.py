"""Graph jobs against brute-force union-find and dense power iteration."""

import numpy as np

from strata.jobs import graphs, medallion


def test_components_match_union_find(spark, data_dir):
    source = str(data_dir / "odd")
    reviews = medallion.silver_tables(spark, source)["reviews_transformed"]
    edges = [(r[0], r[1]) for r in reviews.select("profile", "anime_id").collect() if r[0] is not None and r[1] is not None]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, t in edges:
        parent[find(("profile", p))] = find(("title", t))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = set()
    for members in groups.values():
        label = min(v for kind, v in members if kind == "title")
        for kind, v in members:
            want.add((kind, str(v), label, len(members)))
    got = {tuple(r) for r in graphs.reviewer_title_components(spark, source).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, data_dir):
    source = str(data_dir / "sf0.01")
    s = medallion.silver_tables(spark, source)
    titles = {r[0] for r in s["animes_transformed"].select("anime_id").collect()}
    lists = {}
    for p, a in s["animes_favorites_users"].select("profile", "anime_id").collect():
        if p is not None and a in titles:
            lists.setdefault(p, set()).add(a)
    weight = {}
    for items in lists.values():
        for a in items:
            for b in items:
                if a != b:
                    weight[(a, b)] = weight.get((a, b), 0) + 1
    nodes = sorted({a for a, _ in weight})
    index = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weight.items():
        m[index[b], index[a]] += w
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        nxt = (1 - 0.85) / len(nodes) + 0.85 * m @ r
        if np.abs(nxt - r).max() <= 1e-12:
            r = nxt
            break
        r = nxt
    got = {row["anime_id"]: row for row in graphs.title_rank_from_cofavorites(spark, source).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v]["rank"] - r[index[v]]) < 1e-8
        assert got[v]["degree"] == sum(1 for (a, _b) in weight if a == v)


def test_components_on_long_chains_and_islands(spark):
    from strata.operators.graph import bipartite_components

    # Made-up review links: a chain of 60 titles joined by one profile per neighbouring pair,
    # entered from the high end, plus a separate island.
    edges = [(f"p{i}", 100 + i) for i in range(60)] + [(f"p{i}", 101 + i) for i in range(60)]
    edges += [("solo", 7), ("solo", 9), ("other", 9)]
    df = spark.createDataFrame(edges, "profile string, anime_id bigint")
    profiles, titles = bipartite_components(df, "profile", "anime_id")
    t = {r[0]: r[1] for r in titles.collect()}
    p = {r[0]: r[1] for r in profiles.collect()}
    assert all(t[100 + i] == 100 for i in range(61)) and t[7] == 7 and t[9] == 7
    assert all(p[f"p{i}"] == 100 for i in range(60)) and p["solo"] == 7 and p["other"] == 7
