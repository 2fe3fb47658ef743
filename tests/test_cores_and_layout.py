"""Cores of a graph against repeated removal, and files that cover short ranges of two columns."""

import random
from strata.operators.graph import cores


def peeled(links):
    beside = {}
    for a, b in links:
        if a != b:
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    out, left, k = {}, {n: len(m) for n, m in beside.items()}, 0
    while left:
        node = min(left, key=left.get)
        k = max(k, left.pop(node))
        out[node] = (len(beside[node]), k)
        for other in beside[node] & left.keys():
            left[other] -= 1
    return out


def test_cores_equal_repeated_removal(spark):
    draw = random.Random(3)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(260)] + [(100, i) for i in range(60)]
    links += [(i, i + 1) for i in range(200, 230)] + [(a, b) for a in range(300, 308) for b in range(a, 308)] + [(300, 299)]
    rows = links + links[:20] + [(b, a) for a, b in links[:20]] + [(None, 1), (1, None)]
    found = cores(spark.createDataFrame(rows, "a int, b int")).collect()
    assert {r.node: (r.links, r.core) for r in found} == peeled(links) and len(found) == len(peeled(links))


def test_cores_do_not_broadcast_tables_of_all_nodes(spark, capsys):
    links = spark.range(400).selectExpr("concat('p', id % 90) as a", "concat('t', id % 70) as b")
    cores(links).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
