import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, repeated_passages, simhash
from strata.llm.components import components, thinned
from strata.llm.monotone import Monotone
from tests.llm.conftest import ODD, prose


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicate_groups_equal_brute_force(spark, documents):
    base = prose(1, 400).split()
    rows = [(i, " ".join(base[: i * 3] + ["changed"] + base[i * 3 + 1 :])) for i in range(10, 40)]
    rows += [(i, prose(i, 60)) for i in range(100, 130)] + [(i, prose(100, 60)) for i in range(200, 205)] + ODD
    found = simhash.near_duplicate_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    bits = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None}
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 4]
    want = groups(near, bits)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert want[200] == 100 and want[2] == 1 and bits[1] == 0
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_components_of_a_long_path_and_a_dense_group(spark):
    links = [(i, i + 1) for i in range(200)] + [(a, b) for a in range(300, 330) for b in range(a + 1, 330)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components(table).collect()}
    assert found == {n: c for n, c in groups(links, {x for p in links for x in p}).items() if n != c}
    assert thinned(table.coalesce(1)).count() == 200 + 29


def removed_by_brute_force(texts):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        raw = text.encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        out[doc] = (sum(gone), hashlib.sha256(bytes(c for c, g in zip(raw, gone) if not g)).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(documents):
    shared, line = prose(5, 80), "The same line of a licence stands in very many of these documents.\n"
    texts = {i: prose(i, 40) + shared[i : 300 + i] + prose(50 + i, 20) + line * (i % 3) for i in range(40)}
    texts |= {60: texts[3], 61: "ab" * 400, 62: "ba" * 300, 63: "\0" * 120, 64: "x\0" + "\0" * 90, 65: None, 66: ""}
    found = repeated_passages.without_repeated_passages(documents(list(texts.items()))).collect()
    want = removed_by_brute_force({i: t or "" for i, t in texts.items()})
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in found} == want
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in found)
    with pytest.raises(ValueError):
        repeated_passages.without_repeated_passages(documents([]), length=20)


def test_rows_without_an_id_keep_their_repeated_passages(documents):
    text = prose(5, 40)
    found = repeated_passages.without_repeated_passages(documents([(1, text), (2, text), (None, text), (None, None)])).collect()
    size = len(text)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 0, 0), (0, size, 0), (1, size, 0), (2, size, size)]


def test_texts_that_share_an_id_lose_only_their_own_repeats(documents):
    text, other = prose(5, 60), prose(6, 60)
    rows = [(1, text), (2, other), (2, "x" + text), (2, "x" + text), (3, other), (3, prose(7, 60))]
    found = repeated_passages.without_repeated_passages(documents(rows)).collect()
    removed = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found)
    n, m = len(text), len(other)
    assert removed == sorted([(1, n, 0), (2, m, 0), (2, n + 1, n), (2, n + 1, n), (3, m, m), (3, len(prose(7, 60)), 0)])
    assert repeated_passages.without_repeated_passages(documents([])).count() == 0


def test_maximal_repeats_list_every_occurrence():
    core = bytes(range(65, 121))
    found = list(repeated_passages.maximal_repeats([b"1" + core + b"2", b"3" + core + b"4", b"5" + core + b"4"], 50))
    assert (56, [(0, 1), (1, 1), (2, 1)]) in [(n, sorted(m)) for n, m in found]
    assert (57, [(1, 1), (2, 1)]) in [(n, sorted(m)) for n, m in found]


def test_monotone_sequences_come_back():
    for values in ([], [0], [5, 5, 9, 2**63], sorted(np.random.default_rng(1).integers(0, 2**62, 1000).tolist())):
        stored = Monotone(np.array(values, np.uint64), 1 << 64).to_bytes()
        assert Monotone.from_bytes(stored).values().tolist() == values


def test_benchmark_leaks_and_paraphrases_are_found(spark, documents):
    items = [(i, prose(1000 + i, 30)) for i in range(20)] + [(98, None), (99, "")]
    words = items[4][1].split()
    words[5], words[13], words[20] = "other", "words", "here"
    rows = [(i, prose(i, 300)) for i in range(100, 160)] + ODD
    rows += [(200, prose(7, 90) + " " + items[3][1] + " " + prose(8, 90)), (201, prose(9, 50) + " " + " ".join(words)), (202, items[5][1].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(rows), benchmark).collect()}
    assert found == {(200, 3), (201, 4), (202, 5)}
    assert decontamination.benchmark_leaks(documents([]), benchmark).count() == 0


def test_paraphrases_and_short_texts_are_found_in_a_large_corpus():
    draw = np.random.default_rng(3)
    items = [(i, prose(2000 + i, 30 if i % 2 else 6)) for i in range(100)]
    bench = decontamination.Benchmark(items, decontamination.Settings())
    # Weights as in 300 million passages, where words of the benchmark are common and others new.
    weights = np.log(3e8 / draw.integers(3e5, 3e7, bench.width))
    weights[0] = np.log(3e8)
    space = np.linalg.qr(draw.standard_normal((bench.width, 32)))[0]
    search = decontamination.Searcher(bench, weights, space)
    for i, text in enumerate(bench.texts):
        changed = [0 if len(text) > 6 and at % 5 == 2 else word for at, word in enumerate(text)]
        around = draw.integers(0, bench.width, 100) * (draw.random(100) < 0.5)
        words = np.concatenate([around[: 30 + i % 7], changed, around[50:]]).astype(np.int32)
        assert i in [item for item, _ in search.leaks(words)]


def test_longest_common_subsequence():
    assert decontamination.common_in_order([1, 2, 3, 4, 5], [9, 1, 3, 2, 5, 4]) == 3
    assert decontamination.common_in_order([0, 1], [0, 0]) == 0


def test_candidate_pairs_are_not_broadcast(spark, tmp_path):
    """A small table of fingerprints has many candidate rows, which no single process could hold."""
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(str(tmp_path / "bits"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "bits")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
