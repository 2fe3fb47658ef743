"""Analytics without reference SQL, checked against brute force on rows built here."""

import unicodedata

from strata.plans.analytics import title_name_duplicates


def test_title_name_duplicates_brute_force(spark):
    # Made-up titles: width, case, spacing and accent variants.
    rows = [
        (1, "Ｔｏｋｙｏ  Ghoul"), (2, "tokyo ghoul"), (3, "Tokyo\tGHOUL "), (4, "Tōkyō Ghoul"),
        (5, "Straße"), (6, "STRASSE"), (7, None), (8, "Alone"), (8, "alone"), (None, "alone"),
    ]
    df = spark.createDataFrame(rows, "anime_id bigint, title string")
    got = {tuple(r) for r in title_name_duplicates(df).collect()}

    groups = {}
    for anime_id, title in rows:
        if title is None:
            continue
        name = " ".join(unicodedata.normalize("NFKC", title).casefold().split())
        groups.setdefault(name, set()).add(anime_id)
    want = set()
    for name, ids in groups.items():
        known = {i for i in ids if i is not None}
        if len(known) > 1:
            want.add((name, len(known), min(known)))
    assert got == want
    assert ("tokyo ghoul", 3, 1) in got and ("strasse", 2, 5) in got


def _shingle_sets(rows):
    import re

    sets = {}
    for rid, text in rows:
        if rid is None or text is None:
            continue
        words = [w.lower() for w in re.split(r"[ \t\n\x0b\f\r]+", text) if w]
        if len(words) < 5:
            sets[rid] = {" ".join(words)}
        else:
            sets[rid] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    return sets


def test_near_duplicate_pairs_against_brute_force(spark, data_dir):
    from strata.jobs import medallion
    from strata.plans.analytics import near_duplicate_review_pairs

    reviews = medallion.silver_tables(spark, str(data_dir / "odd"))["reviews_transformed"]
    sets = _shingle_sets(reviews.select("review_id", "text").collect())
    index = {}
    for rid, sh in sets.items():
        for s in sh:
            index.setdefault(s, set()).add(rid)
    truth = {}
    for rid, sh in sets.items():
        for other in set().union(*[index[s] for s in sh]):
            if other > rid:
                j = len(sh & sets[other]) / len(sh | sets[other])
                truth[(rid, other)] = j
    got = {(r[0], r[1]): r[2] for r in near_duplicate_review_pairs(reviews).collect()}
    high = [p for p, j in truth.items() if j >= 0.9]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    for pair, est in got.items():
        assert truth.get(pair, 0.0) >= 0.5
        assert abs(est - truth[pair]) <= 0.1


def test_near_duplicates_on_made_up_rows(spark):
    from strata.plans.analytics import near_duplicate_review_pairs

    # Made-up review texts: exact copies, a one-word edit, short texts and an unrelated text.
    base = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (1, base), (2, base), (3, base.replace("twelve", "dozen")), (4, "tiny text"), (5, "tiny text"),
        (6, "completely different words that share nothing at all here"), (7, None), (None, base),
    ]
    df = spark.createDataFrame(rows, "review_id bigint, text string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_review_pairs(df).collect()}
    assert got[(1, 2)] == 1.0 and got[(4, 5)] == 1.0
    assert abs(got[(1, 3)] - 7 / 9) < 1e-9 and abs(got[(2, 3)] - 7 / 9) < 1e-9
    assert set(got) == {(1, 2), (1, 3), (2, 3), (4, 5)}
