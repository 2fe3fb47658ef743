import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, language_model, multiset_hash, personal_data, pieces, quality, toxicity
from strata.llm.monotone import Monotone
from tests.llm.conftest import ODD, prose


def test_conversations_are_read_back_from_their_training_string(spark):
    # Made-up turns; some hold the template's own marks.
    turns = [(1, 1, "assistant", "</s>[INST] \\[INST] [\\/INST]<"), (1, 0, "user", "[/INST]</s"), (2, 0, "assistant", "first"), (2, 1, None, None),
             (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a"), (3, 3, "user", "u2"), (3, 4, "assistant", "b"), (None, None, "user", "x")]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        learned = "".join(t or "" for _, _, r, t in own if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [found[i].valid for i in (1, 2, 3)] == [True, False, True]
    with pytest.raises(ValueError):
        chat.ChatTemplate(open="<a>", middle="<a>")


def test_fingerprints_ignore_order_and_take_edits(spark):
    a, b, c = (prose(i, 30) + "\n" for i in range(3))
    rows = [(1, a + b), (2, b + a), (3, a + b + c), (4, c), (5, None), (6, ""), (7, a + b)]
    v = {r.id: r.v for r in multiset_hash.fingerprint_vectors(spark.createDataFrame(rows, "id long, t string"), "t", "id").select("id", F.col("vector").alias("v")).collect()}
    assert v[1] == v[2] == v[7] != v[3] and v[5] == v[6] and set(v[5]) == {0}
    one = spark.createDataFrame([(v[1], v[3], v[4])], "ab array<long>, abc array<long>, c array<long>")
    row = one.select(
        multiset_hash.combine(F.col("ab"), F.col("c")).alias("more"), multiset_hash.combine(F.col("abc"), F.col("c"), -1).alias("less"),
        multiset_hash.likeness(F.col("ab"), F.col("abc")).alias("near"), multiset_hash.likeness(F.col("ab"), F.col("c")).alias("far"),
    ).first()
    assert row.more == v[3] and row.less == v[1]
    assert row.near > 0.6 > 0.4 > row.far


def test_fingerprints_are_of_whole_paragraphs(spark):
    piece, other = "k" * multiset_hash.PIECE_CHARS, "m" * multiset_hash.PIECE_CHARS
    texts = ["alpha\nbeta", "beta\nalpha", "beta\nalpha\n", piece + other, other + piece, piece + "\n" + other, "a\n\nb", "a\nb", "\n", "\n\n", ""]
    # Keys may be named like the sums inside.
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "pieces long, a_low int, t string")
    v = {r.pieces: tuple(r.vector) for r in multiset_hash.fingerprint_vectors(rows, "t", "pieces", "a_low").collect()}
    assert v[0] == v[1] == v[2] and len(set(v.values())) == len(texts) - 2
    assert multiset_hash.fingerprint_vectors(rows.limit(0), "t", "pieces").count() == 0


def test_fingerprints_of_very_long_texts(spark):
    a, b, c = ("".join(f"{name}{i}\n" for i in range(n)) for name, n in (("a", 140_000), ("b", 140_000), ("c", 1_100_000)))
    rows = spark.createDataFrame([(1, a), (2, b), (3, a + b), (4, c)], "id long, t string")
    v = {r.id: r.vector for r in multiset_hash.fingerprint_vectors(rows, "t", "id").collect()}
    row = spark.createDataFrame([(v[1], v[2], v[3])], "a array<long>, b array<long>, ab array<long>").select(
        multiset_hash.combine(F.col("a"), F.col("b")).alias("both"), multiset_hash.combine(F.col("ab"), F.col("b"), -1).alias("less"),
        multiset_hash.likeness(F.col("a"), F.col("b")).alias("far"), multiset_hash.likeness(F.col("a"), F.col("ab")).alias("near"),
    ).first()
    assert row.both == v[3] and row.less == v[1]
    assert row.far < 0.4 < 0.5 < row.near
    assert v[4][0] == 1_100_000 and all(abs(n - 550_000) < 5_000 for n in v[4][5:])


def test_personal_data_formats_and_learned_labels(documents):
    # Invented addresses and numbers.
    rows = [(i, f"Contact: person{i}@mail.example.com and more") for i in range(30, 38)]
    rows += [(20, "Contact: QX-55213 please"), (21, "Size: 12345 mm"), (22, "a_b@c.example.org@d.example.org 1.2.3.4.5.6.7.8 999.1.1.1"),
             (23, "4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (555) 010-9999!"), (24, "1" * 50_000), (25, "a" * 50_000)] + ODD
    found = {r.doc_id: r for r in personal_data.personal_data_report(documents(rows)).collect()}
    assert found[30].spans == "email:9:34" and found[20].spans == "labelled:9:17" and found[21].spans == ""
    assert found[22].spans == "email:0:17,ip:32:39,ip:40:47"
    assert found[23].spans == "card:0:19,phone:44:61" and found[24].spans == ""
    masked = {r.doc_id: r for r in personal_data.without_personal_data(documents(rows)).collect()}
    assert masked[23].text == "[CARD] or 4111-1111-1111-1112, [PHONE]!" and masked[20].text == "Contact: [LABELLED] please"
    assert masked[30].score == 0.5 and personal_data.personal_data_report(documents([])).count() == 0


def plain_spans(text):
    """The fixed formats by ordinary regular expressions."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    formats = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (p, good) in enumerate(formats) for m in re.finditer(p, text) if good(m.group())]
    return ",".join(f"{personal_data.KINDS[k]}:{start}:{end}" for start, k, end in sorted(found))


def test_fixed_formats_equal_plain_expressions(spark):
    # Invented numbers and addresses, also ones that begin together, and random mixtures of their parts.
    draw = random.Random(4)
    parts = ["4111111111111111", "@example.com", "+1 (555) 010-9999", "10.0.0.7", ".", "@", "-", " ", "a.b", "é", "😀", "+49", "255.256.1.1", "5500 0000 0000 0004", "0", "x"]
    texts = ["4111111111111111@example.com", "10.0.0.1@example.com", None, ""] + ["".join(draw.choices(parts, k=9)) for _ in range(300)]
    rows = [(i, t, "mine", 1, "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, spans int, row string")
    found = {r.doc_id: r.base_sha256 for r in personal_data.personal_data_report(docs).collect()}
    assert found == {i: hashlib.sha256(plain_spans(t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    masked = {r.doc_id: r for r in personal_data.without_personal_data(docs).collect()}
    assert len(masked) == len(texts) and masked[2].text is None and (masked[0].base, masked[0].spans, masked[0].row) == ("mine", 1, "p")


def test_personal_data_is_learned_from_the_words_around_known_values(documents):
    # Invented numbers and addresses.
    rows = [(i, f"Well, my phone number is +49 170 12345{i} as before") for i in range(10, 20)]
    rows += [(i, f"Phone: +1 (017) 555-77{i}") for i in range(20, 30)] + [(i, f"Write to jane{i}@example.com at any time") for i in range(30, 40)]
    long = "K7" + "x" * 500
    rows += [(50, "my passport number is X1234567, he said"), (51, f"Phone: {long} there"), (52, "Phone: 017 555 7713"), (53, "ask ZZ-4711 at any time"), (54, "it weighs about 12345 grams or so")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data_report(documents(rows)).collect()}
    assert found[50] == "labelled:22:30" and found[51] == f"labelled:7:{7 + len(long)}"
    assert found[52] == "labelled:7:19" and found[53] == "labelled:4:11" and found[54] == ""


def test_pieces_restore_every_text_and_are_the_best(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = pieces.encode_texts(documents(ODD), path).collect()
    assert len(rows) == len(ODD) and all(r.restored and r.n_ids == len(r.ids) for r in rows)
    with open(path, "rb") as file:
        coder = pieces.PieceCoder(file.read())
    score = {i: s for s, i in coder.scores.values()}

    def best(text):
        top = [0.0]
        for end in range(1, len(text) + 1):
            top.append(max(top[b] + coder.scores[text[b:end]][0] for b in range(max(0, end - coder.longest), end) if text[b:end] in coder.scores))
        return top[-1]

    for text in (prose(3, 40), prose(4, 90).replace(" ", "")):
        assert sum(score[i] for i in coder.search(text)) == pytest.approx(best(text))


def test_remembered_words_take_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        coder = pieces.PieceCoder(file.read())
    tracemalloc.start()
    for part in range(8):
        text = " ".join(f"{n * 7919 % 1_000_003:x}q{part}" for n in range(30_000))
        (ids,) = coder.encode_all([text])
        assert coder.decode(ids) == text
    del text, ids
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 40e6


def test_language_scores(documents):
    rows = [(i, prose(i % 40, 60)) for i in range(80)] + ODD
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(False))
    found = [r for r in language_model.language_scores(documents(rows), learned).collect() if r.doc_id not in (None, 4)]
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in rows if i is not None}
    counts = Counter()
    for i, t in rows:
        if i is not None and zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update((t or "").encode().lower().split() + [b"\n"])
    total = sum(counts.values())
    # The odd rows repeat some ids of the others, so scores are compared as sets for each id.
    for r in found:
        options = [(t or "").encode().lower().split() + [b"\n"] for i, t in rows if i == r.doc_id]
        want = [sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in o) for o in options]
        assert min(abs(r.base_score - w) for w in want) < 1e-6 * abs(r.base_score) + 1e-9
        assert r.score >= r.base_score - 1 and r.train_tokens == total
    held = [r for r in found if not r.training and r.doc_id >= 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)  # copies are known
    assert language_model.language_scores(documents([]), learned).count() == 0 and words


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_scores_equal_counted_runs(documents, order):
    texts = {i: " ".join(prose(i % 7, 30).split()[i % 3 :] + prose(i, 8).split()) for i in range(40)}
    words = {i: [*t.encode().lower().split(), b"\n"] for i, t in texts.items()}
    runs = Counter(tuple(w[a : a + n]) for i, w in words.items() if i % 4 for n in range(1, order + 1) for a in range(len(w) - n + 1))
    total, distinct = sum(n for r, n in runs.items() if len(r) == 1), sum(len(r) == 1 for r in runs)
    for row in language_model.language_scores(documents(texts.items()), F.col("doc_id") % 4 != 0, order).collect():
        experts = []
        for share in language_model.SHARES:
            log = 0.0
            for at, word in enumerate(words[row.doc_id]):
                p = (runs[word,] + 0.5) / (total + 0.5 * (distinct + 1))
                for n in range(1, min(order, at + 1)):
                    context = tuple(words[row.doc_id][at - n : at])
                    if runs[context]:
                        p = (1 - share) * p + share * runs[*context, word] / runs[context]
                log += math.log10(p)
            experts.append(log)
        assert abs(row.score - math.log10(sum(10**e for e in experts) / len(experts))) < 0.002 * row.n_tokens


def test_quality_and_toxicity_learn_from_labels(spark, documents):
    insults = ["grobnik", "pflunzer", "quexdolt"]  # invented
    rows, labels = [], []
    for i in range(300):
        text = prose(i, 60)
        toxic, good = i % 4 == 0, i % 5 != 0
        if toxic:
            words = text.split()
            words[i % 50] = insults[i // 12 % 3]
            text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good), int(toxic)))
    docs, labelled = documents(rows + [(1000, None), (1001, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labelled.where("doc_id % 3 != 0")).collect()}
    assert all((scores[i] > 0.5) == bool(q) for i, q, _ in labels if i % 3 == 0)
    model = toxicity.train(docs, labelled.where("doc_id % 3 != 0"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(t) for i, _, t in labels if i % 3 == 0]
    assert sum(right) >= 0.95 * len(right) and scores[1000] == scores[1001] < 0.5
    bent = toxicity.toxicity_scores(documents([(1, "kalo pflunxzer mine"), (2, "kalo g r o b n i k mine"), (3, "kalo tata mine")]), model)
    assert [r.score >= 0.7 for r in bent.orderBy("doc_id").collect()] == [True, True, False]
    none = quality.quality_scores(docs, labelled.limit(0)).agg(F.count_distinct("own_score")).first()[0]
    assert none == 1


def test_quality_posterior_leaves_each_document_out(spark):
    draw = random.Random(3)
    rows = []
    for host, share in [("a.example", 0.9), ("b.example", 0.2), (None, 0.5)]:
        for path in ["x", "y", None]:
            for _ in range({"x": 40, "y": 12, None: 1}[path]):
                good = draw.random() < share
                text = prose(len(rows), 40)
                rows.append((len(rows), text if good else text.upper().replace(" ", "!! "), host, path, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    found = {r.doc_id: r for r in quality.quality_scores(docs, docs.select("doc_id", "quality")).collect()}
    own = [found[i].own_score for i in range(len(rows))]

    def rates(key):
        groups = {}
        for row, p in zip(rows, own):
            groups.setdefault(key(row), []).append(p)
        return groups

    hosts, paths = rates(lambda r: r[2]), rates(lambda r: r[2:4])
    mean = lambda x: sum(x) / len(x)
    overall = mean(own)

    def pull(parts):
        """From (size, share, centre, freedom) of each group."""
        spread = sum(n * (s - c) ** 2 - f * c * (1 - c) for n, s, c, f in parts)
        return min(1e4, max(2.0, sum(n * c * (1 - c) for n, _, c, _ in parts) / max(spread, 1e-6 * len(rows)) - 1))

    host_pull = pull([(len(x), mean(x), overall, 1) for x in hosts.values()])
    path_pull = pull([(len(x), mean(x), mean(hosts[k[0]]), 2 / 3) for k, x in paths.items()])
    for (i, _, host, path, _), p in zip(rows, own):
        towards = (sum(hosts[host]) - p + host_pull * overall) / (len(hosts[host]) - 1 + host_pull)
        share = (sum(paths[host, path]) - p + path_pull * towards) / (len(paths[host, path]) - 1 + path_pull)
        assert abs(found[i].site_share - share) < 1e-9
    assert quality.quality_scores(docs.limit(0), docs.select("doc_id", "quality")).count() == 0


def test_a_shard_looks_each_key_up_once(monkeypatch):
    """However many batches ask for it."""
    keys, looked = np.arange(5, 5000, 7, dtype=np.uint64), []
    lookup = language_model.TrieShard.lookup
    monkeypatch.setattr(language_model.TrieShard, "lookup", lambda self, k: looked.append(len(k)) or lookup(self, k))
    packet = {"kind": 2, "shard": 0, "keys": Monotone(keys, 1 << 44).to_bytes(), "counts": language_model._packed(np.ones(len(keys), "<u4"))}
    answers = language_model._answer(10_000, 1, 44)(pd.DataFrame([{"batch": b, **packet} for b in "abc"]))
    assert looked == [len(keys)] and answers["answer"].nunique() == 1
