"""Benchmark decontamination by latent semantic retrieval.

Passages of all documents and the benchmark's texts are compared as TF-IDF vectors in a latent
space of few dimensions, where texts that use related words are near each other. The space comes
from a randomised singular value decomposition of the corpus's passages: every task multiplies
its part of the matrix with a random sketch, Spark adds the products, and the small remainder is
solved on the driver. Passages near a benchmark text by cosine are candidates; a candidate is a
leak when the benchmark text's words appear in order (longest common subsequence) and its answer,
the end of the text, is there as well. Paraphrases with changed words stay above both limits.

A word that no benchmark text uses can't bring a passage nearer to one. Such words are left out
of the vectors, so the matrix is as wide as the benchmark's vocabulary, and words that replace a
benchmark text's own don't push a passage away from it, however large the corpus is.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import id_and_text, saved

PUNCTUATION = string.punctuation.encode()
ANSWER = re.compile(r"(?is).*\banswer\s*[:=]")


@dataclass(frozen=True)
class Settings:
    passage: int = 16  # words in a compared passage
    step: int = 4  # words between passages of a document; twice as many in benchmark texts
    rank: int = 32  # dimensions of the latent space
    cosine: float = 0.7
    common: float = 0.7  # least share of the benchmark text's words found in order
    answer_words: int = 5
    answer_common: float = 0.6
    most_items: int = 100_000  # the benchmark is held by every task


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(None, PUNCTUATION).split()


def common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of bits at a time. Zeros match nothing."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0) if word else 0
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


class Benchmark:
    """The benchmark's texts as word numbers, from 1; 0 stands for any other word."""

    def __init__(self, items: list[tuple[int, str]], settings: Settings):
        self.settings, self.numbers = settings, {}
        self.ids, self.texts, self.answers = [], [], []
        for item, text in items:
            if words := words_of(text or ""):
                head = ANSWER.match(text)
                tail = len(words_of(text[head.end() :])) if head else 0
                self.ids.append(item)
                self.texts.append([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
                self.answers.append(self.texts[-1][-(tail or min(settings.answer_words, len(words))) :])
        self.width = len(self.numbers) + 1

    def numbered(self, text: str) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(w, 0) for w in words_of(text)], np.int32)


def _numbered_texts(docs: DataFrame, benchmark) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [benchmark.value.numbered(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.binary())], ["doc_id", "words"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, words binary")


def _passages(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Word numbers of a batch, the passage each belongs to, and the number of passages; passages
    don't overlap and don't cross texts. Words outside the benchmark are left out."""
    texts = [np.frombuffer(x.as_py(), np.int32) for x in batch["words"]]
    counts = np.array([-(-len(t) // size) for t in texts], np.int64)
    first = np.cumsum(counts) - counts
    words = np.concatenate(texts) if texts else np.zeros(0, np.int32)
    place = np.concatenate([np.arange(len(t)) // size + f for t, f in zip(texts, first)]) if texts else np.zeros(0, np.int64)
    return words[words > 0], place[words > 0], int(counts.sum())


def passage_frequencies(texts: DataFrame, width: int, size: int) -> tuple[np.ndarray, int]:
    """In how many passages each word occurs, and the number of passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            words, place, n = _passages(batch, size)
            total += np.bincount(np.unique(place * width + words) % width, minlength=width)
            total[0] += n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    counts = np.zeros(width, np.int64)
    for row in texts.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.word] = row.n
    passages, counts[0] = int(counts[0]), 0
    return counts, passages


def latent_space(texts: DataFrame, weights: np.ndarray, size: int, rank: int) -> np.ndarray:
    """The leading right singular vectors of the weighted passage-word matrix A, a row for each
    word. With a random sketch S, A'A S is a sum over passages; from it and S'A'A S the vectors
    follow by the Nyström formula."""
    width = len(weights)
    sketch = np.random.default_rng(0).standard_normal((width, rank + 8)).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast((weights.astype(np.float32), sketch))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, s = shared.value
        weighted = s * w[:, None]
        total = np.zeros(s.shape, np.float64)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                words, place, _ = _passages(whole.slice(at, 500), size)
                if len(words):
                    starts = np.flatnonzero(np.diff(place, prepend=-1))
                    rows = np.add.reduceat(weighted[words], starts, axis=0)
                    rows = np.repeat(rows, np.diff(np.append(starts, len(words))), axis=0)
                    order = np.argsort(words, kind="stable")
                    seen, firsts = np.unique(words[order], return_index=True)
                    total[seen] += np.add.reduceat(rows[order], firsts, axis=0) * w[seen, None]
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].tolist(), pa.list_(pa.float64()))], ["word", "row"])

    rows = texts.select("words").mapInArrow(run, "word long, row array<double>")
    sums = rows.groupBy("word").agg(F.array(*[F.sum(F.col("row")[i]) for i in range(rank + 8)]).alias("row"))
    product = np.zeros(sketch.shape)
    for row in sums.toLocalIterator():
        product[row.word] = row.row
    values, vectors = np.linalg.eigh(sketch.T.astype(float) @ product)
    keep = values > 1e-9 * max(values.max(), 1e-9)
    if not keep.any():
        return np.zeros((width, 1))
    u, _, _ = np.linalg.svd(product @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return u[:, :rank]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


@dataclass
class Searcher:
    benchmark: Benchmark
    weights: np.ndarray  # inverse passage frequencies
    space: np.ndarray

    def __post_init__(self):
        s = self.benchmark.settings
        self.latent = (self.space * self.weights[:, None]).astype(np.float32)
        self.latent[0] = 0
        # A text shorter than a passage is compared with passages of its own length.
        queries: dict[int, list[tuple[int, np.ndarray]]] = {}
        holders: list[list[int]] = [[] for _ in range(self.benchmark.width)]
        for i, text in enumerate(self.benchmark.texts):
            for at in range(0, max(1, len(text) - s.passage // 2), 2 * s.step):
                query = self.latent[text[at : at + s.passage]].sum(axis=0)
                queries.setdefault(min(s.passage, len(text)), []).append((i, query))
            for word in text:
                holders[word].append(i)
        self.queries = {size: (np.array([i for i, _ in own]), _unit(np.array([q for _, q in own]))) for size, own in queries.items()}
        self.holders = [np.array(own, np.int32) for own in holders]
        self.lengths = np.array([len(text) for text in self.benchmark.texts])
        self.longest = int(self.lengths.max(initial=0))

    def _possible(self, words: np.ndarray) -> np.ndarray:
        """Whether enough of each benchmark text's words occur here, in any order. Without them
        they can't be found in order either, so no leak is lost."""
        present = np.unique(words)
        held = np.concatenate([self.holders[w] for w in present.tolist()])
        return np.bincount(held, minlength=len(self.lengths)) >= self.benchmark.settings.common * self.lengths

    def _near(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(start, size, benchmark text) for passages near a text in the latent space."""
        s, n = self.benchmark.settings, len(words)
        part = max(256, self.longest)
        for begin in range(0, n, part):
            possible = self._possible(words[max(0, begin - self.longest) : begin + part + s.passage + self.longest])
            if not possible.any():
                continue
            for size, (owner, queries) in self.queries.items():
                own = np.flatnonzero(possible[owner])
                step = max(1, s.step * size // s.passage)
                starts = np.arange(-(-begin // step) * step, min(begin + part, max(1, n - size // 2)), step)
                if not len(own) or not len(starts):
                    continue
                ends = np.minimum(starts + size, n)
                sums = np.zeros((ends[-1] - begin + 1, self.latent.shape[1]))
                np.cumsum(self.latent[words[begin : ends[-1]]], axis=0, dtype=float, out=sums[1:])
                vectors = _unit((sums[ends - begin] - sums[starts - begin]).astype(np.float32))
                for row, query in zip(*np.nonzero(vectors @ queries[own].T >= s.cosine)):
                    yield int(starts[row]), size, int(owner[own[query]])

    def leaks(self, words: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item, share of its words found in order) for each benchmark text in a document."""
        s = self.benchmark.settings
        found: dict[int, float] = {}
        tried: dict[int, int] = {}
        for at, size, item in self._near(words) if len(self.lengths) else ():
            text = self.benchmark.texts[item]
            if found.get(item, 0) == 1 or at < tried.get(item, 0):
                continue
            begin, end = max(0, at - len(text)), at + size + len(text)
            tried[item] = at + size  # nearby passages see the same words
            region = words[begin:end].tolist()
            share = common_in_order(text, region) / len(text)
            answer = self.benchmark.answers[item]
            if share >= s.common and common_in_order(answer, region) >= s.answer_common * len(answer):
                found[item] = max(share, found.get(item, 0))
        yield from ((self.benchmark.ids[item], share) for item, share in found.items())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings | None = None) -> DataFrame:
    """(doc_id, item_id, share): documents that hold a benchmark text, and the share of its words
    found in order.

    NULL and empty texts on either side match nothing; repeated rows give repeated rows; other
    columns are ignored. A benchmark of more than `most_items` texts is refused, as every task
    holds it: search it in parts."""
    settings = settings or Settings()
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().limit(settings.most_items + 1).collect()
    if len(items) > settings.most_items:
        raise ValueError(f"more than {settings.most_items} benchmark texts")
    bench = Benchmark(sorted((r.item_id, r.text) for r in items), settings)
    context = docs.sparkSession.sparkContext
    texts = saved(_numbered_texts(docs, context.broadcast(bench)), "numbered-texts")
    counts, passages = passage_frequencies(texts, bench.width, settings.passage)
    weights = np.log((passages + 1) / (counts + 1)) + 0.1
    space = latent_space(texts, np.where(np.arange(bench.width) > 0, weights, 0), settings.passage, settings.rank)
    shared = context.broadcast(Searcher(bench, weights, space))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, item, share)
                for doc, words in zip(batch["doc_id"].to_pylist(), batch["words"])
                for item, share in shared.value.leaks(np.frombuffer(words.as_py(), np.int32))
            ]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["doc_id", "item_id", "share"]
            )

    return texts.mapInArrow(run, "doc_id long, item_id long, share double")
