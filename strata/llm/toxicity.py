"""Toxicity scores from a subsequence string-kernel support vector machine.

Words are compared by the subsequences of three characters they share, gaps allowed within a span
of five and weighted down, so an insult with a dropped or inserted character stays close to its
plain form. Nyström landmarks (typical words of toxic and of clean sentences) turn the kernel into
a few features, on which a linear machine with squared hinge loss is trained. A text is as
toxic as its worst word, or as all its suspect words together, where rare insults that each prove little add
up; logistic curves, fitted on labelled texts, turn both into scores, and the higher one counts.

Words are labelled through sentences: each sentence takes the label of its text, and words used
almost only in toxic sentences are the positive examples. Uses between the same two neighbours
count for one text, and each text counts once, so neither copies of a text nor its repetitions
make its words look toxic.
Training reads a bounded sample of labelled texts; scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.logistic import Logistic, fit_logistic
from strata.llm.tables import sample_by_id, saved

CLASSES = 64
DECAY = 0.7
#: Distances of the second and third character from the first.
OFFSETS = [(a, b) for b in range(2, 5) for a in range(1, b)]
WIDTH = 24
START = "\x02"
MOST_WORDS = 1_000_000
FAR = 2.0  # a margin that few clean words reach
SPELLED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
NOT_LETTERS = re.compile(r"[\W_]+")


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's subsequences and their weights, scaled by the word's length; a row
    for each word, which must not be longer than WIDTH. Its start counts as a character."""
    chars = np.frombuffer("".join(f"{START}{w}".ljust(WIDTH + 5, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    classes = np.where((chars >= 97) & (chars < 123), chars - 96, 27 + chars % (CLASSES - 27)).astype(np.int32)
    codes, weights = [], []
    for a, b in OFFSETS:
        codes.append((classes[:, :-4] * CLASSES + classes[:, a : a - 4]) * CLASSES + classes[:, b : b - 4 or None])
        weights.append((chars[:, b : b - 4 or None] != 0) * DECAY ** (b - 2))
    codes, weights = np.concatenate(codes, axis=1), np.concatenate(weights, axis=1).astype(np.float32)
    return codes, weights / np.maximum(np.sqrt((weights**2).sum(axis=1, keepdims=True)), 1e-6)


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    codes, weights = _subsequences(words)
    marks, mark_weights = _subsequences(landmarks)
    out = np.empty((len(words), len(landmarks)))
    table = np.zeros(CLASSES**3)
    for j in range(len(landmarks)):
        np.add.at(table, marks[j], mark_weights[j])
        out[:, j] = (table[codes] * weights).sum(axis=1)
        table[marks[j]] = 0
    return out


@dataclass
class ToxicityModel:
    """Margin of a word: the sum of its subsequences' weights in `table`, plus `bias`."""

    table: np.ndarray
    bias: float
    by_word: Logistic | None = None
    by_text: Logistic | None = None

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def margins(self, words: list[str]) -> np.ndarray:
        """Margins of words; of a long one, the largest margin of its overlapping parts."""
        parts, owners = [], []
        for i, word in enumerate(words):
            word = NOT_LETTERS.sub("", word)
            for at in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2):
                parts.append(word[at : at + WIDTH])
                owners.append(i)
        out = np.full(len(words), -np.inf)
        for at in range(0, len(parts), 20_000):
            codes, weights = _subsequences(parts[at : at + 20_000])
            np.maximum.at(out, owners[at : at + 20_000], (self.table[codes] * weights).sum(axis=1) + self.bias)
        return out

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text: the largest margin of any word, how many words lie beyond the margin FAR, and how many
        there are (both as logarithms). Letters spelled out one by one count as a word. A text without
        words counts as one empty word."""
        split = []
        for text in texts:
            text = text.lower()
            split.append([*text.split(), *(x.replace(" ", "") for x in SPELLED_OUT.findall(text))] or [""])
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        if new := list(set().union(*split) - self.known.keys()):
            self.known.update(zip(new, self.margins(new).tolist()))
        out = np.empty((len(texts), 3))
        for i, words in enumerate(split):
            margins = np.fromiter(map(self.known.__getitem__, words), float, len(words))
            out[i] = margins.max(), np.log1p((margins > FAR).sum()), np.log1p(len(words))
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        evidence = self.evidence(texts)
        odds = np.maximum(self.by_word.log_odds(evidence[:, :1]), self.by_text.log_odds(evidence))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_machine(positive: list[str], negative: list[str], hard: list[str] = (), landmarks: int = 128, cost: float = 10.0) -> ToxicityModel:
    """Trains on words; each positive word also with one of its letters dropped or doubled by
    another. Landmarks are positive words first, then `hard` negative ones, then others."""
    if not positive or not negative:
        return ToxicityModel(np.zeros(CLASSES**3), -1.0)
    bent = [w[:i] + x + w[i + n :] for w in positive for i in range(1, len(w) - 1) for x, n in (("x", 0), ("q", 1), ("", 1)) if len(w) > 4]
    marks = list(dict.fromkeys([*positive[: landmarks // 2], *hard[: landmarks // 3], *negative]))[:landmarks]
    words = positive + bent + negative
    y = np.array([1.0] * (len(positive) + len(bent)) + [-1.0] * len(negative))
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()) * len(y) * cost
    values, vectors = np.linalg.eigh(_kernel(marks, marks))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    z = np.column_stack([_kernel(words, marks) @ whiten, np.ones(len(words))])
    w = np.zeros(z.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss
        near = y * (z @ w) < 1
        active = z[near] * weight[near, None]
        new = np.linalg.solve(z[near].T @ active + np.diag([1.0] * (len(w) - 1) + [1e-6]), active.T @ y[near])
        if np.abs(new - w).max() < 1e-8:
            break
        w = 0.5 * w + 0.5 * new if _ > 20 else new
    table = np.zeros(CLASSES**3)
    codes, weights = _subsequences(marks)
    np.add.at(table, codes, weights * (whiten @ w[:-1])[:, None])
    return ToxicityModel(table, float(w[-1]))


def _word_margins(words: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(shared.value.margins(batch["word"].to_pylist()))], ["word", "margin"])

    return words.mapInArrow(run, "word string, margin double")


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000, most_words: int = 20_000) -> ToxicityModel:
    """The model, from at most `most_texts` labelled texts and `most_words` clean words, both
    chosen by a hash. `labels` has doc_id and toxic; only its rows are learned from."""
    labelled = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = saved(sample_by_id(labelled, most_texts), "toxicity-labels")
    texts = saved(docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id"), "toxicity-texts")
    letters = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s.!?]+", "")
    sentences = texts.select("doc_id", "toxic", F.explode(F.split(letters, r"[.!?\n]+")).alias("sentence"))
    words = F.split(F.concat(F.lit("< "), F.trim("sentence"), F.lit(" >")), r"\s+")
    uses = sentences.select("doc_id", "toxic", words.alias("w")).select("doc_id", "toxic", F.explode(F.transform(
        F.slice("w", F.lit(2), F.greatest(F.size("w") - 2, F.lit(0))),
        lambda word, i: F.struct(word.alias("word"), F.xxhash64(F.get("w", i), F.get("w", i + 2)).alias("beside")),
    )).alias("x")).select("doc_id", "toxic", "x.*")
    words = saved(
        uses.where(F.length("word").between(3, WIDTH)).groupBy("word", "beside").agg(F.min(F.struct("toxic", "doc_id")).alias("use"))
        .groupBy("word", "use").agg(F.lit(1).alias("text"))
        .groupBy("word").agg(F.sum("use.toxic").alias("bad"), F.sum(1 - F.col("use.toxic")).alias("good")), "toxicity-words")
    sizes = texts.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    share = (sizes["bad"] or 0) / max(1, sizes["all"])
    # Almost only in toxic sentences, and of more texts than chance explains for any of the words.
    least = np.log(10 * max(1, words.count())) / -np.log(min(0.9, max(share, 0.01)))
    sure = (F.col("bad") >= float(max(3.0, least))) & (F.col("bad") > 9 * F.col("good"))
    positive = [r.word for r in words.where(sure).orderBy(F.desc("bad"), "word").limit(most_words // 100).collect()]
    clean = words.where("good > bad").select("word")
    negative = [r.word for r in clean.orderBy(F.xxhash64("word"), "word").limit(most_words).collect()]
    model = fit_machine(positive, negative)
    for _ in range(2):  # then also from the clean words that look most toxic
        hard = _word_margins(clean, model).orderBy(F.desc("margin"), "word").limit(most_words // 10).collect()
        negative += sorted({r.word for r in hard} - set(negative))
        model = fit_machine(positive, negative, hard=[r.word for r in hard])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(shared.value.evidence(batch["text"].to_pylist()).tolist(), pa.list_(pa.float64()))], ["toxic", "evidence"])

    seen = texts.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "toxic int, evidence array<double>").toPandas()
    evidence = np.array(seen["evidence"].tolist(), float).reshape(len(seen), 3)
    model.by_word, model.by_text = (fit_logistic(x, seen["toxic"].to_numpy()) for x in (evidence[:, :1], evidence))
    model.known = {}
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): how likely each text is toxic, 0 to 1.

    NULL and empty texts are scored as texts without words; repeated rows give repeated rows;
    other columns are ignored; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                scores = shared.value.scores([text or "" for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
