"""Language-model scores from an Elias-Fano n-gram trie that is spread over the cluster.

The model learns how often each word, and each run of neighbouring words up to its order, occurs in
the training texts. Each length is a level of a trie: contexts, each with its successors. As the
corpus's vocabulary has no bound, the levels are cut into shards, and the texts ask the shards
instead of holding the model:

1. Texts are read in batches. Each batch lists its distinct words and runs once, however often
   they occur, and sends every shard the sorted keys it is responsible for.
2. A shard adds up the batches' counts and builds its part of the trie: sorted contexts, pointers
   to their successors, successors, and quantised probabilities. Keys and pointers are monotone
   and are stored in Elias-Fano form in a memory-mapped file. Each batch's keys are answered by
   finding the context and then the successor among its own successors, once for each distinct key.
3. The answers return to the batch, which adds up its texts' log probabilities.

A run's shard depends on all its words, so a very common word is spread over all shards. Keys are just
long enough for the corpus: a run that was never seen is taken for another once in 2^16 times at most.

A word's probability backs off from long contexts to short ones: at each length its relative frequency
after the context is weighed against the probability from the next shorter context, down to the
smoothed frequency of the word alone. A text's probability is a mixture over whole-text experts that
differ in this weight. One of them uses the word alone, so a text is never much less likely than
under single words.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.monotone import Monotone
from strata.llm.tables import saved

BATCH_CHARS = 8_000_000
KEYS_PER_SHARD = 2_000_000
END = xxhash.xxh3_64_intdigest(b"\n")  # no word is a line end
WORD_BITS = 28  # of the successor in a key
SPARE_BITS = 17  # of a key, over those that number the tokens
SPREAD = 0x9E3779B97F4A7C15  # odd, so multiplying by it can be undone
SHARES = (0.0, 1 / 64, 1 / 8, 1 / 2)  # weight of the relative frequency after a context, by expert
CODES_PER_DIGIT = 2000


def _packed(values: np.ndarray) -> bytes:
    """Small whole numbers, compressed: all first bytes, then all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, kind: str, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def _first_key(shard: np.ndarray | int, shards: int, bits: int) -> np.ndarray:
    """The least key of `bits` bits that belongs to a shard; every shard has an equal range of keys."""
    return (np.asarray(shard, np.uint64) << np.uint64(32)) // np.uint64(shards) << np.uint64(bits - 32)


class TrieShard:
    """Successor counts of a shard's contexts, for lookups by (context, successor) key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, key_bits: int = 56):
        contexts, first = np.unique(keys >> np.uint64(WORD_BITS), return_index=True)
        levels = (
            Monotone(contexts, 1 << (key_bits - WORD_BITS)).to_bytes(),
            Monotone(np.append(first, len(keys)), len(keys) + 1).to_bytes(),
            (keys & np.uint64((1 << WORD_BITS) - 1)).astype("<u4").tobytes(),
            np.rint(-CODES_PER_DIGIT * np.log10(np.maximum(counts, 1) / max(1, total))).astype("<u2").tobytes(),
        )
        self.file = tempfile.TemporaryFile()  # without a name: it goes with the task
        self.file.write(b"".join(levels) or b"\0")
        self.file.flush()
        mapped = np.memmap(self.file, np.uint8, "r")
        cuts = np.cumsum([0, *map(len, levels)])
        part = [mapped[a:b] for a, b in zip(cuts, cuts[1:])]
        self.contexts, self.pointers = Monotone.from_bytes(part[0]), Monotone.from_bytes(part[1])
        self.successors, self.codes = part[2].view("<u4"), part[3].view("<u2")

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Each key's code: its frequency among all tokens, or 65535 for one never seen."""
        out = np.full(len(keys), 65535, "<u2")
        contexts, pointers = self.contexts.values(), self.pointers.values().astype(np.int64)
        if not len(contexts):
            return out
        at = np.minimum(np.searchsorted(contexts, keys >> np.uint64(WORD_BITS)), len(contexts) - 1)
        rows = np.flatnonzero(contexts[at] == keys >> np.uint64(WORD_BITS))
        word = (keys[rows] & np.uint64((1 << WORD_BITS) - 1)).astype(np.uint32)
        low, high = pointers[at[rows]], pointers[at[rows] + 1]
        end = high.copy()
        while (open_ := low < high).any():  # bisection within each context's successors
            middle = (low + high) // 2
            below = self.successors[np.minimum(middle, len(self.successors) - 1)] < word
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        hit = (low < end) & (self.successors[np.minimum(low, len(self.successors) - 1)] == word)
        out[rows[hit]] = self.codes[low[hit]]
        return out


def _batches(docs: DataFrame, training: Column) -> DataFrame:
    """Texts in batches: ids, training flags, token counts, distinct words and, as numbers into
    them, the tokens."""

    def batch(rows: list) -> pa.RecordBatch:
        tokens = [[*map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), END] for _, _, text in rows]
        words, at = np.unique(np.array([h for t in tokens for h in t], np.uint64), return_inverse=True)
        values = [[uuid.uuid4().hex], [[r[0] for r in rows]], [[r[1] for r in rows]], [list(map(len, tokens))], [Monotone(words, 1 << 64).to_bytes()], [_packed(at.astype("<i4"))]]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = ["batch", "doc_ids", "training", "lengths", "words", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for arrived in batches:
            for row in zip(arrived["doc_id"].to_pylist(), arrived["training"].to_pylist(), arrived["text"]):
                rows.append((row[0], row[1], row[2].as_py()))
                chars += len(rows[-1][2])
                if chars >= BATCH_CHARS:
                    yield batch(rows)
                    rows, chars = [], 0
        if rows:
            yield batch(rows)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(
        run, "batch string, doc_ids array<long>, training array<boolean>, lengths array<long>, words binary, tokens binary")


class _Keys:
    """A batch's distinct words and runs of 2 to `order` words, and their places in the texts.

    `levels` holds, for each length: the positions where a run ends, the distinct runs' sorted keys, their
    number at each position, and where each shard's keys begin."""

    def __init__(self, lengths: np.ndarray, words: bytes, tokens: bytes, shards: int, order: int, key_bits: int):
        self.words, self.tokens = Monotone.from_bytes(words).values(), _unpacked(tokens, "<i4", int(lengths.sum()))
        self.levels = [(np.arange(len(self.tokens)), self.words, self.tokens, self._cuts(self.words, shards, 64))]
        word = self.words[self.tokens]
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        context = word
        for length in range(2, order + 1):
            ends = np.flatnonzero(place >= length - 1)
            run = np.concatenate([word[:1], context[:-1] * np.uint64(0xD6E8FEB86659FD93) + word[1:]])
            # The successor's bits depend on its context too, so that contexts with equal bits don't mix.
            successor = run[ends] * np.uint64(SPREAD) >> np.uint64(64 - WORD_BITS)
            keys = context[ends - 1] >> np.uint64(64 - key_bits + WORD_BITS) << np.uint64(WORD_BITS) | successor
            keys, number = np.unique(keys * np.uint64(SPREAD) & np.uint64((1 << key_bits) - 1), return_inverse=True)
            self.levels.append((ends, keys, number, self._cuts(keys, shards, key_bits)))
            context = run

    @staticmethod
    def _cuts(keys: np.ndarray, shards: int, bits: int) -> np.ndarray:
        return np.append(np.searchsorted(keys, _first_key(np.arange(shards), shards, bits)), len(keys))


def _questions(batches: DataFrame, shards: int, order: int, key_bits: int) -> DataFrame:
    """For each batch and shard: its sorted keys and how often the training texts have them. Every shard
    is asked for words, if only for their number."""

    def run(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in arrived:
            for row in record.to_pylist():
                keys = _Keys(np.array(row["lengths"], np.int64), row["words"], row["tokens"], shards, order, key_bits)
                learned = np.repeat(np.array(row["training"], bool), row["lengths"])
                for kind, (ends, values, number, cuts) in enumerate(keys.levels, 1):
                    bits = 64 if kind == 1 else key_bits
                    counts = np.bincount(number[learned[ends]], minlength=len(values)).astype("<u4")
                    asked = np.arange(shards) if kind == 1 else np.flatnonzero(np.diff(cuts))
                    own = [values[cuts[s] : cuts[s + 1]] - _first_key(s, shards, bits) for s in asked]
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array(asked, pa.int64()), "kind": pa.array([kind] * len(asked), pa.int64()), "batch": pa.array([row["batch"]] * len(asked), pa.string()),
                        "keys": pa.array([Monotone(k, (1 << bits) // shards).to_bytes() for k in own], pa.binary()),
                        "counts": pa.array([_packed(counts[cuts[s] : cuts[s + 1]]) for s in asked], pa.binary()),
                    })

    return batches.select("batch", "training", "lengths", "words", "tokens").mapInArrow(
        run, "shard long, kind long, batch string, keys binary, counts binary")


def _answer(total: int, shards: int, key_bits: int):
    def run(packets: pd.DataFrame) -> pd.DataFrame:
        kind, shard = int(packets["kind"].iloc[0]), int(packets["shard"].iloc[0])
        keys = [Monotone.from_bytes(k).values() for k in packets["keys"]]
        sizes = [*map(len, keys)]
        counts = np.concatenate([_unpacked(c, "<u4", n) for c, n in zip(packets["counts"], sizes)])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, counts.astype(float), len(every)).astype(np.int64)
        seen = sums > 0
        if kind == 1:
            found = sums.astype("<i8")
        else:
            back = np.uint64(pow(SPREAD, -1, 1 << key_bits))
            every = (every + _first_key(shard, shards, key_bits)) * back & np.uint64((1 << key_bits) - 1)
            by_context = np.flatnonzero(seen)[np.argsort(every[seen])]
            found = TrieShard(every[by_context], sums[by_context], total, key_bits).lookup(every)
        answers = [_packed(a) for a in np.split(found[at], np.cumsum(sizes)[:-1])]
        return pd.DataFrame({"batch": packets["batch"], "kind": kind, "shard": shard, "distinct": int(seen.sum()), "answer": answers})

    return run


def _score(shards: int, total: int, order: int, key_bits: int):
    def run(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = batch.iloc[0]
        lengths = np.array(row["lengths"], np.int64)
        keys = _Keys(lengths, row["words"], row["tokens"], shards, order, key_bits)
        distinct = int(answers["distinct"][answers["kind"] == 1].sum())
        found = [np.zeros(len(values)) for _, values, _, _ in keys.levels]
        for kind, shard, answer in zip(answers["kind"], answers["shard"], answers["answer"]):
            first, last = keys.levels[kind - 1][3][shard : shard + 2]
            if kind == 1:
                counts = _unpacked(answer, "<i8", last - first)
            else:
                codes = _unpacked(answer, "<u2", last - first).astype(float)
                counts = np.where(codes < 65535, 10 ** (-codes / CODES_PER_DIGIT) * total, 0)
            found[kind - 1][first:last] = counts
        count = found[0][keys.tokens]
        starts = np.cumsum(lengths) - lengths
        experts = [(count + 0.5) / (total + 0.5 * (distinct + 1)) for _ in SHARES]
        context = count
        for (ends, _, number, _), counts in zip(keys.levels[1:], found[1:]):
            run_count = np.zeros(len(count))
            run_count[ends] = counts[number]
            seen = ends[context[ends - 1] > 0]
            after = np.minimum(run_count[seen] / context[seen - 1], 1)
            for expert, share in zip(experts, SHARES):
                expert[seen] += share * (after - expert[seen])
            context = run_count
        experts = np.array([np.add.reduceat(np.log10(expert), starts) for expert in experts])
        best = experts.max(axis=0)
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "training": row["training"], "n_tokens": lengths,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "train_tokens": total,
            "base_score": experts[0], "score": best + np.log10((10 ** (experts - best)).mean(axis=0)),
        })

    return run


def language_scores(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Learns from the rows of `docs` where `training` holds and scores every whole text, each word
    after up to `order` - 1 words before it.

    Returns doc_id, training, n_tokens (words, and one end for each text), n_known (tokens that
    training texts have), train_tokens, base_score (log10 probability from single words) and score
    (log10 probability under the model). Words are lower-case in ASCII and end at ASCII white
    space. NULL and empty texts are an end alone; repeated rows are learned and scored each;
    other columns are ignored; an empty table gives an empty result."""
    batches = saved(_batches(docs, training), "text-batches")
    sizes = batches.select(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("all"),
        F.aggregate(F.zip_with("lengths", "training", lambda n, t: F.when(t, n).otherwise(F.lit(0).cast("long"))), F.lit(0).cast("long"), lambda a, n: a + n).alias("learned"),
    ).agg(F.sum("all").alias("all"), F.sum("learned").alias("learned")).first()
    total = sizes["learned"] or 0
    shards = 1 + (sizes["all"] or 0) // KEYS_PER_SHARD
    key_bits = min(56, max(44, SPARE_BITS + int(sizes["all"] or 0).bit_length()))
    answers = _questions(batches, shards, order, key_bits).groupBy("shard", "kind").applyInPandas(
        _answer(total, shards, key_bits), "batch string, kind long, shard long, distinct long, answer binary")
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        _score(shards, total, order, key_bits),
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
