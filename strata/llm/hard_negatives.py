"""Hard negatives for contrastive training: rows of another label that score almost as high as an
anchor's best rows of its own label.

Scores are inner products of whole numbers, so ties are real ties and every run gives the same rows.
Anchors and candidates meet in cells of bounded size, each anchor group with each candidate group. A
cell multiplies its tiles by Strassen's recursion and keeps, for each anchor, a heap of the best rows;
heaps of different cells merge into one by taking their best again. The first pass merges positives,
the second the negatives in the score window below each positive.

Rows with a NULL id, label or vector, or with an entry that is NULL or not finite, take no part.
Repeated rows count once. Of rows that share an id only, one counts, always the same. Shorter vectors
are filled up with zeros. An anchor without positives, or a positive without a row in its window, gives no
rows, and an empty table gives none. Scores must stay below 2^56, as with entries up to 100,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.llm.vectors import is_finite, matrix

ANCHORS_IN_CELL = 8192
CANDIDATES_IN_CELL = 8192
ANCHORS_IN_TILE = 512
NOTHING = np.iinfo(np.int64).min

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The exact product of two int64 matrices by seven half-size products instead of eight. Odd sides
    get a row or column of zeros. Matrices with a side of `leaf` or less are multiplied directly: as
    doubles where every sum stays below 2^53, up to which doubles are exact, else as integers."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * k < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.empty((2 * i, 2 * l), np.int64)
    c11, c12, c21, c22 = out[:i, :l], out[:i, l:], out[i:, :l], out[i:, l:]
    p = strassen(a11 + a22, b11 + b22, leaf)
    c11[:], c22[:] = p, p
    p = strassen(a21 + a22, b11, leaf)
    c21[:] = p
    c22 -= p
    p = strassen(a11, b12 - b22, leaf)
    c12[:] = p
    c22 += p
    p = strassen(a22, b21 - b11, leaf)
    c11 += p
    c21 += p
    p = strassen(a11 + a12, b22, leaf)
    c11 -= p
    c12 += p
    c22 += strassen(a21 - a11, b11 + b12, leaf)
    c11 += strassen(a12 - a22, b21 + b22, leaf)
    return out[:m, :n]


def best_in_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's `k` highest allowed scores, among equal ones the first."""
    s = np.where(allowed, scores, NOTHING)
    k = min(k, s.shape[1])
    least = np.partition(s, s.shape[1] - k, axis=1)[:, [s.shape[1] - k]]
    above, level = s > least, s == least
    wanted = k - above.sum(axis=1, keepdims=True)
    return np.nonzero((above | (level & (np.cumsum(level, axis=1) <= wanted))) & allowed)


def _tiles(anchors: pa.Table, candidates: pa.Table):
    """Per tile of anchors: their places, scores with all candidates, and whether the labels agree.
    Candidates come in order of their ids."""
    candidates = candidates.sort_by("id")
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    a, c = matrix(anchors["x"]), matrix(candidates["x"])
    width = max(a.shape[1], c.shape[1])
    a, c = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, c))
    for first in range(0, len(a), ANCHORS_IN_TILE):
        rows = np.arange(first, min(first + ANCHORS_IN_TILE, len(a)))
        yield rows, strassen(a[rows], c.T), own_labels[rows, None] == labels, own_ids[rows], ids


def _rows(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _best_positives(k: int):
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = []
        if anchors.num_rows and candidates.num_rows:
            for _, scores, same, own, ids in _tiles(anchors, candidates):
                r, c = best_in_rows(scores, same & (own[:, None] != ids), k)
                parts.append((own[r], ids[c], scores[r, c]))
        return _rows(parts, ["anchor_id", "positive_id", "positive_score"])

    return best


def _best_negatives(k: int, least_percent: int):
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = []
        if anchors.num_rows and candidates.num_rows:
            positives = matrix(anchors["positive_ids"])
            limits = matrix(anchors["positive_scores"])
            known = anchors["positive_ids"].combine_chunks().value_lengths().to_numpy()
            for rows, scores, same, own, ids in _tiles(anchors, candidates):
                for place in range(limits.shape[1]):
                    limit = limits[rows, place, None]
                    window = ~same & (scores <= limit) & (100 * scores >= least_percent * limit) & (known[rows, None] > place)
                    r, c = best_in_rows(scores, window, k)
                    parts.append((own[r], positives[rows[r], place], limit[r, 0], ids[c], scores[r, c]))
        return _rows(parts, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _merged(heaps: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The best `k` of each key's rows with their `rank`. Every task drops the others before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For every anchor among `rows` (vec_id, label, embedding) and each of its `positives` best rows of the
    same label, the best `negatives` rows of other labels that score at most as high as the positive and at
    least `least_percent` % of it. Entries count as floor(scale * entry). `is_anchor` is a condition on vec_id."""
    entries = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    valid = rows.where(is_finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    versions = valid.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), entries.alias("x")).alias("row"))
    vectors = saved(versions.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("id"), "label", "x")

    groups = -(-anchors.count() // ANCHORS_IN_CELL) or 1
    slices = -(-vectors.count() // CANDIDATES_IN_CELL) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = vectors.select(
        F.col("vec_id").alias("id"), "label", "x", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"), every(groups).alias("group")
    )
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group")

    def in_cells(left: DataFrame, best, schema: str) -> DataFrame:
        # New column identities: both sides stem from one table.
        spread = left.select(*[F.col(c).alias(c) for c in left.columns], group, every(slices).alias("slice"))
        return spread.groupBy("group", "slice").cogroup(candidates.groupBy("group", "slice")).applyInArrow(best, schema)

    found = saved(_merged(in_cells(anchors, _best_positives(positives), POSITIVES), ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    own = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("own"))
    with_limits = anchors.join(own, "id").select(
        "id", "label", "x", F.col("own.positive_id").alias("positive_ids"), F.col("own.positive_score").alias("positive_scores")
    )
    heaps = in_cells(with_limits, _best_negatives(negatives, least_percent), NEGATIVES)
    best = _merged(heaps, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
