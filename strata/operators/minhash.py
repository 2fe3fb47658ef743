"""Near-duplicate detection with word shingles, MinHash and banding, in built-in expressions.

Texts with identical shingle sets are collapsed first, so the signatures and the banded
self-join run over distinct sets only. Each signature value is the minimum of a seeded 64-bit
hash over the set, computed by one grouped aggregation; bands of `rows` values are hashed into bucket keys, and sets sharing a
bucket in any band become candidates. Candidates are re-scored exactly (intersection over
union of their hashed shingle sets) and kept at or above the threshold, so no reported pair is
below it; the banding sets the recall (for 16 bands of 4 rows, a pair at Jaccard 0.9 is a
candidate with probability above 0.9999). The shingle sets are checkpointed once, as every
later step reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def shingles(words: Column, k: int) -> Column:
    """Distinct hashed k-word shingles; fewer than k words make one shingle of all of them."""
    n = F.size(words)
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(n - F.lit(k) + 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.slice(words, i, F.lit(k))),
    )
    return F.array_distinct(F.transform(windows, lambda s: F.xxhash64(s)))


def signature_bands(sets: DataFrame, key: str, shingle_col: str, bands: int, rows: int) -> DataFrame:
    """(key, band, bucket) for each set: a MinHash signature of bands * rows seeded hashes,
    taken as one aggregation over the exploded shingles (code-generated and combined per
    task before the shuffle), with each band of `rows` values hashed into a bucket key."""
    exploded = sets.select(key, F.explode(shingle_col).alias("_s"))
    size = bands * rows
    mins = exploded.groupBy(key).agg(*[F.min(F.xxhash64("_s", F.lit(i))).alias(f"_m{i}") for i in range(size)])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + j}") for j in range(rows)]) for b in range(bands)])
    return mins.select(key, F.posexplode(keys).alias("band", "bucket"))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    docs: DataFrame,
    id_col: str,
    words_col: str,
    k: int = 5,
    bands: int = 16,
    rows: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose shingle sets have Jaccard index >= threshold,
    with the index. `words_col` holds each document's word array."""
    sets = docs.where(F.col(id_col).isNotNull() & F.col(words_col).isNotNull()).select(
        F.col(id_col).alias("doc"), shingles(F.col(words_col), k).alias("sh")
    )
    shared_dir(docs.sparkSession)
    sets = sets.withColumn("set_key", F.xxhash64(F.array_sort("sh"))).checkpoint(eager=True)
    distinct_sets = sets.groupBy("set_key").agg(F.first("sh").alias("sh")).checkpoint(eager=True)
    buckets = signature_bands(distinct_sets, "set_key", "sh", bands, rows)
    left = buckets.select(F.col("set_key").alias("a"), "band", "bucket")
    right = buckets.select(F.col("set_key").alias("b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    shingle_a = distinct_sets.select(F.col("set_key").alias("a"), F.col("sh").alias("sa"))
    shingle_b = distinct_sets.select(F.col("set_key").alias("b"), F.col("sh").alias("sb"))
    similar_sets = (
        candidates.join(shingle_a, "a")
        .join(shingle_b, "b")
        .select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    members = sets.select("doc", "set_key")
    across = (
        similar_sets.join(members.select(F.col("set_key").alias("a"), F.col("doc").alias("d1")), "a")
        .join(members.select(F.col("set_key").alias("b"), F.col("doc").alias("d2")), "b")
        .select("d1", "d2", "similarity")
    )
    within = (
        members.select(F.col("set_key"), F.col("doc").alias("d1"))
        .join(members.select(F.col("set_key"), F.col("doc").alias("d2")), "set_key")
        .where(F.col("d1") < F.col("d2"))
        .select("d1", "d2", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("d1", "d2").alias(f"{id_col}_a"),
        F.greatest("d1", "d2").alias(f"{id_col}_b"),
        F.col("similarity").alias("similarity_est"),
    )
