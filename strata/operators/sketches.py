"""Mergeable sketches and sampling: distinct counts, quantiles and Bernoulli samples that stay
fixed across reruns and partitionings.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`). Sketches are built per group on
the executors and merged with `hll_union_agg`, so a roll-up to a coarser key (titles to
genres) never revisits the raw rows. At lgK=12 a sketch holds at most 4 KB, and small sets
are kept as exact coupon lists, so counts up to a few hundred come out exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def distinct_sketch(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    return F.hll_sketch_agg(col, lg_k)


def estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL `col` per key."""
    return df.groupBy(*keys).agg(estimate(distinct_sketch(col, lg_k)).alias(name))


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch: str, name: str) -> DataFrame:
    """Unions per-row sketches per key and estimates the union's distinct count."""
    return df.groupBy(*keys).agg(estimate(F.hll_union_agg(sketch, True)).alias(name))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Keeps each row independently with probability `fraction`, decided by a seeded hash of
    its `identity` columns, so the sample does not depend on partitioning or row order."""
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(buckets))
    return df.where(u < F.lit(int(fraction * buckets)))
