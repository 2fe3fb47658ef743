"""Per-key metrics: enrichment lookups, widening with metric tables and overlap counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, dim: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Many-to-one lookup: adds `cols` of `dim` by `keys`; unmatched rows keep NULLs."""
    return df.join(dim.select(*keys, *cols), list(keys), "left")


def attach_metrics(base: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Widens `base` with per-key metric tables; gaps stay NULL."""
    out = base
    for t in tables:
        out = out.join(t, key, "left")
    return out


def overlap_count(
    a: DataFrame, b: DataFrame, key: str, item: str, name: str = "overlap"
) -> DataFrame:
    """Per `key`, the distinct `item` values present in both `a` and `b`; keys with no overlap
    are absent. `a` is reduced to distinct pairs before the join; `b` only needs to hold the
    pairs (repeats are harmless in a semi join)."""
    pairs_a = a.select(key, item).where(F.col(key).isNotNull() & F.col(item).isNotNull()).distinct()
    pairs_b = b.select(key, item).where(F.col(key).isNotNull() & F.col(item).isNotNull())
    both = pairs_a.join(pairs_b, [key, item], "left_semi")
    return both.groupBy(key).agg(F.count(item).alias(name))
