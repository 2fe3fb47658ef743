"""Referential-integrity filtering: keep fact rows whose keys exist in every dimension.

Semi and anti joins return only fact columns and never multiply rows, and NULL keys never
match. Neither side is broadcast by force: dimensions grow with the data, so the join strategy
is left to Catalyst and adaptive execution, which also splits a skewed fact key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Reference = tuple[DataFrame, str, str]  # (dimension, fact column, dimension column)


def _keys(dim: DataFrame, dim_col: str, alias: str, distinct: bool) -> DataFrame:
    keys = dim.select(F.col(dim_col).alias(alias)).where(F.col(alias).isNotNull())
    return keys.distinct() if distinct else keys


def enforce_references(fact: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Fact rows whose every reference column equals a key of its dimension."""
    out = fact
    for i, (dim, fact_col, dim_col) in enumerate(references):
        alias = f"_ref{i}"
        out = out.join(_keys(dim, dim_col, alias, False), F.col(fact_col) == F.col(alias), "left_semi")
    return out


def reference_failures(
    fact: DataFrame, references: Sequence[tuple[DataFrame, str, str, str]]
) -> DataFrame:
    """Fact rows failing at least one reference, with `_missing`: the names of the failed
    references in the given order. Each entry is (dimension, fact column, dimension column,
    name)."""
    out = fact
    flags: list[tuple[str, Column]] = []
    for i, (dim, fact_col, dim_col, name) in enumerate(references):
        alias = f"_ref{i}"
        keys = _keys(dim, dim_col, alias, True).withColumn(f"_hit{i}", F.lit(True))
        out = out.join(keys, F.col(fact_col) == F.col(alias), "left").drop(alias)
        flags.append((name, F.col(f"_hit{i}").isNull()))
    missing = F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]), lambda x: x.isNotNull()
    )
    return (
        out.withColumn("_missing", missing)
        .drop(*[f"_hit{i}" for i in range(len(flags))])
        .where(F.size("_missing") > 0)
    )
