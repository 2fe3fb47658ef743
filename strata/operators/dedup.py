"""Deterministic deduplication and numbering within a key.

`keep_first_per_key` is `row_number() == 1` over a window. Catalyst plans that as a
WindowGroupLimit on both sides of the exchange, so every map task keeps only its best row per
key before the shuffle: a key holding a third of all rows still ships one row per task.
`number_per_key` numbers every row, so it spreads each key over several tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def value_order(columns: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions: ascending with NULLs last, except `descending` columns, which sort
    descending with NULLs last. Text compares by code point and NaN sorts above all numbers."""
    order = []
    for name in columns:
        if name in descending:
            order.append(F.col(name).desc_nulls_last())
        else:
            order.append(F.col(name).asc_nulls_last())
    return order


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key (NULL is one key): the first in `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def number_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rn"
) -> DataFrame:
    """Adds 1, 2, 3, ... within each key in `order`; every row stays.

    A plain window would sort all of a key's rows in one task. Instead rows are range-
    partitioned on (keys, order), so a key holding a large share of the rows spans several
    tasks; each task numbers its own rows per key, and each (key, task) slice is shifted by the
    rows of that key in earlier tasks, taken from a small per-(key, task) count table. The ranges
    come from a sample, so the partitioned rows are checkpointed once, and both steps read the same
    slices. The numbers equal those of `row_number()` over the same order."""
    shared_dir(df.sparkSession)
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    spread = df.repartitionByRange(*key_order, *order).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_task", *keys).orderBy(*order))
    )
    counts = local.groupBy(*keys, "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    on = [local[k].eqNullSafe(offsets[k]) for k in keys] + [local["_task"] == offsets["_task"]]
    joined = local.join(offsets, on).select(local["*"], offsets["_offset"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_task", "_local", "_offset"
    )
