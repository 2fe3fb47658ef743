"""Totals as they stood at a time: each row takes the sum of its key's earlier changes.

A window over a key's whole history would put a busy key in one task. Here histories are cut by day:
a short table of daily sums gives what stood at the start of each day, and only a day's own changes
are ordered against its rows. So a key spans as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, changes: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """`rows` with the sums of `values` over all `changes` of the same `key` at an earlier `time`, 0 where there
    are none. A change without a time came before everything; one at a row's own time doesn't count. Rows
    need a key and a time; the other columns of `rows` may not be named like `values`."""
    day = F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date")).alias("_day")
    others = [c for c in rows.columns if c not in (key, time)]
    asked = rows.select(key, time, F.struct(*others).alias("_row"), day, *[F.lit(0).alias(v) for v in values])
    made = changes.groupBy(key, time).agg(*[F.sum(v).alias(v) for v in values]).select(
        key, time, F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), day, *values
    )
    events = asked.unionByName(made)

    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy(key, "_day").agg(*[F.sum(v).alias(v) for v in values])
    at_start = daily.select(key, "_day", *[F.coalesce(F.sum(v).over(earlier_days), F.lit(0)).alias(f"_{v}") for v in values])

    # At equal times rows come before changes, so these don't count for them.
    in_day = Window.partitionBy(key, "_day").orderBy(F.asc_nulls_first(time), F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = events.select(key, time, "_row", "_day", *[F.sum(v).over(in_day).alias(v) for v in values]).where("_row is not null")
    return so_far.join(at_start, [key, "_day"]).select(
        *[F.col("_row")[c].alias(c) if c in others else c for c in rows.columns], *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]
    )
