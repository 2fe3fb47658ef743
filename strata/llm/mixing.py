"""Mixes the sources of a corpus to target weights, in equal blocks of words.

The sources share as many words as the corpus has, by weight; a source gets `most_repeats` times
its own words at most, and what it can't give is shared again among the others. The targets become
whole numbers of blocks by highest quotients (Sainte-Laguë): first for each source, then for each
of its shards, which hold up to about `shard_docs` documents. A shard's documents lie end to end in
a seeded order on a ring of words, and its blocks are taken from a seeded place on, round after
round. So only the first and last document of a shard's last round can be cut.

Rows with a NULL source form one source, after all others. A NULL or empty text has no words and
gives none. Rows that repeat count each. An empty table gives an empty mix. Columns beside the
three that are read play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, group: Sequence[str], name: str, weight: str, seats: str) -> DataFrame:
    """`parties` with `quota`: how many of its group's `seats` each one gets by highest quotients
    weight / (2 * seat + 1), ties by `name`.

    A group of n parties deals at most about 2n seats one by one. The others are certain: at a price of
    total / (seats - n / 2) a seat, rounding never gives out more seats than there are, and at
    total / (seats + n / 2) never fewer."""
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.try_divide(F.col(weight), F.sum(weight).over(whole).cast("double"))
    slack = F.count(F.lit(1)).over(whole) / 2

    def at_price(paid: Column) -> Column:
        return F.floor(F.coalesce(share, F.lit(0.0)) * F.greatest(paid, F.lit(0.0)) + 0.5)

    # One seat of slack on each side, as shares are rounded.
    bounds = parties.select(
        "*",
        F.greatest(at_price(F.col(seats) - slack) - 1, F.lit(0)).alias("_certain"),
        (at_price(F.col(seats) + slack) + 1).alias("_most"),
    )
    left = bounds.withColumn("_open", F.col(seats) - F.sum("_certain").over(whole))
    open_seats = left.withColumn("_seat", F.explode(F.expr("sequence(_certain, _most)"))).withColumn(
        "_quotient", F.col(weight) / (2 * F.col("_seat") + 1)
    )
    highest = whole.orderBy(F.desc("_quotient"), F.asc_nulls_last(name), "_seat")
    won = (F.row_number().over(highest) <= F.col("_open")) & (F.col("_quotient") > 0)
    return (
        open_seats.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns, "_certain").agg(F.sum("_won").alias("_won"))
        .select(*parties.columns, (F.col("_certain") + F.col("_won")).alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """`sizes` (source, source_size, ...) with the words each source should give. The weights go
    round the sources in code-point order, NULL last. One row per source, so one task sorts them.

    Sources that can give the least for their weight reach their limit first. With those before a
    source at their limits, the rest of the words over the rest of the weight is the level that it
    and the later ones would share; the highest such level is the one that all of them can keep."""
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))
    weight = F.array(*[F.lit(float(w)) for w in weights])[(place - 1) % len(weights)]
    limit = F.lit(most_repeats) * F.col("source_size")
    weighed = sizes.select("*", weight.alias("_weight"), limit.alias("_limit"))
    by_limit = everything.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / left
    levels = weighed.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight"))
    return levels.select(*sizes.columns, target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    block_words: int = 32,
    shard_docs: int = 20_000,
    seed: int = 42,
) -> DataFrame:
    """What the mix takes of each row of `docs` (doc_id, source, text): `rounds`, how often its whole
    text, and `spans`, the word ranges [first, last) taken once more; `taken` counts the words. Also
    its size, its source's size and target, and its shard. The same rows and seed give the same mix."""
    rows = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
    ), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(sizes, weights, most_repeats)
    words = F.sum("target").over(Window.partitionBy(F.lit(0)))
    sources = apportion(targets.withColumn("_blocks", F.round(words / block_words).cast("long")), [], "source", "target", "_blocks")
    sources = saved(sources.select(
        F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_blocks"),
        F.ceil(F.col("_docs") / shard_docs).alias("_shards"),
    ), "mix-sources")

    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("shard", F.pmod("place", "_shards"))
    shards = placed.groupBy("source", "shard", "_blocks").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards, ["source"], "shard", "_words", "_blocks")
    take = F.least(F.col("quota") * block_words, F.col("_words") * most_repeats)
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(F.col("_words") / block_words)) * block_words
    quotas = quotas.where("_words > 0").select(
        F.col("source").alias("_in"), F.col("shard").alias("_shard"), "_words",
        F.floor(take / F.col("_words")).alias("rounds"), (take % F.col("_words")).alias("_rest"), first.alias("_first"),
    )
    same_shard = F.col("source").eqNullSafe(F.col("_in")) & (F.col("shard") == F.col("_shard"))
    on_ring = Window.partitionBy("source", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ring = placed.withColumn("_end", F.sum("size").over(on_ring)).join(quotas, same_shard, "left")

    def span(first: Column, last: Column) -> Column:
        start = F.col("_end") - F.col("size")
        return F.struct(F.greatest(first - start, F.lit(0)).alias("first"), F.least(last - start, F.col("size")).alias("last"))

    stop = F.col("_first") + F.col("_rest")
    spans = F.array(span(F.lit(0), stop - F.col("_words")), span(F.col("_first"), F.least(stop, F.col("_words"))))
    taken = F.aggregate("spans", F.col("rounds") * F.col("size"), lambda total, s: total + s["last"] - s["first"])
    return (
        ring.withColumn("rounds", F.coalesce("rounds", F.lit(0)))
        .withColumn("spans", F.coalesce(F.filter(spans, lambda s: s["last"] > s["first"]), F.array().cast("array<struct<first:bigint,last:bigint>>")))
        .select("doc_id", "source", "shard", "size", "source_size", "target", "rounds", "spans", taken.alias("taken"))
    )
