"""Genre and profile summaries kept current as review batches land, with a record of what each batch
changed.

A step merges one or more batches into silver reviews first (see `merge`), which appends signed sums per
title, and per batch, profile and title. Then only the genres and profiles with new sums are added up again, as
running sums over the step's batches, and the rows that a batch makes differ are appended as its changes. Because
sums are kept for each profile and title, a favorite counts as reviewed until the last review of it goes, so counts can fall.

The tables as they stand are the first state and the latest change of each row. A batch that is merged
again finds nothing new, and a batch replayed after a stop overwrites its own changes with the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedup import keep_first_per_key
from strata.plans import gold
from strata.session import shared_dir
from strata.streaming import merge

GENRES, PROFILES = "genre_trends", "user_engagement"
VALUES = ["review_count", "avg_score", "reviewed_favorites_count"]
CHANGES = "batch_id long, table_name string, row_key string, review_count long, avg_score double, reviewed_favorites_count long"


@dataclass(frozen=True)
class GoldKeeper:
    merge: merge.MergeTargets
    first_path: str
    changes_path: str

    @classmethod
    def under(cls, root: str) -> GoldKeeper:
        logs = merge.MergeTargets(*(f"{root}/{name}" for name in ("silver-reviews", "title-sums", "pair-sums")))
        return cls(logs, f"{root}/first", f"{root}/changes")


def start(export_survivors: DataFrame, silver: dict[str, DataFrame], keeper: GoldKeeper) -> None:
    """The state before the first batch: silver reviews from the deduplicated export, and both tables."""
    merge.seed(export_survivors, silver["profiles_transformed"], silver["animes_transformed"], keeper.merge)
    spark = export_survivors.sparkSession
    tables = gold.build_gold({**silver, "reviews_transformed": merge.read_silver(spark, keeper.merge)})
    for name in (GENRES, PROFILES):
        tables[name].write.parquet(f"{keeper.first_path}/{name}")


SUMS = ["n", "score", "scored", "favorites"]


def _changed(sums: DataFrame, table: str, key: str, favorites: bool) -> DataFrame:
    """`sums` holds what each batch adds per `key`, and all before the step under a NULL batch_id. Returns
    the rows whose values a batch makes differ, with the values after it."""
    batches = Window.partitionBy(key).orderBy(F.col("batch_id").asc_nulls_first())
    running = sums.groupBy(key, "batch_id").agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        key, "batch_id", *[F.sum(c).over(batches).alias(c) for c in SUMS]
    )
    reviewed = F.nullif(F.col("favorites"), F.lit(0)) if favorites else F.lit(None)
    values = F.struct(*[v.alias(name) for name, v in zip(VALUES, (F.col("n").cast("long"), F.try_divide("score", "scored"), reviewed.cast("long")))])
    nothing = F.struct(*[v.alias(name) for name, v in zip(VALUES, (F.lit(0).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("long")))])
    both = running.withColumn("_now", values).withColumn("_old", F.coalesce(F.lag("_now").over(batches), nothing))
    return both.where("batch_id is not null").where(~F.col("_now").eqNullSafe(F.col("_old"))).select(
        "batch_id", F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "_now.*"
    )


def changes_of(spark: SparkSession, epoch: int, silver: dict[str, DataFrame], keeper: GoldKeeper) -> DataFrame:
    """What each batch merged by step `epoch` changed in both tables."""
    pairs = spark.read.parquet(keeper.merge.pair_path)
    step = pairs.where(F.col("epoch") == epoch).drop("epoch")
    before = pairs.where(F.col("epoch") < epoch).join(step.select("profile").distinct(), "profile", "left_semi").groupBy("profile", "anime_id").agg(
        *[F.sum(c).alias(c) for c in SUMS[:3]]
    )
    favored = silver["animes_favorites_users"].select("profile", "anime_id", F.lit(True).alias("favored")).distinct()
    batches = Window.partitionBy("profile", "anime_id").orderBy(F.col("batch_id").asc_nulls_first())
    is_reviewed = (F.coalesce("favored", F.lit(False)) & (F.sum("n").over(batches) > 0)).cast("long")
    per_pair = before.withColumn("batch_id", F.lit(None).cast("long")).unionByName(step).join(favored, ["profile", "anime_id"], "left")
    per_pair = per_pair.withColumn("_is", is_reviewed).withColumn("favorites", F.col("_is") - F.lag("_is", 1, 0).over(batches))

    listings = silver["animes_genres"].groupBy("genre", "anime_id").agg(F.count(F.lit(1)).alias("listed"))
    genres = listings.join(step.select("anime_id").distinct(), "anime_id", "left_semi").select("genre").distinct()
    titles = spark.read.parquet(keeper.merge.kpi_path).where(F.col("epoch") < epoch).select(
        "anime_id", F.lit(None).cast("long").alias("batch_id"), "n", F.col("review_score_sum").alias("score"), F.col("review_score_n").alias("scored")
    ).unionByName(step.drop("profile"))
    titles = titles.groupBy("anime_id", "batch_id").agg(*[F.sum(c).alias(c) for c in SUMS[:3]])
    per_genre = listings.join(genres, "genre", "left_semi").join(titles, "anime_id").select(
        "genre", "batch_id", *[(F.col("listed") * F.col(c)).alias(c) for c in SUMS[:3]], F.lit(0).alias("favorites")
    )
    return _changed(per_pair, PROFILES, "profile", True).unionByName(_changed(per_genre, GENRES, "genre", False))


def keep_current(batch: DataFrame, epoch: int, silver: dict[str, DataFrame], keeper: GoldKeeper) -> None:
    """Merges the landed batches of one step and appends what each changed in the two tables."""
    merge.merge_batch(batch, epoch, silver["profiles_transformed"], silver["animes_transformed"], keeper.merge)
    changes_of(batch.sparkSession, epoch, silver, keeper).write.mode("overwrite").parquet(f"{keeper.changes_path}/epoch={epoch}")


def change_stream(stream: DataFrame, silver: dict[str, DataFrame], keeper: GoldKeeper, checkpoint: str) -> StreamingQuery:
    """Merges the landed batches in the stream's order; each must arrive whole. Progress lives in `checkpoint`: a restarted stream goes on at the first batch not yet merged."""
    shared_dir(stream.sparkSession)
    needed = ("profiles_transformed", "animes_transformed", "animes_genres", "animes_favorites_users")
    silver = {name: silver[name].checkpoint(eager=True) for name in needed}
    merging = lambda batch, epoch: keep_current(batch, epoch, silver, keeper)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merging).start()


def read_changes(spark: SparkSession, keeper: GoldKeeper) -> DataFrame:
    """One row per batch and changed row, with its values after the batch."""
    return spark.read.schema(CHANGES).parquet(f"{keeper.changes_path}/epoch=*")


def read_current(spark: SparkSession, keeper: GoldKeeper) -> dict[str, DataFrame]:
    """Both tables as they stand, with the columns of the gold layer."""
    latest = keep_first_per_key(read_changes(spark, keeper), ["table_name", "row_key"], [F.desc("batch_id")])
    tables = {}
    for name, key, columns in ((GENRES, "genre", ["review_count", "avg_score"]), (PROFILES, "profile", ["total_reviews", "avg_given_score", "reviewed_favorites_count"])):
        first = spark.read.parquet(f"{keeper.first_path}/{name}")
        news = latest.where(F.col("table_name") == name).select(F.col("row_key").alias(key), F.struct(*VALUES).alias("_new"))
        now = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[v]).otherwise(F.col(c)).alias(c) for c, v in zip(columns, VALUES)}
        tables[name] = first.join(news, key, "left").select(*[now.get(c, F.col(c)) for c in first.columns])
    return tables
