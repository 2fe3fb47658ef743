"""Incremental merge of landed review batches into silver reviews and title KPIs.

Both targets are logs: each micro-batch appends a folder and never touches the files of others.

* The silver log holds review versions with the batch that brought them (`version`, -1 for the
  export). On read the newest version of a review counts. One that fails the profile or title
  check stays in the log as not present, so an older or repeated batch can't bring back what it
  replaced: merging a batch again changes nothing.
* The KPI log holds signed sums and counts per title. A micro-batch adds what its new versions
  give and takes off what the replaced ones gave; on read the log is summed.
* A micro-batch reads only what earlier ones wrote and overwrites its own folders, so after a stop
  at any point its replay gives the same rows.

Finding the replaced versions reads a few narrow columns of the silver log. `compact` writes a
shorter copy of both logs when they have grown long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedup import keep_first_per_key
from strata.plans import gold, silver
from strata.plans.feed import distinct_versions, with_quarantine_reason
from strata.plans.gold import KPI_MEASURES
from strata.session import shared_dir

SILVER_COLUMNS = [
    "review_id", "profile", "anime_id", "text", "review_score",
    "score_overall", "score_story", "score_animation", "score_sound", "score_character", "score_enjoyment",
]
MEASURES = list(KPI_MEASURES.values())


@dataclass
class MergeTargets:
    silver_path: str
    kpi_path: str
    pair_path: str | None = None
    """A log of signed sums per profile, title and the landed batch that brought them, where given."""


def _checked(raw_versions: DataFrame, profiles: DataFrame, titles: DataFrame) -> DataFrame:
    """Raw versions (bronze review columns plus `version`) cleaned as silver, with `present`
    telling whether profile and title exist."""
    cleaned = silver.cleaned_reviews(raw_versions, keep=("version",))
    p = profiles.select(F.col("profile").alias("_p")).where(F.col("_p").isNotNull()).withColumn("_pk", F.lit(True))
    t = titles.select(F.col("anime_id").alias("_t")).where(F.col("_t").isNotNull()).withColumn("_tk", F.lit(True))
    flagged = cleaned.join(p, F.col("profile") == F.col("_p"), "left").join(t, F.col("anime_id") == F.col("_t"), "left")
    return flagged.select(
        *SILVER_COLUMNS, "version", (F.col("_pk").isNotNull() & F.col("_tk").isNotNull()).alias("present")
    )


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Per title, signed review count and per-measure sums and counts of present rows."""
    live = rows.where(F.col("present"))
    aggs = [(F.lit(sign) * F.count(F.lit(1))).alias("n")]
    for m in MEASURES:
        aggs += [
            (F.lit(sign) * F.coalesce(F.sum(F.col(m).cast("double")), F.lit(0.0))).alias(f"{m}_sum"),
            (F.lit(sign) * F.count(m)).alias(f"{m}_n"),
        ]
    return live.groupBy("anime_id").agg(*aggs)


def _pair_changes(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """Per landed batch, profile and title: signed review count, summed score and scored reviews. Every
    added version counts from its own batch on, until the batch that brings the review's next one."""
    columns = ["review_id", "version", "present", "profile", "anime_id", "review_score"]
    versions = added.select(*columns, F.col("version").alias("_from")).unionByName(
        replaced.select(*columns, F.lit(None).cast("bigint").alias("_from"))
    )
    until = F.lead("version").over(Window.partitionBy("review_id").orderBy("version"))
    ends = F.array(F.struct(F.col("_from").alias("batch_id"), F.lit(1).alias("sign")), F.struct(until.alias("batch_id"), F.lit(-1).alias("sign")))
    signed = versions.select("*", ends.alias("_ends")).where("present").select("profile", "anime_id", "review_score", F.inline("_ends"))
    return signed.where("batch_id is not null").groupBy("batch_id", "profile", "anime_id").agg(
        F.sum("sign").alias("n"),
        F.coalesce(F.sum(F.col("sign") * F.col("review_score")), F.lit(0.0)).alias("score"),
        F.coalesce(F.sum(F.when(F.col("review_score").isNotNull(), F.col("sign"))), F.lit(0)).alias("scored"),
    )


def _append(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _newest(versions: DataFrame) -> DataFrame:
    return keep_first_per_key(versions, ["review_id"], [F.col("version").desc()])


def seed(export_survivors: DataFrame, profiles: DataFrame, titles: DataFrame, targets: MergeTargets) -> None:
    """Initial load from the deduplicated review export (version -1)."""
    versions = export_survivors.select(
        "review_id", "profile", "anime_id", "text", "score", "scores", F.lit(-1).cast("bigint").alias("version")
    )
    _append(_checked(versions, profiles, titles), targets.silver_path, -1)
    written = export_survivors.sparkSession.read.parquet(f"{targets.silver_path}/epoch=-1")
    _append(_contributions(written, 1), targets.kpi_path, -1)
    if targets.pair_path:
        _append(_pair_changes(written, written.limit(0)), targets.pair_path, -1)


def merge_batch(batch: DataFrame, epoch_id: int, profiles: DataFrame, titles: DataFrame, targets: MergeTargets) -> None:
    """Merges one micro-batch of landed feed rows into both targets. A micro-batch may hold
    several landed batches; within it the highest batch id of each review wins, exactly as if
    the batches were merged one after another. The log of pairs needs the versions in between too."""
    spark = batch.sparkSession
    landed = distinct_versions(batch).where(F.col("uid").isNotNull()).select(
        F.col("uid").alias("review_id"), "profile", F.col("anime_uid").alias("anime_id"), "text", "score", "scores",
        F.col("batch_id").alias("version"),
    )
    incoming = _checked(landed if targets.pair_path else _newest(landed), profiles, titles).persist()
    try:
        log = spark.read.parquet(targets.silver_path).where(F.col("epoch") < epoch_id)
        before = _newest(
            log.select("review_id", "version", "present", "profile", "anime_id", *MEASURES).join(incoming.select("review_id"), "review_id", "left_semi")
        ).persist()
        try:
            held = before.select("review_id", F.col("version").alias("_held"))
            newer = incoming.join(held, "review_id", "left").where("_held is null or version > _held").drop("_held")
            _append(newer, targets.silver_path, epoch_id)
            added = spark.read.schema(newer.schema).parquet(f"{targets.silver_path}/epoch={epoch_id}")
            replaced = before.join(added.select("review_id"), "review_id", "left_semi")
            current = _newest(added) if targets.pair_path else added
            _append(_contributions(current, 1).unionByName(_contributions(replaced, -1)), targets.kpi_path, epoch_id)
            if targets.pair_path:
                _append(_pair_changes(added, replaced), targets.pair_path, epoch_id)
        finally:
            before.unpersist()
    finally:
        incoming.unpersist()


def merge_stream(
    stream: DataFrame, profiles: DataFrame, titles: DataFrame, targets: MergeTargets, checkpoint: str,
    quarantine_path: str | None = None,
) -> StreamingQuery:
    """Merges every landed delivery as it arrives; progress lives in `checkpoint`, so a
    restarted stream resumes at the first delivery not yet merged.

    With `quarantine_path`, only rows that pass the quarantine rules are merged; the others are
    appended there with the first rule they fail, and their reviews keep the version they had."""
    shared_dir(stream.sparkSession)
    profiles = profiles.select("profile").checkpoint(eager=True)
    titles = titles.select("anime_id").checkpoint(eager=True)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if quarantine_path is not None:
            checked = with_quarantine_reason(batch)
            _append(checked.where("reason is not null"), quarantine_path, epoch_id)
            batch = checked.where("reason is null").drop("reason")
        merge_batch(batch, epoch_id, profiles, titles, targets)

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()


def compact(spark: SparkSession, targets: MergeTargets, into: MergeTargets) -> None:
    """Writes both logs to new folders with one row per review and per title. A stopped merge goes
    on there with its old checkpoint; the old folders stay for readers that still hold them."""
    _append(_newest(spark.read.parquet(targets.silver_path).drop("epoch")), into.silver_path, -1)
    _append(_summed(spark, targets), into.kpi_path, -1)


def read_silver(spark: SparkSession, targets: MergeTargets) -> DataFrame:
    """Current silver reviews: the newest version of each, where present, with the silver columns."""
    return _newest(spark.read.parquet(targets.silver_path)).where(F.col("present")).select(*SILVER_COLUMNS)


def _summed(spark: SparkSession, targets: MergeTargets) -> DataFrame:
    log = spark.read.parquet(targets.kpi_path).drop("epoch")
    return log.groupBy("anime_id").agg(*[F.sum(c).alias(c) for c in log.columns if c != "anime_id"])


def read_kpis(spark: SparkSession, targets: MergeTargets, titles: DataFrame) -> DataFrame:
    """Current title KPIs from the merged sums, with title attributes."""
    sums = _summed(spark, targets).where(F.col("n") > 0)
    means = [
        F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(name) for name, m in KPI_MEASURES.items()
    ]
    kpis = sums.select("anime_id", F.col("n").alias("review_count"), *means)
    return kpis.join(titles.select("anime_id", "title", "popularity", "ranked"), "anime_id", "left")


def merged_gold(spark: SparkSession, targets: MergeTargets, silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables in line with the merged reviews; `silver_tables` gives the others."""
    tables = gold.build_gold({**silver_tables, "reviews_transformed": read_silver(spark, targets)})
    return {**tables, "anime_kpis": read_kpis(spark, targets, silver_tables["animes_transformed"]).select(*tables["anime_kpis"].columns)}
