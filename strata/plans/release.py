"""Gated releases: all eleven tables are built aside, checked, and published together or not at all.

A release writes its tables under a folder of its own and then adds one row to the release log. That row
is what publishes: readers take the newest published release from the log and read all tables from
its folder. So they see one whole release, never a mix, and a run that stops at any point changes nothing for
them. A release that is refused gets a row with the reason. Folders of refused, stopped and older
releases stay; removing them is a retention decision.

One publisher writes to a place at a time; readers may be many.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import bronze, gold, quality, silver
from strata.plans.pipeline import LAYERS, STAGE_TABLES
from strata.session import shared_dir

LOG = "release int, published boolean, folder string, reason string, decided_at timestamp"
Tables = dict[str, dict[str, DataFrame]]
"""DataFrames by layer and table name."""


@dataclass(frozen=True)
class Outcome:
    release: int
    published: bool
    reason: str | None
    """Why the release was refused."""


def release_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished release, published or refused."""
    try:
        return spark.read.schema(LOG).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def published_tables(spark: SparkSession, root: str, release: int | None = None) -> Tables | None:
    """The tables of the newest published release, or of an older one by number; None where there is none.
    They stay those of one release, whatever is published later."""
    log = release_log(spark, root).where("published")
    if release is not None:
        log = log.where(F.col("release") == release)
    newest = log.orderBy(F.desc("release"), F.desc("decided_at")).select("folder").first()
    if newest is None:
        return None
    return {layer: {name: spark.read.parquet(f"{newest.folder}/{layer}/{name}") for name in STAGE_TABLES[layer]} for layer in LAYERS}


def _written(tables: dict[str, DataFrame], folder: str, layer: str) -> dict[str, DataFrame]:
    """Writes one layer and reads it back, so the next one starts from what was stored."""
    for name in STAGE_TABLES[layer]:
        tables[name].write.parquet(f"{folder}/{layer}/{name}")
    spark = next(iter(tables.values())).sparkSession
    return {name: spark.read.schema(tables[name].schema).parquet(f"{folder}/{layer}/{name}") for name in STAGE_TABLES[layer]}


def build_tables(exports: dict[str, DataFrame], folder: str, load_time: dt.datetime, as_of: dt.date) -> Tables:
    """Bronze, silver and gold tables from the exports, written under `folder`."""
    shared_dir(exports["animes"].sparkSession)
    b = _written({
        "animes": bronze.bronze_titles(exports["animes"], load_time),
        "profiles": bronze.bronze_profiles(exports["profiles"], load_time),
        "reviews": bronze.bronze_reviews(exports["reviews"], load_time),
    }, folder, "bronze")
    titles = silver.surviving_titles(b["animes"]).checkpoint(eager=True)
    profiles = silver.surviving_profiles(b["profiles"]).checkpoint(eager=True)
    s = _written(silver.build_silver(b["animes"], b["profiles"], b["reviews"], as_of, titles, profiles), folder, "silver")
    return {"bronze": b, "silver": s, "gold": _written(gold.build_gold(s), folder, "gold")}


def refusal(tables: Tables) -> str | None:
    """Why the integrity rules forbid publishing these tables; None when all rules hold."""
    checks = quality.integrity_checks(tables["silver"], tables["gold"]).where("not passed").collect()
    failed = sorted(f"{c.check_name} ({c.failures} rows)" for c in checks)
    return f"failed checks: {', '.join(failed)}" if failed else None


def run_release(exports: dict[str, DataFrame], root: str, load_time: dt.datetime, as_of: dt.date) -> Outcome:
    """Builds the tables from the exports (animes, profiles, reviews), checks them and publishes all of them,
    or none: when an export has no rows or a check fails, the published release stays."""
    spark = exports["animes"].sparkSession
    number = (release_log(spark, root).agg(F.max("release")).first()[0] or 0) + 1
    folder = f"{root}/release-{number}-{uuid.uuid4().hex[:12]}"
    if empty := sorted(name for name, df in exports.items() if df.isEmpty()):
        reason = f"exports without rows: {', '.join(empty)}"
    else:
        reason = refusal(build_tables(exports, folder, load_time, as_of))
    decision = [(number, reason is None, folder, reason, dt.datetime.now())]
    # One row in one file, which appears as a whole.
    spark.createDataFrame(decision, LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return Outcome(number, reason is None, reason)


def published_counts(spark: SparkSession, root: str) -> dict[tuple[str, str], int | None]:
    """Rows of each published table, by layer and name, counted in one job; None before the first release."""
    tables = published_tables(spark, root)
    names = [(layer, name) for layer in LAYERS for name in STAGE_TABLES[layer]]
    if tables is None:
        return dict.fromkeys(names)
    parts = [tables[layer][name].select(F.lit(i).alias("i")) for i, (layer, name) in enumerate(names)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    found = {row.i: row["count"] for row in every.groupBy("i").count().collect()}
    return {name: found.get(i, 0) for i, name in enumerate(names)}
