"""The batch refresh: three ingests, then the silver stage, then the gold stage.

Each stage reads only tables written before it, by name, and writes every table as a guarded
full replacement (see `strata.sources.tables`), so readers never see a half-written table. Every
run writes all its tables from the exports as they are. Only a run with a name can be resumed: a
run of the same name skips the tables that the stopped one finished and writes the rest.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.plans import bronze, gold, quality, silver
from strata.plans.sources import load_exports
from strata.session import shared_dir
from strata.sources.tables import replace_table, table_version

LAYERS = ("bronze", "silver", "gold")
BRONZE_TABLES = ["animes", "profiles", "reviews"]

RUN_RESULT = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
    ]
)


@dataclass
class RefreshConfig:
    """Parameters of one refresh: input folder and format, output root, layer database names,
    table format and clock (now, unless given). `run_name` names a run that may be resumed after a
    stop; letters, digits and underscores only."""

    source_dir: str
    output_root: str
    source_format: str = "parquet"
    table_format: str = "parquet"
    layers: dict[str, str] = field(default_factory=lambda: {l: l for l in LAYERS})
    load_time: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    as_of: dt.date = field(default_factory=dt.date.today)
    run_name: str | None = None

    def __post_init__(self):
        if self.run_name is not None and not re.fullmatch(r"\w+", self.run_name):
            raise ValueError(f"run name {self.run_name!r} may hold letters, digits and underscores only")

    def table(self, layer: str, name: str) -> str:
        return f"{self.layers[layer]}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/{self.layers[layer]}/{name}"


TableHook = Callable[[str, str], None]


def _write(
    df: DataFrame, cfg: RefreshConfig, layer: str, name: str, hook: TableHook | None
) -> None:
    replace_table(df, cfg.table(layer, name), cfg.location(layer, name), cfg.table_format, cfg.run_name)
    if hook is not None:
        hook(layer, name)


def run_ingest(spark: SparkSession, cfg: RefreshConfig, hook: TableHook | None = None) -> None:
    """Loads the three exports into bronze, one guarded replacement each. An empty export is an
    error, found before any table is replaced."""
    raw = load_exports(spark, cfg.source_dir, cfg.source_format)
    if empty := [name for name, df in raw.items() if df.isEmpty()]:
        raise ValueError(f"empty exports {empty}; nothing was written")
    tables = {
        "animes": bronze.bronze_titles(raw["animes"], cfg.load_time),
        "profiles": bronze.bronze_profiles(raw["profiles"], cfg.load_time),
        "reviews": bronze.bronze_reviews(raw["reviews"], cfg.load_time),
    }
    for name, df in tables.items():
        _write(df, cfg, "bronze", name, hook)


def run_transform(spark: SparkSession, cfg: RefreshConfig, hook: TableHook | None = None) -> None:
    """Builds and writes the five silver tables from the bronze tables.

    The deduplicated titles and profiles are checkpointed once to the shared checkpoint folder
    and shared by the dimensions, the bridges and the review check, so every table sees the
    same surviving record and deduplication runs once."""
    shared_dir(spark)
    t_bronze = spark.table(cfg.table("bronze", "animes"))
    p_bronze = spark.table(cfg.table("bronze", "profiles"))
    r_bronze = spark.table(cfg.table("bronze", "reviews"))
    t_surv = silver.surviving_titles(t_bronze).checkpoint(eager=True)
    p_surv = silver.surviving_profiles(p_bronze).checkpoint(eager=True)
    tables = silver.build_silver(t_bronze, p_bronze, r_bronze, cfg.as_of, t_surv, p_surv)
    for name in silver.SILVER_TABLES:
        _write(tables[name], cfg, "silver", name, hook)


def run_load(spark: SparkSession, cfg: RefreshConfig, hook: TableHook | None = None) -> None:
    """Builds and writes the three gold tables from the silver tables."""
    s = {name: spark.table(cfg.table("silver", name)) for name in silver.SILVER_TABLES}
    tables = gold.build_gold(s)
    for name in gold.GOLD_TABLES:
        _write(tables[name], cfg, "gold", name, hook)


STAGE_TABLES = {
    "bronze": BRONZE_TABLES,
    "silver": silver.SILVER_TABLES,
    "gold": gold.GOLD_TABLES,
}


def table_counts(spark: SparkSession, cfg: RefreshConfig, layers=LAYERS) -> DataFrame:
    """Rows read back from each written table, counted in one job; an empty table has count 0."""
    parts = None
    for layer in layers:
        for name in STAGE_TABLES[layer]:
            one = spark.table(cfg.table(layer, name)).selectExpr(
                f"'{layer}' AS layer", f"'{name}' AS table_name", "1 AS one"
            )
            parts = one if parts is None else parts.unionByName(one)
    counted = {(r["layer"], r["table_name"]): r["count"] for r in parts.groupBy("layer", "table_name").count().collect()}
    return spark.createDataFrame(
        [(layer, name, counted.get((layer, name), 0)) for layer in layers for name in STAGE_TABLES[layer]], RUN_RESULT
    )


def finished(spark: SparkSession, cfg: RefreshConfig) -> bool:
    """Whether every table comes from the run that `cfg` names."""
    return cfg.run_name is not None and all(
        f"/{cfg.run_name}-" in (table_version(spark, cfg.table(layer, name)) or "") for layer in LAYERS for name in STAGE_TABLES[layer]
    )


def check_tables(spark: SparkSession, cfg: RefreshConfig) -> list[Row]:
    """Runs the integrity rules over the written silver and gold tables; raises on failure."""
    s = {name: spark.table(cfg.table("silver", name)) for name in silver.SILVER_TABLES}
    g = {name: spark.table(cfg.table("gold", name)) for name in gold.GOLD_TABLES}
    return quality.enforce_integrity(quality.integrity_checks(s, g))


def run_full_refresh(
    spark: SparkSession, cfg: RefreshConfig, hook: TableHook | None = None, check: bool = True
) -> DataFrame:
    """Ingest, transform, load and (by default) check; returns (layer, table_name, row_count)
    per written table. A failed check raises after the tables are written, stopping the run. The
    name of a finished run is refused, as resuming it would leave new exports unread."""
    if finished(spark, cfg):
        raise ValueError(f"run {cfg.run_name} is finished; give a new run a new name")
    run_ingest(spark, cfg, hook)
    run_transform(spark, cfg, hook)
    run_load(spark, cfg, hook)
    if check:
        check_tables(spark, cfg)
    return table_counts(spark, cfg)
