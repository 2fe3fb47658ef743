"""The layers give equal results with ANSI mode on and off, and a refresh from CSV exports
equals one from Parquet exports."""

import datetime as dt

from strata.jobs import medallion
from strata.plans import pipeline
from strata.plans.schemas import EXPORTS
from strata.plans.sources import load_export
from strata.session import fresh_path
from strata.sources.exports import write_csv

CLOCK = {"load_time": dt.datetime(2021, 2, 28), "as_of": dt.date(2021, 2, 28)}


def _snapshot(spark, source):
    tables = {**medallion.silver_tables(spark, source), **medallion.gold_tables(spark, source)}
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def test_ansi_mode_does_not_change_results(spark, data_dir):
    source = str(data_dir / "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _snapshot(spark, source)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _snapshot(spark, source)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def _tables(spark, cfg):
    return {
        (layer, name): sorted(map(repr, spark.table(cfg.table(layer, name)).collect()))
        for layer in pipeline.LAYERS
        for name in pipeline.STAGE_TABLES[layer]
    }


def test_csv_exports_and_reruns_give_equal_tables(spark, data_dir):
    source = str(data_dir / "sf0.001")
    csv_dir = fresh_path(spark, "exports")
    for name, (_, multiline) in EXPORTS.items():
        write_csv(load_export(spark, source, name), f"{csv_dir}/{name}.csv", multiline)

    from_parquet = pipeline.RefreshConfig(
        source, fresh_path(spark, "pq"), layers={"bronze": "pb", "silver": "ps", "gold": "pg"}, **CLOCK
    )
    from_csv = pipeline.RefreshConfig(
        csv_dir, fresh_path(spark, "csv"), source_format="csv", layers={"bronze": "cb", "silver": "cs", "gold": "cg"}, **CLOCK
    )
    counts = sorted(tuple(r) for r in pipeline.run_full_refresh(spark, from_parquet).collect())
    assert sorted(tuple(r) for r in pipeline.run_full_refresh(spark, from_csv).collect()) == counts
    assert _tables(spark, from_parquet) == _tables(spark, from_csv)

    first = _tables(spark, from_parquet)
    pipeline.run_full_refresh(spark, from_parquet)
    assert _tables(spark, from_parquet) == first
