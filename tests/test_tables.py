"""Guarded table replacement and restartable refresh runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.plans.sources import load_export
from strata.session import fresh_path
from strata.sources.tables import SchemaChanged, replace_table, table_version


def test_replace_keeps_schema_and_old_version(spark):
    root = fresh_path(spark, "t")
    first = spark.range(5).withColumn("v", F.col("id") * 2)
    replace_table(first, "scratch.numbers", root)
    assert spark.table("scratch.numbers").count() == 5
    old = table_version(spark, "scratch.numbers")

    changed = spark.range(3).withColumn("v", F.lit("x"))
    with pytest.raises(SchemaChanged):
        replace_table(changed, "scratch.numbers", root)
    assert table_version(spark, "scratch.numbers") == old
    assert sorted(r.v for r in spark.table("scratch.numbers").collect()) == [0, 2, 4, 6, 8]

    failing = spark.range(100).withColumn(
        "v", F.when(F.col("id") == 77, F.raise_error(F.lit("disk lost"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        replace_table(failing, "scratch.numbers", root)
    assert table_version(spark, "scratch.numbers") == old
    assert spark.table("scratch.numbers").count() == 5

    replace_table(spark.range(7).withColumn("v", F.col("id")), "scratch.numbers", root)
    assert spark.table("scratch.numbers").count() == 7
    assert table_version(spark, "scratch.numbers") != old


CLOCK = {"load_time": dt.datetime(2021, 2, 28), "as_of": dt.date(2021, 2, 28)}


class Stop(RuntimeError):
    pass


def test_restart_after_stop_equals_uninterrupted(spark, data_dir):
    source = str(data_dir / "sf0.001")
    whole = pipeline.RefreshConfig(source, fresh_path(spark, "whole"), layers={"bronze": "wb", "silver": "ws", "gold": "wg"}, **CLOCK)
    expected = sorted(tuple(r) for r in pipeline.run_full_refresh(spark, whole).collect())

    cfg = pipeline.RefreshConfig(source, fresh_path(spark, "restart"), layers={"bronze": "rb", "silver": "rs", "gold": "rg"}, run_name="first", **CLOCK)
    seen = []

    def stop_after_seven(layer, name):
        seen.append(name)
        if len(seen) == 7:
            raise Stop()

    with pytest.raises(Stop):
        pipeline.run_full_refresh(spark, cfg, stop_after_seven)
    finished = {n: table_version(spark, cfg.table(l, n)) for l in pipeline.LAYERS for n in pipeline.STAGE_TABLES[l]
                if spark.catalog.tableExists(cfg.table(l, n))}
    assert len(finished) == 7

    rewritten = []
    got = sorted(tuple(r) for r in pipeline.run_full_refresh(spark, cfg, lambda l, n: rewritten.append(n)).collect())
    assert got == expected
    for name, version in finished.items():
        layer = next(l for l in pipeline.LAYERS if name in pipeline.STAGE_TABLES[l])
        assert table_version(spark, cfg.table(layer, name)) == version
    for layer in pipeline.LAYERS:
        for name in pipeline.STAGE_TABLES[layer]:
            a = spark.table(whole.table(layer, name))
            b = spark.table(cfg.table(layer, name))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip(spark, data_dir):
    from strata.plans.schemas import EXPORTS
    from strata.plans.sources import load_export
    from strata.sources.exports import read_csv, write_csv

    source = str(data_dir / "odd")
    for name, (schema, multiline) in EXPORTS.items():
        df = load_export(spark, source, name)
        if not multiline:
            df = df.where(~F.col("profile").contains("\n") | F.col("profile").isNull())
        path = fresh_path(spark, f"csv-{name}")
        write_csv(df, path, multiline)
        back = read_csv(spark, path, schema, multiline)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_a_later_refresh_reads_appended_rows_and_lists_empty_tables(spark, data_dir):
    exports = {name: load_export(spark, str(data_dir / "sf0.001"), name) for name in ("animes", "profiles", "reviews")}
    source = fresh_path(spark, "growing")
    # No profile has favorites, so one silver table stays empty.
    exports["profiles"].withColumn("favorites_anime", F.lit("[]")).write.parquet(f"{source}/profiles.parquet")
    exports["animes"].write.parquet(f"{source}/animes.parquet")
    exports["reviews"].limit(50).write.parquet(f"{source}/reviews.parquet")
    layers = {"bronze": "gb", "silver": "gs", "gold": "gg"}
    cfg = pipeline.RefreshConfig(source, fresh_path(spark, "grown"), layers=layers)

    def counts(config):
        return {r.table_name: r.row_count for r in pipeline.run_full_refresh(spark, config).collect()}

    before = counts(cfg)
    assert len(before) == 11 and before["reviews"] == 50 and before["animes_favorites_users"] == 0
    exports["reviews"].limit(7).write.mode("append").parquet(f"{source}/reviews.parquet")
    assert counts(cfg)["reviews"] == 57
    named = pipeline.RefreshConfig(source, fresh_path(spark, "grown"), layers=layers, run_name="only_once")
    counts(named)
    with pytest.raises(ValueError, match="finished"):
        pipeline.run_full_refresh(spark, named)
    exports["reviews"].limit(0).write.mode("overwrite").parquet(f"{source}/reviews.parquet")
    with pytest.raises(ValueError, match="empty exports"):
        pipeline.run_full_refresh(spark, cfg)
    assert spark.table("gb.reviews").count() == 57
