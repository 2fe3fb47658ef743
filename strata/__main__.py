"""Command line: run the batch refresh, or one stage of it.

    python -m strata refresh --source /data/exports --output /lake/anime [--source-format csv]
        [--table-format parquet] [--load-time "2021-02-28 00:00:00"] [--as-of 2021-02-28]
        [--stage all|ingest|transform|load]

Without --load-time the current time is used. The Spark session comes from the environment
(spark-submit settings, or a local session when run directly); the web UI is not started.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from strata.plans import pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest, transform and load the exports")
    refresh.add_argument("--source", required=True, help="folder holding animes, profiles and reviews")
    refresh.add_argument("--output", required=True, help="root folder of the table locations")
    refresh.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    refresh.add_argument("--table-format", default="parquet")
    refresh.add_argument("--load-time", default=None, help="load time stamped on bronze rows")
    refresh.add_argument("--as-of", default=None, help="date ages are computed on")
    refresh.add_argument("--stage", default="all", choices=["all", "ingest", "transform", "load"])
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("strata-refresh")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    load_time = dt.datetime.fromisoformat(args.load_time) if args.load_time else dt.datetime.now().replace(microsecond=0)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else load_time.date()
    cfg = pipeline.RefreshConfig(
        source_dir=args.source,
        output_root=args.output,
        source_format=args.source_format,
        table_format=args.table_format,
        load_time=load_time,
        as_of=as_of,
    )
    if args.stage == "all":
        pipeline.run_full_refresh(spark, cfg).show(truncate=False)
        return
    run = {"ingest": pipeline.run_ingest, "transform": pipeline.run_transform, "load": pipeline.run_load}[args.stage]
    run(spark, cfg)
    layer = {"ingest": "bronze", "transform": "silver", "load": "gold"}[args.stage]
    pipeline.table_counts(spark, cfg, [layer]).show(truncate=False)


if __name__ == "__main__":
    main()
