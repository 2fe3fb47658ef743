"""Gated releases: all tables or none, whatever goes wrong."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from strata.plans import quality, release
from strata.session import fresh_path
from tests.golden import exports

CLOCK = {"load_time": dt.datetime(2021, 3, 1), "as_of": dt.date(2021, 2, 28)}


def contents(spark, root):
    """All rows of the published tables."""
    tables = release.published_tables(spark, root)
    return tables and {(layer, name): sorted(map(str, df.collect())) for layer, named in tables.items() for name, df in named.items()}


def test_refused_and_stopped_releases_change_nothing(spark, monkeypatch):
    raw, root = exports(spark), fresh_path(spark, "releases")
    assert contents(spark, root) is None and set(release.published_counts(spark, root).values()) == {None}
    refused = release.run_release({**raw, "profiles": raw["profiles"].limit(0)}, root, **CLOCK)
    assert refused == release.Outcome(1, False, "exports without rows: profiles") and contents(spark, root) is None

    assert release.run_release(raw, root, **CLOCK) == release.Outcome(2, True, None)
    first = contents(spark, root)
    assert len(first) == 11 and release.published_counts(spark, root) == {name: len(rows) for name, rows in first.items()}
    fewer = {**raw, "reviews": raw["reviews"].where("uid < 12")}

    # A write that fails half-way through the tables.
    written, gold = [], release.gold.build_gold
    monkeypatch.setattr(release.gold, "build_gold", lambda s: written.append(s) or (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        release.run_release(fewer, root, **CLOCK)
    assert written and contents(spark, root) == first
    monkeypatch.setattr(release.gold, "build_gold", gold)

    # Tables that break a rule: one review twice.
    silver = release.silver.build_silver

    def repeated(*args) -> dict[str, DataFrame]:
        tables = silver(*args)
        return {**tables, "reviews_transformed": tables["reviews_transformed"].unionByName(tables["reviews_transformed"].where("review_id = 10"))}

    monkeypatch.setattr(release.silver, "build_silver", repeated)
    broken = release.run_release(fewer, root, **CLOCK)
    assert not broken.published and broken.reason == "failed checks: reviews_unique (2 rows)" and contents(spark, root) == first
    monkeypatch.setattr(release.silver, "build_silver", silver)

    held = release.published_tables(spark, root)["silver"]["reviews_transformed"]
    assert release.run_release(fewer, root, **CLOCK).published
    latest = contents(spark, root)
    assert len(latest["silver", "reviews_transformed"]) < len(first["silver", "reviews_transformed"]) == held.count()
    log = [(r.release, r.published) for r in release.release_log(spark, root).orderBy("release").collect()]
    assert log == [(1, False), (2, True), (3, False), (4, True)]


def test_failed_rule_is_an_error(spark):
    with pytest.raises(quality.IntegrityError, match="titles_unique"):
        quality.enforce_integrity(spark.createDataFrame([("titles_unique", 2, False), ("kpis_sum", 0, True)], "check_name string, failures long, passed boolean"))
