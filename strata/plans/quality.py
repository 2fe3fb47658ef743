"""Data-quality reports over the exports and the layers: orphans, conflicting repeats, unknown
favorites, parse failures, load summaries, name collisions and post-run integrity checks.

Each report is one Spark job of aggregates; only the integrity gate brings its handful of
check rows to the driver, to stop a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.references import reference_failures


def orphan_reviews(cleaned: DataFrame, profiles: DataFrame, titles: DataFrame) -> DataFrame:
    """Deduplicated reviews the reference check drops, with reason 'both', 'profile' or 'title'."""
    failed = reference_failures(
        cleaned.select("review_id", "profile", "anime_id"),
        [(profiles, "profile", "profile", "profile"), (titles, "anime_id", "anime_id", "title")],
    )
    reason = F.when(F.size("_missing") == 2, F.lit("both")).otherwise(F.col("_missing")[0])
    return failed.select("review_id", "profile", "anime_id", reason.alias("reason"))


def _record_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of a record's columns as JSON. Equal records give equal digests (NULLs equal,
    -0.0 equal to 0.0, NaN equal to NaN, as when grouping), and the shuffle carries 32 bytes
    instead of the whole record."""
    types = dict(df.dtypes)
    fields = []
    for c in columns:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        fields.append(col.alias(c))
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def conflicting_duplicates(exports: dict[str, tuple[DataFrame, str, bool]]) -> DataFrame:
    """Keys held by more than one record, per export: records and distinct versions (all other
    exported columns compared, NULLs equal). Each entry maps a table name to (export, key
    column, trim the key).

    Versions are counted in two aggregation steps (per key and record digest, then per key),
    which keeps partial aggregation on both and avoids a distinct-count expansion."""
    parts = []
    for table, (df, key, trim) in exports.items():
        k = F.trim(F.col(key)) if trim else F.col(key)
        others = [c for c in df.columns if c != key]
        versions = df.select(k.cast("string").alias("key_text"), _record_digest(df, others).alias("_v"))
        per_version = versions.groupBy("key_text", "_v").agg(F.count(F.lit(1)).alias("n"))
        per_key = per_version.groupBy("key_text").agg(
            F.sum("n").alias("records"), F.count(F.lit(1)).alias("versions")
        )
        parts.append(
            per_key.where(F.col("records") > 1).select(
                F.lit(table).alias("table_name"), "key_text", "records", "versions"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unknown_favorites(favorites: DataFrame, titles: DataFrame) -> DataFrame:
    """Favorited ids that name no silver title: distinct profiles listing each and mentions."""
    unknown = favorites.join(titles.select("anime_id"), "anime_id", "left_anti")
    return unknown.groupBy("anime_id").agg(
        F.count_distinct("profile").alias("profiles"), F.count(F.lit(1)).alias("mentions")
    )


def _field_counts(df: DataFrame, fields: dict[str, tuple]) -> DataFrame:
    aggs = []
    for name, (present, failed) in fields.items():
        aggs += [
            F.count(F.when(present, 1)).alias(f"{name}__inputs"),
            F.count(F.when(present & failed, 1)).alias(f"{name}__failures"),
        ]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{n}', `{n}__inputs`, `{n}__failures`" for n in fields)
    return wide.selectExpr(f"stack({len(fields)}, {stacked}) AS (field, inputs, failures)")


def parse_failures(titles_parsed: DataFrame, profiles_parsed: DataFrame, reviews_parsed: DataFrame) -> DataFrame:
    """Per parsed field: present inputs and those that became NULL. Inputs are the surviving
    records with their raw and parsed columns side by side."""
    aired = F.trim("aired")
    titles = _field_counts(
        titles_parsed,
        {
            "aired_start": (F.col("aired").isNotNull(), F.col("aired_start_date").isNull()),
            "aired_end": (
                aired.contains("to") & ~aired.endswith("?"),
                F.col("aired_end_date").isNull(),
            ),
            "episodes": (F.col("raw_episodes").isNotNull(), F.col("episodes").isNull()),
            "ranked": (F.col("raw_ranked").isNotNull(), F.col("ranked").isNull()),
        },
    )
    profiles = _field_counts(
        profiles_parsed,
        {"birthday": (F.col("birthday").isNotNull(), F.col("birthday_date").isNull())},
    )
    reviews = _field_counts(
        reviews_parsed,
        {"scores": (F.col("scores").isNotNull(), F.col("score_overall").isNull())},
    )
    return titles.unionByName(profiles).unionByName(reviews)


def table_summary(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, distinct non-NULL keys, NULL-key rows and exact repeats (rows minus
    distinct rows, NULLs equal)."""
    parts = []
    for table, (df, key) in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.agg(
                F.sum("_n").alias("rows"),
                F.count_distinct(key).alias("distinct_keys"),
                F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_key_rows"),
                (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "distinct_keys", "null_key_rows", "repeated_rows"]],
    )


def name_collisions(profiles: DataFrame) -> DataFrame:
    """Names reached by several raw spellings after trimming ('padding'), and lower-cased trimmed
    names shared by several distinct trimmed names ('case')."""
    names = profiles.where(F.col("profile").isNotNull()).select("profile").distinct()
    names = names.withColumn("trimmed", F.trim("profile"))
    padding = (
        names.groupBy("trimmed")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
        .select(F.lit("padding").alias("kind"), F.col("trimmed").alias("name"), "spellings")
    )
    case = (
        names.select("trimmed").distinct()
        .groupBy(F.lower("trimmed").alias("name"))
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") > 1)
        .select(F.lit("case").alias("kind"), "name", "spellings")
    )
    return padding.unionByName(case)


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("failures")
    )


def integrity_checks(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its failures and whether it passed; for correct tables every
    failure count is 0."""
    titles = silver["animes_transformed"]
    profiles = silver["profiles_transformed"]
    reviews = silver["reviews_transformed"]
    kpis = gold["anime_kpis"]
    engagement = gold["user_engagement"]

    def named(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures"))

    totals = kpis.select(F.col("review_count").alias("kpi"), F.lit(0).alias("silver")).unionByName(
        reviews.select(F.lit(0).cast("bigint").alias("kpi"), F.lit(1).alias("silver"))
    )
    kpis_sum = totals.agg(
        F.when(F.coalesce(F.sum("kpi"), F.lit(0)) != F.coalesce(F.sum("silver"), F.lit(0)), 1)
        .otherwise(0)
        .alias("failures")
    )
    checks = [
        named("titles_unique", _repeated_rows(titles, "anime_id")),
        named("profiles_unique", _repeated_rows(profiles, "profile")),
        named("reviews_unique", _repeated_rows(reviews, "review_id")),
        named(
            "reviews_profile_exists",
            count_rows(reviews.join(profiles.select("profile"), "profile", "left_anti")),
        ),
        named(
            "reviews_title_exists",
            count_rows(reviews.join(titles.select("anime_id"), "anime_id", "left_anti")),
        ),
        named("kpis_sum", kpis_sum),
        named(
            "favorites_overlap",
            count_rows(engagement.where(F.col("reviewed_favorites_count") > F.col("favorites_count"))),
        ),
    ]
    out = reduce(DataFrame.unionByName, checks)
    return out.withColumn("passed", F.col("failures") == 0)


class IntegrityError(RuntimeError):
    """At least one post-run check failed."""


def enforce_integrity(checks: DataFrame) -> list[Row]:
    """Raises IntegrityError naming the failed checks; returns all rows."""
    rows = checks.collect()
    failed = [(r["check_name"], r["failures"]) for r in rows if not r["passed"]]
    if failed:
        raise IntegrityError(f"integrity checks failed: {failed}")
    return rows
