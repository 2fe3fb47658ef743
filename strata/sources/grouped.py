"""Tables laid out for how they are read.

By a join key: rows of one key lie in the group of the same number in each table, so joins on that key read
matching groups side by side and shuffle nothing. By two columns: every file covers a short range of both,
so a filter on either reads a small share of the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = 16


def store_by_key(df: DataFrame, table: str, location: str, key: str, groups: int = GROUPS) -> DataFrame:
    """Writes `df` to the new folder `location` in `groups` groups by `key` (NULL is one key), each sorted by it,
    registers it as `table` (`db.table`) and returns it. A table of that name now reads the new folder; its
    old files stay.

    Rows are first brought together by key, so a group has few files; adaptive execution splits
    those of a very common key."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    together = df.hint("rebalance", key)
    together.write.mode("overwrite").option("path", location).bucketBy(groups, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def group_number() -> Column:
    """The group that a row of a stored table was read from, as its file's name tells."""
    return F.regexp_extract(F.input_file_name(), r"_(\d{5})\.[^/]*$", 1).cast("int")


def rows_per_group(spark: SparkSession, profiles: str, reviews: str, favorites: str, groups: int = GROUPS) -> DataFrame:
    """One row per group of the three stored tables: their rows, distinct reviewers, and those whose profile lies in
    the same group."""
    numbered = {name: spark.table(name).select(group_number().alias("group_no"), "profile") for name in (profiles, reviews, favorites)}
    every = spark.range(groups).select(F.col("id").cast("int").alias("group_no"))
    known = numbered[profiles].select("group_no", "profile", F.lit(1).alias("known")).distinct()
    same = numbered[reviews].select("group_no", "profile").distinct().alias("r").join(
        known.alias("k"), (F.col("r.group_no") == F.col("k.group_no")) & F.col("r.profile").eqNullSafe(F.col("k.profile")), "left"
    )
    reviewers = same.groupBy("r.group_no").agg(F.count(F.lit(1)).alias("reviewers"), F.count("known").alias("matched_reviewers"))
    for name, count in ((profiles, "profiles"), (reviews, "reviews"), (favorites, "favorites")):
        every = every.join(numbered[name].groupBy("group_no").agg(F.count(F.lit(1)).alias(count)), "group_no", "left")
    return every.join(reviewers, "group_no", "left").fillna(0).select(
        "group_no", "profiles", "reviews", "favorites", "reviewers", "matched_reviewers"
    )


def store_by_two(df: DataFrame, table: str, location: str, first: str, second: str, slices: int = 8) -> DataFrame:
    """Writes `df` to the new folder `location` in about `slices` * `slices` files, registers it as `table` and returns
    it without the column that numbers the files.

    Rows are cut into slices of about equal size by `first`, and each slice by `second`. A filter on `first` then reads
    the files of one slice, and one on `second` about one file of each. Rows with NULLs lie in the first slices."""
    shares = [i / slices for i in range(1, slices)]

    def cuts(column: str) -> Column:
        return F.percentile_approx(column, F.array(*map(F.lit, shares)), F.lit(10_000))

    def slice_of(column: str, bounds: str) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound < F.col(column)))

    whole = df.agg(cuts(first).alias("_cuts"))
    sliced = df.join(F.broadcast(whole)).withColumn("_slice", F.coalesce(slice_of(first, "_cuts"), F.lit(0))).drop("_cuts")
    own = sliced.groupBy("_slice").agg(cuts(second).alias("_cuts"))
    cell = F.col("_slice") * slices + F.coalesce(slice_of(second, "_cuts"), F.lit(0))
    placed = sliced.join(F.broadcast(own), "_slice").select(*df.columns, cell.alias("cell"))
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    placed.repartition("cell").write.mode("overwrite").option("path", location).partitionBy("cell").saveAsTable(table)
    return df.sparkSession.table(table).drop("cell")


def file_ranges(stored: DataFrame, *columns: str) -> DataFrame:
    """One row per file of a stored table: its name, rows, and the least and greatest value of each column."""
    ranges = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    return stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ranges)
