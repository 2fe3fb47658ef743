"""Helpers shared by the text operators: intermediate tables and the documents input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the session's shared folder and read back. Later steps read the
    files instead of repeating the work, a lost executor loses nothing, and Spark knows the
    table's size when it plans the joins that follow."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of a documents table, with NULL texts as empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def sample_by_id(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """Up to `most` rows, those whose ids have the smallest hashes. A first cut by the hash keeps each task
    from sending `most` rows to the place where they are sorted."""
    number = rows.count()
    if number > 2 * most:
        rows = rows.where(F.xxhash64(key) < int(2**64 * 1.5 * most / number) - 2**63)
    return rows.orderBy(F.xxhash64(key), key).limit(most)
