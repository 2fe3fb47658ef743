"""Reading the exports.

An export arrives either as CSV with a header row or as a Parquet table. The schema is always
declared, never inferred: CSV fields bind by position, a field that does not fit its type
becomes NULL and short records are padded with NULLs. Two CSV dialects exist: quoted fields that
may hold newlines, commas and doubled quotes (titles, reviews), and one record per line with
backslash escapes (profiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool) -> DataFrame:
    """Reads CSV files (a file, a folder or a glob) with a declared schema.

    Multiline files cannot be split, so each file is one task; land large exports as many files."""
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, multiline: bool) -> None:
    """Writes an export in the dialect `read_csv` reads, keeping outer spaces."""
    writer = (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if multiline:
        writer = writer.option("escape", '"')
    writer.csv(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", multiline: bool = True
) -> DataFrame:
    """Reads one export as `fmt` ('parquet' or 'csv') with the declared schema; nothing is
    inferred, which also spares a footer scan per file when the job is planned."""
    if fmt == "csv":
        return read_csv(spark, path, schema, multiline)
    return spark.read.schema(schema).format(fmt).load(path)
