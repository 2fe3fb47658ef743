"""Strict loading of CSV exports: sound records with their types, damaged ones whole and with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.session import fresh_path

RECORD = "_record"
# With a mark for missing fields, a quoted empty text stays one.
DIALECT = {"nullValue": "\0", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "multiLine": "true", "escape": '"'}


def load_strictly(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) records of CSV files with a header, quoted fields and doubled quotes.

    A record is rejected if it hasn't as many fields as the schema (reason `fields`) or a field doesn't fit its
    type (reason: the name of the first such field). Rejected rows have the first field, where it fits its type,
    the reason, and the record as it stands in the file without its closing line break. Together both
    are all records. An empty file has none.

    The files are parsed once, into a table, as Spark tells damaged records only while it parses all fields."""
    with_record = StructType([*schema.fields, StructField(RECORD, StringType())])
    parsed = spark.read.schema(with_record).options(header=True, **DIALECT).csv(path)
    kept = fresh_path(spark, "parsed-export")
    parsed.write.parquet(kept)
    rows = spark.read.schema(parsed.schema).parquet(kept)
    accepted = rows.where(F.col(RECORD).isNull()).drop(RECORD)

    # The few rejected records are split once more, into texts.
    record = F.regexp_replace(RECORD, r"\r?\n\z", "")
    fields = F.from_csv(record, ", ".join(f"`{name}` string" for name in with_record.names), DIALECT)
    split = rows.where(F.col(RECORD).isNotNull()).select(record.alias("record"), fields.alias("f"))
    misfits = [
        F.when(F.col("f")[f.name].isNotNull() & F.col("f")[f.name].try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema
    ]
    first = schema[0]
    reason = F.when(F.col("f")[RECORD].isNotNull(), F.lit("fields")).otherwise(F.coalesce(*misfits))
    return accepted, split.select(F.col("f")[first.name].try_cast(first.dataType).alias(first.name), reason.alias("reason"), "record")
