"""Guarded full replacement of a registered table without a transaction log.

Each replacement writes a new version folder under the table's location and only then points
the catalog entry at it with ALTER TABLE ... SET LOCATION. Until that last step readers see the
previous version, so a write that fails part-way leaves the old contents readable and never a
half-written table. The new rows' column names and types are compared with the registered
table before anything is written. Old version folders are left in place for readers that
still hold them; pruning them is a retention decision outside the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


class SchemaChanged(ValueError):
    """The new rows' columns differ from the registered table's."""


def _signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_version(spark: SparkSession, name: str) -> str | None:
    """The folder a registered table currently reads, or None when it is not registered."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def replace_table(
    df: DataFrame,
    name: str,
    location: str,
    fmt: str = "parquet",
    version: str | None = None,
    check_schema: bool = True,
) -> str:
    """Replaces the contents of table `name` (`db.table`) with `df`; returns the version folder.

    `version` names the new folder (a run id); a table already at a complete folder of that
    version is left alone, so a restarted run skips finished tables. The new rows are written
    to a fresh folder, the catalog is repointed, and the cached plan is refreshed."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    exists = spark.catalog.tableExists(name)
    if exists and check_schema:
        current = spark.table(name).schema
        if _signature(current) != _signature(df.schema):
            raise SchemaChanged(
                f"{name}: registered columns {_signature(current)} differ from new "
                f"columns {_signature(df.schema)}; nothing was written"
            )
    tag = version or "v"
    if exists and version is not None:
        current_path = table_version(spark, name) or ""
        if f"/{tag}-" in current_path:
            return current_path
    target = f"{location.rstrip('/')}/{tag}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(target)
    if exists:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{target}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        spark.catalog.createTable(name, path=target, source=fmt, schema=df.schema)
    return target


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Reads a registered table by name."""
    return spark.table(name)
