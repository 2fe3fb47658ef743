"""List explosion into bridge rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dicts import whole_number
from strata.functions.text import parse_list_text


def explode_tags(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """One row per key and trimmed list element; blanks and repeats stay, NULL lists give none."""
    return df.select(*keys, F.explode(parse_list_text(col)).alias(name)).withColumn(
        name, F.trim(F.col(name))
    )


def explode_ids(
    df: DataFrame, keys: Sequence[str], col: str, name: str, type_name: str = "bigint"
) -> DataFrame:
    """One row per key and list element that is a whole number; other elements are dropped and
    repeats stay."""
    return (
        df.select(*keys, F.explode(parse_list_text(col)).alias(name))
        .withColumn(name, whole_number(name, type_name))
        .where(F.col(name).isNotNull())
    )
