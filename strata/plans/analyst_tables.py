"""Tables for analysts: scores and favorites by person, without names or rare traits.

People appear under an id that only the holder of the secret can work out from a name. Gender and age band are
left out where fewer than `least` people share them, so no combination points to a few people.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.schemas import SUBSCORE_COLUMNS

SCORES = ["review_score", *SUBSCORE_COLUMNS.values()]


def person_ids(name: str, secret: bytes) -> Column:
    """Keyed hashes (HMAC-SHA256) of the names in a column. They are computed in Python, as Spark would show a
    secret that is part of an expression in its plans and event logs."""
    if len(secret) < 16:
        raise ValueError("the secret must have 16 bytes or more")

    @F.pandas_udf("string")
    def keyed(names: pd.Series) -> pd.Series:
        return names.map(lambda n: hmac.new(secret, n.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed(name)


def without_rare_groups(people: DataFrame, traits: list[str], least: int = 5) -> DataFrame:
    """`people` with all `traits` NULL where fewer than `least` rows share their values. If fewer than `least` rows
    were treated so, the smallest other group is too, as they would stand out by having no traits;
    of equally small groups, the first by its values, NULL last."""
    groups = people.groupBy(*traits).agg(F.count(F.lit(1)).alias("_people"))
    hidden = groups.where(F.col("_people") < least).agg(F.sum("_people")).first()[0] or 0
    rare = F.col("_people") < least
    if 0 < hidden < least:
        order = [F.asc_nulls_last(t) for t in traits]
        smallest = groups.where(~rare).orderBy("_people", *order).first()
        if smallest is not None:
            same = F.lit(True)
            for t in traits:
                same = same & F.col(t).eqNullSafe(F.lit(smallest[t]))
            rare = rare | same
    hide = groups.where(rare).select(*[F.col(t).alias(f"_{t}") for t in traits], F.lit(True).alias("_hide"))
    on = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in traits]
    kept = [F.when(F.col("_hide").isNull(), F.col(t)).alias(t) if t in traits else F.col(t) for t in people.columns]
    return people.join(hide, on, "left").select(*kept)


def released_tables(silver: dict[str, DataFrame], secret: bytes, least: int = 5) -> dict[str, DataFrame]:
    """The tables for analysts from the silver tables.

    people: person_id, gender and age_band (age rounded down to tens), one row per named profile;
    scores: person_id, anime_id and the scores of each review; favorites: person_id and anime_id."""
    person = person_ids("profile", secret).alias("person_id")
    named = {name: df.where("profile is not null") for name, df in silver.items() if "profile" in df.columns}
    age_band = F.when(F.col("age") >= 0, F.col("age") - F.col("age") % 10).cast("int").alias("age_band")
    people = without_rare_groups(named["profiles_transformed"].select("profile", "gender", age_band), ["gender", "age_band"], least)
    return {
        "people": people.select(person, "gender", "age_band"),
        "scores": named["reviews_transformed"].select(person, "anime_id", *SCORES),
        "favorites": named["animes_favorites_users"].select(person, "anime_id"),
    }
