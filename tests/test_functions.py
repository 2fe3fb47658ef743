"""Parsing expressions on odd values, with ANSI mode on and off."""

import datetime as dt

import pytest

from strata.functions import (
    age_in_years,
    date_range_texts,
    letter_words,
    normalize_category,
    parse_list_text,
    parse_strict_date,
    whitespace_words,
)
from strata.plans.silver import with_subscores


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


DATES = [
    ("Apr 3, 1998", dt.date(1998, 4, 3)),
    ("Mar 07, 2011", dt.date(2011, 3, 7)),
    ("Feb 29, 2000", dt.date(2000, 2, 29)),
    ("Feb 29, 2001", None),
    (" Apr 3, 1998", None),
    ("April 3, 1998", None),
    ("Mar 7, 11", None),
    ("Mar, 2011", None),
    ("2011", None),
    ("Mar 7", None),
    ("Not available", None),
    (None, None),
]


def test_strict_dates(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_strict_date("t")).collect()]
    assert got == [d for _, d in DATES]


RANGES = [
    ("Apr 3, 1998 to Apr 24, 1999", "Apr 3, 1998", "Apr 24, 1999"),
    ("Oct 20, 1999 to ?", "Oct 20, 1999", None),
    ("  Jul 20, 2001  ", "Jul 20, 2001", None),
    ("2005 to Mar 1, 2006", "2005", "Mar 1, 2006"),
    ("October 5, 2001", "October 5, 2001", None),
    ("Mar 26, 1986 to May 30, 1985", "Mar 26, 1986", "May 30, 1985"),
    ("Jan 1, 2000 to Feb 1, 2000 to Mar 1, 2000", "Jan 1, 2000", "Feb 1, 2000"),
    (None, None, None),
]


def test_range_texts(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _, _ in RANGES], "t string")
    start, end = date_range_texts("t")
    got = [(r[0], r[1]) for r in df.select(start, end).collect()]
    assert got == [(s, e) for _, s, e in RANGES]


def test_age_counts_month_ends(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29),), (dt.date(1990, 3, 1),), (dt.date(2021, 7, 28),), (None,)], "b date"
    )
    got = [r[0] for r in df.select(age_in_years("b", dt.date(2021, 2, 28))).collect()]
    assert got == [21, 30, -1, None]


def test_gender_normalisation(spark):
    df = spark.createDataFrame([(" FEMALE ",), ("non-binary",), ("  ",), (None,), ("MALE",)], "g string")
    got = [r[0] for r in df.select(normalize_category("g")).collect()]
    assert got == ["Female", "Non-binary", "", "Unknown", "Male"]


def test_list_text(spark):
    df = spark.createDataFrame(
        [("['Action', 'Slice of Life']",), ("[]",), (None,), ("['Cooking, Food']",), ("['It's']",)], "g string"
    )
    got = [r[0] for r in df.select(parse_list_text("g")).collect()]
    assert got == [["Action", "Slice of Life"], [""], None, ["Cooking", "Food"], ["Its"]]


# Made-up sub-score dict texts, some deliberately broken.
SCORES = [
    ("{'Overall': '8', 'Story': 7, 'Animation': '7.5', 'Sound': 'N/A', 'Character': '', 'Enjoyment': '9'}",
     (8, 7, None, None, None, 9)),
    ("{'Overall': 'it's'}", (None,) * 6),
    ("{bad", (None,) * 6),
    ("{'Overall': '8', 'Story", (None,) * 6),
    ("{'overall': '8', 'Story': '3'}", (None, 3, None, None, None, None)),
    ("{'Overall': '99999999999'}", (None,) * 6),
    ("{'Overall': '8'} and more", (None,) * 6),
    ("{'Overall': '8'}] x}", (None,) * 6),
    ("{'Overall': '8'}, {'Overall': '9'}", (None,) * 6),
    (" {'Overall': '8'} ", (8, None, None, None, None, None)),
    (None, (None,) * 6),
]


def test_subscores(spark, ansi):
    df = spark.createDataFrame([(s,) for s, _ in SCORES], "scores string")
    got = [tuple(r) for r in with_subscores(df).collect()]
    assert got == [e for _, e in SCORES]


def test_words(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("Héllo, wörld! It's 2nd\ttime\nÉTÉ",), (None,)], "t string")
    row = df.select(letter_words("t"), whitespace_words("t")).first()
    assert row[0] == ["héllo", "wörld", "it", "s", "nd", "time", "été"]
    assert row[1] == ["Héllo,", "wörld!", "It's", "2nd", "time", "ÉTÉ"]
