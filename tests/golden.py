"""The small golden dataset: three exports with repeats, padding, bad dates, empty and NULL
lists, a broken dict and orphan reviews. All rows are made up for the tests."""

from strata.plans.schemas import PROFILES_EXPORT, REVIEWS_EXPORT, TITLES_EXPORT

FULL = "{'Overall': '9', 'Story': '8', 'Animation': '7', 'Sound': '6', 'Character': '5', 'Enjoyment': '4'}"

TITLES = [
    (1, " Alpha ", "syn", "['Action', 'Drama']", "Apr 3, 1998 to Apr 24, 1999", 26.0, 1, 10, 5.0, 8.5, "i", "l"),
    (1, " Alpha ", "syn", "['Action', 'Drama']", "Apr 3, 1998 to Apr 24, 1999", 26.0, 1, 10, 5.0, 8.5, "i", "l"),
    (2, "Beta", "syn", "['Action']", "Oct 20, 1999 to ?", None, 1, 20, 7.0, 8.0, "i", "l"),
    (3, "Gamma", "syn", "[]", "Jul 20, 2001", 1.0, 1, 30, None, 7.0, "i", "l"),
    (4, "Omega", "syn", "['Comedy']", "2005 to Mar 1, 2006", 12.7, 1, 40, 9.0, None, "i", "l"),
    (5, "Sigma", "syn", None, "Not available", 3.0, 1, 50, 11.0, 6.0, "i", "l"),
]

PROFILES = [
    ("ann", " FEMALE ", "Feb 29, 2000", "['1', '2', '2', '99']", "l"),
    ("bob", None, "Oct 2", "[]", "l"),
    ("cy", "Non-Binary", "Mar 1, 1990", "['3', 'x']", "l"),
    ("dee", "male", None, None, "l"),
]

REVIEWS = [
    (10, "ann", 1, "great", 9, FULL, "l"),
    (10, "ann", 1, "great", 9, FULL, "l"),
    (11, "ann", 1, "fine", 7, "{'Overall': '7', 'Story': '0'}", "l"),
    (12, "bob", 2, "meh", 4, "{bad", "l"),
    (13, "bob", 3, "ok", None, "{'Overall': '6'}", "l"),
    (14, "zed", 1, "who", 10, None, "l"),
    (15, "ann", 99, "what", 10, None, "l"),
]


def exports(spark):
    return {
        "animes": spark.createDataFrame(TITLES, TITLES_EXPORT),
        "profiles": spark.createDataFrame(PROFILES, PROFILES_EXPORT),
        "reviews": spark.createDataFrame(REVIEWS, REVIEWS_EXPORT),
    }
