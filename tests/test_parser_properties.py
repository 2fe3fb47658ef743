"""Property tests: the Spark parsers agree with plain-Python statements of the same rules on
generated text, including odd spacing, quotes, brackets and impossible dates."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions import parse_list_text, parse_strict_date
from strata.plans.silver import with_subscores

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_date(text):
    if text is None or not re.fullmatch(r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%b %d, %Y").date()
    except ValueError:
        return None


def python_list(text):
    if text is None:
        return None
    return re.split(r",\s*", re.sub(r"[\[\]']", "", text))


date_texts = st.one_of(
    st.builds(
        lambda m, d, y, pad: f"{pad}{m} {d}, {y}",
        st.sampled_from(MONTHS + ["June", "Sept", "mar"]),
        st.integers(0, 32),
        st.integers(1, 9999),
        st.sampled_from(["", " "]),
    ),
    st.text(alphabet="JanFeb 0123456789,?to", max_size=14),
    st.none(),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_strict_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict_date("t")).collect()]
    assert got == [python_date(t) for t in texts]


list_texts = st.one_of(
    st.lists(st.text(alphabet="abc ,'[]-é", max_size=6), max_size=5).map(lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]"),
    st.text(alphabet="ab ,'[]\t", max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(list_texts, min_size=1, max_size=40))
def test_list_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_list_text("t")).collect()]
    assert got == [python_list(t) for t in texts]


KEYS = ["Overall", "Story", "Animation", "Sound", "Character", "Enjoyment"]
values = st.one_of(
    st.integers(-5, 12).map(str), st.sampled_from(["7.5", "N/A", "", "1e2", "it's", "99999999999"]), st.integers(0, 10)
)


def python_subscores(text):
    if text is None:
        return (None,) * 6
    try:
        parsed = json.loads(text.replace("'", '"'))
    except ValueError:
        return (None,) * 6
    if not isinstance(parsed, dict):
        return (None,) * 6
    out = []
    for key in KEYS:
        v = parsed.get(key)
        s = None if v is None else (v if isinstance(v, str) else json.dumps(v))
        if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) < 2**31:
            out.append(int(s))
        else:
            out.append(None)
    return tuple(out)


dict_texts = st.one_of(
    st.dictionaries(st.sampled_from(KEYS + ["overall"]), values, max_size=6).map(
        lambda d: "{" + ", ".join(f"'{k}': " + (f"'{v}'" if isinstance(v, str) else str(v)) for k, v in d.items()) + "}"
    ),
    st.sampled_from(["{bad", "{'Overall': '8', 'Sto", "[1]", "7"]),
    st.none(),
)


@SETTINGS
@given(st.lists(dict_texts, min_size=1, max_size=40))
def test_subscores_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "scores string")
    got = [tuple(r) for r in with_subscores(df).collect()]
    assert got == [python_subscores(t) for t in texts]
