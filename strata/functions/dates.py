"""Date expressions for the exports' text dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted date text: a three-letter English month, a one- or two-digit day and a
# four-digit year, as in "Apr 3, 1998".
DATE_PATTERN = "MMM d, yyyy"
DATE_SHAPE = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"
RANGE_SEPARATOR = " to "


def parse_strict_date(col: Column | str) -> Column:
    """A date only when the text is exactly 'Mon d, yyyy' naming a real day, else NULL.

    The shape test keeps the rule independent of parser leniency, and `try_to_date` turns
    impossible days such as Feb 29, 2001 into NULL whatever the session's ANSI setting."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_PATTERN))


def date_range_texts(col: Column | str) -> tuple[Column, Column]:
    """Splits range text 'A to B', 'A to ?' or 'A' into start and end texts after trimming.

    The start is the part before the first ' to ' when the text contains 'to', else all of it.
    The end is the part after the first ' to ' (up to any second one) only when the text contains
    'to' and does not end with '?'."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    pieces = F.split(text, RANGE_SEPARATOR)
    has_to = text.contains("to")
    start = F.when(has_to, F.get(pieces, 0)).otherwise(text)
    end = F.when(has_to & ~text.endswith("?"), F.get(pieces, 1))
    return start, end


def age_in_years(birth: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Completed years from `birth` to `as_of` (today when None), counted in months: two month
    ends are whole months apart, so 29 Feb is reached on 28 Feb in common years. Future dates
    round down. NULL in gives NULL out."""
    b = F.col(birth) if isinstance(birth, str) else birth
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(str(as_of)).cast("date")
    return F.when(b.isNotNull(), F.floor(F.months_between(ref, b) / 12)).cast("bigint")
