"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from list text such as "['Action', 'Drama']" before it is split.
LIST_DECORATION = r"[\[\]']"
# Separator between list elements: a comma and any white space after it.
LIST_SEPARATOR = r",\s*"


def trim_spaces(col: Column | str) -> Column:
    """Removes outer spaces only; tabs and newlines stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def normalize_category(col: Column | str, default: str = "Unknown") -> Column:
    """NULL becomes `default`; anything else is trimmed and each space-separated word gets an
    upper-case first letter and a lower-case rest (so blank text stays '')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(default)).otherwise(F.initcap(F.trim(c)))


def parse_list_text(col: Column | str) -> Column:
    """Parses list text such as "['a', 'b']" into array<string>, ignoring quoting: every bracket and
    apostrophe goes and the rest splits at each comma with the white space after it. '[]' gives
    [''] and NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, LIST_DECORATION, ""), LIST_SEPARATOR)


def whitespace_words(col: Column | str) -> Column:
    """Maximal runs of characters that are not white space (newlines count as white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(r"[^\s]+"), 0)


def letter_words(col: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased after it is found."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(c, F.lit(r"\p{L}+"), 0), F.lower)
