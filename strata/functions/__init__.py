"""Column expressions: text, list, dict and date parsing. All are built-in Spark expressions,
so they stay inside whole-stage code generation and never call Python per row."""

from strata.functions.dates import age_in_years, date_range_texts, parse_strict_date
from strata.functions.dicts import parse_dict_text, whole_number
from strata.functions.text import (
    letter_words,
    normalize_category,
    parse_list_text,
    trim_spaces,
    whitespace_words,
)

__all__ = [
    "age_in_years",
    "date_range_texts",
    "letter_words",
    "normalize_category",
    "parse_dict_text",
    "parse_list_text",
    "parse_strict_date",
    "trim_spaces",
    "whitespace_words",
    "whole_number",
]
