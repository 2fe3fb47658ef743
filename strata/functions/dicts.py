"""Dict-text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def parse_dict_text(col: Column | str, keys: Sequence[str]) -> Column:
    """Parses dict text such as "{'Story': '8'}" into a struct with one string field per key.

    Every apostrophe becomes a double quote and the text is read as a JSON object, so an
    apostrophe inside a value spoils the whole dict; malformed text gives all fields NULL, also where
    only something after the dict is wrong. Keys match exactly (case matters) and numbers may be quoted
    or not. Reading into a struct rather than a map parses the text once and cannot fail on repeated keys."""
    c = F.col(col) if isinstance(col, str) else col
    schema = StructType([StructField(k, StringType()) for k in keys])
    # A JSON reader stops after the first value. So the dict is read as the first of two in a list,
    # which has another length, or none, if anything else follows the dict.
    both = F.from_json(F.concat(F.lit("["), F.translate(c, "'", '"'), F.lit(",{}]")), ArrayType(schema))
    return F.get(F.transform(F.array(both), lambda dicts: F.when(F.size(dicts) == 2, dicts[0])), F.lit(0))


def whole_number(col: Column | str, type_name: str = "int") -> Column:
    """The value as `type_name` only when the text is a whole number in range, else NULL
    ('7.5', 'N/A' and '' give NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(type_name))
