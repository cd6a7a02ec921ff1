"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation. The one exception is ``fold_city_text``, a
vectorised pandas UDF that is only ever applied to the distinct city spellings.
"""

from dailymart.functions.keys import (
    city_key,
    date_text,
    file_date,
    file_date_text,
    fold_city_text,
    week_start,
)
from dailymart.functions.text import (
    NULL_MARKERS,
    double_text,
    integer_json_text,
    integer_text,
    iso_date_text,
    null_markers_to_null,
    empty_to_null,
)

__all__ = [
    "NULL_MARKERS",
    "city_key",
    "date_text",
    "double_text",
    "empty_to_null",
    "file_date",
    "file_date_text",
    "fold_city_text",
    "integer_json_text",
    "integer_text",
    "iso_date_text",
    "null_markers_to_null",
    "week_start",
]
