"""Text rules for raw fields: null markers, integers, numbers and ISO dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the daily CSV load reads as a missing value: the empty field and
# pandas' default NA markers, as listed in the pandas read_csv documentation.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A base-10 integer, optionally signed, with surrounding white space allowed.
_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
# An integer as it appears in a JSON value: a JSON integer or digit-only text.
_JSON_INTEGER = r"^-?[0-9]+\z"
# A decimal number, optionally signed and with an exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exactly four, two and two digits.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_markers_to_null(c: Column, markers=NULL_MARKERS) -> Column:
    """The value, or NULL when it is one of the null markers. Nothing is trimmed."""
    return F.when(~c.isin(list(markers)), c)


def empty_to_null(c: Column) -> Column:
    """The value, or NULL when it is the empty string (the rule for ``zip``)."""
    return F.when(c != F.lit(""), c)


def integer_text(c: Column) -> Column:
    """BIGINT value of base-10 integer text, surrounding spaces allowed; else NULL.

    Values beyond the BIGINT range are NULL too.
    """
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(_INTEGER), stripped.try_cast("bigint"))


def integer_json_text(c: Column) -> Column:
    """BIGINT of a JSON value read as text: a JSON integer or digit-only string."""
    return F.when(c.rlike(_JSON_INTEGER), c.try_cast("bigint"))


def double_text(c: Column) -> Column:
    """DOUBLE of a JSON value read as text: a JSON number or numeric string."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def iso_date_text(c: Column) -> Column:
    """DATE of ``yyyy-MM-dd`` text that names a real day; else NULL."""
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
