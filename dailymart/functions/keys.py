"""Grouping keys: city keys, file dates and calendar weeks."""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code here runs inside Python workers; ship it by value so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A daily drop is named after its date: yyyy-MM-dd.csv.
_FILE_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"


def city_key(c: Column) -> Column:
    """The mart's city key: full Unicode upper-casing, no trimming, NULL kept."""
    return F.upper(c)


def file_date_text(file_name: Column) -> Column:
    """The ``yyyy-MM-dd`` text in a drop's file name, NULL if it has none."""
    text = F.regexp_extract(file_name, _FILE_DATE, 1)
    return F.when(text != "", text)


def file_date(file_name: Column) -> Column:
    """The date a drop's file name stands for."""
    return F.try_to_date(file_date_text(file_name), "yyyy-MM-dd")


def date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", d).cast("date")


_SEPARATORS = re.compile(r"[\s\-]+")


def fold_city(value):
    """Fold one city spelling: strip accents, upper-case, hyphens and runs of
    white space to one space, trim; an empty result is None."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    folded = _SEPARATORS.sub(" ", bare.upper()).strip()
    return folded or None


@F.pandas_udf(T.StringType())
def fold_city_text(cities: pd.Series) -> pd.Series:
    """Vectorised ``fold_city``; apply it to distinct spellings, not to every row."""
    return cities.map(fold_city, na_action="ignore")
