"""The listing export: NDJSON lines typed under the declared listing schema.

Each line is parsed once with ``from_json`` into string leaves, so a quoted
``"12"`` and a JSON number ``12`` both arrive as text and convert the same way;
a nested ``coordinates`` object arrives as its JSON text and is parsed again.
The parser reads a line as the first element of an array, whose second one is an end mark with
the line's own hash. Both must be found: text after the object, or a second object, makes the line invalid.
Conversions that fail give NULL and are flagged. All of it is JVM-side.

Flags per line:

* ``is_object``: the line is a JSON object (not truncated, not an array or scalar);
* ``id_state`` / ``host_state``: ``ok``, ``missing`` (absent or null) or ``bad``;
* ``bad_value``: another present, non-null value did not convert;
* ``valid``: an object with both keys ``ok`` and no bad value.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions import double_text, integer_json_text, iso_date_text
from dailymart.schemas import LISTING

# Code here runs inside Python workers; ship it by value so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRUPT = "_corrupt_line"

# Every key read as text.
_TEXT_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (*[f.name for f in LISTING.fields], "_end")]))
# Tells a nested object from a string that holds the text of one.
_COORD_KIND = T.StructType([T.StructField("coordinates", T.StructType([T.StructField("lon", T.StringType())]))])
_COORD_TEXT = T.StructType(
    [T.StructField("lon", T.StringType()), T.StructField("lat", T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)


def _once(value: Column) -> Column:
    """``value`` produced by a generator that emits exactly one row per input row."""
    return F.explode(F.array(value))


def _convert(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return integer_json_text(raw)
    if isinstance(data_type, T.DoubleType):
        return double_text(raw)
    if isinstance(data_type, T.DateType):
        return iso_date_text(raw)
    return raw


def parse_export_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("export_date",)) -> DataFrame:
    """Type every line; returns ``keep`` columns, the 16 listing columns, the
    raw line and the flags described in the module docstring.

    The work is staged so each JSON parse and each conversion runs once per
    line: parse, then convert the text leaves, then derive the flags from the
    converted columns. Each parse is the single element of a generated row
    (``_once``): a filter on the flags is then pushed down only as far as the
    parsed value, instead of being rewritten into copies of the parse.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **strict}
    names = [f.name for f in LISTING.fields]
    end = F.xxhash64(line_col).cast("string")
    marked = F.concat(F.lit("["), F.col(line_col), F.lit(',{"_end":"'), end, F.lit('"}]'))
    parsed = lines.select(*keep, F.col(line_col).alias("line"), _once(F.from_json(marked, _TEXT_SCHEMA, strict)).alias("_a"))
    whole = (F.size("_a") == 2) & (F.get("_a", F.lit(1))["_end"] == F.xxhash64("line").cast("string"))
    parsed = parsed.select(*keep, "line", F.when(whole, F.col("_a")[0]).alias("_j"))
    quoted = F.col("line").rlike(r'"coordinates"\s*:\s*"') & F.from_json("line", _COORD_KIND, strict)["coordinates"].isNull()
    leaves = parsed.select(
        *keep,
        "line",
        F.col("_j").isNotNull().alias("is_object"),
        quoted.alias("_c_quoted"),
        *[F.col(f"_j.{n}").alias(f"_r_{n}") for n in names],
        _once(F.from_json(F.col("_j.coordinates"), _COORD_TEXT, options)).alias("_c"),
    )
    converted = leaves.select(
        *keep,
        "line",
        "is_object",
        *[F.col(f"_r_{n}") for n in names],
        *[_convert(F.col(f"_r_{f.name}"), f.dataType).alias(f"_v_{f.name}") for f in LISTING.fields if f.name != "coordinates"],
        F.col("_c.lon").alias("_r_lon"),
        F.col("_c.lat").alias("_r_lat"),
        double_text(F.col("_c.lon")).alias("_v_lon"),
        double_text(F.col("_c.lat")).alias("_v_lat"),
        (F.col("_c").isNotNull() & F.col(f"_c.{_CORRUPT}").isNull() & ~F.col("_c_quoted")).alias("_c_object"),
    )
    coord_raw = F.col("_r_coordinates")
    coord_ok = coord_raw.isNull() | (
        F.col("_c_object")
        & coord_raw.startswith("{")
        & (F.col("_r_lon").isNull() | F.col("_v_lon").isNotNull())
        & (F.col("_r_lat").isNull() | F.col("_v_lat").isNotNull())
    )
    typed = {n: F.col(f"_v_{n}") for n in names if n != "coordinates"}
    typed["coordinates"] = F.when(
        coord_raw.isNotNull() & coord_ok, F.struct(F.col("_v_lon").alias("lon"), F.col("_v_lat").alias("lat"))
    )
    bad_value = ~coord_ok
    for n in names:
        if n not in ("id", "host_id", "coordinates"):
            bad_value = bad_value | (F.col(f"_r_{n}").isNotNull() & typed[n].isNull())

    def state(name: str) -> Column:
        return F.when(F.col(f"_r_{name}").isNull(), "missing").when(typed[name].isNull(), "bad").otherwise("ok")

    is_object = F.col("is_object")
    out = converted.select(
        *keep,
        "line",
        "is_object",
        *[F.when(is_object, typed[n]).alias(n) for n in names],
        F.when(is_object, state("id")).alias("id_state"),
        F.when(is_object, state("host_id")).alias("host_state"),
        F.when(is_object, bad_value).alias("bad_value"),
    )
    return out.withColumn(
        "valid",
        F.col("is_object")
        & (F.col("id_state") == "ok")
        & (F.col("host_state") == "ok")
        & ~F.col("bad_value"),
    )


def refusal_reason() -> Column:
    """Why the load would refuse a parsed line, first rule that applies; NULL if
    it would not."""
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("id_state") == "missing", "missing_id")
        .when(F.col("id_state") == "bad", "bad_id")
        .when(F.col("host_state") == "missing", "missing_host")
        .when(F.col("host_state") == "bad", "bad_host")
        .when(F.col("bad_value"), "bad_value")
    )


class _Pairs(list):
    """The keys and values of one JSON object, repeated keys included."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON")


def _emptied(line: str) -> str:
    """An object's text with every nested object and array emptied."""
    masked = re.sub(r'"(?:[^"\\]|\\.)*"', lambda text: "_" * len(text[0]), line)
    depth, begin, kept = 0, 0, []
    for bracket in re.finditer(r"[\[{\]}]", masked):
        if bracket[0] in "[{":
            depth += 1
            if depth == 2:
                kept.append(line[begin : bracket.end()])
        else:
            if depth == 2:
                begin = bracket.start()
            depth -= 1
    return "".join([*kept, line[begin:]])


_JSON_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", _Pairs: "object", list: "array"}


def _key_types(batches):
    declared = {f.name for f in LISTING.fields}
    decoder = json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    for batch in batches:
        counts = Counter()
        for day, line in zip(batch["export_date"], batch["line"]):
            try:
                try:
                    pairs = decoder.decode(line)
                except RecursionError:  # a value is nested too deep for Python, but its key counts
                    pairs = decoder.decode(_emptied(line))
            except ValueError:
                continue
            if isinstance(pairs, _Pairs):
                counts.update({(day, key, _JSON_TYPES[type(value)]) for key, value in pairs})
                counts.update((day, key, "missing") for key in declared.difference(key for key, _ in pairs))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["export_date", "key", "json_type", "n_lines"])


def key_types(lines: DataFrame) -> DataFrame:
    """How many lines of each export hold each top-level key with each JSON type, and
    how many lack a key of the listing schema. Lines that aren't one JSON object don't count.

    Types are counted within each batch, so only the counts are shuffled.
    """
    counted = lines.select("export_date", "line").mapInPandas(_key_types, "export_date date, key string, json_type string, n_lines bigint")
    return counted.groupBy("export_date", "key", "json_type").agg(F.sum("n_lines").alias("n_lines"))


def read_ndjson_lines(spark, paths) -> DataFrame:
    """Raw lines of NDJSON files, one row per line, for ``parse_export_lines``."""
    return spark.read.text(paths).select(F.col("value").alias("line"))
