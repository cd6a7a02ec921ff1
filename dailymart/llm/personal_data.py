"""Personal data: fixed formats first, then whatever stands where they stand.

E-mail and IP addresses, card and phone numbers are found by their format. They
then seed a search for identifiers of unknown format, by bootstrapping over a
graph of patterns and instances:

1. A lexical pattern is what stands before a value: a label with its connector, as in
   ``e-mail: x`` or ``card = "x"``, or two words before something with a digit, as in
   ``call me at x``. Its instances are the values that follow it anywhere.
2. A pattern is as trustworthy as its distinct instances are on average, where
   known formats count as certain. An instance is as trustworthy as the patterns
   that yield it are together. A few rounds of joins settle both.
3. Values after trusted patterns are reported as well, whatever they look like.

All of it is column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailymart.llm.columns import spare_name
from dailymart.session import cut_lineage
from dailymart.sources.tables import read_table

#: In the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "context")

# Formats. A match may begin only where a run of its characters begins or where the
# last match ended: a later start in the same run can't match if the first didn't, and
# trying each would take quadratic time on long runs. Possessive repeats don't recurse.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# A pattern and its value. Numbers may have blanks in them; other values end at white space or a quote.
LABEL = r"\p{L}[\p{L}_-]{1,30}+(?=[ \t]?[:=#])"
TWO_WORDS = r"\p{L}{1,30}+[ \t]\p{L}{1,30}+(?=[ \t][\"']?[^\s\"'<>]*[0-9])"
VALUE = r"[+(0-9][0-9().\x20-]{2,}[0-9](?![\p{L}\p{N}_@])|[^\s\"'<>]{4,}+"
IN_CONTEXT = rf"(?<!\p{{L}})({LABEL}|{TWO_WORDS})[ \t]?[:=#]?[ \t]?[\"']?({VALUE})"

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
ROUNDS = 3
MIN_SCORE = 0.5
MIN_SEEDS = 5

SPAN = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def running_totals(numbers: Column, block: int = 128) -> Column:
    """For each place of an array, the sum up to it; in blocks, so long arrays don't take quadratic time."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")),
        lambda k: F.slice(numbers, k * block + 1, F.lit(block)),
    )
    return _let(
        blocks,
        lambda parts: _let(
            F.transform(parts, _total),
            lambda sums: F.flatten(
                F.transform(
                    parts,
                    lambda part, k: _let(
                        _total(F.slice(sums, F.lit(1), k)),
                        lambda before: F.transform(part, lambda _, i: before + _total(F.slice(part, F.lit(1), i + 1))),
                    ),
                )
            ),
        ),
    )


def matches(text: Column, pattern: str) -> Column:
    """All matches with their place in code points: array<struct<start, end, value>>."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def placed(s: Column) -> Column:
        steps = F.zip_with(F.slice(s["gaps"], F.lit(1), F.size(s["values"])), s["values"], lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(
            s["values"],
            running_totals(steps),
            lambda value, end: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")),
        )

    return F.when(text.rlike(pattern), _let(found, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substring(digits, -place, F.lit(1))) - 48
        return total + F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return _let(_digits(value), lambda d: F.length(d).between(12, 19) & passes_luhn(d))


FORMATS: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    (EMAIL, lambda value: F.lit(True)),
    (IP, lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    (CARD, _is_card),
    (PHONE, lambda value: F.length(_digits(value)).between(9, 15)),
)


def format_spans(text: Column) -> Column:
    """Spans of all fixed formats, by start and then kind; ``rank`` is the place in ``KINDS``."""

    def spans(rank: int) -> Column:
        pattern, valid = FORMATS[rank]
        kept = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
        return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    numbers = F.when(text.rlike("[0-9]"), F.concat(*map(spans, range(1, len(FORMATS))))).otherwise(F.array().cast(SPAN))
    emails = F.when(F.contains(text, F.lit("@")), spans(0)).otherwise(F.array().cast(SPAN))
    return F.sort_array(F.concat(emails, numbers))


def trusted_patterns(instances: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Patterns whose values are personal data, from ``pattern``, ``value`` and ``known`` (has a fixed format)."""
    edges = instances.groupBy("pattern", "value").agg(F.max(F.col("known").cast("double")).alias("seed"))
    scored = edges.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg("trust").alias("score"), F.sum((F.col("trust") >= min_score).cast("int")).alias("seeds"))
            .where((F.col("score") >= min_score) & (F.col("seeds") >= min_seeds))
        )
        doubt = F.greatest(F.lit(1e-6), 1 - F.col("score"))
        values = edges.join(patterns, "pattern").groupBy("value").agg((1 - F.exp(F.sum(F.log(doubt)))).alias("found"))
        scored = edges.join(values, "value", "left").withColumn("trust", F.greatest("seed", F.coalesce("found", F.lit(0.0))))
    return patterns.select("pattern")


def personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """``docs`` with ``column``: spans of personal data by start and then kind, each with
    ``start`` and ``end`` in code points (end exclusive) and ``rank``, its place in ``KINDS``.

    A null or empty text has no spans. Repeated rows get equal spans, with or
    without a ``doc_id``. Texts and values may have any length, and all other
    columns stay, whatever their names.
    """
    id_, hash_, added_ = (spare_name(docs, name) for name in ("id", "hash", "added"))
    text = F.coalesce(F.col("text"), F.lit(""))
    key = [F.col("doc_id").alias(id_), F.xxhash64("text").alias(hash_)]
    known = F.size(format_spans(F.col("value"))) > 0
    instances = cut_lineage(
        docs.where(text.rlike(IN_CONTEXT))
        .select(*key, F.explode(matches(text, IN_CONTEXT)).alias("m"))
        .select(
            id_,
            hash_,
            F.lower(F.regexp_extract("m.value", IN_CONTEXT, 1)).alias("pattern"),
            F.regexp_extract("m.value", IN_CONTEXT, 2).alias("value"),
            F.col("m.end").alias("end"),
        )
        .withColumn("known", known)
    )
    span = F.struct((F.col("end") - F.length("value")).alias("start"), F.lit(4).alias("rank"), "end")
    added = (
        instances.where(~F.col("known")).join(trusted_patterns(instances), "pattern").groupBy(id_, hash_).agg(F.collect_set(span).alias(added_))
    )
    same = docs["doc_id"].eqNullSafe(added[id_]) & (F.xxhash64(docs["text"]) == added[hash_])
    every = F.sort_array(F.concat(format_spans(text), F.coalesce(added_, F.array().cast(SPAN))))
    return docs.join(added, same, "left").withColumn(column, every).drop(id_, hash_, added_)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans leave one mark each for what the earlier ones didn't cover.
    ``n_chars`` follows the text where ``docs`` has it; all other columns stay.
    """
    spans = spare_name(docs, "spans")
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    text = F.col("text")

    def put(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["upto"] + 1, F.greatest(span["start"] - state["upto"], F.lit(0)))
        new = F.array(gap, F.when(span["end"] > state["upto"], names[span["rank"]]).otherwise(""))
        return F.struct(F.concat(state["parts"], new).alias("parts"), F.greatest(state["upto"], span["end"]).alias("upto"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("upto"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["upto"] + 1, F.length(text)))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, put, rest)).otherwise(text)
    found = personal_data(docs, spans).withColumn("text", masked)
    if "n_chars" in docs.columns:
        changed = F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed)
    return found.select(*docs.columns)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts of personal data in every document by kind, with the places of all of it."""
    found = personal_data(read_table(spark, base, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{KINDS[rank]}")

    return found.select(
        "doc_id",
        *map(count, range(len(FORMATS))),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < len(FORMATS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
