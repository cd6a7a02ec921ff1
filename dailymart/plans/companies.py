"""Company drops and the companies table: typing, checks, merges and history.

Queries take ``(spark, base)`` where ``base`` holds the ``companies`` and
``company_drops`` tables. ``company_drops`` holds the rows of every daily file as
text; a file's date is its name. The ``*_SQL`` constants state the results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailymart.functions import city_key, week_start
from dailymart.operators import checks
from dailymart.operators import companies as quality
from dailymart.operators.merge import company_versions, fold_drops, inserting_drop, upsert
from dailymart.plans.runs import run_warehouse
from dailymart.schemas import COMPANIES, COMPANY_ATTRIBUTES, COMPANY_COLUMNS, STAGED_DROP
from dailymart.session import cut_lineage
from dailymart.sinks.keyed import KeyedTable
from dailymart.sinks.warehouse import Warehouse
from dailymart.sources.drops import normalise_drop, typed_drop_rows
from dailymart.sources.tables import read_table

# The cut-off companies_as_of reports by default.
DEFAULT_AS_OF = dt.date(2024, 2, 15)


def _norm(spark: SparkSession, base: str) -> DataFrame:
    return normalise_drop(read_table(spark, base, "company_drops"))


def latest_drop_date(spark: SparkSession, base: str):
    """Date of the newest drop file."""
    return _norm(spark, base).select(F.max("drop_date")).first()[0]


def companies_table(warehouse: Warehouse) -> KeyedTable:
    """The warehouse's companies, merged by id."""
    return warehouse.keyed_table(warehouse.raw, "companies", COMPANIES, "id")


#: Drops that were taken back after they had been merged.
WITHDRAWN = T.StructType([T.StructField("file_name", T.StringType())])


def withdrawn_table(warehouse: Warehouse) -> str:
    return warehouse.ensure_table(warehouse.raw, "withdrawn_drops", WITHDRAWN)


def standing_drops(warehouse: Warehouse, norm: DataFrame) -> DataFrame:
    """Rows of all drops but those withdrawn."""
    withdrawn = F.broadcast(warehouse.read(withdrawn_table(warehouse)))  # one row for each withdrawn day
    return norm.join(withdrawn, "file_name", "left_anti")


# -- typing and checks -----------------------------------------------------------


def typed_drops(spark: SparkSession, base: str) -> DataFrame:
    """Every drop row typed: markers to NULL, integer id, ISO created_at, drop date."""
    return typed_drop_rows(read_table(spark, base, "company_drops"))


# The drop rows typed as the load types them; the other oracles build on it.
_NORM_CTE = r"""
norm AS (
  SELECT file_name,
    CAST(try_strptime(nullif(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), ''), '%Y-%m-%d') AS DATE) AS drop_date,
    nullif(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '') AS date_text,
    id AS id_text, id_value,
    CASE WHEN regexp_matches(id_value, '^\s*[+-]?[0-9]+\s*$')
         THEN try_cast(regexp_replace(id_value, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
    address, city, zip, created_text,
    CASE WHEN regexp_matches(created_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(created_text, '%Y-%m-%d') AS DATE) END AS created_at
  FROM (
    SELECT file_name, id,
      CASE WHEN id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE id END AS id_value,
      CASE WHEN address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE address END AS address,
      CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
      nullif(zip, '') AS zip,
      CASE WHEN created_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_at END AS created_text
    FROM company_drops)),
flags AS (
  SELECT *, id_value IS NULL AS r_required,
    id_value IS NOT NULL AND id IS NULL AS r_not_integer,
    id IS NOT NULL AND count(*) OVER (PARTITION BY file_name, id) > 1 AS r_duplicate,
    created_text IS NULL OR date_text IS NULL OR created_text <> date_text AS r_wrong_date
  FROM norm),
status AS (
  SELECT file_name, any_value(drop_date) AS drop_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(*) FILTER (WHERE r_required OR r_not_integer OR r_duplicate OR r_wrong_date) AS violating_rows
  FROM flags GROUP BY file_name),
accepted AS (
  SELECT n.id, n.address, n.city, n.zip, n.drop_date FROM norm n
  WHERE n.file_name IN (SELECT file_name FROM status WHERE violating_rows = 0))
"""

TYPED_DROPS_SQL = f"WITH {_NORM_CTE} SELECT drop_date, id, address, city, zip, created_at FROM norm"


def drop_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every load-rule violation: one row per file, raw id text and rule."""
    return checks.drop_violations(_norm(spark, base))


DROP_VIOLATIONS_SQL = f"""
WITH {_NORM_CTE}
SELECT file_name, id_text, rule, count(*) AS n_rows FROM (
  SELECT file_name, id_text, 'required' AS rule FROM flags WHERE r_required
  UNION ALL SELECT file_name, id_text, 'not_integer' FROM flags WHERE r_not_integer
  UNION ALL SELECT file_name, id_text, 'duplicate' FROM flags WHERE r_duplicate
  UNION ALL SELECT file_name, id_text, 'wrong_date' FROM flags WHERE r_wrong_date)
GROUP BY file_name, id_text, rule
"""


def drop_batch_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether the daily load would accept each drop file, with row counts."""
    return checks.drop_batch_status(_norm(spark, base))


DROP_BATCH_STATUS_SQL = f"""
WITH {_NORM_CTE}
SELECT file_name, drop_date, n_rows, n_ids, violating_rows, violating_rows = 0 AS accepted FROM status
"""


# -- folding drops into the table -------------------------------------------------


@dataclass
class DropLoad:
    """Verdicts of a set of drops and the rows of the accepted ones."""

    status: DataFrame
    accepted: DataFrame


def load_drops(norm: DataFrame, warehouse: Warehouse | None = None) -> DropLoad:
    """Check every drop; with a warehouse, write the verdicts to ``drop_status``
    (the report of rejected drops) and reuse them from there."""
    status = checks.drop_batch_status(norm)
    if warehouse is not None:
        table = warehouse.ensure_table(warehouse.raw, "drop_status", status.schema)
        warehouse.replace_table(table, status)
        status = warehouse.read(table)
    return DropLoad(status, checks.accepted_rows(norm, status))


def _companies_after(spark: SparkSession, base: str, until=None, before=None) -> DataFrame:
    norm = _norm(spark, base)
    if until is not None:
        norm = norm.where(F.col("drop_date") <= F.lit(until))
    if before is not None:
        norm = norm.where(F.col("drop_date") < F.lit(before))
    return fold_drops(read_table(spark, base, "companies"), checks.accepted_rows(norm))


def backfill_companies(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fold every accepted drop into the companies table, skipping rejected and withdrawn ones.

    Writes the verdict of each drop (``drop_status``) and the companies table
    once, and returns the table.
    """
    wh = warehouse or run_warehouse(spark, "backfill_companies")
    load = load_drops(standing_drops(wh, _norm(spark, base)), wh)
    table = companies_table(wh)
    table.replace(fold_drops(read_table(spark, base, "companies"), load.accepted))
    return table.read()


_FOLD_SQL = """
SELECT coalesce(c.id, p.id) AS id,
  CASE WHEN p.id IS NOT NULL THEN p.v.address ELSE c.address END AS address,
  CASE WHEN p.id IS NOT NULL THEN p.v.city ELSE c.city END AS city,
  CASE WHEN p.id IS NOT NULL THEN p.v.zip ELSE c.zip END AS zip,
  CASE WHEN c.id IS NOT NULL THEN c.created_at ELSE p.first_drop END AS created_at,
  CASE WHEN c.id IS NOT NULL AND p.id IS NOT NULL THEN p.last_drop
       WHEN c.id IS NOT NULL THEN c.updated_at
       WHEN p.last_drop > p.first_drop THEN p.last_drop END AS updated_at
FROM companies c FULL JOIN (
  SELECT id, arg_max({{'address': address, 'city': city, 'zip': zip}}, drop_date) AS v,
         min(drop_date) AS first_drop, max(drop_date) AS last_drop
  FROM accepted {where} GROUP BY id) p ON c.id = p.id
"""

BACKFILL_COMPANIES_SQL = f"WITH {_NORM_CTE} " + _FOLD_SQL.format(where="")


def companies_as_of(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The companies table as it stood after the drops dated up to ``as_of``."""
    return _companies_after(spark, base, until=as_of)


COMPANIES_AS_OF_SQL = f"WITH {_NORM_CTE} " + _FOLD_SQL.format(where="WHERE drop_date <= DATE '2024-02-15'")


def companies_created_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Companies each accepted drop inserts and updates."""
    accepted = checks.accepted_rows(_norm(spark, base))
    inserted = inserting_drop(read_table(spark, base, "companies"), accepted).withColumn("_new", F.lit(1))
    rows = accepted.select("id", "drop_date").join(inserted, on=["id", "drop_date"], how="left")
    return rows.groupBy("drop_date").agg(
        F.count(F.col("_new")).alias("n_inserted"),
        F.count(F.when(F.col("_new").isNull(), 1)).alias("n_updated"),
    )


COMPANIES_CREATED_PER_DAY_SQL = f"""
WITH {_NORM_CTE},
ins AS (SELECT id, min(drop_date) AS drop_date FROM accepted WHERE id NOT IN (SELECT id FROM companies) GROUP BY id)
SELECT a.drop_date, count(i.id) AS n_inserted, count(*) - count(i.id) AS n_updated
FROM accepted a LEFT JOIN ins i ON a.id = i.id AND a.drop_date = i.drop_date
GROUP BY a.drop_date
"""


def new_customers_by_city_week(spark: SparkSession, base: str) -> DataFrame:
    """New customer companies per city key and week, dated by their inserting drop."""
    accepted = checks.accepted_rows(_norm(spark, base))
    inserted = inserting_drop(read_table(spark, base, "companies"), accepted)
    rows = accepted.join(inserted, on=["id", "drop_date"], how="left_semi")
    return rows.groupBy(week_start(F.col("drop_date")).alias("week_start"), city_key(F.col("city")).alias("city")).agg(
        F.count_distinct("id").alias("n_new")
    )


NEW_CUSTOMERS_BY_CITY_WEEK_SQL = f"""
WITH {_NORM_CTE},
ins AS (SELECT id, min(drop_date) AS drop_date FROM accepted WHERE id NOT IN (SELECT id FROM companies) GROUP BY id)
SELECT CAST(date_trunc('week', a.drop_date) AS DATE) AS week_start, upper(a.city) AS city, count(DISTINCT a.id) AS n_new
FROM accepted a JOIN ins i ON a.id = i.id AND a.drop_date = i.drop_date
GROUP BY 1, 2
"""


def company_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted version of each company with its validity interval."""
    accepted = checks.accepted_rows(_norm(spark, base))
    return company_versions(read_table(spark, base, "companies"), accepted)


_VERSIONS_CTE = """
versions AS (
  SELECT id, valid_from, v.address, v.city, v.zip FROM (
  SELECT id, valid_from, arg_min({'address': address, 'city': city, 'zip': zip}, rnk) AS v
  FROM (SELECT id, coalesce(updated_at, created_at) AS valid_from, address, city, zip, 1 AS rnk FROM companies
        UNION ALL SELECT id, drop_date, address, city, zip, 0 FROM accepted)
  GROUP BY id, valid_from)),
history AS (
  SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, address, city, zip
  FROM versions)
"""

COMPANY_VERSION_HISTORY_SQL = f"WITH {_NORM_CTE}, {_VERSIONS_CTE} SELECT * FROM history"


def company_city_changes(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive versions of a company whose city differs (NULL equals only NULL)."""
    versions = company_version_history(spark, base)
    w = Window.partitionBy("id").orderBy("valid_from")
    paired = versions.select(
        "id",
        F.col("valid_from").alias("change_date"),
        F.lag("city").over(w).alias("old_city"),
        F.col("city").alias("new_city"),
        F.row_number().over(w).alias("_n"),
    )
    return paired.where((F.col("_n") > 1) & ~F.col("old_city").eqNullSafe(F.col("new_city"))).drop("_n")


COMPANY_CITY_CHANGES_SQL = f"""
WITH {_NORM_CTE}, {_VERSIONS_CTE}
SELECT id, change_date, old_city, new_city FROM (
  SELECT id, valid_from AS change_date, lag(city) OVER w AS old_city, city AS new_city, row_number() OVER w AS n
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from))
WHERE n > 1 AND old_city IS DISTINCT FROM new_city
"""


# -- one day's merge ---------------------------------------------------------------


@dataclass
class MergeOutcome:
    """What a daily merge did: ``found`` a drop, ``accepted`` it, ``rows`` staged."""

    found: bool
    accepted: bool
    rows: int


def merge_daily_drop(warehouse: Warehouse, companies: KeyedTable, norm: DataFrame, day: dt.date) -> MergeOutcome:
    """Validate the drop of ``day`` and upsert it into ``companies``.

    No file for the day changes nothing. A file that breaks any rule is rejected
    whole and the table is left as it was. An accepted file is loaded into the
    staging table, then merged; only buckets that hold its ids are rewritten. Merging
    the last merged day again starts from the table as that day found it, so repeating a
    day, or taking up one that broke off, gives what one merge gives.
    """
    companies.begin(f"{day:%Y-%m-%d}")
    drop = norm.where(F.col("file_name") == F.lit(f"{day:%Y-%m-%d}.csv"))
    verdict = checks.drop_batch_status(drop).collect()
    if not verdict:
        return MergeOutcome(found=False, accepted=False, rows=0)
    row = verdict[0]
    if not row["accepted"]:
        return MergeOutcome(found=True, accepted=False, rows=row["n_rows"])
    staging = warehouse.ensure_table(warehouse.raw, "companies_staging", STAGED_DROP)
    warehouse.replace_table(staging, drop.select("id", "address", "city", "zip", "created_at"))
    companies.merge(warehouse.read(staging), lambda present, staged: upsert(present, staged, day))
    return MergeOutcome(found=True, accepted=True, rows=row["n_rows"])


def companies_daily_merge(
    spark: SparkSession, base: str, day: dt.date | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate one day's drop (the newest by default) and upsert it by id.

    In a new warehouse, the companies table starts as ``companies``; the result is the
    table after the merge, unchanged when the drop is missing or rejected.
    """
    wh = warehouse or run_warehouse(spark, "companies_daily_merge")
    if day is None:
        day = latest_drop_date(spark, base)
    table = companies_table(wh)
    if not table.exists():
        table.replace(read_table(spark, base, "companies"))
    merge_daily_drop(wh, table, _norm(spark, base), day)
    return table.read()


def _merge_sql(day: str, target: str) -> str:
    return f"""
  SELECT coalesce(t.id, s.id) AS id,
    CASE WHEN s.id IS NOT NULL THEN s.address ELSE t.address END AS address,
    CASE WHEN s.id IS NOT NULL THEN s.city ELSE t.city END AS city,
    CASE WHEN s.id IS NOT NULL THEN s.zip ELSE t.zip END AS zip,
    CASE WHEN t.id IS NOT NULL THEN t.created_at ELSE DATE '{day}' END AS created_at,
    CASE WHEN t.id IS NOT NULL AND s.id IS NOT NULL THEN DATE '{day}' ELSE t.updated_at END AS updated_at
  FROM {target} t FULL JOIN (SELECT * FROM norm WHERE file_name = '{day}.csv'
                             AND (SELECT count(*) FROM status WHERE file_name = '{day}.csv' AND violating_rows = 0) = 1) s
  ON t.id = s.id"""


COMPANIES_DAILY_MERGE_SQL = f"WITH {_NORM_CTE} {_merge_sql('2024-03-31', 'companies')}"


def drop_replay_merge(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    """Apply one day's drop (the newest by default) twice, as a replayed run would.

    The second pass matches every id of the drop, so each ends with
    ``updated_at`` = the day, including ids the first pass inserted.
    """
    if day is None:
        day = latest_drop_date(spark, base)
    drop = _norm(spark, base).where(F.col("file_name") == F.lit(f"{day:%Y-%m-%d}.csv"))
    verdict = checks.drop_batch_status(drop).collect()
    companies = read_table(spark, base, "companies").select(*COMPANY_COLUMNS)
    if not verdict or not verdict[0]["accepted"]:
        return companies
    staged = cut_lineage(drop.select("id", *COMPANY_ATTRIBUTES))
    return upsert(upsert(companies, staged, day), staged, day)


DROP_REPLAY_MERGE_SQL = f"""
WITH {_NORM_CTE}, once AS ({_merge_sql('2024-03-31', 'companies')})
{_merge_sql('2024-03-31', 'once')}
"""


# -- quality of the companies table ------------------------------------------------


def zip_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Company zip codes that are not clean five-digit codes, classified."""
    return quality.zip_quality(read_table(spark, base, "companies"))


ZIP_QUALITY_REPORT_SQL = r"""
SELECT id, zip, CASE WHEN zip IS NULL OR zip = '' THEN 'missing'
  WHEN regexp_matches(regexp_replace(zip, '^ +| +$', '', 'g'), '^[0-9]{5}$') THEN 'padded'
  WHEN zip = 'NA' THEN 'marker' ELSE 'other' END AS zip_class
FROM companies WHERE zip IS NULL OR NOT regexp_matches(zip, '^[0-9]{5}$')
"""


def zip_prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    """Companies per French department, from the first two digits of clean zips."""
    return quality.zip_departments(read_table(spark, base, "companies"))


ZIP_PREFIX_COUNTS_SQL = r"""
SELECT substr(z, 1, 2) AS department, count(*) AS n_companies, count(*) FILTER (WHERE city IS NULL) AS n_without_city
FROM (SELECT regexp_replace(zip, '^ +| +$', '', 'g') AS z, city FROM companies)
WHERE regexp_matches(z, '^[0-9]{5}$') GROUP BY 1
"""


def company_address_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of distinct company ids sharing a normalised address and zip."""
    return quality.address_duplicates(read_table(spark, base, "companies"))


COMPANY_ADDRESS_DUPLICATES_SQL = r"""
SELECT address_key, zip_key, count(*) AS n_companies, list_sort(list(id)) AS ids FROM (
  SELECT trim(regexp_replace(lower(address), '\s+', ' ', 'g')) AS address_key,
         coalesce(regexp_replace(zip, '^ +| +$', '', 'g'), '') AS zip_key, id
  FROM companies WHERE address IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def city_from_zip_fill(spark: SparkSession, base: str) -> DataFrame:
    """A city for each company without one, from companies sharing its zip."""
    return quality.city_from_zip(read_table(spark, base, "companies"))


CITY_FROM_ZIP_FILL_SQL = """
WITH v AS (SELECT zip, upper(city) AS k, count(*) AS n FROM companies WHERE city IS NOT NULL AND zip IS NOT NULL GROUP BY 1, 2),
b AS (SELECT zip, k, n FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY n DESC, k ASC) AS r FROM v) WHERE r = 1)
SELECT c.id, c.zip, b.k AS filled_city, coalesce(b.n, 0) AS donors
FROM companies c LEFT JOIN b ON c.zip = b.zip WHERE c.city IS NULL AND c.zip IS NOT NULL
"""
