import csv
import io

from dailymart.plans import drop_files
from dailymart.sources.drops import split_csv_body
from tests.compare import assert_same, duckdb_rows, spark_rows


def _python_parse(body):
    """Brute-force parse with the csv module, by header name."""
    text = body[1:] if body.startswith("\ufeff") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return []
    header = rows[0]
    if not all(c in header for c in ("id", "address", "city", "zip", "created_at")):
        return []
    idx = {c: header.index(c) for c in ("id", "address", "city", "zip", "created_at")}
    return [tuple(r[idx[c]] if idx[c] < len(r) else None for c in ("id", "address", "city", "zip", "created_at")) for r in rows[1:]]


def test_parse_drop_files_matches_python_csv(spark, sf001, odd):
    for base in (sf001, odd):
        got = sorted(spark_rows(drop_files.parse_drop_files(spark, base).drop("drop_date")), key=repr)
        _, files = duckdb_rows("SELECT DISTINCT file_name, body FROM drop_files", base)
        expected = sorted(((f,) + rec for f, b in files for rec in _python_parse(b)), key=repr)
        assert got == expected


def test_split_csv_body_handles_quotes_and_bom():
    # Invented file text with a byte-order mark, a quoted comma, doubled quotes and a quoted line break.
    body = '\ufeffid,address,city,zip,created_at\n1,"A, ""B""\nC", x ,06000,2024-04-01\n\n'
    header_line, fields, records = split_csv_body(body)
    assert header_line == "id,address,city,zip,created_at"
    assert records == [["1", 'A, "B"\nC', " x ", "06000", "2024-04-01"]]


def test_drop_arrival_order_matches_oracle(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(drop_files.drop_arrival_order(spark, base), drop_files.DROP_ARRIVAL_ORDER_SQL, base)
