import pytest

from dailymart.plans import mart
from tests.compare import assert_same

ORACLES = [
    (mart.city_monitoring, mart.CITY_MONITORING_SQL),
    (mart.listings_per_city, mart.LISTINGS_PER_CITY_SQL),
    (mart.customers_per_city, mart.CUSTOMERS_PER_CITY_SQL),
    (mart.top_cities_by_listings, mart.TOP_CITIES_BY_LISTINGS_SQL),
    (mart.customer_coverage_ratio, mart.CUSTOMER_COVERAGE_RATIO_SQL),
    (mart.mart_reconciliation, mart.MART_RECONCILIATION_SQL),
    (mart.city_spelling_variants, mart.CITY_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_oracle(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)


def _fold(city):
    import re
    import unicodedata
    if city is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.combining(c))
    folded = re.sub(r"[\s\-]+", " ", bare.upper()).strip()
    return folded or None


def test_canonical_mart_matches_python_fold(spark, sf001, odd):
    from tests.compare import duckdb_rows
    for base in (sf001, odd):
        _, listings = duckdb_rows(
            "SELECT DISTINCT city, id FROM listings WHERE export_date = (SELECT max(export_date) FROM listings)"
            " AND column_19 = 'France'", base)
        _, companies = duckdb_rows("SELECT DISTINCT city, id FROM companies", base)
        left, right = {}, {}
        for side, rows in ((left, listings), (right, companies)):
            for city, ident in rows:
                side.setdefault(_fold(city), set()).add(ident)
        expected = [(k, len(left[k]), len(right[k]) if k in right else None) for k in left if k is not None]
        expected += [(k, None, len(right[k])) for k in right if k is not None and k not in left]
        expected += [(None, len(left[None]), None)] if None in left else []
        expected += [(None, None, len(right[None]))] if None in right else []
        got = [tuple(r) for r in mart.canonical_city_monitoring(spark, base).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_fold_laws():
    from dailymart.functions.keys import fold_city
    assert fold_city("  Saint-Étienne ") == fold_city("SAINT ETIENNE") == fold_city("saint - étienne") == "SAINT ETIENNE"
    assert fold_city(" - ") is None and fold_city(None) is None
