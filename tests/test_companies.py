import pytest

from dailymart.plans import companies
from tests.compare import assert_same

ORACLES = [
    (companies.typed_drops, companies.TYPED_DROPS_SQL),
    (companies.drop_violations, companies.DROP_VIOLATIONS_SQL),
    (companies.drop_batch_status, companies.DROP_BATCH_STATUS_SQL),
    (companies.backfill_companies, companies.BACKFILL_COMPANIES_SQL),
    (companies.companies_as_of, companies.COMPANIES_AS_OF_SQL),
    (companies.companies_created_per_day, companies.COMPANIES_CREATED_PER_DAY_SQL),
    (companies.new_customers_by_city_week, companies.NEW_CUSTOMERS_BY_CITY_WEEK_SQL),
    (companies.company_version_history, companies.COMPANY_VERSION_HISTORY_SQL),
    (companies.company_city_changes, companies.COMPANY_CITY_CHANGES_SQL),
    (companies.companies_daily_merge, companies.COMPANIES_DAILY_MERGE_SQL),
    (companies.drop_replay_merge, companies.DROP_REPLAY_MERGE_SQL),
    (companies.zip_quality_report, companies.ZIP_QUALITY_REPORT_SQL),
    (companies.zip_prefix_counts, companies.ZIP_PREFIX_COUNTS_SQL),
    (companies.company_address_duplicates, companies.COMPANY_ADDRESS_DUPLICATES_SQL),
    (companies.city_from_zip_fill, companies.CITY_FROM_ZIP_FILL_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_oracle(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)
