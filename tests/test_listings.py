import math

import pytest
from pyspark.sql import functions as F

from dailymart.plans import listings
from tests.compare import assert_same, duckdb_rows

ORACLES = [
    (listings.room_type_mix_by_city, listings.ROOM_TYPE_MIX_BY_CITY_SQL),
    (listings.review_activity_by_city, listings.REVIEW_ACTIVITY_BY_CITY_SQL),
    (listings.availability_percentiles, listings.AVAILABILITY_PERCENTILES_SQL),
    (listings.approx_heavy_hosts, listings.APPROX_HEAVY_HOSTS_SQL),
    (listings.export_duplicate_ids, listings.EXPORT_DUPLICATE_IDS_SQL),
    (listings.export_attribute_profile, listings.EXPORT_ATTRIBUTE_PROFILE_SQL),
    (listings.host_portfolios, listings.HOST_PORTFOLIOS_SQL),
    (listings.host_count_mismatch, listings.HOST_COUNT_MISMATCH_SQL),
    (listings.host_growth_top, listings.HOST_GROWTH_TOP_SQL),
    (listings.host_multi_city, listings.HOST_MULTI_CITY_SQL),
    (listings.host_concentration_by_city, listings.HOST_CONCENTRATION_BY_CITY_SQL),
    (listings.neighbourhood_counts, listings.NEIGHBOURHOOD_COUNTS_SQL),
    (listings.coordinate_outliers, listings.COORDINATE_OUTLIERS_SQL),
    (listings.geo_grid_density, listings.GEO_GRID_DENSITY_SQL),
    (listings.listing_snapshot_changes, listings.LISTING_SNAPSHOT_CHANGES_SQL),
    (listings.listing_latest_state, listings.LISTING_LATEST_STATE_SQL),
    (listings.listing_churn_by_city, listings.LISTING_CHURN_BY_CITY_SQL),
    (listings.listing_cohort_retention, listings.LISTING_COHORT_RETENTION_SQL),
    (listings.host_churn_by_city, listings.HOST_CHURN_BY_CITY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_matches_oracle(spark, sf001, odd, query, sql):
    for base in (sf001, odd):
        assert_same(query(spark, base), sql, base)


def test_approx_quantile_ranks_within_one_percent(spark, sf001):
    """Each approximate percentile's rank lies within 1% of n of the exact rank."""
    got = {r["city"]: r for r in listings.approx_minimum_nights_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        "SELECT upper(city), minimum_nights FROM listings WHERE export_date = (SELECT max(export_date) FROM listings)"
        " AND column_19 = 'France' AND minimum_nights IS NOT NULL", sf001)
    groups = {}
    for city, v in rows:
        groups.setdefault(city, []).append(v)
    assert set(groups) == set(got)
    for city, values in groups.items():
        values.sort()
        n = len(values)
        assert got[city]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            v = got[city][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (city, col)


def test_approximate_counts_within_five_percent(spark, data_root):
    from dailymart.plans import mart

    base = f"{data_root}/sf0.1"
    hosts = listings._listings(spark, base).where("column_19 = 'France'").groupBy("export_date", F.upper("city"))
    pairs = [
        (mart.listings_per_city(spark, base), mart.approx_listings_per_city(spark, base)),
        (hosts.agg(F.count_distinct("host_id")), mart.approx_distinct_hosts_per_city(spark, base)),
    ]
    for exact, approx in pairs:
        exact, approx = ({(r[0], r[1]): r[2] for r in df.collect()} for df in (exact, approx))
        assert exact.keys() == approx.keys()
        assert all(abs(approx[key] - n) <= 0.05 * n for key, n in exact.items())


def test_approximate_mart_within_five_percent(spark, data_root):
    from dailymart.plans import mart

    base = f"{data_root}/sf0.1"
    side = lambda r: (r[0] or "", r[1] is None, r[2] is None)
    exact, approx = (sorted(df.collect(), key=side) for df in (mart.city_monitoring(spark, base), mart.approx_city_monitoring(spark, base)))
    assert [side(r) for r in exact] == [side(r) for r in approx]
    assert all(abs((a[k] or 0) - (e[k] or 0)) <= 0.05 * (e[k] or 0) for e, a in zip(exact, approx) for k in (1, 2))


def test_scd2_versions_cover_every_presence(spark, sf001):
    hist = listings.listing_scd2_history(spark, sf001)
    raw = listings._listings(spark, sf001)
    total = hist.agg(F.sum("n_exports")).first()[0]
    assert total == raw.select("id", "export_date").distinct().count()
    assert hist.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0
    assert hist.groupBy("id").agg(F.count_if("is_current").alias("c")).where("c > 1").count() == 0
