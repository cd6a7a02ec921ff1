import datetime as dt
import math
import random

from pyspark.sql import functions as F

from dailymart.operators import graph, learn
from dailymart.plans import models
from tests.compare import duckdb_rows


def _union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        for i in members:
            out[i] = (min(members), len(members))
    return out


def _half_away(x):
    return math.floor(abs(x) * 10000 + 0.5) / 10000 * (1 if x >= 0 else -1)


def test_identity_groups_match_union_find(spark, sf001, odd):
    for base in (sf001, odd):
        got = {r["id"]: (r["group_id"], r["group_size"]) for r in models.listing_identity_groups(spark, base).collect()}
        _, rows = duckdb_rows(
            "SELECT id, host_id, column_20, coordinates.lon, coordinates.lat FROM listings "
            "WHERE export_date = (SELECT max(export_date) FROM listings)", base)
        ids = {r[0] for r in rows}
        keyed = {}
        for ident, host, reg, lon, lat in rows:
            if reg is not None and reg.isascii() and reg.isdigit() and len(reg) >= 10:
                keyed.setdefault(("r", reg), []).append(ident)
            if lon is not None and lat is not None:
                keyed.setdefault(("p", host, _half_away(lon), _half_away(lat)), []).append(ident)
        links = [(m[0], x) for m in keyed.values() for x in m[1:]]
        assert got == _union_find(ids, links)


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)] + [(1000 + i, 1000) for i in range(1, 5)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in list(range(n)) + list(range(1000, 1005)) + [5000]], "id long")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in graph.components(nodes, edges).collect()}
    assert all(got[i] == (0, n) for i in range(n))
    assert all(got[1000 + i] == (1000, 5) for i in range(5))
    assert got[5000] == (5000, 1)


def test_geo_clusters_cover_every_position(spark, sf001):
    clusters = models.listing_geo_clusters(spark, sf001, k=6)
    placed = clusters.where("cluster_id IS NOT NULL")
    assert placed.select("cluster_id").distinct().count() <= 6
    listings = models.read_table(spark, sf001, "listings")
    latest = listings.where(F.col("export_date") == listings.agg(F.max("export_date")).first()[0])
    positions = latest.where("column_19 = 'France' AND coordinates.lon IS NOT NULL AND coordinates.lat IS NOT NULL")
    assert clusters.count() == clusters.select("id").distinct().count() == positions.select("id").distinct().count()
    assert placed.count() < clusters.count()
    sizes = placed.groupBy("cluster_id", "cluster_size").count().collect()
    assert all(r["cluster_size"] == r["count"] for r in sizes)


def test_churn_classifier_learns_a_planted_pattern(spark):
    """Invented snapshots in which listings without availability mostly leave before the next export."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng, rows = random.Random(3), []
    ids = {i: rng.choice([0, 200]) for i in range(400)}
    for week in range(6):
        day = dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
        rows += [(day, i, free, "Entire home/apt") for i, free in ids.items()]
        ids = {i: free for i, free in ids.items() if rng.random() > (0.6 if free == 0 else 0.05)}
        ids |= {1000 * (week + 1) + i: rng.choice([0, 200]) for i in range(150)}
    columns = "minimum_nights bigint, number_of_reviews bigint, reviews_per_month double, calculated_host_listings_count bigint, last_review date, updated_date date, column_19 string"
    df = spark.createDataFrame(rows, "export_date date, id bigint, availability_365 bigint, room_type string")
    df = df.select("*", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")))
    features = learn.churn_features(df).where(F.col("gone").isNotNull())
    last = features.agg(F.max("export_date")).first()[0]
    model = learn.churn_pipeline().fit(features.where(F.col("export_date") < F.lit(last)))
    held = model.transform(features.where(F.col("export_date") == F.lit(last)))
    assert BinaryClassificationEvaluator(labelCol="gone", rawPredictionCol="rawPrediction").evaluate(held) > 0.75


def test_churn_scores_are_probabilities(spark, sf001):
    scored = models.listing_churn_classifier(spark, sf001)
    assert scored.count() > 0 and scored.where("p_gone < 0 OR p_gone > 1").count() == 0
