"""Models fitted with Spark ML on features built with DataFrame operators."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailymart.operators.history import export_calendar
from dailymart.operators.listings import MAINLAND_LAT, MAINLAND_LON
from dailymart.session import cut_lineage


def geo_clusters(rows: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Market areas: k-means (k-means|| start, Lloyd refinement) on listing positions.

    One row per listing with a position, with its area and the area's centre and
    size. Positions outside the mainland box (swapped, zero or foreign coordinates)
    don't pull centres away: such listings have no area.
    """
    lon, lat = F.col("coordinates.lon"), F.col("coordinates.lat")
    inside = lon.between(*MAINLAND_LON) & lat.between(*MAINLAND_LAT)
    position = F.struct((~inside).alias("outside"), lon.alias("lon"), lat.alias("lat"))
    points = rows.where(lon.isNotNull() & lat.isNotNull()).groupBy("id").agg(F.min(position).alias("p"))
    points = cut_lineage(points.select("id", "p.*"))
    assembled = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points.where("NOT outside"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(assembled)
    labelled = model.transform(assembled).select("id", "lon", "lat", F.col("prediction").alias("cluster_id"))
    centres = model.clusterCenters()
    centre_rows = labelled.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster_id int, center_lon double, center_lat double",
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    unplaced = points.where("outside").select("id", "lon", "lat", F.lit(None).cast("int").alias("cluster_id"))
    areas = F.broadcast(centre_rows.join(sizes, "cluster_id"))  # one row for each of the k areas
    return labelled.unionByName(unplaced).join(areas, "cluster_id", "left").select(
        "id", "lon", "lat", "cluster_id", "center_lon", "center_lat", "cluster_size"
    )


NUMERIC_FEATURES = (
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
    "days_since_review",
    "days_since_update",
    "is_france",
)


def churn_features(listings: DataFrame) -> DataFrame:
    """One row per (export, id) with features and ``gone`` = absent from the next
    export (NULL for the last export, whose future is unknown)."""
    calendar = export_calendar(listings)
    per_id = listings.groupBy("export_date", "id").agg(
        F.max("minimum_nights").alias("minimum_nights"),
        F.max("number_of_reviews").alias("number_of_reviews"),
        F.max("reviews_per_month").alias("reviews_per_month"),
        F.max("calculated_host_listings_count").alias("calculated_host_listings_count"),
        F.max("availability_365").alias("availability_365"),
        F.datediff(F.first("export_date"), F.max("last_review")).alias("days_since_review"),
        F.datediff(F.first("export_date"), F.max("updated_date")).alias("days_since_update"),
        F.max((F.col("column_19") == "France").cast("int")).alias("is_france"),
        F.first("room_type", ignorenulls=True).alias("room_type"),
    )
    nxt = per_id.join(F.broadcast(calendar.select("export_date", "next_date")), "export_date")
    future = per_id.select(F.col("export_date").alias("next_date"), "id", F.lit(1).alias("_present"))
    labelled = nxt.join(future, ["next_date", "id"], "left")
    gone = F.when(F.col("next_date").isNull(), F.lit(None)).otherwise(F.col("_present").isNull().cast("double"))
    filled = labelled.withColumn("gone", gone)
    for c in NUMERIC_FEATURES:
        filled = filled.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    return filled.fillna({"room_type": "unknown"}).drop("_present")


def churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="room_type", outputCol="_room_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_room_idx"], outputCols=["_room_vec"]),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_room_vec"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(labelCol="gone", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )


def churn_scores(listings: DataFrame) -> tuple[DataFrame, object]:
    """Fit on every labelled (export, id) and score the latest export.

    The features are written once, because the fit passes over them once per iteration.

    Returns (one row per id of the latest export with its probability of being
    gone from the next export, the fitted pipeline).
    """
    features = cut_lineage(churn_features(listings))
    model = churn_pipeline().fit(features.where(F.col("gone").isNotNull()))
    latest = features.where(F.col("next_date").isNull())
    scored = model.transform(latest).select(
        "export_date", "id", vector_to_array("probability")[1].alias("p_gone")
    )
    return scored, model
