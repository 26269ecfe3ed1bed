"""Segment users by engagement, using k-means on log-transformed activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.numbers import log_count
from highstreet.models.training import feature_vector
from highstreet.operators.joins import filter_not_null
from highstreet.operators.ranking import numbered_top_k
from highstreet.sources.schemas import VOTE_COLUMNS
from highstreet.sources.scratch import MaterializedTable
from highstreet.sources.tables import read_table
from highstreet.sources.versions import new_version

NUM_SEGMENTS = 6
FEATURE_COLUMNS = ("review_count", "fans", *VOTE_COLUMNS)

_SEED = 1
# Training converges when no centroid moves further than this, about 1% of a raw count.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def segment_users(
    users: DataFrame, centroids_path: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each user's ``segment`` (0 is the largest) and ``distance`` from its centroid.

    Also write each segment's size and centroid (the mean of its users) to ``centroids_path``.
    """
    log_counts = MaterializedTable(
        filter_not_null(users, "user_id")
        .groupBy("user_id")
        .agg(*(log_count(F.max(name)).alias(name) for name in FEATURE_COLUMNS)),
        users=F.count("*"),
    )
    features = log_counts.rows.withColumn(
        "features", feature_vector(map(F.col, FEATURE_COLUMNS))
    )
    if log_counts.figures["users"]:
        k_means = KMeans(
            k=k, seed=_SEED, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
        )
        assigned = k_means.setPredictionCol("cluster").fit(features).transform(features)
    else:
        assigned = features.withColumn("cluster", F.lit(0))

    centroid = F.struct(*(F.avg(name).alias(name) for name in FEATURE_COLUMNS))
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )
    segments = numbered_top_k(clusters, F.col("size"), k).selectExpr(
        "position - 1 AS segment", "size", "centre", "cluster"
    )
    segments.write.parquet(centroids_path)

    centroids = users.sparkSession.read.schema(segments.schema).parquet(centroids_path)
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in FEATURE_COLUMNS
    )
    return assigned.join(F.broadcast(centroids), "cluster").selectExpr(
        "user_id", "segment", f"sqrt({squared_distance}) AS distance"
    )


def user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into six engagement segments and write each segment's centroid."""
    with new_version(spark, output_dir, "segment_centres") as path:
        return segment_users(read_table(spark, data_dir, "site_users"), path)
