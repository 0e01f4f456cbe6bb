"""Segment users by activity and reputation, using k-means clustering instead of fixed bins."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    greatest,
    lit,
    log1p,
)

from threadmill.operators.aggregates import count_by
from threadmill.plans import batch_job
from threadmill.plans.summaries.users import join_user_activity
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import materialize_with_metrics, new_scratch_path
from threadmill.schemas import COMMENTS, POSTS, USERS
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import (
    deduplicate_comments,
    read_table,
    create_small_dataframe,
)

# A user's feature vector is ln(1 + x) of each of these columns.
FEATURE_COLUMNS = ("question_count", "answer_count", "comment_count", "reputation")


def build_user_features(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the four feature columns for every user. A null or negative reputation is treated as 0."""
    comment_counts = count_by(
        deduplicate_comments(comments, "user_id"), ["user_id"], "comment_count"
    )
    features = join_user_activity(users, posts, comment_counts).withColumn(
        "reputation", greatest("reputation", lit(0))
    )
    return features.select("user_id", *FEATURE_COLUMNS)


def fit_cluster_centers(
    users: DataFrame, segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centers, least active first. Duplicate points are merged into one weighted point."""
    feature_vector = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    points = count_by(users, FEATURE_COLUMNS, "weight").select(
        feature_vector.alias("features"), "weight"
    )
    model = KMeans(k=segments, seed=seed, weightCol="weight", tol=0.01).fit(points)
    return sorted((center.tolist() for center in model.clusterCenters()), key=sum)


def assign_segments(users: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add a ``segment`` column with the index of each user's nearest cluster center."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(FEATURE_COLUMNS, center)
        )
        for center in centers
    )
    nearest_index = (
        array_position("_distances", array_min("_distances")).cast("int") - 1
    )
    with_distances = users.withColumn(
        "_distances", expr(f"cast(array({distances_sql}) as array<double>)")
    )
    return with_distances.withColumn("segment", nearest_index).drop("_distances")


def segment_users(
    features: DataFrame, centers_path: str, segments: int, seed: int
) -> DataFrame:
    """Fit the clusters, save their centers as a table, and assign every user a ``segment``."""
    users, metrics = materialize_with_metrics(features)
    centers = fit_cluster_centers(users, segments, seed) if metrics["rows"] else []
    rows = [
        {"segment": index, "center": center} for index, center in enumerate(centers)
    ]
    write_table(
        create_small_dataframe(
            users.sparkSession, rows, "segment int, center array<double>"
        ),
        centers_path,
    )
    return assign_segments(users, centers)


def cluster_users_by_activity(
    spark: SparkSession, tables: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return every user with their features and assigned segment, using five segments by default."""
    features = build_user_features(
        *(
            read_table(spark, tables, f"site_{name}")
            for name in ("users", "posts", "comments")
        )
    )
    return segment_users(
        features, new_scratch_path(spark, "segment-centers"), segments, seed
    )


@batch_job
def cluster_users_by_activity_job(
    spark: SparkSession,
    users: str,
    posts: str,
    comments: str,
    centers: str,
    output: str,
    segments: int = 5,
    seed: int = 0,
) -> Report:
    """Cluster users, save the cluster centers, write each user's segment and report the segment sizes."""
    sources = zip((USERS, POSTS, COMMENTS), (users, posts, comments))
    features = build_user_features(
        *(read_entity(spark, path, entity) for entity, path in sources)
    )
    counters = Counters()
    segment_conditions = {
        f"segment_{index}": col("segment") == index for index in range(segments)
    }
    write_table(
        counters.watch(
            segment_users(features, centers, segments, seed), segment_conditions
        ),
        output,
    )
    return counters.report()
