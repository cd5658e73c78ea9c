"""Queries that find natural clusters with k-means and merging, and evaluate cluster quality."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import COARSE_K, FINE_K, GROUP_KEY, SCALED_AXES
from outskirts.operators import kmeans, merging
from outskirts.operators.groups import describe_groups
from outskirts.operators.micro_clusters import summarize
from outskirts.operators.neighbors import find_closest_pair
from outskirts.operators.silhouette import compute_silhouettes
from outskirts.plans.scratch import store
from outskirts.queries import inputs

CANDIDATE_K_VALUES = (5, 25, COARSE_K, FINE_K)


def nearest_center_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest stored centre and the scaled distance to it."""
    centers = inputs.start_centers(spark, data_dir)
    assigned = centers.with_distance(inputs.load_scaled_points(spark, data_dir))
    return assigned.selectExpr("point_id", "micro_cluster AS center_id", "distance")


def kmeans_micro_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's micro-cluster and its centre from a fine-grained k-means fit."""
    points = inputs.load_scaled_points(spark, data_dir)
    assigned = kmeans.fit_kmeans(points, FINE_K).centers.with_center(points)
    return assigned.selectExpr(
        "point_id",
        *SCALED_AXES,
        "int(micro_cluster)",
        "center[0] AS center_x",
        "center[1] AS center_y",
    )


def kmeans_centers_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centres, sizes and costs for each candidate k, to help choose k for over-clustering."""
    models = kmeans.fit_kmeans_multi_k(
        inputs.load_scaled_points(spark, data_dir), CANDIDATE_K_VALUES
    )
    center_dfs = (
        model.to_frame(spark).withColumn("k", F.lit(k)) for k, model in models.items()
    )
    return reduce(DataFrame.union, center_dfs).selectExpr(
        "k",
        "int(micro_cluster)",
        "center[0] AS center_x",
        "center[1] AS center_y",
        "n_points",
        "cost",
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored centres with k-means and return each with its point count and cost."""
    points = inputs.load_scaled_points(spark, data_dir)
    centers, n_iterations = kmeans.refine_centers(
        points, inputs.start_centers(spark, data_dir)
    )
    cluster_stats = summarize(points, centers).to_frame(spark).drop("center")
    centers_with_stats = centers.to_frame(spark).join(
        cluster_stats, "micro_cluster", "left"
    )
    return centers_with_stats.selectExpr(
        "micro_cluster AS center_id",
        "center[0] AS center_x",
        "center[1] AS center_y",
        "zeroifnull(n_points) AS n_points",
        "zeroifnull(cost) AS cost",
        f"{n_iterations} AS n_rounds",
    )


def micro_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise distances between non-empty stored micro-clusters before merging."""
    _, micro_clusters = inputs.load_points_with_micro_clusters(spark, data_dir)
    return merging.build_distance_table(spark, micro_clusters)


def cluster_merge_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each non-empty stored micro-cluster to its final cluster."""
    _, micro_clusters = inputs.load_points_with_micro_clusters(spark, data_dir)
    mapping = merging.merge_clusters(micro_clusters).to_frame(spark)
    return mapping.select("micro_cluster", "n_points", "cluster_id")


def cluster_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merge down to a single cluster, to help estimate the true number of clusters."""
    _, micro_clusters = inputs.load_points_with_micro_clusters(spark, data_dir)
    return merging.build_merge_history(spark, micro_clusters)


def merged_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's stored centre and final cluster."""
    labelled = inputs.load_clustered_points(spark, data_dir)
    return labelled.select("point_id", "micro_cluster", "cluster_id", "cluster_no")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final cluster's silhouette score, a measure of separation from -1 to 1."""
    return compute_silhouettes(
        inputs.load_clustered_points(spark, data_dir), "cluster_id"
    )


def clustering_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's cluster assignments for the coarse and fine k, and whether they agree."""
    points = labelled = inputs.load_scaled_points(spark, data_dir)
    models = kmeans.fit_kmeans_multi_k(points, [COARSE_K, FINE_K])
    for run, k in (("a", COARSE_K), ("b", FINE_K)):
        clustering = merging.merge_clusters(models[k])
        labelled = clustering.label(labelled).selectExpr(
            *labelled.columns,
            f"int(micro_cluster) AS micro_{run}",
            f"center[0] AS center_x_{run}",
            f"center[1] AS center_y_{run}",
            f"int(cluster_id) AS cluster_{run}",
        )
    labelled = store(labelled.drop("x", "y", *SCALED_AXES)).frame
    compared = merging.with_agreement(labelled, "cluster_a", "cluster_b")
    return compared.select(*labelled.columns, "is_stable")


def closest_group_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two groups with the closest means, which are the next merge candidates."""
    means = describe_groups(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY, SCALED_AXES
    )
    pair = find_closest_pair(
        means, "group_id", [f"mean_{axis}" for axis in SCALED_AXES]
    )
    return pair.toDF("group_a", "group_b", "distance")
