"""Scaling, clustering and outlier detection queries for measurements with eight features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import COARSE_K, GROUP_KEY
from outskirts.operators.cleaning import (
    pack_features,
    unpack_features,
    filter_valid_points,
)
from outskirts.operators.merging import with_clusters
from outskirts.operators.reconstruction import flag_reconstruction_outliers
from outskirts.operators.scaling import scaled_name, with_scaled
from outskirts.operators.zscore import find_outlier_features
from outskirts.sources.tables import read_table

FEATURES = tuple(f"feature_{index}" for index in range(8))
SCALED_FEATURES = tuple(map(scaled_name, FEATURES))


def wide_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of scaled features for each valid measurement."""
    scaled = with_scaled(_load_measurements(spark, data_dir), FEATURES)
    packed = pack_features(scaled, SCALED_FEATURES, "scaled_features")
    return packed.select("point_id", "scaled_features")


def wide_two_level_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each measurement to a micro-cluster and a final cluster using all features."""
    scaled = with_scaled(_load_measurements(spark, data_dir), FEATURES)
    clustered = with_clusters(scaled, COARSE_K, cols=SCALED_FEATURES)
    return clustered.select("point_id", "micro_cluster", "center", "cluster_id")


def wide_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual feature values that are z-score outliers within their group."""
    outliers = find_outlier_features(
        _load_measurements(spark, data_dir, GROUP_KEY), GROUP_KEY, FEATURES
    )
    return outliers.select("point_id", "feature_no", "group_id", "feature_value", "z")


def wide_reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconstruction outliers: measurements farthest from their group's principal axis."""
    scaled = with_scaled(_load_measurements(spark, data_dir, GROUP_KEY), FEATURES)
    outliers = flag_reconstruction_outliers(scaled, GROUP_KEY, SCALED_FEATURES).filter(
        "is_recon_outlier"
    )
    return outliers.select("point_id", "group_id", "recon_error", "threshold")


def _load_measurements(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    unpacked = unpack_features(
        read_table(spark, data_dir, "wide_points"), "features", FEATURES
    )
    return filter_valid_points(unpacked, keys, FEATURES)
