"""Queries that compare the three detectors and tune their parameters on manual review labels."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.defaults import (
    GROUP_KEY,
    CANDIDATE_CUTOFF_HUNDREDTHS,
    CANDIDATE_EPS,
    CANDIDATE_MIN_SAMPLES,
)
from outskirts.jobs.review_tuning import review_tuned_job
from outskirts.operators import evaluation
from outskirts.plans.scratch import new_scratch_path
from outskirts.queries import inputs
from outskirts.queries.inputs import POINT_COLUMNS
from outskirts.sources.tables import read_table


def detector_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points flagged by any detector, with per-detector flags and the vote count."""
    flagged = evaluation.count_votes(
        inputs.load_scaled_group_points(spark, data_dir), GROUP_KEY
    )
    return flagged.select(
        *POINT_COLUMNS, "by_zscore", "by_dbscan", "by_autoencoder", "votes"
    )


def detector_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix against the review labels, for model selection."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    return evaluation.score_detectors(points, _load_labels(spark, data_dir), GROUP_KEY)


def learn_zscore_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the z-score cut-offs for wide and other groups that minimise misclassifications."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    labels = _load_labels(spark, data_dir)
    return evaluation.choose_zscore_cutoffs(
        points, labels, GROUP_KEY, CANDIDATE_CUTOFF_HUNDREDTHS
    )


def learn_dbscan_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search DBSCAN parameters against the review labels and mark the best by F1 score."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    scores = evaluation.choose_density_setting(
        points,
        _load_labels(spark, data_dir),
        GROUP_KEY,
        CANDIDATE_EPS,
        CANDIDATE_MIN_SAMPLES,
    )
    return scores.drop("n_passes")


def review_tuned_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's z-score and DBSCAN flags using parameters tuned on the review labels."""
    points = inputs.load_scaled_group_points(spark, data_dir).drop("x", "y")
    flagged = review_tuned_job(
        points, _load_labels(spark, data_dir), new_scratch_path(spark)
    )
    return flagged.drop("x_scaled", "y_scaled")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_labels(read_table(spark, data_dir, "point_reviews"))
