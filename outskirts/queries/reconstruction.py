"""Per-group outlier detection queries based on linear autoencoder reconstruction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.defaults import AXES, ERROR_QUANTILE, GROUP_KEY
from outskirts.operators import percentiles, reconstruction
from outskirts.operators.autoencoder import train_autoencoders
from outskirts.operators.reconstruction import ReconstructionDetector
from outskirts.operators.scaling import Bounds
from outskirts.queries import inputs
from outskirts.queries.inputs import POINT_COLUMNS


def linear_autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each group's principal axis in scaled units and report its mean reconstruction error."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    models = reconstruction.fit_principal_axes(points, GROUP_KEY)
    return reconstruction.with_mean_error(models, points, GROUP_KEY).selectExpr(
        "group_id",
        "n_points",
        "mean[0] AS mean_x",
        "mean[1] AS mean_y",
        "decoder[0] AS axis_x",
        "decoder[1] AS axis_y",
        "mean_error",
    )


def reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's reconstruction in original units and its error in scaled units."""
    points = inputs.group_points(spark, data_dir)
    bounds = Bounds.fit(points)
    recon_cols = (
        bounds.unscale(axis, F.col("rebuilt")[index]).alias(f"rebuilt_{axis}")
        for index, axis in enumerate(AXES)
    )
    return _compute_errors(bounds.scale(points)).select(
        "point_id", "group_id", *recon_cols, "recon_error"
    )


def error_threshold_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's outlier threshold as an exact percentile of reconstruction error."""
    errors = _compute_errors(inputs.load_scaled_group_points(spark, data_dir))
    thresholds = percentiles.exact_percentile(
        errors, GROUP_KEY, "recon_error", ERROR_QUANTILE
    )
    return thresholds.withColumnsRenamed(
        {"percentile": "threshold", "max_value": "max_error"}
    )


def approx_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's error threshold with a quantile sketch to save a pass over the data."""
    errors = _compute_errors(inputs.load_scaled_group_points(spark, data_dir))
    estimates = percentiles.approximate_percentile(
        errors, GROUP_KEY, "recon_error", ERROR_QUANTILE
    )
    return estimates.withColumnRenamed("percentile", "threshold")


def reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconstruction-error outliers using each group's optimal linear autoencoder."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    return _outliers(reconstruction.flag_reconstruction_outliers(points, GROUP_KEY))


def trained_autoencoder_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconstruction-error outliers using a seven-layer autoencoder trained per group."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    models = train_autoencoders(points, GROUP_KEY)
    return _outliers(
        ReconstructionDetector.fit(points, GROUP_KEY, models=models).flag(points)
    )


def autoencoder_training_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's mean error after training with the optimum to detect undertraining."""
    points = inputs.load_scaled_group_points(spark, data_dir)
    trained, optimal = (
        reconstruction.with_mean_error(fit(points, GROUP_KEY), points, GROUP_KEY)
        for fit in (train_autoencoders, reconstruction.fit_principal_axes)
    )
    return trained.selectExpr(
        "group_id", "n_points", "mean_error AS trained_error"
    ).join(optimal.selectExpr("group_id", "mean_error AS least_error"), "group_id")


def _compute_errors(points: DataFrame) -> DataFrame:
    models = reconstruction.fit_principal_axes(points, GROUP_KEY)
    return reconstruction.with_reconstruction_errors(points, models, GROUP_KEY)


def _outliers(flagged: DataFrame) -> DataFrame:
    return flagged.filter("is_recon_outlier").select(
        *POINT_COLUMNS, "recon_error", "threshold"
    )
