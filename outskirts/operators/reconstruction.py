"""Outlier detection using the reconstruction error of a linear autoencoder with a 1-D bottleneck.

Under squared error, the optimal network projects a point onto the first principal axis through its
cluster's mean (Baldi and Hornik, 1989), so a single aggregation fits it. ``operators.autoencoder``
trains the layers by gradient descent instead. Both produce a model table with one row per cluster:

    rebuilt = anchor + decoder * dot(encoder, point - mean)
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import ERROR_QUANTILE, SCALED_AXES
from outskirts.functions.aggregates import has_multiple_values, mean
from outskirts.kernels.arrays import lists_to_matrix, ragged_rows
from outskirts.operators.percentiles import exact_percentile
from outskirts.plans.scratch import MaterializedTable, ensure_materialized, store
from outskirts.plans.skew import join_lookup

# Errors and direction components below these thresholds are rounding noise and treated as 0.
ERROR_FLOOR = 1e-24
DIRECTION_FLOOR = 1e-12

MODEL_PARTS = ("mean", "encoder", "decoder", "anchor")


def fit_principal_axes(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str] = SCALED_AXES
) -> DataFrame:
    """Fit a one-component PCA model per cluster and return it with ``n_points``.

    The encoder and decoder are the same unit vector, whose largest component is positive. In 2-D
    it defaults to the x-axis if the covariance is isotropic.
    """
    fit_pca = _fit_pca_2d if len(cols) == 2 else _fit_pca_nd
    param_exprs = ["mean", "_axis AS encoder", "_axis AS decoder", "mean AS anchor"]
    return fit_pca(points, keys, cols).select(
        *keys, "n_points", *map(F.expr, param_exprs)
    )


def with_reconstruction_errors(
    points: DataFrame,
    models: DataFrame | MaterializedTable,
    keys: Sequence[str],
    cols: Sequence[str] = SCALED_AXES,
    extra_cols: Sequence[str] = (),
    *,
    new_points: bool = False,
) -> DataFrame:
    """Add the reconstructed point as ``rebuilt`` and its mean squared error as ``recon_error``.

    Both are null for a cluster without a model.

    Args:
        extra_cols: Additional model columns to include in the output.
        new_points: Whether the models were fitted on different data, whose key skew may differ.
    """
    dims = range(len(cols))
    param_exprs = [f"{name}[{i}] AS _{name}_{i}" for name in MODEL_PARTS for i in dims]
    size_col = None if new_points else "n_points"
    joined = join_lookup(
        points,
        models,
        keys,
        "left",
        select=[*param_exprs, *extra_cols],
        size_col=size_col,
    )
    latent = " + ".join(f"(_value_{i} - _mean_{i}) * _encoder_{i}" for i in dims)
    residuals = [f"_value_{i} - _anchor_{i} - _decoder_{i} * _code" for i in dims]
    squared_error = " + ".join(f"pow({residual}, 2)" for residual in residuals)
    reconstruction = ", ".join(f"_anchor_{i} + _decoder_{i} * _code" for i in dims)
    # The explode blocks predicate pushdown. A pushed-down filter would inline the latent expression
    # into every term and generate a method too large for the JVM to compile.
    return (
        joined.withColumns({f"_value_{i}": F.col(col) for i, col in enumerate(cols)})
        .selectExpr("*", f"{latent} AS _code")
        .selectExpr("*", f"explode(array(({squared_error}) / {len(cols)})) AS _error")
        .select(
            *points.columns,
            *extra_cols,
            F.expr(f"if(_code IS NULL, NULL, array({reconstruction})) AS rebuilt"),
            F.expr(f"if(_error < {ERROR_FLOOR}, 0D, _error) AS recon_error"),
        )
    )


def with_mean_error(
    models: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = SCALED_AXES,
) -> DataFrame:
    """Add ``mean_error``, each model's mean reconstruction error over its cluster's points."""
    stored_models = store(models)
    mean_error = F.expr(
        f"if(avg(recon_error) < {ERROR_FLOOR}, 0D, avg(recon_error)) AS mean_error"
    )
    errors = (
        with_reconstruction_errors(points, stored_models, keys, cols)
        .groupBy(*keys)
        .agg(mean_error)
    )
    return stored_models.frame.join(errors, list(keys))


@dataclass(frozen=True)
class ReconstructionDetector:
    """Per-cluster models, each with an error ``threshold`` above which a point is an outlier."""

    keys: tuple[str, ...]
    cols: tuple[str, ...]
    models: MaterializedTable

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        cols: Sequence[str] = SCALED_AXES,
        quantile: float = ERROR_QUANTILE,
        models: DataFrame | MaterializedTable | None = None,
    ) -> "ReconstructionDetector":
        """Set each threshold to the exact error quantile. ``models`` defaults to a PCA fit."""
        models = ensure_materialized(
            fit_principal_axes(points, keys, cols) if models is None else models
        )
        errors = with_reconstruction_errors(points, models, keys, cols)
        thresholds = exact_percentile(errors, keys, "recon_error", quantile).select(
            *keys,
            F.col("percentile").alias("threshold"),
            F.col("max_value").alias("max_error"),
        )
        return cls(
            tuple(keys), tuple(cols), store(models.frame.join(thresholds, list(keys)))
        )

    def flag(self, points: DataFrame, *, new_points: bool = False) -> DataFrame:
        """Run :func:`with_reconstruction_errors` and add ``threshold`` and ``is_recon_outlier``."""
        errors = with_reconstruction_errors(
            points,
            self.models,
            self.keys,
            self.cols,
            ["threshold"],
            new_points=new_points,
        )
        is_outlier = F.expr("coalesce(recon_error > threshold, false)")
        return errors.withColumn("is_recon_outlier", is_outlier)


def flag_reconstruction_outliers(
    points: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = SCALED_AXES,
    quantile: float = ERROR_QUANTILE,
) -> DataFrame:
    """Fit a detector and flag outliers in the same data; see :meth:`ReconstructionDetector.flag`."""
    return ReconstructionDetector.fit(points, keys, cols, quantile).flag(points)


def _covariance(col_a: str, col_b: str) -> Column:
    return F.when(
        has_multiple_values(col_a) & has_multiple_values(col_b),
        F.covar_pop(col_a, col_b),
    ).otherwise(0.0)


def _fit_pca_2d(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute the leading eigenvector of each cluster's 2x2 covariance matrix.

    Uses the closed form that avoids catastrophic cancellation.
    """
    x, y = cols
    var_x = _covariance(x, x)
    var_y = _covariance(y, y)
    moments = points.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.array(mean(x), mean(y)).alias("mean"),
        _covariance(x, y).alias("_cov"),
        (var_x + var_y).alias("_total"),
        ((var_x - var_y) / 2).alias("_lean"),
    )
    eigenvector = f"""CASE
        WHEN _gap <= {DIRECTION_FLOOR} * _total THEN array(1D, 0D)
        WHEN _lean >= -{DIRECTION_FLOOR} * _gap THEN array(_gap + _lean, _cov)
        ELSE array(_cov, _gap - _lean) END"""
    unit_vector = "transform(_toward, c -> c / hypot(_toward[0], _toward[1]))"
    return (
        moments.selectExpr("*", "hypot(_lean, _cov) AS _gap")
        .selectExpr("*", f"{eigenvector} AS _toward")
        .selectExpr(
            "*",
            f"transform({unit_vector}, c -> if(abs(c) < {DIRECTION_FLOOR}, 0D, c)) AS _axis",
        )
    )


def _fit_pca_nd(
    points: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Compute the leading eigenvector of each cluster's covariance matrix, in any dimension."""
    n_dims = len(cols)

    @F.arrow_udf("array<double>")
    def leading_eigenvector(matrices: pa.Array) -> pa.Array:
        axes = np.linalg.eigh(lists_to_matrix(matrices).reshape(-1, n_dims, n_dims))[1][
            :, :, -1
        ]
        largest_component = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1)[:, None], axis=1
        )
        return ragged_rows(axes * np.sign(largest_component))

    # Aggregate one matrix row per group: the full matrix has too many terms for code generation.
    matrix_row = F.struct(
        "_index",
        mean("_value").alias("mean"),
        F.array(*(_covariance("_value", col) for col in cols)).alias("covariances"),
    )
    return (
        points.select(
            *keys, *cols, F.posexplode(F.array(*cols)).alias("_index", "_value")
        )
        .groupBy(*keys, "_index")
        .agg(F.count("*").alias("n_points"), matrix_row.alias("_row"))
        .groupBy(*keys, "n_points")
        .agg(F.expr("sort_array(collect_list(_row)) AS _rows"))
        .withColumn("mean", F.col("_rows.mean"))
        .withColumn("_axis", leading_eigenvector(F.flatten("_rows.covariances")))
    )
