"""Tune detector settings against reviewer labels, save them, and apply them to all points."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts import defaults
from outskirts.defaults import GROUP_KEY
from outskirts.operators.density import flag_noise
from outskirts.operators.evaluation import (
    choose_density_setting,
    choose_zscore_cutoffs,
    label_points,
)
from outskirts.operators.zscore import ShapeCutoffs, fit_shape_rules, flag_by_shape
from outskirts.plans.scratch import MaterializedTable, scratch_scope, store
from outskirts.plans.skew import fits_broadcast
from outskirts.sources.versions import VersionStore


@dataclass(frozen=True)
class DetectorSettings:
    """Z-score cutoffs for wide and other groups, plus DBSCAN parameters. ``None`` means unset."""

    wide_cutoff: float | None = None
    other_cutoff: float | None = None
    eps: float | None = None
    min_samples: int | None = None

    def completed_by(
        self,
        points: DataFrame,
        labels: DataFrame,
        group_stats: MaterializedTable | None = None,
    ) -> "DetectorSettings":
        """Tune any unset parameters. A shape with no labelled points uses its default cutoff.

        Args:
            group_stats: Precomputed :func:`compute_group_stats` result for ``points``, if any.
        """
        if None in asdict(self).values():
            labels = label_points(points, labels, GROUP_KEY)

        cutoffs = {"wide": self.wide_cutoff, "other": self.other_cutoff}
        if None in cutoffs.values():
            cutoff_grid = defaults.CANDIDATE_CUTOFF_HUNDREDTHS
            best_cutoffs = choose_zscore_cutoffs(
                points, labels, GROUP_KEY, cutoff_grid, group_stats
            )
            tuned_cutoffs = dict(best_cutoffs.select("shape", "cutoff").collect())
            overrides = {
                shape: cutoff for shape, cutoff in cutoffs.items() if cutoff is not None
            }
            cutoffs = asdict(ShapeCutoffs()) | tuned_cutoffs | overrides

        eps, min_samples = self.eps, self.min_samples
        if None in (eps, min_samples):
            eps_grid = defaults.CANDIDATE_EPS if eps is None else [eps]
            min_samples_grid = (
                defaults.CANDIDATE_MIN_SAMPLES if min_samples is None else [min_samples]
            )
            scaled_points = points.drop(*defaults.AXES)
            scores = choose_density_setting(
                scaled_points,
                labels,
                GROUP_KEY,
                eps_grid,
                min_samples_grid,
                group_stats,
            )
            eps, min_samples = (
                scores.filter("is_chosen").select("eps", "min_samples").first()
            )
        return DetectorSettings(
            cutoffs["wide"], cutoffs["other"], float(eps), min_samples
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save these settings as the latest version in the job's folder."""
        settings_df = spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))
        VersionStore(spark, f"{folder}/settings").write(settings_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DetectorSettings":
        """Load the latest settings from the job's folder."""
        return cls(
            **VersionStore(spark, f"{folder}/settings").read_latest().first().asDict()
        )

    def judge(
        self, points: DataFrame, group_stats: MaterializedTable | None = None
    ) -> DataFrame:
        """Add ``cutoff``, ``eps``, ``min_samples``, ``by_zscore`` and ``by_dbscan``.

        Args:
            group_stats: Precomputed :func:`compute_group_stats` result for ``points``, if any.
        """
        group_stats = group_stats or compute_group_stats(points)
        cutoffs = ShapeCutoffs(wide=self.wide_cutoff, other=self.other_cutoff)
        read_once = fits_broadcast(group_stats)
        density_flagged = flag_noise(
            points,
            GROUP_KEY,
            self.eps,
            self.min_samples,
            sizes=group_stats,
            read_once=read_once,
        )
        return flag_by_shape(
            density_flagged, GROUP_KEY, cutoffs=cutoffs, fitted=group_stats
        ).select(
            *points.columns,
            "cutoff",
            F.lit(self.eps).alias("eps"),
            F.lit(self.min_samples).alias("min_samples"),
            F.col("is_outlier").alias("by_zscore"),
            F.col("is_noise").alias("by_dbscan"),
        )


def compute_group_stats(points: DataFrame) -> MaterializedTable:
    """Materialize each group's size and statistics, which do not depend on detector settings."""
    return store(
        fit_shape_rules(points, GROUP_KEY), largest=F.expr("zeroifnull(max(n_points))")
    )


def review_tuned_job(
    points: DataFrame,
    labels: DataFrame,
    folder: str,
    overrides: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Tune and save the settings, then flag all points and write them to the ``points`` table.

    Args:
        points: Scaled points with ids and groups.
        labels: Output of ``operators.evaluation.get_latest_labels``.
        overrides: Manually specified settings. Only the unset ones are tuned.
    """
    spark = points.sparkSession
    output_store = VersionStore(spark, f"{folder}/points")
    with scratch_scope(spark):
        group_stats = compute_group_stats(points)
        overrides.completed_by(points, labels, group_stats).save(spark, folder)
        output_store.write(
            DetectorSettings.load(spark, folder).judge(points, group_stats)
        )
    return output_store.read_latest()
