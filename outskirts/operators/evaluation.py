"""Compare detectors with each other, and evaluate and tune them against reviewer labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.defaults import POINT_ID, SCALED_AXES
from outskirts.operators.density import flag_noise, with_roles_by_setting
from outskirts.operators.reconstruction import flag_reconstruction_outliers
from outskirts.operators.zscore import fit_shape_rules, flag_by_shape
from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup

DETECTORS = ("zscore", "dbscan", "autoencoder")


@dataclass(frozen=True)
class LabelledPoints:
    """Materialized ids, keys and scaled coordinates of the points that have a ``label``."""

    frame: DataFrame


def count_votes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return points flagged by any detector, with ``by_<detector>`` flags and a ``votes`` count."""
    outliers = {
        "zscore": flag_by_shape(points, keys).filter("is_outlier"),
        "dbscan": flag_noise(points, keys).filter("is_noise"),
        "autoencoder": flag_reconstruction_outliers(points, keys).filter(
            "is_recon_outlier"
        ),
    }
    detections = [
        df.select(*points.columns, F.lit(name).alias("_by"))
        for name, df in outliers.items()
    ]
    flags = (F.bool_or(F.col("_by") == name).alias(f"by_{name}") for name in DETECTORS)
    by_point = reduce(DataFrame.union, detections).groupBy(points.columns)
    return by_point.agg(*flags, F.expr("int(count(1)) AS votes"))


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each point's latest non-null verdict as its ``label``. True means faulty."""
    verdicts_by_point = reviews.filter("verdict IS NOT NULL").groupBy(POINT_ID)
    return verdicts_by_point.agg(
        F.expr("max_by(verdict, struct(reviewed_at, review_id)) AS label")
    )


def label_points(
    points: DataFrame, labels: DataFrame | LabelledPoints, keys: Sequence[str]
) -> LabelledPoints:
    """Join the labels to their points, unless they are already joined."""
    if isinstance(labels, LabelledPoints):
        return labels
    projected = points.select(POINT_ID, *SCALED_AXES, *keys)
    return LabelledPoints(
        store(join_lookup(projected, labels, [POINT_ID], select=["label"])).frame
    )


def score_detectors(
    points: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per ``detector`` with its confusion matrix counts."""
    labelled = join_lookup(points.select(POINT_ID), labels, [POINT_ID])
    labelled = labelled.join(count_votes(points, keys), POINT_ID, "left").fillna(False)
    aggregates = [
        _confusion_counts({"detector": name}, f"by_{name}") for name in DETECTORS
    ]
    return labelled.agg(F.array(*aggregates).alias("_rows")).select(F.inline("_rows"))


def choose_density_setting(
    points: DataFrame,
    labels: DataFrame | LabelledPoints,
    keys: Sequence[str],
    eps_values: Sequence[float],
    min_samples_values: Sequence[int],
    sizes: MaterializedTable | None = None,
) -> DataFrame:
    """Grid-search ``eps`` and ``min_samples`` by ``f1``; ``is_chosen`` marks the best row.

    All points count as neighbours, but roles are only computed for labelled points. See
    ``plans.neighborhoods`` for ``sizes``.
    """
    labelled = label_points(points, labels, keys).frame
    roles = with_roles_by_setting(
        labelled,
        keys,
        eps_values,
        min_samples_values,
        among=points,
        sizes=sizes,
        read_once=True,
    )
    is_noise = F.expr("point_role = 'noise' AS is_noise")
    outcomes = roles.groupBy("eps", "min_samples", "label", is_noise).count()
    aggregates = [
        _confusion_counts(
            {"eps": float(eps), "min_samples": min_samples},
            f"if(eps = {eps}D AND min_samples = {min_samples}, is_noise, NULL)",
            weight="count",
        )
        for eps in eps_values
        for min_samples in min_samples_values
    ]
    f1 = F.expr(
        "if(n_hits = 0, 0, 2 * n_hits / (2 * n_hits + n_false_alarms + n_misses))"
    )
    best_first = Window.orderBy(F.desc("f1"), "eps", "min_samples")
    return (
        outcomes.agg(F.array(*aggregates).alias("_rows"))
        .select(F.inline("_rows"))
        .withColumn("f1", f1)
        .withColumn("is_chosen", F.row_number().over(best_first) == 1)
    )


def choose_zscore_cutoffs(
    points: DataFrame,
    labels: DataFrame | LabelledPoints,
    keys: Sequence[str],
    cutoff_hundredths: range,
    rules: MaterializedTable | None = None,
) -> DataFrame:
    """Select the ``cutoff`` with the fewest misclassifications per cluster shape (wide or other).

    Candidates are given in hundredths, and ties go to the lowest. ``n_wrong`` counts the errors
    at the selected cutoff, and ``n_wrong_default`` counts those at the default cutoff.

    Args:
        rules: Shape rules for ``points``, if already fitted.
    """
    labelled = label_points(points, labels, keys).frame
    rules = rules or store(fit_shape_rules(points, keys))
    # Round each score up to whole hundredths, guarding against floating-point error.
    rounded_score = "rint(score * 100)"
    score_bucket = f"least(if(score > {rounded_score} / 100, 1, 0) + {rounded_score}, {cutoff_hundredths[-1] + 1})"
    histogram = (
        flag_by_shape(labelled, keys, fitted=rules)
        .selectExpr(
            "if(is_wide, 'wide', 'other') AS shape",
            f"{score_bucket} AS _passes_at",
            "*",
        )
        .groupBy("shape", "_passes_at", "label", "is_outlier")
        .count()
    )
    candidates = f"sequence({cutoff_hundredths[0]}, {cutoff_hundredths[-1]}, {cutoff_hundredths.step})"
    errors = (
        histogram.selectExpr("*", f"explode({candidates}) AS _candidate")
        .groupBy("shape", F.expr("_candidate / 100 AS cutoff"))
        .agg(
            F.expr("sum(count) AS n_labelled"),
            F.expr("sum(if((_candidate < _passes_at) != label, count, 0)) AS n_wrong"),
            F.expr("sum(if(is_outlier != label, count, 0)) AS n_wrong_default"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("shape").orderBy("n_wrong", "cutoff"))
    best = errors.withColumn("_place", rank).filter("_place = 1")
    return best.select("shape", "n_labelled", "cutoff", "n_wrong", "n_wrong_default")


def _confusion_counts(
    literals: Mapping[str, object], prediction: str, weight: str = "1"
) -> Column:
    """Build a struct of ``literals`` and the confusion counts of ``prediction`` vs. ``label``."""
    outcomes = {
        "n_hits": f"{prediction} AND label",
        "n_false_alarms": f"{prediction} AND NOT label",
        "n_misses": f"NOT {prediction} AND label",
        "n_passes": f"NOT {prediction} AND NOT label",
    }
    return F.struct(
        *(F.lit(value).alias(name) for name, value in literals.items()),
        *(
            F.expr(f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {name}")
            for name, condition in outcomes.items()
        ),
    )
