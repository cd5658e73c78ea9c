"""DuckDB reference SQL for the ``evaluation`` queries."""

from outskirts.queries import shared_sql as shared

_FLAGGED = f"""{shared.GROUP_POINTS}, {shared.shape_flags_cte("flagged", "scaled", "scaled")}"""

_VOTES = f"""{_FLAGGED}, {shared.density_roles_cte("scaled")}, {shared.GROUP_ERRORS},
    voted AS (
        SELECT point_id, f.group_id, f.x, f.y, is_outlier AS by_zscore,
            point_role = 'noise' AS by_dbscan, recon_error > threshold AS by_autoencoder
        FROM flagged f JOIN thresholds USING (group_id)
        JOIN roles USING (point_id) JOIN errors USING (point_id))"""

_VERDICTS = """
    verdicts AS (
        SELECT point_id, verdict FROM point_reviews WHERE verdict IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY point_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

DETECTOR_VOTES = f"""
    WITH {_VOTES}
    SELECT *, by_zscore::INT + by_dbscan::INT + by_autoencoder::INT AS votes
    FROM voted WHERE votes > 0"""

DETECTOR_REVIEW_SCORES = f"WITH {_VOTES}, {_VERDICTS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS detector,
        count(*) FILTER (by_{name} AND verdict) AS n_hits,
        count(*) FILTER (by_{name} AND NOT verdict) AS n_false_alarms,
        count(*) FILTER (NOT by_{name} AND verdict) AS n_misses,
        count(*) FILTER (NOT by_{name} AND NOT verdict) AS n_passes
    FROM voted JOIN verdicts USING (point_id)"""
    for name in ("zscore", "dbscan", "autoencoder")
)

LEARN_ZSCORE_CUTOFFS = f"""
    WITH {_FLAGGED}, {_VERDICTS},
    trials AS (
        SELECT if(cutoff = 3, 'wide', 'other') AS shape, hundredths / 100 AS candidate,
            count(*) AS n_labelled,
            count(*) FILTER ((score > hundredths / 100) != verdict) AS n_wrong,
            count(*) FILTER (is_outlier != verdict) AS n_wrong_default
        FROM flagged JOIN verdicts USING (point_id), range(150, 501) tried(hundredths)
        GROUP BY 1, 2)
    SELECT shape, n_labelled, candidate AS cutoff, n_wrong, n_wrong_default FROM trials
    QUALIFY row_number() OVER (PARTITION BY shape ORDER BY n_wrong, candidate) = 1"""

LEARN_DBSCAN_PARAMETERS = f"""
    WITH {shared.GROUP_POINTS}, {_VERDICTS},
    grid AS (
        FROM unnest([0.005, 0.01, 0.02, 0.035]::DOUBLE[]) e(eps),
            unnest([10, 57, 80]) m(min_samples)),
    {shared.density_roles_cte("scaled, grid", settings="eps, min_samples")},
    trials AS (
        SELECT eps, min_samples,
            count(*) FILTER (point_role = 'noise' AND verdict) AS n_hits,
            count(*) FILTER (point_role = 'noise' AND NOT verdict) AS n_false_alarms,
            count(*) FILTER (point_role != 'noise' AND verdict) AS n_misses,
            if(n_hits = 0, 0, 2 * n_hits / (2 * n_hits + n_false_alarms + n_misses)) AS f1
        FROM grid LEFT JOIN (FROM roles JOIN verdicts USING (point_id)) USING (eps, min_samples)
        GROUP BY eps, min_samples)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, eps, min_samples) = 1 AS is_chosen FROM trials"""

REVIEW_TUNED_OUTLIER_JOB = f"""
    WITH {_FLAGGED},
    learned AS ({LEARN_ZSCORE_CUTOFFS}),
    chosen AS (SELECT eps, min_samples FROM ({LEARN_DBSCAN_PARAMETERS}) WHERE is_chosen),
    {shared.density_roles_cte("scaled, chosen", settings="eps, min_samples")}
    SELECT point_id, f.group_id, coalesce(l.cutoff, f.cutoff) AS cutoff, eps, min_samples,
        score > coalesce(l.cutoff, f.cutoff) AS by_zscore, point_role = 'noise' AS by_dbscan
    FROM flagged f JOIN roles USING (point_id)
    LEFT JOIN learned l ON l.shape = if(f.cutoff = 3, 'wide', 'other')"""
