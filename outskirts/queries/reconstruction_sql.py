"""DuckDB reference SQL for the exact ``reconstruction`` queries."""

from outskirts.queries import shared_sql as shared

_ERRORS = f"{shared.GROUP_POINTS}, {shared.GROUP_ERRORS}"

LINEAR_AUTOENCODER_FIT = f"""
    WITH {_ERRORS},
    fits AS (
        SELECT group_id, n_points, mean_u, mean_v, axis_u, axis_v, avg(recon_error) AS error,
            sign(if(abs(axis_u) >= abs(axis_v) - 1e-12, axis_u, axis_v)) AS way
        FROM errors GROUP BY ALL)
    SELECT group_id, n_points, mean_u AS mean_x, mean_v AS mean_y,
        if(abs(axis_u) < 1e-12, 0, way * axis_u) AS axis_x,
        if(abs(axis_v) < 1e-12, 0, way * axis_v) AS axis_y,
        if(error < 1e-24, 0, error) AS mean_error
    FROM fits"""

RECONSTRUCTION_ERRORS = f"""
    WITH {_ERRORS}
    SELECT point_id, group_id,
        (mean_u + along * axis_u) * (x1 - x0) + x0 AS rebuilt_x,
        (mean_v + along * axis_v) * (y1 - y0) + y0 AS rebuilt_y, recon_error
    FROM errors"""

ERROR_THRESHOLD_PER_GROUP = f"""
    WITH {_ERRORS}
    SELECT group_id, n_points, threshold, max(recon_error) AS max_error
    FROM errors JOIN thresholds USING (group_id) GROUP BY ALL"""

RECONSTRUCTION_OUTLIERS = f"""
    WITH {_ERRORS}
    SELECT point_id, group_id, x, y, recon_error, threshold
    FROM errors JOIN thresholds USING (group_id) WHERE recon_error > threshold"""
